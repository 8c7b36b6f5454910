"""The tree of shared beginnings of conversations, with totals for every subtree.

A node stands for one sequence of first turns (role and text).  The
conversations that start with it are its members, and the root, which has no
turns, has all of them.  What members share has to be computed or stored once
only, which ``saved_tokens`` adds up.

Subtree totals come from tree contraction, in rounds of joins.  Each round takes
out all nodes that have one child, then adds the leaves to their parents, so few
rounds are left however deep the tree is.  The nodes taken out get their totals
afterwards, in reverse order.

Turns are ordered by ``turn``, nulls first, ties by role and text.  Null roles and
texts are empty.  Repeated rows are repeated turns.  A null ``conv_id`` is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmtone.session import ensure_checkpoint_dir, stored

#: Members of a node are joined in runs of ids within such a range, so a run is never longer.
_ID_RANGE = 1 << 16


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, up_a, up_b, n_bytes): each conversation with each of its beginnings.

    ``a`` and ``b`` are 128 bits that name the sequence of turns, ``up_a`` and ``up_b`` those of the
    sequence without its last turn, and ``n_bytes`` is the size of the last text.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    rows = (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("bigint"), "turn", text("role").alias("role"), text("text").alias("text"))
            .withColumn("depth", F.row_number().over(Window.partitionBy("conv_id").orderBy(
                F.asc_nulls_first("turn"), "role", "text"))))
    digest = F.sha2(F.concat_ws("\n", "depth", F.octet_length("role"), "role", "text"), 256)
    half = lambda first: F.conv(F.substring(digest, first, 15), 16, 10).cast("bigint")
    rows = rows.select("conv_id", "depth", F.octet_length("text").cast("long").alias("n_bytes"),
                       half(1).alias("x"), half(17).alias("y"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)})
    rows = rows.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"),
                       F.col("b").bitwiseXOR(F.col("y")).alias("up_b"), "n_bytes")
    everyone = (conversations.select(F.col("conv_id").cast("bigint")).where("conv_id is not null")
                .union(rows.where("depth = 1").select("conv_id")).distinct())
    none, zero = F.lit(None).cast("bigint"), F.lit(0).cast("bigint")
    return rows.union(everyone.select("conv_id", F.lit(0), zero, zero, none, none, zero))


def _nodes(held: DataFrame) -> DataFrame:
    """(node, parent, conv_id, parent_conv_id, depth, n_convs, n_bytes, a, b), one row per different beginning."""
    nodes = stored(held.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("up_a").alias("up_a"),
        F.first("up_b").alias("up_b"), F.first("n_bytes").alias("n_bytes"))
        .withColumn("node", F.monotonically_increasing_id()), "tree")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                         F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, ["depth", "up_a", "up_b"], "left").drop("up_a", "up_b")


def _received(live: DataFrame, messages: DataFrame) -> DataFrame:
    """``live`` after each node has taken what ``messages`` (node, leaves, saved, gone, other, parent) bring it."""
    sums = messages.groupBy("node").agg(
        F.sum("leaves").alias("_leaves"), F.sum("saved").alias("_saved"), F.sum("gone").alias("_gone"),
        F.bit_xor("other").alias("_other"), F.max("parent").alias("_parent"))
    plus = lambda name: (F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name)
    return live.join(sums, "node", "left").select(
        "node", F.coalesce("_parent", "parent").alias("parent"), plus("leaves"), plus("saved"),
        (F.col("n_live") - F.coalesce("_gone", F.lit(0))).alias("n_live"),
        F.col("child").bitwiseXOR(F.coalesce("_other", F.lit(0))).alias("child"))


def _message(to: str, leaves: Column, saved: Column, gone: Column, other: Column, parent: Column) -> list[Column]:
    columns = {"node": F.col(to), "leaves": leaves, "saved": saved, "gone": gone, "other": other, "parent": parent}
    return [value.cast("bigint").alias(name) for name, value in columns.items()]


def _stretches(single: DataFrame) -> DataFrame:
    """(node, parent, end, leaves, saved): for nodes with one child, sums down to the next node with more or none.

    Each step doubles how far a node looks ahead.
    """
    found = single.select("node", "parent", F.col("child").alias("end"), "leaves", "saved", F.lit(True).alias("moved"))
    while True:
        ahead = found.select(F.col("node").alias("end"), F.col("end").alias("_end"), F.col("leaves").alias("_leaves"),
                             F.col("saved").alias("_saved"))
        plus = lambda name: (F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name)
        found = found.join(ahead, "end", "left").select(
            "node", "parent", F.coalesce("_end", "end").alias("end"), plus("leaves"), plus("saved"),
            F.col("_end").isNotNull().alias("moved")).checkpoint()
        if found.where("moved").isEmpty():
            return found.drop("moved")


def _together(parts: list[DataFrame]) -> DataFrame:
    """The rows of all parts, in no more partitions than a shuffle has."""
    return reduce(DataFrame.union, parts).coalesce(int(parts[0].sparkSession.conf.get("spark.sql.shuffle.partitions")))


def subtree_totals(tree: DataFrame) -> DataFrame:
    """(node, n_leaves, saved) from (node, parent, saved): sums over each node and all below it.

    ``node`` is unique, the root has a null ``parent``.  ``child`` holds the exclusive or of the
    children still there, which is the child itself once there is one only.
    """
    ensure_checkpoint_dir(tree.sparkSession)
    zero = F.lit(0).cast("bigint")
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_live"), F.bit_xor("node").alias("child"))
    live = tree.select("node", "parent", "saved").join(children, "node", "left").select(
        "node", "parent", F.when(F.col("n_live").isNull(), 1).otherwise(0).cast("bigint").alias("leaves"), "saved",
        F.coalesce("n_live", zero).alias("n_live"), F.coalesce("child", zero).alias("child")).checkpoint()
    done, taken_out = [], []
    while not live.isEmpty():
        alone = (F.col("n_live") == 1) & F.col("parent").isNotNull()
        out = _stretches(live.where(alone))
        taken_out.append(out.select("node", F.col("end").alias("child"), "leaves", "saved"))
        first = out.join(out.select(F.col("node").alias("parent")), "parent", "left_anti")
        to_parent = _message("parent", F.col("leaves"), F.col("saved"), zero,
                             F.col("node").bitwiseXOR(F.col("end")), F.lit(None))
        to_end = _message("end", zero, zero, zero, zero, F.col("parent"))
        live = _received(live.where(~alone), first.select(*to_parent).union(first.select(*to_end))).checkpoint()

        leaves = live.where("n_live = 0")
        done.append(leaves.select("node", F.col("leaves").alias("n_leaves"), "saved"))
        to_parent = _message("parent", F.col("leaves"), F.col("saved"), F.lit(1), F.col("node"), F.lit(None))
        live = _received(live.where("n_live > 0"), leaves.where("parent is not null").select(*to_parent)).checkpoint()
    for out in reversed(taken_out):
        below = _together(done).select(F.col("node").alias("child"), F.col("n_leaves").alias("_n"), F.col("saved").alias("_s"))
        done.append(out.join(below, "child").select("node", (F.col("leaves") + F.col("_n")).alias("n_leaves"),
                                                    (F.col("saved") + F.col("_s")).alias("saved")).checkpoint())
    return _together([*done, live.select("node", F.col("leaves").alias("n_leaves"), "saved")])


def _ends(held: DataFrame) -> DataFrame:
    """(depth, a, b, ids, part): the conversations that end at a beginning, in ordered runs of joined ids."""
    last = held.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end"))
    part = F.floor(F.col("conv_id") / _ID_RANGE).alias("part")
    return last.groupBy("end.depth", "end.a", "end.b", part).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's runs of ids; they come in order and are not held together."""
    node, sha = None, None
    for batch in batches:
        found = []
        for one, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if one != node:
                found += [(node, sha.hexdigest())] if sha else []
                node, sha = one, hashlib.sha256(ids.encode())
            else:
                sha.update(f",{ids}".encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in found], pa.int64()),
                                          "ends_sha256": pa.array([s for _, s in found], pa.string())})
    if sha:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [sha.hexdigest()]})


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each beginning that conversations have, from (conv_id, turn, role, text).

    ``conversations`` (conv_id) names those that exist, also without turns.  Returns ``conv_id`` (the
    smallest member) and ``depth``, which name the node, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` and ``saved_tokens`` of the subtree, and ``ends_sha256``, a digest of the
    joined ids of the conversations that end there.  Without conversations there is no row.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    held = stored(beginnings(turns, conversations), "beginnings")
    nodes = stored(_nodes(held), "tree").withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes"))
    totals = subtree_totals(nodes.select("node", "parent", "saved"))
    children = (nodes.where("parent is not null").groupBy(F.col("parent").alias("node"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    ends = (_ends(held).join(nodes.select("depth", "a", "b", "node"), ["depth", "a", "b"])
            .repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(_digests, "node long, ends_sha256 string"))
    return (nodes.drop("saved").join(totals, "node").join(children, "node", "left").join(ends, "node", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
