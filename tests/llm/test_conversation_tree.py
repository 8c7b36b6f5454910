"""The tree of shared beginnings against a brute-force version, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from filmtone.llm.conversation_tree import shared_beginnings, subtree_totals

SCHEMA = "conv_id long, turn int, role string, text string, node string, saved int"


def expected(rows, ids):
    turns = {c: [] for c in ids}
    for conv_id, turn, role, text in rows:
        turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple((role, text) for *_, role, text in sorted(t)) for c, t in turns.items()}
    members = {}
    for c in sorted(turns):
        for depth in range(len(turns[c]) + 1):
            members.setdefault(turns[c][:depth], []).append(c)
    leaves, saved, children = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for key in sorted(members, key=len, reverse=True):
        leaves[key] += not children[key]
        saved[key] += (len(members[key]) - 1) * len(key[-1][1].encode()) if key else 0
        if key:
            children[key[:-1]] += 1
            leaves[key[:-1]] += leaves[key]
            saved[key[:-1]] += saved[key]
    for key, held in members.items():
        ends = ",".join(str(c) for c in held if turns[c] == key)
        yield (held[0], len(key), members[key[:-1]][0] if key else None, len(held), children[key], leaves[key],
               saved[key], hashlib.sha256(ends.encode()).hexdigest())


def test_tree_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(c, i, rng.choice(["user", None]), rng.choice(["hi", "no", "é", None, ""]))
            for c in range(40) for i in range(rng.randint(0, 5))]
    rows += [(c, 0, "user", "same start") for c in range(100_000, 100_090)]  # a hot beginning, ids in two runs
    rows += [(c, 0, "user", "same start") for c in range(10, 40)]
    rows += [(7, None, "user", "null turn first"), (8, 1, "b", "tie"), (8, 1, "a", "tie"), (8, 1, "a", "tie")]
    rows += [(c, i, "user", f"long {i}") for c in (500, 501) for i in range(60 + c % 2)]  # a long unbranched stretch
    ids = [*range(45), -3]
    turns = spark.createDataFrame([(*row, "clash", 1) for row in rows] + [(None, 1, "user", "no id", "clash", 1)], SCHEMA)
    found = shared_beginnings(turns, spark.createDataFrame([(c,) for c in ids], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(rows, ids), key=str)


def test_without_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert shared_beginnings(turns, turns.select("conv_id")).count() == 0


def test_totals_of_a_chain_and_a_star(spark):
    chain = spark.range(200).select(F.col("id").alias("node"), F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"),
                                    F.lit(1).cast("long").alias("saved"))
    assert {tuple(r) for r in subtree_totals(chain).collect()} == {(i, 1, 200 - i) for i in range(200)}
    star = chain.withColumn("parent", F.when(F.col("node") > 0, F.lit(0).cast("long")))
    assert {tuple(r) for r in subtree_totals(star).collect()} == {(0, 199, 200), *((i, 1, 1) for i in range(1, 200))}
