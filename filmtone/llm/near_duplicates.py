"""Near-duplicate documents by one-permutation MinHash.

The hash range is cut into bins, and the smallest shingle hash in each bin is a
document's signature.  An empty bin takes the value of the first filled bin in
an order drawn for that bin, which keeps the chance of agreement equal to the
Jaccard similarity for sets of any size.  Runs of bins are hashed into buckets.

Documents with equal shingle sets are one node.  In each bucket every node is
compared with one leader only, on full shingle sets, so the number of pairs
follows the number of documents.  Buckets whose nodes are then not all in one
component are searched further, so that no link between them is lost.

Texts are split at ASCII white space with A-Z folded.  A text with fewer words
than a shingle is one shingle; null, empty and blank texts have none and are
linked with nothing.  Repeated rows have equal sets and so are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.llm.components import connected_components
from filmtone.llm.extra_columns import keeps_extra_columns
from filmtone.llm.rarity import ranked, rarity_table
from filmtone.llm.words import hash_spans, mix, split_words, text_slices, windows
from filmtone.session import ensure_checkpoint_dir
from filmtone.sources.tables import read_table

#: Documents are linked from this percentage of shared shingles on.
PERCENT = 80
#: Pairs of that similarity meet in at least one bucket but for one in two million.
BANDS, BINS_PER_BAND = 48, 6
_BINS = BANDS * BINS_PER_BAND
#: Size of the bit table that tells which texts to read again.
_TABLE_BITS = 22
#: 64-bit integers in the sketch of a set.
_SKETCH = 8


def shingle_sets(data, offsets, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, hashes): the sorted distinct shingles of each text."""
    words = split_words(data, offsets)
    hashes, at = windows(words.hashes, words.rows, size)
    rows = words.rows[at]
    few = np.flatnonzero((np.diff(words.bounds) < size) & (np.diff(words.bounds) > 0))
    if len(few):
        hashes = np.concatenate([hashes, hash_spans(words.hashes >> np.uint64(1), words.bounds[few], words.bounds[few + 1])])
        rows = np.concatenate([rows, few])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return np.searchsorted(rows[new], np.arange(len(offsets))), hashes[new]


@lru_cache(maxsize=1)
def _donor_order() -> np.ndarray:
    """For each bin, a random rank of every bin that may fill it."""
    return mix(np.arange(1, _BINS * _BINS + 1, dtype=np.uint64)).reshape(_BINS, _BINS)


def band_hashes(bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A row of bucket hashes for each non-empty set of sorted hashes."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    bins = (((hashes >> np.uint64(32)) * np.uint64(_BINS)) >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(rows), bool)
    first[1:] = (bins[1:] != bins[:-1]) | (rows[1:] != rows[:-1])
    lowest, filled = np.zeros((len(bounds) - 1, _BINS), np.uint64), np.zeros((len(bounds) - 1, _BINS), bool)
    lowest[rows[first], bins[first]] = hashes[first]
    filled[rows[first], bins[first]] = True
    for row in np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1)):
        donors, empty = np.flatnonzero(filled[row]), np.flatnonzero(~filled[row])
        lowest[row, empty] = lowest[row, donors[_donor_order()[np.ix_(empty, donors)].argmin(axis=1)]]
    h = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(lowest), BANDS))
    for i in range(BINS_PER_BAND):
        h = mix(h * np.uint64(5) + lowest[:, i::BINS_PER_BAND])
    return h


def signatures(documents: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, n_shingles, node, buckets): equal shingle sets have the same 64-bit ``node``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                bounds, hashes = shingle_sets(data, offsets, shingle)
                some = np.flatnonzero(np.diff(bounds))
                counts = np.where(np.diff(bounds) > 0, BANDS, 0)
                buckets = band_hashes(bounds, hashes)[some].ravel().view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, len(counts)), "n_shingles": np.diff(bounds),
                    "node": _set_keys(bounds, hashes),
                    "buckets": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), buckets)})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scan, "doc_id long, n_shingles long, node long, buckets array<long>")


def _set_keys(bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5BD1E995)))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _sketches(bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Parities of 512 classes of shingles: sets that differ in d shingles differ in at most d bits."""
    bits = 64 * _SKETCH
    at = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * bits + (hashes % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(at, minlength=(len(bounds) - 1) * bits) % 2
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(-1, _SKETCH)


def _sets_of(documents: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """(node, shingles, sketch) of the ``wanted`` (doc_id, node), one document for each node.

    A bit table of the wanted ids, of fixed size, keeps most other texts from
    being split and moved again; the join that follows is exact.
    """
    size = 1 << _TABLE_BITS
    table = np.zeros(size, bool)
    table[wanted.select(F.pmod("doc_id", F.lit(size)).alias("p")).distinct().toPandas()["p"].dropna().to_numpy(int)] = True
    held = documents.sparkSession.sparkContext.broadcast(np.packbits(table))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(held.value).view(bool)
        for batch in batches:
            batch = batch.filter(pa.array(bits[batch["doc_id"].to_numpy(zero_copy_only=False) % size]))
            for first, data, offsets in text_slices(batch["text"]):
                bounds, hashes = shingle_sets(data, offsets, shingle)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, len(offsets) - 1), "node": _set_keys(bounds, hashes),
                    "shingles": pa.ListArray.from_arrays(bounds.astype(np.int32), hashes.view(np.int64)),
                    "sketch": list(_sketches(bounds, hashes))})

    rows = documents.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    return (rows.mapInArrow(scan, "doc_id long, node long, shingles array<long>, sketch array<long>")
            .join(wanted, ["doc_id", "node"]).dropDuplicates(["doc_id", "node"]).select("node", "shingles", "sketch"))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar enough, by their full sets."""
    sets = sets.select("node", "shingles")
    both = (pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
            .withColumn("shared", F.size(F.array_intersect("of_a", "of_b"))))
    union = F.size("of_a") + F.size("of_b") - F.col("shared")
    return both.where(100 * F.col("shared") >= PERCENT * union).select("a", "b")


def _star_pairs(buckets: DataFrame) -> DataFrame:
    """Each node with the smallest node of each of its buckets."""
    leaders = buckets.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("last"))
    leaders = leaders.where("a < last").select("bucket", "a").checkpoint()
    return buckets.join(leaders, "bucket").where("node != a").select("a", F.col("node").alias("b")).distinct().checkpoint()


def _open_nodes(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """(node, component) of the nodes that share a bucket with another component.

    A bucket of two is settled once its nodes have been compared.
    """
    held = (buckets.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
            .select("bucket", "node", "component"))
    mixed = (held.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.count(F.lit(1)).alias("n")).where("low < high and n > 2"))
    return held.join(mixed.select("bucket").checkpoint(), "bucket").select("node", "component").distinct().checkpoint()


def _remaining_pairs(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of nodes from different components that can still be similar.

    Two sets that share PERCENT of their union also share one of their rarest
    shingles, so only those are joined.  What sets a document apart from its
    group is rare, so most strangers in a group of copies meet nobody.  Sketches
    rule out most of the others before a pair is made.
    """
    sketch = [f"s{i}" for i in range(_SKETCH)]
    held = nodes.join(sets, "node").checkpoint()
    rarity = rarity_table(held.select(F.explode("shingles")))
    rarest = F.sort_array(F.transform("shingles", lambda s: ranked(s, rarity)))
    prefix = F.expr(f"size(shingles) - cast(ceil(size(shingles) * {PERCENT} / 100) as int) + 1")
    rare = held.select("node", "component", F.size("shingles").alias("size"),
                       F.explode(F.slice(rarest, F.lit(1), prefix)).alias("shingle"),
                       *[F.col("sketch")[i].alias(c) for i, c in enumerate(sketch)])
    differing = " + ".join(f"bit_count(a.{c} ^ b.{c})" for c in sketch)
    similar = f"""a.shingle = b.shingle and a.component < b.component
        and 100 * least(a.size, b.size) >= {PERCENT} * greatest(a.size, b.size)
        and {100 + PERCENT} * ({differing}) <= {100 - PERCENT} * (a.size + b.size)"""
    return (rare.alias("a").join(rare.alias("b"), F.expr(similar))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())


def near_duplicates(documents: DataFrame, shingle: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    ``component_id`` is the smallest doc_id that links of similar documents
    reach, and the document with that id is kept.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    signed = signatures(documents, shingle).checkpoint()
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    buckets = signed.join(nodes, ["doc_id", "node"]).select("node", F.explode("buckets").alias("bucket"))
    pairs = _star_pairs(buckets)
    compared = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = _sets_of(documents, nodes.join(compared, "node").select("doc_id", "node").checkpoint(), shingle).checkpoint()
    links = _links(pairs, sets).checkpoint()
    labels = connected_components(links)
    more = _links(_remaining_pairs(_open_nodes(buckets, labels), sets), sets).checkpoint()
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    first = labels.join(nodes, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = labels.join(first, "component").select("node", "component_id")
    ids = (nodes.join(grouped, "node", "left")
           .select("node", F.coalesce("component_id", "doc_id").alias("component_id")).checkpoint())
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "node").join(ids, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


@keeps_extra_columns("doc_id", "text", "source", "n_chars")
def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates of five-word shingles; of repeated rows one stays.

    Documents without an id are kept.  Other columns may have any name.
    """
    verdicts = (near_duplicates(documents).where("doc_id is not null").groupBy("doc_id")
                .agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows")))
    held = documents.join(verdicts, "doc_id", "left").where(F.coalesce("_kept", F.lit(True)))
    once = F.coalesce("_rows", F.lit(1)) == 1
    return held.where(once).union(held.where(~once).dropDuplicates(["doc_id", "text"])).select(*documents.columns)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies in the ``documents`` table, by two-word shingles."""
    return near_duplicates(read_table(spark, base_dir, "documents"), shingle=2)
