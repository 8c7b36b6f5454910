"""Benchmark passages in training documents, found although words were replaced.

A spaced seed hashes only some of the words in a window, so it still matches
when words at the other places differ.  Several fixed masks cover different
places.  Every window of every document is hashed; a bit table of fixed size
holds the benchmark's hashes, and only documents that hit it go on.  Their hits
join the benchmark hashes on equality, which gives an alignment of document and
item.  Along the alignment, the best run of words is taken: a match counts one
and a replaced word takes ``PENALTY`` away.  Runs with enough words are
reported.

Case is folded.  Null, empty and very short texts match nothing; so do items of
fewer than ``MIN_ITEM_WORDS`` words, which occur anywhere.  Repeated documents
are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.llm.extra_columns import keeps_extra_columns
from filmtone.llm.words import mix, split_words, text_slices
from filmtone.session import ensure_checkpoint_dir
from filmtone.sources.tables import read_table

#: Places of a window that count. Shorter items are sought by all their words.
MASKS = ("11101100111", "110100110111", "1111011011", "1101110000111")
MIN_ITEM_WORDS = 5
#: A run is reported from so many equal words on, or if it has nearly all of a shorter item.
MIN_EQUAL, MIN_ITEM_SHARE = 12, 0.8
PENALTY = 2.0
_TABLE_BITS = 24


def _seed_hashes(hashes: np.ndarray, rows: np.ndarray, masks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first word) of each window under each mask."""
    found, places = [], []
    for mask in masks:
        count = max(0, len(rows) - len(mask) + 1)
        at = np.flatnonzero(rows[:count] == rows[len(rows) - count:])
        h = np.full(len(at), int(mask, 2), np.uint64)
        for i in (i for i, bit in enumerate(mask) if bit == "1"):
            h = (h ^ hashes[at + i]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        found.append(mix(h))
        places.append(at)
    return np.concatenate(found), np.concatenate(places)


def _table_places(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << _TABLE_BITS) - 1)
    return (h & low).astype(np.int64), ((h >> np.uint64(_TABLE_BITS)) & low).astype(np.int64)


def _seeded_texts(texts: DataFrame, masks: list[str], table: np.ndarray | None = None) -> DataFrame:
    """(id, words, seeds, places) of the texts; with a ``table``, of those that hit it and only their hits."""
    held = texts.sparkSession.sparkContext.broadcast(None if table is None else np.packbits(table))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if held.value is None else np.unpackbits(held.value).view(bool)
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                words = split_words(data, offsets)
                rows = words.rows
                seeds, at = _seed_hashes(words.hashes, rows, masks)
                if bits is not None:
                    one, other = _table_places(seeds)
                    hit = bits[one]
                    hit[hit] = bits[other[hit]]
                    seeds, at = seeds[hit], at[hit]
                order = np.argsort(at, kind="stable")
                seeds, at = seeds[order], at[order]
                cuts = np.searchsorted(at, words.bounds)
                some = [i for i in range(len(offsets) - 1) if bits is None or cuts[i] < cuts[i + 1]]
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"].take(pa.array([first + i for i in some], pa.int64())),
                    "words": [words.hashes[words.bounds[i]:words.bounds[i + 1]].view(np.int64) for i in some],
                    "seeds": [seeds[cuts[i]:cuts[i + 1]].view(np.int64) for i in some],
                    "places": [at[cuts[i]:cuts[i + 1]] - words.bounds[i] for i in some]}, schema=schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema([("id", pa.int64()), ("words", longs), ("seeds", longs), ("places", longs)])
    return texts.mapInArrow(scan, "id long, words array<long>, seeds array<long>, places array<long>")


def _hits(texts: DataFrame, names: tuple[str, ...]) -> DataFrame:
    rows = texts.select(names[0], F.explode(F.arrays_zip("seeds", "places")).alias("s"))
    return rows.select(names[0], F.col("s.seeds").alias("seed"), F.col("s.places").alias(names[1]))


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The best run of each pair of document and benchmark item that share a passage.

    Returns doc_id, item_id, start_word and n_words of the run in the document,
    n_equal and the item's length, item_words.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    items = benchmark.select(F.col("item_id").cast("bigint").alias("id"), "text")
    length = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0))
    longest = max(map(len, MASKS))
    short = items.select(length.alias("n")).where(f"n >= {MIN_ITEM_WORDS} and n < {longest}").distinct().collect()
    masks = [*MASKS, *("1" * r.n for r in short)]
    items = _seeded_texts(items, masks).where(F.size("words") >= MIN_ITEM_WORDS).withColumnsRenamed(
        {"id": "item_id", "words": "item"}).checkpoint()

    table = np.zeros(1 << _TABLE_BITS, bool)  # at most so many different places can be collected
    seeds = items.select(F.explode("seeds").alias("h"))
    low = (1 << _TABLE_BITS) - 1
    places = F.array(F.expr(f"h & {low}"), F.expr(f"shiftrightunsigned(h, {_TABLE_BITS}) & {low}"))
    table[seeds.select(F.explode(places).alias("p")).distinct().toPandas()["p"].to_numpy(int)] = True

    texts = (_seeded_texts(documents.select(F.col("doc_id").cast("bigint").alias("id"), "text"), masks, table)
             .withColumnRenamed("id", "doc_id").withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    aligned = (_hits(texts, ("_row", "place")).join(_hits(items, ("item_id", "item_place")), "seed")
               .select("_row", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    pairs = aligned.join(texts.select("_row", "doc_id", "words"), "_row").join(items.select("item_id", "item"), "item_id")
    before = F.greatest(-F.col("shift"), F.lit(0))
    start = F.greatest("shift", F.lit(0))
    shared = F.least(F.size("item") - before, F.size("words") - start)
    pairs = pairs.select("_row", "doc_id", "item_id", start.alias("start"), F.size("item").cast("long").alias("item_words"),
                         F.zip_with(F.slice("words", (start + 1).cast("int"), shared.cast("int")),
                                    F.slice("item", (before + 1).cast("int"), shared.cast("int")),
                                    lambda a, b: a == b).alias("equal"))
    runs = pairs.mapInArrow(_best_runs, "_row long, doc_id long, item_id long, start_word long, n_words long, "
                                        "n_equal long, item_words long")
    enough = F.least(F.lit(MIN_EQUAL), F.ceil(MIN_ITEM_SHARE * F.col("item_words")))
    run = F.struct("n_equal", -F.col("start_word"), "start_word", "n_words", "item_words", "doc_id")
    return (runs.where(F.col("n_equal") >= enough).groupBy("_row", "item_id").agg(F.max(run).alias("r"))
            .select("r.doc_id", "item_id", "r.start_word", "r.n_words", "r.n_equal", "r.item_words"))


def _best_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = []
        for start, equal in zip(batch["start"].to_pylist(), batch["equal"]):
            equal = np.array(equal.as_py(), bool)
            sums = np.concatenate([[0], np.cumsum(np.where(equal, 1.0, -PENALTY))])
            gain = sums - np.minimum.accumulate(sums)
            end = int(np.argmax(gain))
            first = int(np.argmin(sums[:end + 1])) if end else 0
            runs.append((start + first, end - first, int(equal[first:end].sum())))
        start, n_words, n_equal = zip(*runs) if runs else ((), (), ())
        yield pa.RecordBatch.from_pydict(
            {"_row": batch["_row"], "doc_id": batch["doc_id"], "item_id": batch["item_id"],
             "start_word": pa.array(start, pa.int64()), "n_words": pa.array(n_words, pa.int64()),
             "n_equal": pa.array(n_equal, pa.int64()), "item_words": batch["item_words"]})


@keeps_extra_columns("doc_id", "text", "source", "n_chars")
def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark.  Other columns may have any name."""
    key = F.xxhash64("text")  # not doc_id, which can be null or repeated
    found = find_overlaps(documents.select(key.alias("doc_id"), "text"), benchmark)
    found = found.select(F.col("doc_id").alias("_key")).distinct().checkpoint()
    return documents.withColumn("_key", key).join(found, "_key", "left_anti").select(*documents.columns)


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table."""
    return find_overlaps(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
