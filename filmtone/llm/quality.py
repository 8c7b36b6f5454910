"""Document quality rules built on how often a host repeats a line.

Navigation, slogans and notices stand on many pages of one host.  Each
normalised line (case and white space folded) is hashed, and the documents of
the host that hold it are counted.  Documents whose normalised lines are all
equal are copies and count once.  Any other difference makes two documents, since
pages made up mostly of a host's repeated lines differ in few words.  Lines above
the limits are removed, and a document is rejected if more than half of its words
go with them.  Very short and very repetitive documents are rejected too.

Null or empty texts have no words and are rejected.  A null host is a host of
its own.  Repeated rows, also with the same ``doc_id``, are each judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from filmtone.llm.extra_columns import keeps_extra_columns
from filmtone.llm.words import hash_spans, split_words, text_slices, windows, within
from filmtone.session import ensure_checkpoint_dir
from filmtone.sources.tables import read_table

#: A line is removed if so many different documents of a host hold it, and this share of them.
MIN_DOCUMENTS, MIN_SHARE = 10, 0.01
#: A document is rejected if more than this share of its words is in removed lines.
MAX_REMOVED = 0.5
#: Documents with fewer words, or with a larger share of words in repeated triples, are rejected.
MIN_WORDS, MAX_REPEATED = 50, 0.5

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = ", ".join(f"{c} long" for c in _COUNTS) + ", content long, lines array<long>, line_words array<long>"
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _line_hashes(data, offsets):
    """(text, hash, words, first byte, end) of every line that holds a word."""
    words = split_words(data, offsets)
    cuts = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets)
    first = np.searchsorted(words.starts, cuts)
    some = np.flatnonzero(np.diff(first))
    rows = np.searchsorted(offsets, cuts[some], "right") - 1
    hashes = hash_spans(words.hashes >> np.uint64(1), first[some], first[some + 1])
    return rows, hashes, np.diff(first)[some], cuts[some], cuts[some + 1]


def _measure_slice(data, offsets) -> dict:
    n = len(offsets) - 1
    total = lambda rows, weights=None: np.bincount(rows, weights, n).astype(np.int64)
    words = split_words(data, offsets, fold_case=False)
    rows = words.rows
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])

    triples, at = windows(words.hashes, rows, 3)
    _, inverse, counts = np.unique(within(triples, rows[at]), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(rows), bool)
    for i in range(3):
        repeated[at[counts[inverse] > 1] + i] = True

    line_rows, hashes, line_words, starts, ends = _line_hashes(data, offsets)
    first_lines = np.searchsorted(line_rows, np.arange(n + 1))
    content = hash_spans(hashes >> np.uint64(1), first_lines[:-1], first_lines[1:])
    ends = ends - (data[ends - 1] == 0x0A)
    _, first = np.unique(within(hash_spans(data, starts, ends), line_rows), return_index=True)
    _, one, inverse = np.unique(within(hashes, line_rows), return_index=True, return_inverse=True)
    order = np.argsort(line_rows[one], kind="stable")
    line_words = np.bincount(inverse, line_words, len(one)).astype(np.int64)[order]
    bounds = np.concatenate([[0], np.cumsum(total(line_rows[one]))]).astype(np.int32)
    return {
        "n_words": np.diff(words.bounds), "word_chars": total(rows, characters[words.ends] - characters[words.starts]),
        "n_symbols": np.diff(symbols[offsets]), "n_dup_lines": total(line_rows) - total(line_rows[first]),
        "n_repeat_words": total(rows[repeated]), "content": content.view(np.int64),
        "lines": pa.ListArray.from_arrays(bounds, hashes[one][order].view(np.int64)),
        "line_words": pa.ListArray.from_arrays(bounds, line_words),
    }


def measure(documents: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and, for each document, its counts and its different lines with their words."""
    names = [f"_k{i}" for i in range(len(keep))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("_text")):
                kept = batch.slice(first, len(offsets) - 1)
                columns = {c: kept.column(c) for c in names} | _measure_slice(data, offsets)
                yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.col("text").alias("_text"))
    kinds = ", ".join(f"{n} {rows.schema[n].dataType.simpleString()}" for n in names)
    return rows.mapInArrow(scan, f"{kinds}, {_MEASURES}").withColumnsRenamed(dict(zip(names, keep)))


def _line_rows(measured: DataFrame) -> DataFrame:
    """A row for each different line of each document; ``key`` names the line within its host."""
    lines = measured.select("_row", "source", "content", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
    return lines.select("_row", "source", "content", F.col("l.lines").alias("line"), "l.line_words",
                        F.xxhash64(F.col("source"), F.col("l.lines")).alias("key"))


def frequent_lines(measured: DataFrame) -> DataFrame:
    """The ``key`` of every line above the limits."""
    hosts = measured.groupBy("source").agg(F.countDistinct("content").alias("documents"))
    held = (_line_rows(measured).groupBy("key")
            .agg(F.countDistinct("content").alias("n"), F.first("source").alias("host"))
            .where(F.col("n") >= MIN_DOCUMENTS))
    return (held.join(hosts, F.col("host").eqNullSafe(F.col("source")))
            .where(F.col("n") >= MIN_SHARE * F.col("documents")).select("key"))


def judge(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep``, the counts and the verdict on each document.

    ``removed_lines`` has the hashes of its lines above the limits (null if it
    has none), ``removed_words`` their words.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    measured = (measure(documents, list(dict.fromkeys([*keep, "source"])))
                .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    frequent = frequent_lines(measured).checkpoint()  # a table of its own, so that hot lines can be split
    removed = (_line_rows(measured).join(frequent, "key").groupBy("_row")
               .agg(F.collect_list("line").alias("removed_lines"), F.sum("line_words").alias("removed_words")))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (measured.join(removed, "_row", "left")
            .withColumns({"removed_words": F.coalesce("removed_words", F.lit(0)), "base_failed": failed})
            .withColumn("kept", ~F.col("base_failed") & (F.col("removed_words") <= MAX_REMOVED * F.col("n_words")))
            .select(*keep, *_COUNTS, "removed_lines", "removed_words", "base_failed", "kept"))


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def rewrite(text, hashes):
        if hashes is None:
            return text
        data = np.frombuffer(text.encode(), np.uint8)
        _, found, _, starts, _ = _line_hashes(data, np.array([0, len(data)]))
        gone = set(np.searchsorted(np.flatnonzero(data == 0x0A), starts[np.isin(found.view(np.int64), hashes)]))
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([rewrite(*x) for x in zip(texts, removed)], dtype=object)


@keeps_extra_columns("doc_id", "text", "source", "n_chars")
def clean_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, as they came but without their lines above the limits.

    ``n_chars`` follows the new text.  Other columns may have any name.
    """
    key = F.xxhash64("doc_id", "source", "text")
    verdicts = (judge(documents.withColumn("_key", key), ["_key"])
                .where(~F.col("kept") | F.col("removed_lines").isNotNull())
                .groupBy("_key").agg(F.min("kept").alias("_kept"), F.first("removed_lines").alias("_removed")))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(_without_lines("text", "_removed"))
    return (documents.withColumn("_key", key).join(verdicts, "_key", "left")
            .where(F.coalesce("_kept", F.lit(True)))
            .withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint"))
            .select(*documents.columns))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document of the ``documents`` table."""
    verdicts = judge(read_table(spark, base_dir, "documents"), ["doc_id"])
    return verdicts.withColumn("removed_lines", F.coalesce(F.size("removed_lines"), F.lit(0)))
