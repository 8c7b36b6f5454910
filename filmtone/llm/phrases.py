"""Phrases whose words stand together much more often than chance would have it.

A phrase is frequent in the corpus only if it is frequent, in proportion, in at
least one part of it.  So the phrases that reach their share of the limit in some
part are the candidates, and a last reading counts these, and nothing else, in the
whole corpus.  There are always ``PARTS`` parts, however large the corpus is:
with more of them, a part's share of a fixed limit would fall to a single
occurrence, and every phrase would be a candidate.  A part is thus mined by many
tasks, one length after the other: only phrases whose beginning and end are
candidates are counted.  No task holds more than a block of words, and what is
shuffled are counts per block.

Phrases are counted within each language (null: ``und``), in lower case (A-Z), and
never reach over punctuation or line ends.  Null and empty texts have none.
Repeated rows count as often as they come.  Phrases are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.llm.words import mix, split_words, text_slices
from filmtone.operators.ranking import top_k_per_group
from filmtone.session import stored
from filmtone.sources.tables import read_table

MIN_COUNT, MAX_WORDS, TOP = 100, 5, 2000
#: Parts of the corpus that are mined on their own.
PARTS = 2
#: Text that a task holds at a time, in bytes.
PART_BYTES = 8 << 20
#: Candidates are marked in a table of so many bits; when full, it lets more through, which costs time only.
_TABLE_BITS = 27

#: While parts are mined, keys are cut to so many bits, as they are most of what is shuffled; equal ones let more through.
_KEY_BITS = 40

_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_AS_SPACE = np.where(_BREAK, 0x0A, np.arange(256)).astype(np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@lru_cache(maxsize=None)
def _language_key(lang: str) -> int:
    return int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8], "little")


class _Block:
    """The words of some texts: hash and place of each, and whether no phrase reaches it from before.

    ``names`` lists the languages, also those that come later.  ``spelled`` is needed for :meth:`text`.
    """

    def __init__(self, names: list[str], spelled: bool):
        self.names, self.spelled, self.slices, self.n_bytes = names, spelled, [], 0

    def _keys(self, languages: np.ndarray) -> np.ndarray:
        return np.array(list(map(_language_key, self.names)), np.uint64)[languages]

    def add(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, parts: np.ndarray) -> None:
        words = split_words(_AS_SPACE[data], offsets)
        rows = words.rows
        runs = np.cumsum(_BREAK[data])[words.starts] + rows
        begins = np.diff(runs, prepend=-1) != 0
        spelling = ((words.starts + self.n_bytes).astype(np.int32), (words.ends + self.n_bytes).astype(np.int32), _LOWER[data])
        self.slices.append((mix(self._keys(languages)[rows] + words.hashes), begins, np.diff(words.bounds), languages, parts,
                            *(spelling if self.spelled else ())))
        self.n_bytes += len(data)

    def join(self) -> None:
        """Has to be called once, after all texts were added."""
        columns, joined = list(zip(*self.slices)), []
        self.slices = None
        while columns:
            joined.append(np.concatenate(columns.pop(0)))  # one by one, so that memory never holds all of them twice
        self.hashes, self.begins, self.n_words, self.languages, self.parts, *self.spelling = joined
        self.bounds = np.cumsum(self.n_words)

    def totals(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(key, number of words, first word) of each language."""
        for language in np.unique(self.languages[self.n_words > 0]):
            texts = (self.languages == language) & (self.n_words > 0)
            first = self.bounds[texts][:1] - self.n_words[texts][:1]
            yield self._keys(np.array([language])), self.n_words[texts].sum(keepdims=True), first

    def phrases(self, marked: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, keys, first words) of all phrases that begin and end with ``marked`` ones of a word less.

        The arrays are not to be changed, and not to be kept until the next length.
        """
        at, keys = np.arange(len(self.hashes), dtype=np.int32), self.hashes
        for length in range(1, MAX_WORDS + 1):
            yield length, keys, at
            kept = marked(keys)
            at, keys = at[kept], keys[kept]
            after = np.minimum(at[:-1] + length, len(self.hashes) - 1)
            longer = np.flatnonzero((np.diff(at) == 1) & (at[:-1] + length == after) & ~self.begins[after])
            at, keys, after = at[longer], keys[longer], after[longer]
            keys *= np.uint64(3)
            keys = mix(keys + self.hashes[after])

    def in_parts(self, keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The last bits of the keys, with the part of their text before them."""
        keys = keys & np.uint64((1 << _KEY_BITS) - 1)
        for part in range(1, PARTS):
            keys[np.repeat(self.parts == part, self.n_words)[at]] |= np.uint64(part << _KEY_BITS)
        return keys

    def language(self, first: np.ndarray) -> list[str]:
        return [self.names[i] for i in self.languages[np.searchsorted(self.bounds, first, "right")].tolist()]

    def text(self, first: int, length: int) -> str:
        starts, ends, data = self.spelling
        spans = zip(starts[first:first + length].tolist(), ends[first:first + length].tolist())
        return b" ".join(data[a:b].tobytes() for a, b in spans).decode()


def _shares(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Places of the keys by three of their bits, as sorting takes memory."""
    shares = (keys >> np.uint64(_KEY_BITS - 3)).astype(np.uint8) & 7
    for share in range(8):
        yield np.flatnonzero(shares == share)


def _blocks(batches: Iterator[pa.RecordBatch], spelled: bool) -> Iterator[_Block]:
    """The texts of a task in blocks of about PART_BYTES."""
    places, names = {}, []
    block = _Block(names, spelled)
    for batch in batches:
        languages = np.array([places.setdefault(lang, len(places)) for lang in batch["lang"].to_pylist()], np.int32)
        names += list(places)[len(names):]
        parts = batch["part"].to_numpy().astype(np.uint8)
        for first, data, offsets in text_slices(batch["text"]):
            rows = slice(first, first + len(offsets) - 1)
            block.add(data, offsets, languages[rows], parts[rows])
            if block.n_bytes >= PART_BYTES:
                block.join()
                yield block
                block = _Block(names, spelled)
    if block.slices:
        block.join()
        yield block


def _marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    marked = np.empty(len(keys), bool)
    for first in range(0, len(keys), 1 << 16):  # little by little, to save memory
        place = keys[first:first + (1 << 16)] & np.uint64((1 << _TABLE_BITS) - 1)
        marked[first:first + len(place)] = table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
    return marked


def _mark(table: np.ndarray, found: DataFrame) -> None:
    """Set a bit for each ``key``, by its lowest bits."""
    place = F.col("key").bitwiseAND(F.lit((1 << _TABLE_BITS) - 1)) + 1  # Spark counts bits from 1
    runs = found.groupBy(F.bitmap_bucket_number(place).alias("run")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    for row in runs.toLocalIterator():  # 4 KB each
        at = (row.run - 1) * len(row.bits)
        table[at:at + len(row.bits)] |= np.frombuffer(row.bits, np.uint8)


def _candidates(texts: DataFrame, min_count: int, part_bytes: dict[int, int]) -> np.ndarray:
    """A table of bits, of fixed size, with one for each phrase that reaches its share of ``min_count`` in some part."""
    table, total = np.zeros(1 << (_TABLE_BITS - 3), np.uint8), sum(part_bytes.values()) or 1
    part = F.shiftright("key", _KEY_BITS)
    enough = F.coalesce(*[F.when(part == p, F.lit(-(-min_count * size // total))) for p, size in part_bytes.items()], F.lit(1))
    for wanted in range(1, MAX_WORDS + 1):
        held = texts.sparkSession.sparkContext.broadcast(table)

        def scan(batches: Iterator[pa.RecordBatch], wanted=wanted, held=held) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches, spelled=False):
                keys = next(block.in_parts(keys, at) for length, keys, at in block.phrases(lambda keys: _marked(held.value, keys))
                            if length == wanted)
                del block  # before the next one is read
                for these in _shares(keys):
                    found, counts = np.unique(keys[these], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"key": found.view(np.int64), "f": counts})
                del keys

        counts = texts.mapInArrow(scan, "key long, f long").groupBy("key").agg(F.sum("f").alias("f"))
        _mark(table, counts.where(F.col("f") >= enough))
        held.destroy()
    return table


def _counts(texts: DataFrame, candidates: np.ndarray) -> DataFrame:
    """(lang, length, phrase, f): how often each candidate occurs."""
    held = texts.sparkSession.sparkContext.broadcast(candidates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(length: int, keys: np.ndarray, counts: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "key": keys.view(np.int64), "f": counts, "lang": pa.array(block.language(first), pa.string()),
                "length": np.full(len(keys), length, np.int32),
                "phrase": pa.array([block.text(i, length) for i in first.tolist()], pa.string())})

        for block in _blocks(batches, spelled=True):
            for total in block.totals():
                yield rows(0, *total)
            for length, keys, at in block.phrases(lambda keys: _marked(held.value, keys)):
                kept = _marked(held.value, keys)
                keys, at = keys[kept], at[kept]
                for these in _shares(keys):
                    found, first, counts = np.unique(keys[these], return_index=True, return_counts=True)
                    yield rows(length, found, counts, at[these[first]])
                del kept, keys, at

    found = texts.mapInArrow(scan, "key long, f long, lang string, length int, phrase string")
    return found.groupBy("key").agg(*[F.first(c).alias(c) for c in ("lang", "length", "phrase")], F.sum("f").alias("f")).drop("key")


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, length, phrase, f) of every word and phrase of up to MAX_WORDS words that occurs so often.

    The empty phrase, of length 0, has the number of words of its language.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text",
                             F.pmod(F.xxhash64("text"), F.lit(PARTS)).cast("int").alias("part"))
    part_bytes = {row.part: row.size or 0 for row in texts.groupBy("part").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, -(-sum(part_bytes.values()) // PART_BYTES))
    texts = texts.coalesce(tasks)
    return _counts(texts, _candidates(texts, min_count, part_bytes)).where(F.col("f") >= min_count)


def _first_words(n: Column) -> Column:
    return F.array_join(F.slice("words", F.lit(1), n), " ")


def _last_words(n: Column) -> Column:
    return F.array_join(F.slice("words", F.size("words") - n + 1, n), " ")


def scored_phrases(frequent: DataFrame) -> DataFrame:
    """(lang, phrase, length, a, l, r, n, score) of all phrases of two words or more.

    A phrase of count a is cut in two, of counts l and r, where floor(1000 a n / (l r)) is lowest
    (ties: the first such place), with n words in its language.  1000 is what chance gives.
    """
    count = lambda name, phrase: frequent.select("lang", F.col("phrase").alias(phrase), F.col("f").alias(name))
    cuts = (frequent.where("length > 1").select("lang", "phrase", "length", F.col("f").alias("a"),
                                                F.split("phrase", " ").alias("words"))
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .select("lang", "phrase", "length", "a", "cut", _first_words(F.col("cut")).alias("left"),
                    _last_words(F.col("length") - F.col("cut")).alias("right")))
    cuts = (cuts.join(count("l", "left"), ["lang", "left"]).join(count("r", "right"), ["lang", "right"])
            .join(frequent.where("length = 0").select("lang", F.col("f").alias("n")), "lang"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (exact("a") * exact("n")), exact("l") * exact("r"))
    best = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("b")
    return (cuts.groupBy("lang", "phrase", "length", "a", "n").agg(best)
            .select("lang", "phrase", "length", "a", "b.l", "b.r", "n", "b.score"))


def whole_phrases(scored: DataFrame, frequent: DataFrame) -> DataFrame:
    """Those phrases of ``scored`` that occur on their own too, not only inside one and the same longer phrase."""
    words = F.split("phrase", " ").alias("words")
    longer = (frequent.where("length > 2").select("lang", "length", "f", words)
              .select("lang", "f", F.explode(F.array(_first_words(F.col("length") - 1), _last_words(F.col("length") - 1)))
                      .alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("f").alias("inside")))
    return (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("inside").isNull() | (F.col("inside") < F.col("a"))).drop("inside"))


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases of highest score."""
    frequent = stored(frequent_phrases(documents, min_count), "phrases")
    found = whole_phrases(scored_phrases(frequent), frequent)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return (top_k_per_group(found, ["lang"], order, top, salt_cols=["phrase"])
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collocations of the ``documents`` table."""
    return collocations(read_table(spark, base_dir, "documents"))
