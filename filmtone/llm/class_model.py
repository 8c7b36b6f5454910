"""Text perplexity under a class-based bigram model, trained on the corpus itself.

Words fall into classes, and P(word | word before) is the chance of its class
after the class of the word before, times its share of its own class.  Exchange
clustering finds the classes in two steps, both of which move words to the
class that raises the likelihood of the corpus most:

1. Classes of preceding words.  Each frequent word moves alone, all others move
   with those of the same ending, so this takes tables of fixed size.
2. Classes of predicted words.  Every word of the corpus moves alone, however
   rare it is, by the classes it was seen after.  These counts are a table with
   one row per word, and Spark moves all words of a round at once.

Each class keeps a share for unseen words, as large as that of its words seen
once.  Transitions are smoothed with the overall shares of the classes.

A null or empty text is an end mark alone.  Repeated rows are each scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.llm.words import split_words, text_slices
from filmtone.session import ensure_checkpoint_dir, stored
from filmtone.sources.tables import read_table

CLASSES, ROUNDS = 32, 4
#: As a preceding word, a word is a unit of its own if it makes up more than this share of all tokens; so units are bounded.
OWN_UNIT = 1 / (1 << 14)
_ENDINGS = 4096
#: Counts of words above this share are sent to every task; so at most a million are.
FREQUENT = 1 / (1 << 20)
#: Weight, in tokens, of the overall class shares in the transitions.
PRIOR = 50.0
_END = np.uint64(0)  # stands for the end of a text; its unit and its class are 0


class Units(NamedTuple):
    """The unit of every word: those in ``words`` (sorted) have their own, after the endings."""

    words: np.ndarray

    def __len__(self) -> int:
        return 1 + _ENDINGS + len(self.words)

    def tokens(self, data, offsets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, hash, unit) of each token; every text ends with an end mark."""
        words = split_words(data, offsets)
        last = data[words.ends - 1].astype(np.int64)
        before = data[np.maximum(words.ends - 2, words.starts)].astype(np.int64)
        units = 1 + (last * 61 + before) % _ENDINGS
        at, own = find(self.words, words.hashes)
        units[own] = 1 + _ENDINGS + at[own]
        put = lambda values, mark: np.insert(values, words.bounds[1:], mark)
        return put(words.rows, np.arange(len(offsets) - 1)), put(words.hashes, _END), put(units, 0)


def find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` in a sorted table, and which of them are there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _per_batch(rows: DataFrame, make, schema: str) -> DataFrame:
    """Apply ``make(batch, first, data, offsets)`` to runs of texts; it returns columns."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(make(batch, *part))

    return rows.mapInArrow(scan, schema)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, count) of all tokens, by their hash; the end mark is word 0."""

    def count(_batch, _first, data, offsets):
        hashes, counts = np.unique(Units(np.zeros(0, np.uint64)).tokens(data, offsets)[1], return_counts=True)
        return {"word": hashes.view(np.int64), "count": counts}

    return _per_batch(texts, count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _neighbours(texts: DataFrame, units: Units, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each unit stands before and after each class: two tables units x CLASSES."""
    held = texts.sparkSession.sparkContext.broadcast((units, classes))
    cells = len(units) * CLASSES

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, classes = held.value
        total = np.zeros(2 * cells, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                _, _, unit = units.tokens(data, offsets)
                unit = np.concatenate([[0], unit])
                of = classes[unit]
                total[:cells] += np.bincount(unit[:-1] * CLASSES + of[1:], minlength=cells)
                total[cells:] += np.bincount(unit[1:] * CLASSES + of[:-1], minlength=cells)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": some, "count": total[some]})

    found = (texts.mapInArrow(scan, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count")).toPandas())
    total = np.zeros(2 * cells)
    total[found["cell"].to_numpy(int)] = found["count"]
    return total[:cells].reshape(-1, CLASSES), total[cells:].reshape(-1, CLASSES)


def exchange(after: np.ndarray, before: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Move each unit, the most frequent first, to the class that gains the most likelihood."""
    classes = classes.copy()
    weigh = lambda x: x * np.log(np.maximum(x, 1))
    pairs = np.zeros((CLASSES, CLASSES))  # class before, class after
    np.add.at(pairs, classes, after)
    sizes = pairs.sum(axis=1)
    amounts = after.sum(axis=1)
    for unit in np.argsort(-amounts, kind="stable"):
        if not amounts[unit]:
            break
        if unit == 0:
            continue
        old, n = classes[unit], amounts[unit]
        pairs[old] -= after[unit]
        pairs[:, old] -= before[unit]
        sizes[old] -= n
        pairs = np.maximum(pairs, 0)
        gain = ((weigh(pairs + after[unit]) - weigh(pairs)).sum(axis=1)
                + (weigh(pairs.T + before[unit]) - weigh(pairs.T)).sum(axis=1)
                - 2 * (weigh(sizes + n) - weigh(sizes)))
        new = 1 + int(np.argmax(gain[1:]))
        classes[unit] = new
        pairs[new] += after[unit]
        pairs[:, new] += before[unit]
        sizes[new] += n
    return classes


def preceding_classes(texts: DataFrame, frequent: np.ndarray) -> tuple[Units, np.ndarray, np.ndarray]:
    """The units of preceding words, their classes, and how often class follows class."""
    units = Units(frequent)
    classes = 1 + np.arange(len(units)) % (CLASSES - 1)
    classes[0] = 0
    for _ in range(ROUNDS):
        after, before = _neighbours(texts, units, classes)
        classes = exchange(after, before, classes)
    # ``after`` knows the units' followers by their classes before the last round, which is where the next step starts.
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs, classes, after)
    return units, classes, pairs


def word_contexts(texts: DataFrame, units: Units, classes: np.ndarray) -> DataFrame:
    """(word, count, seen): ``seen`` has how often the word stands after each class that it follows."""
    held = texts.sparkSession.sparkContext.broadcast((units, classes))

    def count(_batch, _first, data, offsets):
        units, classes = held.value
        _, hashes, unit = units.tokens(data, offsets)
        before = np.concatenate([[0], classes[unit[:-1]]])
        order = np.lexsort((before, hashes))
        h, b = hashes[order], before[order]
        new = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (b[1:] != b[:-1])]))
        return {"word": h[new].view(np.int64), "before": b[new].astype(np.int8), "n": np.diff(np.append(new, len(h)))}

    return (_per_batch(texts, count, "word long, before byte, n long").groupBy("word", "before").agg(F.sum("n").alias("n"))
            .groupBy("word").agg(F.sum("n").alias("count"), F.collect_list(F.struct("before", "n")).alias("seen")))


class Transitions(NamedTuple):
    """log10 probabilities by the class of the word before."""

    moves: np.ndarray  # of a class, divided by the total that counts of its words are divided by
    unseen: np.ndarray  # of any unseen word


def transitions(pairs: np.ndarray, once: np.ndarray) -> Transitions:
    """From how often class follows class, and how many words of each class were seen once."""
    sizes = pairs.sum(axis=0)
    spare = once + 0.5
    spare[0] = 0
    overall = (sizes + 1) / (sizes + 1).sum()
    moves = (pairs + PRIOR * overall) / (pairs.sum(axis=1, keepdims=True) + PRIOR)
    totals = np.maximum(sizes + spare, 1)
    return Transitions(np.log10(moves / totals), np.log10(moves @ (spare / totals)))


def best_classes(batch: pa.RecordBatch, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest class of each word of ``word_contexts``, and its counts by class before."""
    seen = batch["seen"]
    rows = np.repeat(np.arange(len(seen)), seen.value_lengths().to_numpy(zero_copy_only=False))
    flat = seen.flatten()
    table = np.zeros((len(seen), CLASSES))
    table[rows, flat.field("before").to_numpy()] = flat.field("n").to_numpy()
    of = 1 + np.argmax(table @ moves[:, 1:], axis=1)
    of[batch["word"].to_numpy() == 0] = 0
    return of, table


def predicted_classes(contexts: DataFrame, pairs: np.ndarray) -> tuple[DataFrame, Transitions]:
    """(word, count, class) of every word, and the transitions that fit them, from first counts of class after class."""
    fitted = transitions(pairs, np.zeros(CLASSES))
    for _ in range(ROUNDS):
        moves = fitted.moves

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, once = np.zeros((CLASSES, CLASSES)), np.zeros(CLASSES)
            for batch in batches:
                of, table = best_classes(batch, moves)
                np.add.at(pairs.T, of, table)
                once += np.bincount(of[batch["count"].to_numpy() == 1], minlength=CLASSES)
            yield pa.RecordBatch.from_pydict({"cell": np.arange(CLASSES * (CLASSES + 1), dtype=np.int32), "n": np.append(pairs, once)})

        sums = contexts.mapInArrow(gather, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(CLASSES * (CLASSES + 1))
        total[sums["cell"]] = sums["n"]
        fitted = transitions(total[:CLASSES * CLASSES].reshape(CLASSES, CLASSES), total[CLASSES * CLASSES:])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, _ = best_classes(batch, moves)
            yield pa.RecordBatch.from_pydict({"word": batch["word"], "count": batch["count"], "class": of.astype(np.int32)})

    return contexts.mapInArrow(assign, "word long, count long, class int"), fitted


class Model(NamedTuple):
    units: Units
    classes: np.ndarray  # of the units
    fitted: Transitions
    words: np.ndarray  # frequent words, their counts and their classes as predicted words
    counts: np.ndarray
    word_classes: np.ndarray


def _frequent(counts: DataFrame, least: float) -> tuple[np.ndarray, ...]:
    """The columns of the words with more than ``least`` occurrences, sorted by word."""
    found = counts.where(F.col("count") > least).toPandas()
    words = found.pop("word").to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], *[found[c].to_numpy(np.int64)[order] for c in found]


def train(texts: DataFrame, counts: DataFrame, tokens: int) -> tuple[Model, DataFrame]:
    """Fit a model to ``texts``, whose words have ``counts``; also returns (word, count, class) of all words."""
    own, _ = _frequent(counts, OWN_UNIT * tokens)
    units, classes, pairs = preceding_classes(texts, own[own != _END])
    words, fitted = predicted_classes(stored(word_contexts(texts, units, classes), "word_contexts"), pairs)
    words = stored(words, "word_classes")
    return Model(units, classes, fitted, *_frequent(words, FREQUENT * tokens)), words


def score(texts: DataFrame, model: Model, words: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, log_counts, score) of each text.

    ``log_counts`` sums log10(count + 1) over the tokens, for unigram scores.
    Frequent words are looked up in the model; the others join ``words``.
    """
    held = texts.sparkSession.sparkContext.broadcast(model)

    def parts(batch, first, data, offsets):
        """One row of sums for the frequent words of a text, and one for each other word and class before it."""
        m, n = held.value, len(offsets) - 1
        rows, hashes, units = m.units.tokens(data, offsets)
        before = np.concatenate([[0], m.classes[units[:-1]]])
        at, known = find(m.words, hashes)
        count = m.counts[at[known]]
        total = lambda weights: np.bincount(rows[known], weights, n)
        seen = m.fitted.moves[before[known], m.word_classes[at[known]]] + np.log10(count)
        order = np.lexsort((before[~known], hashes[~known], rows[~known]))
        r, h, b = rows[~known][order], hashes[~known][order], before[~known][order]
        new = np.flatnonzero(np.concatenate([[True], (r[1:] != r[:-1]) | (h[1:] != h[:-1]) | (b[1:] != b[:-1])])[:len(r)])
        ids = batch["_row"].to_numpy()[first:first + n]
        return {"_row": np.concatenate([ids, ids[r[new]]]),
                "doc_id": pa.concat_arrays([batch["doc_id"].slice(first, n), pa.nulls(len(new), pa.int64())]),
                "word": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(h[new].view(np.int64))]),
                "before": np.concatenate([np.zeros(n, np.int32), b[new].astype(np.int32)]),
                "n": np.concatenate([total(None).astype(np.int64), np.diff(np.append(new, len(r)))]),
                "sum": pa.concat_arrays([pa.array(total(seen), pa.float64()), pa.nulls(len(new), pa.float64())]),
                "log_counts": pa.concat_arrays([pa.array(total(np.log10(count + 1.0)), pa.float64()), pa.nulls(len(new), pa.float64())])}

    rows = _per_batch(texts.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("bigint"), "text"),
                      parts, "_row long, doc_id long, word long, before int, n long, sum double, log_counts double")
    table = lambda values, at: F.get(F.lit(values.ravel().tolist()), at)
    frequent, found = F.col("word").isNull(), F.col("count").isNotNull()
    move = table(model.fitted.moves, F.col("before") * CLASSES + F.col("class"))
    values = rows.join(words, "word", "left").select(
        "_row", "doc_id", "n", F.when(frequent | found, F.col("n")).otherwise(0).alias("known"),
        F.when(frequent, F.col("log_counts")).when(found, F.col("n") * F.log10(F.col("count") + 1)).otherwise(0.0).alias("log_counts"),
        F.when(frequent, F.col("sum")).when(found, F.col("n") * (move + F.log10("count")))
        .otherwise(F.col("n") * table(model.fitted.unseen, F.col("before"))).alias("score"))
    return (values.groupBy("_row").agg(F.max("doc_id").alias("doc_id"), F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"),
                                       F.sum("log_counts").alias("log_counts"), F.sum("score").alias("score")).drop("_row"))


def held_out() -> Column:
    """Whether a document is kept from training: one in seven, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """log10 probabilities of every document of the ``documents`` table, with those of a smoothed unigram model."""
    ensure_checkpoint_dir(spark)
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    training = documents.where(~held_out())
    counts = word_counts(training).checkpoint()
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    scores = score(documents, *train(training, counts, tokens))
    base = F.col("log_counts") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
