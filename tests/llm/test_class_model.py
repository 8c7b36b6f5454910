"""The class model on made-up texts, against sums over single words in plain Python."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmtone.llm import class_model
from filmtone.llm.words import split_words

SCHEMA = "doc_id long, text string"
END = 0


@pytest.fixture(scope="module")
def texts():
    """Colours follow articles and verbs follow colours; most of them are seen only a few times."""
    rng = random.Random(3)
    colours, verbs = [f"{rng.random()}c" for _ in range(150)], [f"{rng.random()}c" for _ in range(150)]
    rows = [" ".join(f"{rng.choice(['the', 'a'])} {rng.choice(colours)} {rng.choice(verbs)}" for _ in range(8)) for _ in range(60)]
    return [*rows, rows[0], "", None, " \n", "The THE the"]


def fit(rows):
    counts = class_model.word_counts(rows)
    return class_model.train(rows, counts, counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0])


def word_hash(word):
    data = np.frombuffer(word.encode(), np.uint8)
    return int(split_words(data, np.array([0, len(data)])).hashes.view(np.int64)[0])


def expected_scores(texts, model, classes):
    """log10 probabilities from counts of single words, given the classes of words."""
    preceding = {END: 0}
    tokens = []
    for text in texts:
        words = (text or "").lower().split()
        for word in words:
            data = np.frombuffer(word.encode(), np.uint8)
            preceding[word] = int(model.classes[model.units.tokens(data, np.array([0, len(data)]))[2][0]])
        tokens.append([*words, END])
    of = lambda word: classes[word_hash(word) if word else END]
    counts = Counter(word for words in tokens for word in words)
    pairs = defaultdict(int)
    for words in tokens:
        for before, word in zip([END, *words], words):
            pairs[preceding[before], of(word)] += 1
    every = range(class_model.CLASSES)
    sizes = [sum(pairs[b, c] for b in every) for c in every]
    spare = [0] + [0.5 + sum(1 for w, n in counts.items() if n == 1 and of(w) == c) for c in every[1:]]
    overall = [(n + 1) / (sum(sizes) + class_model.CLASSES) for n in sizes]
    follow = lambda b, c: ((pairs[b, c] + class_model.PRIOR * overall[c])
                           / (sum(pairs[b, d] for d in every) + class_model.PRIOR))
    chance = lambda before, word: (follow(preceding[before], of(word)) * counts[word]
                                   / (sizes[of(word)] + spare[of(word)]))
    unseen = sum(follow(preceding["the"], c) * spare[c] / (sizes[c] + spare[c]) for c in every if spare[c])
    assert math.isclose(sum(chance("the", word) for word in counts) + unseen, 1)
    return [sum(math.log10(chance(b, w)) for b, w in zip([END, *words], words)) for words in tokens]


@pytest.mark.parametrize("frequent", [0, 0.01])
def test_scores_match_sums_over_single_words(spark, texts, frequent, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT", frequent)  # words below it are joined
    monkeypatch.setattr(class_model, "OWN_UNIT", 0.01)
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    model, words = fit(rows)
    classes = {r["word"]: r["class"] for r in words.collect()}
    got = {r.doc_id: r for r in class_model.score(rows, model, words).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == [len((t or "").split()) + 1 for t in texts]
    assert [got[i].score for i in range(len(texts))] == pytest.approx(expected_scores(texts, model, classes))


def test_rare_words_are_classed_by_what_they_follow(spark, texts, monkeypatch):
    monkeypatch.setattr(class_model, "OWN_UNIT", 0.01)
    _, words = fit(spark.createDataFrame(list(enumerate(texts)), SCHEMA))
    classes = {r["word"]: r["class"] for r in words.collect()}
    lists = [(text or "").lower().split() for text in texts[:60]]
    colours = {classes[word_hash(w)] for words in lists for w in words[1::3]}
    verbs = {classes[word_hash(w)] for words in lists for w in words[2::3]}
    assert not colours & verbs  # though all have the same ending


def test_nothing_to_learn_from(spark, texts):
    rows = spark.createDataFrame([(1, "some words"), (2, None)], SCHEMA)
    model, words = fit(rows.where("false"))
    got = {r.doc_id: r for r in class_model.score(rows, model, words).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[2].n_tokens) == (3, 0, 1)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got.values())
