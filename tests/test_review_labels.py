"""Contradicted labels and the comparison of classifiers, against plain Python on made-up titles."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from filmtone.plans import review_labels

SCHEMA = "file_name string, line_no long, doc_id long, label double, tokens array<string>"
TERMS = {1.0: ["bad", "awful", "dull", "film"], 2.0: ["fair", "slow", "film", "dull"], 3.0: ["great", "fine", "film", "fair"]}


@pytest.fixture(scope="module")
def rows():
    """Made-up titles; every ninth has a label that its words speak against, and some have no words."""
    rng = random.Random(11)
    made = []
    for i in range(120):
        label = rng.choice([1.0, 2.0, 3.0])
        words = TERMS[label if i % 9 else 4.0 - label]
        made.append(("f", i, i, label, [rng.choice(words) for _ in range(rng.randint(0, 4))]))
    return [*made, ("g", 1, 7, *made[7][3:])]


def bayes(train, tokens):
    """Class probabilities of one title by the counts of the others."""
    labels, terms = Counter(r[3] for r in train), {t for r in train for t in r[4]}
    scores = {}
    for label, n in labels.items():
        counts = Counter(t for r in train if r[3] == label for t in r[4])
        scores[label] = math.log((n + 1) / (len(train) + len(labels))) + sum(
            math.log((counts[t] + 1) / (sum(counts.values()) + len(terms))) for t in tokens if t in terms)
    total = sum(map(math.exp, scores.values()))
    return {label: math.exp(s) / total for label, s in scores.items()}


def test_contradicted_labels(spark, rows):
    chances = [bayes([o for o in rows if o[2] % 5 != r[2] % 5], r[4]) for r in rows]
    usual = {c: np.mean([p[c] for r, p in zip(rows, chances) if r[3] == c]) for c in TERMS}
    expected = {}
    for r, p in zip(rows, chances):
        possible = [(-p[c], c) for c in p if p[c] >= usual[c]]
        if possible and min(possible)[1] != r[3]:
            expected[r[0], r[1]] = (min(possible)[1], pytest.approx(p[r[3]]), pytest.approx(-min(possible)[0]))
    got = review_labels.contradicted_labels(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.file_name, r.line_no): (r.suggested, r.p_label, r.p_suggested) for r in got} == expected and expected


def test_classifiers_match_their_definitions(spark, rows):
    got = {r.model: r for r in review_labels.compare_classifiers(spark.createDataFrame(rows, SCHEMA), 0.01).collect()}
    train, test = [r for r in rows if r[2] % 5], [r for r in rows if r[2] % 5 == 0]
    chances = [bayes(train, r[4]) for r in test]
    assert got["bayes"].log_loss == pytest.approx(-np.mean([math.log(p[r[3]]) for r, p in zip(test, chances)]))
    assert got["bayes"].n_correct == sum(max(sorted(p), key=p.get) == r[3] for r, p in zip(test, chances))

    terms = sorted({t for r in train for t in r[4]})
    features = lambda rows: np.array([[r[4].count(t) for t in terms] for r in rows], float)
    x, y = features(train), np.array([[r[3] == c for c in TERMS] for r in train], float)
    w, b = np.zeros((len(terms), 3)), np.zeros(3)
    softmax = lambda s: np.exp(s) / np.exp(s).sum(axis=1, keepdims=True)
    for _ in range(20_000):
        error = (softmax(x @ w + b) - y) / len(x)
        w -= 0.3 * (x.T @ error + 0.01 * w)
        b -= 0.3 * error.sum(axis=0)
    p = softmax(features(test) @ w + b)
    own = [int(r[3]) - 1 for r in test]
    assert got["linear"].log_loss == pytest.approx(-np.mean(np.log(p[range(len(test)), own])), rel=0.001)
    assert abs(got["linear"].n_correct - sum(p.argmax(axis=1) == own)) <= 1
    assert {(r.n_train, r.n_test) for r in got.values()} == {(len(train), len(test))}


def test_nothing_to_compare(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert review_labels.compare_classifiers(docs.where("false")).count() == 0
    assert review_labels.contradicted_labels(docs.where("false")).count() == 0
    one_class = review_labels.compare_classifiers(docs.where("label = 1")).collect()
    assert [(r.accuracy, r.log_loss) for r in one_class] == [(1, 0), (1, 0)]
    untested = review_labels.compare_classifiers(docs.where("doc_id % 5 = 1")).collect()
    assert [(r.n_test, r.accuracy, r.log_loss) for r in untested] == [(0, None, None)] * 2
