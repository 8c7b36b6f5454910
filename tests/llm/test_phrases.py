"""Collocations against a count of all phrases, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from filmtone.llm import phrases


def expected(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < min_count:
            continue
        if any(f >= a and lang == other[0] and len(other) > len(words) + 1
               and any(list(other[i:i + len(words)]) == words for i in range(1, len(other) - len(words) + 1))
               for other, f in counts.items() if f >= a):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, k = min((1000 * a * totals[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
        out.append((lang, -score, -a, " ".join(words).encode(), *cuts[k], totals[lang]))
    ranked = Counter()
    for lang, score, a, phrase, l, r, n in sorted(out):
        ranked[lang] += 1
        if ranked[lang] <= top:
            yield lang, ranked[lang], phrase.decode(), -a, l, r, n, -score


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_collocations_equal_brute_force(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(phrases, "PART_BYTES", part_bytes)
    rng = random.Random(4)
    words = ["New", "york", "CITY", "é", "É", "a", "b", "the", "of", "\U0001f600", "x-y"]
    rows = [(rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", " "])
                                                            for _ in range(rng.randint(0, 40)))) for _ in range(150)]
    rows += [("en", "New York City is a a a a a a"), ("en", None), ("en", ""), ("fr", " .,\n"), ("en", "of the " * 3000)]
    rows += rows[:3] + [("de", "only here")]
    documents = spark.createDataFrame([(*row, 1, "clash") for row in rows], "lang string, text string, length int, phrase string")
    found = phrases.collocations(documents.repartition(3), min_count=7, top=40)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, 7, 40))


def test_without_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_scores_beyond_64_bits(spark):
    n, f = 40 * 10**12, 3 * 10**12 + 1
    frequent = spark.createDataFrame([("en", 0, "", n), ("en", 1, "a", f), ("en", 1, "b", f + 4), ("en", 2, "a b", f - 9)],
                                     "lang string, length int, phrase string, f long")
    assert phrases.scored_phrases(frequent).select("score").first()[0] == 1000 * (f - 9) * n // (f * (f + 4))


def test_rare_phrases_are_no_candidates_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PART_BYTES", 100)
    rows = [("en", f"new york w{i} x{i} y{i} z{i}") for i in range(400)]  # made up
    documents = spark.createDataFrame(rows, "lang string, text string").repartition(40)
    counted = []
    monkeypatch.setattr(phrases, "_counts", lambda texts, candidates, count=phrases._counts: counted.append(candidates) or count(texts, candidates))
    found = phrases.frequent_phrases(documents, min_count=30).where("length > 0")
    assert {(r.phrase, r.f) for r in found.collect()} == {("new", 400), ("york", 400), ("new york", 400)}
    n_candidates = counted[0].count() if hasattr(counted[0], "sparkSession") else int(phrases.np.unpackbits(counted[0]).sum())
    assert n_candidates == 3
