"""Columns with the names that steps use inside pass every step unchanged, on made-up documents."""

from __future__ import annotations

import random

import pytest

from filmtone.llm import decontaminate, near_duplicates, packing, quality, repeated_lines

NAMES = ["_kept", "_key", "_row", "_rows", "_removed", "_id", "_doc", "repeated", "extra", "key", "node", "ids", "a.b"]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    text = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(80))
    rows = [(i, text(), "en", "host", 1, *[f"{name} {i}" for name in NAMES]) for i in range(20)]
    return spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *NAMES])


@pytest.mark.parametrize("step", [quality.clean_documents, repeated_lines.without_repeated_lines, near_duplicates.one_of_each_group,
                                  lambda d: decontaminate.without_benchmark(d, d.selectExpr("1L item_id", "'not in there at all' text").limit(1))])
def test_steps_keep_all_columns(documents, step):
    found = step(documents)
    assert found.columns == documents.columns
    same = [c for c in documents.columns if c != "n_chars"]
    assert sorted(map(tuple, found.drop("n_chars").collect())) == sorted(map(tuple, documents.select(*[f"`{c}`" for c in same]).collect()))


def test_packing_keeps_all_columns(documents):
    pieces = documents.withColumnRenamed("n_chars", "length")
    found = packing.pack(pieces)
    assert found.columns == [*pieces.columns, "sequence_id", "offset"]
    assert sorted(tuple(r)[:-2] for r in found.collect()) == sorted(map(tuple, pieces.collect()))
    assert sorted(r.offset for r in found.collect()) == list(range(20))
