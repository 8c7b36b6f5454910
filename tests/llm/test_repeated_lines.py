"""Which lines are compared word by word, and what the plans hold."""

from __future__ import annotations

from filmtone.llm.rarity import rarity_table
from filmtone.llm.repeated_lines import _close, _likely, _line_sets, repeated_lines


def test_long_lines_with_one_common_word_are_not_compared_in_full(spark):
    line = [0, *range(1000, 1200)]
    sets = spark.createDataFrame([(1, line), (2, [0, *range(5000, 5200)]), (3, [*line[:-1], 9999])], "same long, words array<int>")
    likely = _likely(sets)
    assert {r.same for r in likely.collect()} == {1, 2, 3}
    assert {(r.same, r.word) for r in _close(likely, sets).collect()} == {(1, 0), (3, 0)}


def test_plans_stay_small(spark):
    documents = spark.createDataFrame([(1, "a b c d e"), (2, "x y")], "doc_id long, text string")
    rarity = rarity_table(documents.selectExpr("xxhash64(text)"))
    assert len(_line_sets(documents, rarity)._jdf.queryExecution().executedPlan().toString()) < 200_000


def test_lines_with_other_order_case_or_spaces_are_repeated(spark):
    documents = spark.createDataFrame([(1, "one two three\n \nTWO one  three"), (2, "three\ttwo one\nfour"), (3, "FOUR\n")],
                                      "doc_id long, text string")
    found = {(r.doc_id, r.line_no) for r in repeated_lines(documents).collect()}
    assert found == {(1, 2), (2, 0), (3, 0)}
