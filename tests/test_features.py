"""Term features and held-out counts, on small documents with known answers."""

from __future__ import annotations

import math

import pytest

from filmtone.operators import features
from filmtone.operators.naive_bayes import doc_term_counts, row_term_counts
from filmtone.plans import experiments, training

DOC_SCHEMA = "file_name string, line_no long, doc_id long, tokens array<string>, label double"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([
        ("f", 1, 10, ["good", "good", "film"], 3.0),
        ("f", 2, 11, ["film", "", "bad"], 1.0),
        ("f", 3, 12, [], 0.0),
    ], DOC_SCHEMA)


@pytest.fixture(scope="module")
def vocab(spark):
    return spark.createDataFrame([("bad", 0), ("film", 1), ("good", 2)], "term string, term_id int")


def weights(df):
    return {(r.line_no, r.term): r.weight for r in df.collect()}


def test_distinct_terms_keep_the_empty_term_and_empty_documents(docs):
    got = {r.line_no: (r.terms, r.n_terms) for r in features.distinct_terms(docs).collect()}
    assert got == {1: (["film", "good"], 2), 2: (["", "bad", "film"], 3), 3: ([], 0)}


def test_binary_weights(docs):
    assert weights(features.tf_binary(docs)) == {
        (1, "good"): 1.0, (1, "film"): 1.0, (2, "film"): 1.0, (2, ""): 1.0, (2, "bad"): 1.0}


def test_augmented_weights_follow_the_most_frequent_term_of_the_document(docs):
    assert weights(features.tf_augmented(docs)) == {
        (1, "good"): 1.0, (1, "film"): 0.75, (2, "film"): 1.0, (2, ""): 1.0, (2, "bad"): 1.0}


def test_tfidf_drops_terms_at_or_below_the_threshold(docs):
    film = pytest.approx(math.log10(3 / 2))
    assert weights(features.tfidf(docs, min_fraction=1 / 3)) == {(1, "film"): film, (2, "film"): film}
    assert weights(features.tfidf(docs, min_fraction=0.05))[(1, "good")] == pytest.approx(2 * math.log10(3))


def test_labelled_vectors_are_sorted_and_complete(docs, vocab):
    got = {r.line_no: (r.doc_id, r.label, r.size, r.indices, r["values"])
           for r in features.labeled_examples(docs, vocab).collect()}
    assert got == {1: (10, 3.0, 3, [1, 2], [1.0, 2.0]), 2: (11, 1.0, 3, [0, 1], [1.0, 1.0]), 3: (12, 0.0, 3, [], [])}


def test_each_term_is_either_known_or_unknown(spark, vocab):
    terms = spark.createDataFrame([(1, "film", 2), (1, "plot", 3), (2, "", 1), (3, None, None)],
                                  "post_id long, term string, tf long")
    known = features.vectorize(terms, vocab, ["post_id"]).collect()
    unknown = features.unknown_terms(terms, vocab, ["post_id"]).collect()
    assert [tuple(r) for r in known] == [(1, 1, 2)]
    assert {tuple(r) for r in unknown} == {(1, "plot", 3), (2, "", 1)}


def test_equal_documents_are_counted_once(spark, tmp_path):
    lines = ['1;"m";"u";9;3;"Good film!";"b"', '1;"m";"u";2;1;"good FILM";"c"', '2;"m";"u";9;3;"Good film!";"b"']
    spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no long, line string"
                          ).write.parquet(str(tmp_path / "review_lines.parquet"))
    got = {(r.doc_id, tuple(r.tokens), r.label, r.n_rows)
           for r in training.distinct_documents(spark, str(tmp_path)).collect()}
    assert got == {(1, ("good", "film"), 1.0, 2), (2, ("good", "film"), 3.0, 1)}


def test_each_review_line_is_parsed_once(spark, sf001):
    plan = training.review_file_scan(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_titles_are_read_without_cleaning_bodies(spark, sf001):
    plan = training.training_projection(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "[5]" in plan and "[6]" not in plan and "lambda" not in plan


def test_stored_vocabulary_comes_from_the_counts(spark, sf001, tmp_path, monkeypatch):
    expected = training.vocabulary(spark, sf001).collect()
    monkeypatch.setattr(features, "vocabulary", None)  # it would read all reviews again
    version, _ = experiments.train_and_store(spark, sf001, str(tmp_path))
    assert sorted(spark.read.parquet(f"{version}/vocabulary").collect()) == sorted(expected)


def test_terms_are_counted_within_rows(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b", "", "b"]), (2, []), (3, None), (4, ["é"] * 3), (None, ["x"])],
                                 "post_id long, tokens array<string>")
    counts = row_term_counts(docs, ["post_id"])
    assert counts.schema.simpleString() == doc_term_counts(docs, ["post_id"]).schema.simpleString()
    assert set(map(tuple, counts.collect())) == set(map(tuple, doc_term_counts(docs, ["post_id"]).collect()))
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()
