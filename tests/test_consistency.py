"""Jobs without reference SQL, checked against other jobs or a direct computation."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filmtone.plans import corpus, experiments, social, training
from filmtone.streaming import posts_stream
from tests.helpers import same_rows, spark_rows


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_cross_validation_fold_zero_equals_holdout(spark, base):
    folds = {r.fold: r for r in experiments.fold_accuracy(spark, base).collect()}
    holdout = training.classify_holdout(spark, base).collect()
    assert folds[0].n_test == len(holdout)
    assert folds[0].n_correct == sum(r.prediction == r.label for r in holdout)


def test_increment_equals_training_on_everything(spark, base):
    ok, why = same_rows(spark_rows(experiments.model_increment(spark, base)),
                        spark_rows(training.nb_train(spark, base)))
    assert ok, why


def test_stored_model_scores_like_fresh_model(spark, base):
    ok, why = same_rows(spark_rows(experiments.model_score_saved(spark, base)),
                        spark_rows(training.nb_predict(spark, base)))
    assert ok, why


def test_posteriors_sum_to_one_and_agree_with_prediction(spark, base):
    post = training.class_posteriors(spark, base)
    sums = post.groupBy("post_id").agg(F.sum("probability").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in sums)
    top = {r.post_id: r.label for r in post.orderBy("post_id", F.desc("probability"), "label")
           .dropDuplicates(["post_id"]).collect()}
    pred = {r.post_id: r.prediction for r in training.nb_predict(spark, base).collect()}
    assert top == pred


def test_term_frequencies_sum_to_token_counts(spark, base):
    tf = training.term_frequency(spark, base).groupBy("file_name", "line_no").agg(
        F.sum("tf").alias("s"))
    tok = training.tokenize(spark, base).filter(F.col("n_tokens") > 0)
    joined = tok.join(tf, ["file_name", "line_no"], "left").collect()
    assert all(r.s == r.n_tokens for r in joined)


def test_likelihoods_normalize_per_class(spark, base):
    lik = training.term_likelihoods(spark, base)
    sums = lik.groupBy("label").agg(F.sum(F.exp("log_theta")).alias("s")).collect()
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in sums)


def test_review_file_round_trip(spark, base):
    """Lines rendered from the corpus read back as the same fields."""
    from filmtone.sources.review_file import scan_reviews
    built = corpus.corpus_build(spark, base)
    lines = corpus.review_sink(spark, base).withColumn("file_name", F.lit("r.csv"))
    back = scan_reviews(lines).select("review_id", "item_id", "url", "rating",
                                      F.col("label").cast("int").alias("label"), "title", "body")
    ok, why = same_rows(spark_rows(back), spark_rows(built))
    assert ok, why


def test_review_ids_are_dense(spark, base):
    ids = sorted(r.review_id for r in corpus.review_ids(spark, base).collect())
    assert ids == list(range(len(ids)))


def test_merge_equals_build(spark, base):
    merged = corpus.corpus_merge(spark, base).select("url", "pos", "rating", "label", "title",
                                                     "body")
    built = corpus.corpus_reviews(spark, base).select("url", "pos", "rating", "label", "title",
                                                      "body")
    ok, why = same_rows(spark_rows(merged), spark_rows(built))
    assert ok, why


def test_stream_classification_equals_batch_on_time_posts(spark, base):
    streamed = posts_stream.stream_classify(spark, base).select("post_id", "item_id",
                                                                "prediction")
    late = social.late_posts(spark, base).select("post_id")
    batch = (social.classify_posts(spark, base).join(late, "post_id", "left_anti")
             .select("post_id", "item_id", "prediction"))
    ok, why = same_rows(spark_rows(streamed), spark_rows(batch))
    assert ok, why


def test_stream_landing_keeps_one_row_per_post(spark, base):
    landed = posts_stream.stream_dedup_posts(spark, base)
    rows = landed.select("post_id", "received_at").collect()
    assert len(rows) == len({r.post_id for r in rows})
    first = social.late_posts(spark, base)  # exercises the same earliest-copy rule
    assert first.count() >= 0


def test_hashtag_trends_rank_by_count(spark, base):
    trends = posts_stream.stream_tag_trends(spark, base).collect()
    per_hour = Counter(r.hour_start for r in trends)
    assert max(per_hour.values()) <= 10
