"""Stopped jobs that go on, stored models, empty training data, and words in half of all rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from filmtone.operators.naive_bayes import NaiveBayesModel, class_term_counts
from filmtone.plans import experiments, social, training
from filmtone.sources.tables import read_table
from filmtone.streaming import posts_stream
from tests.helpers import same_rows, spark_rows


@pytest.fixture()
def arriving(spark, sf001, tmp_path):
    """A folder of tables in which half of the posts have arrived, and a step that adds the rest."""
    for name in ("review_lines", "tracked_tags"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), tmp_path)
    posts = read_table(spark, sf001, "posts")
    half = posts.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).collect()[0][0]
    early = F.unix_micros("received_at") <= half
    base = str(tmp_path)
    posts.filter(early).write.parquet(f"{base}/posts.parquet")
    return base, lambda: posts.filter(~early).write.mode("append").parquet(f"{base}/posts.parquet")


def test_stopped_stream_goes_on(spark, arriving, tmp_path):
    base, add_rest = arriving
    folder = str(tmp_path / "job")
    before = posts_stream.stream_reception(spark, base, folder).count()
    days = posts_stream.closed_days(spark, folder)
    last = read_table(spark, base, "posts").agg(F.max("created_at")).collect()[0][0]
    assert before and all(r.window_end <= last - posts_stream.ALLOWED_DELAY for r in days.collect())
    add_rest()
    counts = posts_stream.stream_reception(spark, base, folder)
    late = social.late_posts(spark, base).select("post_id")
    expected = social.classify_posts(spark, base).join(late, "post_id", "left_anti").cache()
    by_day = expected.groupBy(F.date_trunc("day", "created_at"), "item_id", "prediction").count()
    got = counts.select("window_start", "item_id", "prediction", "n")
    assert same_rows(spark_rows(got), spark_rows(by_day)) == (True, "")
    labelled = posts_stream.stream_classify(spark, base, folder).select("post_id", "item_id", "prediction")
    assert same_rows(spark_rows(labelled), spark_rows(expected.select(*labelled.columns))) == (True, "")


def test_landing_reads_only_the_days_it_needs(spark, sf001, tmp_path):
    folder = str(tmp_path)
    posts_stream.stream_dedup_posts(spark, sf001, folder)
    landed = posts_stream._read_batches(spark, f"{folder}/posts", posts_stream.LANDED_SCHEMA)
    day = landed.agg(F.min("day")).collect()[0][0]
    plan = landed.filter(F.col("day").isin([day]))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_stored_model_scores_without_training(spark, sf001, tmp_path):
    folder = str(tmp_path / "model")
    experiments.model_train(spark, sf001, folder)
    posts_only = tmp_path / "posts_only"
    posts_only.mkdir()
    shutil.copy(os.path.join(sf001, "posts.parquet"), posts_only)
    scored = experiments.model_score_saved(spark, str(posts_only), folder)
    assert same_rows(spark_rows(scored), spark_rows(training.nb_predict(spark, sf001))) == (True, "")


def test_training_rows_without_tokens_and_without_rows(spark):
    docs = spark.createDataFrame([(1.0, []), (2.0, []), (2.0, [])], "label double, tokens array<string>")
    terms = spark.createDataFrame([(1, "good", 1)], "id int, term string, tf int")
    model = NaiveBayesModel(class_term_counts(docs))
    assert [(r.label, r.n_docs, r.n_tokens) for r in model.class_table().orderBy("label").collect()] == [
        (1.0, 1, 0), (2.0, 2, 0)]
    assert model.score(terms, ["id"]).collect()[0].prediction == 2.0
    untrained = NaiveBayesModel(class_term_counts(docs.limit(0)))
    assert untrained.class_table().count() == 0 and untrained.likelihoods().count() == 0
    assert untrained.score(terms, ["id"]).collect()[0].prediction is None


def test_rows_of_a_frequent_word_are_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        words = F.array(F.lit("the"), F.concat(F.lit("w"), F.col("id") % 5000))
        docs = spark.range(0, 100_000, 1, 8).select("id", (F.col("id") % 2).cast("double").alias("label"),
                                                    words.alias("tokens"))
        terms = docs.select("id", F.explode("tokens").alias("term"), F.lit(1).alias("tf"))
        scored = NaiveBayesModel(class_term_counts(docs)).score(terms, ["id"])
        assert len(scored.collect()) == 100_000
        assert "skew=true" in scored._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
