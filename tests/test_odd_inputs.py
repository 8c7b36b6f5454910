"""Inputs that used to stop a job, made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from filmtone.functions.text import decode_entities
from filmtone.plans import training
from filmtone.streaming.posts_stream import read_post_stream


def test_references_beyond_unicode_stay(spark):
    cases = {"&#1114112; &amp; &#65;": "&#1114112; & A", "&#xFFFFFF;&#x41;": "&#xFFFFFF;A", "&#1114111;": "\U0010ffff",
             "&#x10FFFF;&lt;": "\U0010ffff<", "&#99999999;": "&#99999999;", "&#0065;": "A"}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", decode_entities(F.col("t")).alias("d"))
    assert {r.t: r.d for r in rows.collect()} == cases


def test_equal_odds_are_ranked_by_term(spark, tmp_path):
    titles = [(1.0, "zulu alpha"), (3.0, "zulu")] + [(1.0, "alpha zulu")] * 5 + [(1.0, "alpha")] * 7 + [(3.0, "alpha")] * 3
    lines = [("reviews-20260101-0000.csv", i, f'{i};"mv{i}";"u";5;{int(label)};"{title}";"b"') for i, (label, title) in enumerate(titles, 1)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(str(tmp_path / "review_lines.parquet"))
    bad = training.discriminative_terms(spark, str(tmp_path)).where("direction = 'bad'").orderBy("rank").collect()
    assert [(r.term, r.n_good, r.n_bad) for r in bad] == [("alpha", 3, 13), ("zulu", 1, 6)]


def test_posts_are_streamed_from_a_folder_of_part_files(spark, sf001, tmp_path):
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    posts.repartition(3).write.parquet(str(tmp_path / "posts.parquet"))
    query = (read_post_stream(spark, str(tmp_path)).writeStream.format("memory").queryName("folder_of_posts")
             .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("folder_of_posts").count() == posts.count()
