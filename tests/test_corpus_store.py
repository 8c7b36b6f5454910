"""The review corpus as it is numbered, written and kept up to date, on made-up pages and on stored ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from filmtone.operators.numbering import number_blocks
from filmtone.plans import corpus
from filmtone.sources.review_file import scan_reviews
from filmtone.sources.text_output import read_lines, write_lines

REVIEW = '<hr size="1"><div><h2>{}</h2><img alt="8/10"></div><p>text</p>'
SCHEMA = "page_id long, item_id string, page_offset int, url string, fetched_at timestamp, status int, html string"
WHEN = dt.datetime(2026, 11, 5, 10, 30)


def fetch(page_id, url, day, titles, status=200):
    html = "".join(map(REVIEW.format, titles)) if status == 200 else None
    return page_id, "m1", 0, url, dt.datetime(2026, 10, day), status, html


def test_old_and_repeated_batches_change_nothing(spark, tmp_path):
    def merged(*fetches):
        corpus.merge_fetches(str(tmp_path), spark.createDataFrame(fetches, SCHEMA))
        reviews = corpus.stored_reviews(spark, str(tmp_path))
        return sorted((r.url, r.pos, r.title) for r in reviews.collect())

    first, other = fetch(1, "a", 1, ["one", "two"]), fetch(2, "b", 1, ["three"])
    everything = [("a", 0, "one"), ("a", 1, "two"), ("b", 0, "three")]
    assert merged(fetch(9, "a", 1, [], status=503)) == []
    assert merged(first, other) == everything
    assert merged(first, other) == everything
    assert merged(fetch(3, "a", 2, [], status=503)) == everything
    assert merged(fetch(4, "a", 3, [])) == [("b", 0, "three")]  # a newer page without reviews
    assert merged(first) == [("b", 0, "three")]
    assert merged(fetch(5, "a", 3, ["four"])) == [("a", 0, "four"), ("b", 0, "three")]


def test_a_stopped_merge_changes_nothing(spark, tmp_path, monkeypatch):
    folder, page = str(tmp_path), fetch(1, "a", 1, ["one"])
    corpus.merge_fetches(folder, spark.createDataFrame([page], SCHEMA))
    monkeypatch.setattr("filmtone.operators.page_store.commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        corpus.merge_fetches(folder, spark.createDataFrame([fetch(2, "a", 2, ["two"])], SCHEMA))
    assert [r.title for r in corpus.stored_reviews(spark, folder).collect()] == ["one"]


def test_a_stopped_file_is_written_whole_by_its_rerun(spark, tmp_path):
    path, lines = f"{tmp_path}/reviews.csv", spark.range(1000).select("id", F.col("id").cast("string").alias("line"))
    broken = lines.withColumn("line", F.when(F.col("id") == 900, F.raise_error(F.lit("stopped"))).otherwise(F.col("line")))
    with pytest.raises(Exception, match="stopped"):
        write_lines(broken, "id", path)
    assert not (tmp_path / "reviews.csv").exists()
    for _ in range(2):  # the second time it is there already
        write_lines(lines.repartition(7), "id", path)
        parts = sorted((tmp_path / "reviews.csv").glob("part-*"))
        assert "".join(p.read_text() for p in parts) == "".join(f"{i}\n" for i in range(1000))


def test_blocks_are_numbered_without_gaps(spark):
    blocks = spark.range(500).select(F.col("id"), (F.col("id") * 7 % 4).alias("size"))
    found = number_blocks(blocks.repartition(9), ["id"], "size", "start").orderBy("id").collect()
    assert [r.start for r in found] == [sum(i * 7 % 4 for i in range(n)) for n in range(500)]
    assert number_blocks(blocks.limit(0), ["id"], "size", "start").count() == 0


def test_review_file_reads_back_as_the_corpus(spark, sf001, tmp_path):
    built = corpus.corpus_build(spark, sf001, str(tmp_path), WHEN)
    rows = {r.review_id: r for r in built.collect()}
    assert sorted(rows) == list(range(len(rows)))
    lines = read_lines(spark, f"{tmp_path}/reviews-20261105-1030.csv").select(
        F.lit("f").alias("file_name"), F.monotonically_increasing_id().alias("line_no"), "line")
    read = scan_reviews(lines).collect()
    assert len(read) == len(rows)
    assert all(r.title == rows[r.review_id].title and r.body == rows[r.review_id].body for r in read)
    ids = corpus.review_ids(spark, sf001).collect()
    assert sorted((r.item_id, r.page_offset, r.pos, r.review_id) for r in ids) == [
        tuple(x) for x in sorted(((r.item_id, r.page_offset, r.pos, r.review_id) for r in ids), key=lambda x: x[3])]
    assert all(rows[r.review_id].item_id == r.item_id for r in ids)
