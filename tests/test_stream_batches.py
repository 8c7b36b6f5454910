"""Post streams over many small files; all rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from filmtone.operators.model_store import subfolders
from filmtone.streaming import posts_stream

START = dt.datetime(2026, 11, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture()
def many_files(spark, tmp_path):
    """Twelve files of posts over three days, each post delivered twice, with a tracked tag and two reviews."""
    base = str(tmp_path)
    for number in range(12):
        at = START + dt.timedelta(hours=6 * number)
        copies = [(number, at, at + dt.timedelta(minutes=m), 1, "en", "good film #Some", None) for m in (1, 2)]
        spark.createDataFrame(copies, posts_stream.POST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/posts.parquet")
    (spark.createDataFrame([(1, "Some", "tt1", "Some", START.date(), START, None, START)],
                           "tag_id long, tag string, item_id string, movie_title string, premiere date, "
                           "track_from timestamp, track_to timestamp, added_at timestamp")
     .write.parquet(f"{base}/tracked_tags.parquet"))
    (spark.createDataFrame([("f", 0, '0;"tt1";"u";9;3;"good";"b"'), ("f", 1, '1;"tt1";"u";1;1;"bad";"b"')],
                           "file_name string, line_no long, line string").write.parquet(f"{base}/review_lines.parquet"))
    return base


@pytest.mark.parametrize("job, rows", [
    ("stream_dedup_posts", 12),
    ("stream_tag_trends", 12),
    ("stream_classify", 12),
    ("stream_reception", 4),
    ("stream_reception_running", 1),
    ("reception_shifts", 3),
])
def test_batches_follow_the_data_not_the_files(spark, many_files, tmp_path, job, rows):
    folder = str(tmp_path / "job")
    assert getattr(posts_stream, job)(spark, many_files, folder).count() == rows
    assert len([name for name in subfolders(spark, f"{folder}/posts") if name.startswith("batch=")]) == 1


def test_state_is_kept_in_as_many_partitions_as_there_are_cores(spark, many_files, tmp_path):
    folder, cores = str(tmp_path / "job"), spark.sparkContext.defaultParallelism
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert int(partitions) != cores
    posts_stream.stream_tag_trends(spark, many_files, folder)
    state = [name for name in subfolders(spark, f"{folder}/_checkpoint_trends/state/0") if name.isdigit()]
    assert len(state) == cores and spark.conf.get("spark.sql.shuffle.partitions") == partitions
