"""Copied posts and turns of reception on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from filmtone.plans import social
from filmtone.streaming import posts_stream

DAY = dt.datetime(2026, 11, 1)


def test_copied_posts(spark):
    """The posts are made up for this test."""
    at = lambda hours: DAY + dt.timedelta(hours=hours)
    posts = [(5, "m", at(2), "Great  film #X", 1), (4, "m", at(2), "RT @ann: RT @bob: great film\n#x http://a.example/1", 2),
             (6, "m", at(9), "great film https://b.example #x", 1), (7, "m", at(1), "great film! #x", 3),
             (8, "n", at(3), "great film #x", 1), (9, "m", at(4), "http://a.example/#x", 1), (10, "m", at(5), "https://#x", 1)]
    got = social.repeated_posts(spark.createDataFrame(
        posts, "post_id long, item_id string, created_at timestamp, text string, user_id long")).drop("text")
    assert sorted(map(tuple, got.collect())) == [("m", 4, at(2), at(9), 3, 2), ("m", 9, at(4), at(5), 2, 1)]


def test_turns_of_reception(spark):
    counts = [(0, "m", 3.0, 40), (0, "m", 1.0, 10), (2, "m", 3.0, 10), (2, "m", 2.0, 40), (3, "m", 3.0, 5), (3, "m", 0.0, 5),
              (0, "n", 3.0, 4), (1, "n", 3.0, 2), (0, "only one day", 1.0, 3)]
    rows = [(DAY + dt.timedelta(days=day), *rest) for day, *rest in counts]
    got = {(r.item_id, r.window_start.day): r for r in posts_stream.daily_shifts(spark.createDataFrame(
        rows, "window_start timestamp, item_id string, prediction double, n long")).collect()}
    assert set(got) == {("m", 3), ("m", 4), ("n", 2)}
    fall = got["m", 3]
    assert (fall.n_posts, fall.good_share, fall.earlier_posts, fall.earlier_share, fall.turned) == (50, 0.2, 50, 0.8, True)
    assert fall.z == pytest.approx(-0.6 / math.sqrt(0.25 * 2 / 50))
    assert (got["m", 4].earlier_posts, got["m", 4].z, got["m", 4].turned) == (100, 0, False)
    assert (got["n", 2].z, got["n", 2].turned) == (0, False)
