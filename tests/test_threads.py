"""Hashtag matching and reply threads, on made-up posts."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from filmtone.functions.text import tag_key
from filmtone.operators.threads import thread_depths
from filmtone.plans import social


def test_threads_follow_long_chains_and_end_in_circles(spark):
    chain = [(i, i - 1 if i else None) for i in range(1001)]
    others = [(2000, 2001), (2001, 2000), (2002, 2002), (2003, 999_999), (2004, 2003), (2005, 2000), (3001, 3002), (3002, 3001)]
    replies = spark.createDataFrame(chain + others, "post_id long, in_reply_to long")
    starts = spark.createDataFrame([(0, "a"), (0, "a"), (600, "a"), (600, "b"), (2002, "a"), (3001, "a")],
                                   "post_id long, item_id string")
    expected = {(i, "a", i if i < 600 else i - 600) for i in range(1001)} | {(i, "b", i - 600) for i in range(600, 1001)}
    expected |= {(2002, "a", 0), (3001, "a", 0), (3002, "a", 1)}
    found = [tuple(r) for r in thread_depths(starts, replies).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_tags_of_any_characters_match_without_a_nested_loop(spark):
    tags = ["Night", "#night-harbor", "c++", "-x", "", "##a", "İz", "a\\Eb", "!", "night.harbor", " é_1 ", ".", "🎬film"]
    texts = ["#night", "#NIGHT-harbor!", "#night-harbors", "#c++", "#c++11", "#-x", "#", "# ", "##a", "#İz", "#iz", "#a\\eb",
             "#!", "#!!", "#nightxharbor", "a#É_1", "#é_12", "#.", "#🎬film", "#🎬films", "＃night", None, "", "#night #night",
             "#nightly #night-harbor #night"]
    when = dt.datetime(2026, 11, 5)
    rows = [(i, f"m{i}", when, when, when, tag) for i, tag in enumerate(tags)]
    tracked = (spark.createDataFrame(rows, "tag_id long, item_id string, premiere timestamp, track_from timestamp, "
                                           "track_to timestamp, tag string").withColumn("g", tag_key(F.col("tag"))))
    posts = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "post_id long, text string")
    matches = social.tag_matches(posts, tracked, windowed=False)
    keys = {r.tag_id: r.g for r in tracked.collect()}
    lower = {r.post_id: r.t for r in posts.select("post_id", F.lower("text").alias("t")).collect()}
    expected = sorted((p, t) for p, text in lower.items() for t, g in keys.items()
                      if re.search("#" + re.escape(g) + r"(?!\w)", text or ""))
    assert sorted((r.post_id, r.tag_id) for r in matches.collect()) == expected
    assert "NestedLoop" not in matches._jdf.queryExecution().toString()
