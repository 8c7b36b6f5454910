"""Receptions of tracked movies against plain counts, on stored tables and made-up votes."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from filmtone.operators import model_store
from filmtone.plans import reception, review_files, social, training
from filmtone.sources.text_output import read_lines


@pytest.fixture(params=["sf001", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_authors_vote_once(spark):
    posts = [("m", 1, 3.0)] * 5 + [("m", 2, 1.0), ("m", 2, 3.0), ("m", 3, 2.0), ("m", 3, 2.0), ("m", 3, 1.0), ("n", 1, 0.0)]
    found = reception.votes(spark.createDataFrame(posts, "item_id string, user_id long, prediction double"))
    assert sorted(map(tuple, found.collect())) == [
        ("m", 1.0, 2, 2 / 10, 1, 1 / 3), ("m", 2.0, 2, 2 / 10, 1, 1 / 3), ("m", 3.0, 6, 6 / 10, 1, 1 / 3), ("n", 0.0, 1, 1.0, 1, 1.0)]


def test_languages_and_threads_agree_with_labelled_posts(spark, base):
    labelled = social.classify_posts(spark, base).collect()
    by_language = reception.posts_by_language_reception(spark, base).collect()
    assert sum(r.n for r in by_language) == len(labelled)
    shares = Counter()
    for r in by_language:
        shares[r.item_id, r.lang] += r.share
    assert all(abs(share - 1) < 1e-9 for share in shares.values())
    threads = social.movie_threads(spark, base).where("depth = 0").collect()
    assert sorted((r.post_id, r.item_id, r.prediction) for r in threads) == sorted(
        (r.post_id, r.item_id, r.prediction) for r in labelled)


def test_crawl_to_reception_leaves_its_files(spark, sf001, tmp_path):
    rows = reception.crawl_to_reception(spark, sf001, str(tmp_path), dt.datetime(2026, 12, 1, 9, 5)).collect()
    posts = Counter(r.item_id for r in social.classify_posts(spark, sf001).collect())
    assert {r.item_id: r.n_posts for r in rows if r.n_posts} == posts
    assert all(r.n_posts == r.n_unrated + r.n_bad + r.n_moderate + r.n_good for r in rows)
    assert all((r.good_share is None) == (r.n_posts == 0) for r in rows)
    assert (tmp_path / "reviews-20261201-0905.csv").is_dir() and model_store.latest_version(spark, f"{tmp_path}/model")
    lines = read_lines(spark, f"{tmp_path}/results-20261201-0905.txt").where("line like 'Result for %'")
    assert lines.count() == sum(posts.values())


def test_review_duplicates(spark, base):
    reviews = training.review_file_scan(spark, base).collect()
    first = {}
    for r in reviews:
        key = r.item_id, r.title, r.body
        first[key] = min(r.review_id, first.get(key, r.review_id))
    expected = sorted((r.file_name, r.line_no, r.review_id, r.item_id, first[r.item_id, r.title, r.body]) for r in reviews
                      if r.review_id > first[r.item_id, r.title, r.body])
    assert sorted(map(tuple, review_files.review_duplicates(spark, base).collect())) == expected and expected


def test_corrected_shares_follow_each_movies_posts(spark):
    prior = [0.2, 0.3, 0.5]
    chances = {"m": [[0.7, 0.2, 0.1], [0.1, 0.1, 0.8], [0.6, 0.3, 0.1], [0.7, 0.2, 0.1]], "n": [[0.2, 0.3, 0.5]]}
    expected = {}
    for movie, posts in chances.items():
        shares = prior
        for _ in range(7):
            weights = [[p * s / q for p, s, q in zip(post, shares, prior)] for post in posts]
            shares = [sum(w[c] / sum(w) for w in weights) / len(weights) for c in range(3)]
        expected[movie] = pytest.approx(shares)
    posts = spark.createDataFrame([(m, p) for m in chances for p in chances[m]], "item_id string, p array<double>")
    start = spark.createDataFrame([(m, prior, prior) for m in chances], "item_id string, prior array<double>, s array<double>")
    assert {r.item_id: r.s for r in reception.corrected_shares(posts, start, 3, 7).collect()} == expected


def test_reach_of_many_days_takes_no_full_table_of_registers_each(spark, tmp_path):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    posts = [(i, start + dt.timedelta(days=i % 2), start, i % 7 if i % 2 else i, "en", "#film", None) for i in range(4000)]  # made up
    spark.createDataFrame(posts, "post_id long, created_at timestamp, received_at timestamp, user_id long, lang string, "
                                 "text string, in_reply_to long").write.parquet(f"{tmp_path}/posts.parquet")
    spark.createDataFrame([(1, "film", "m", "Film", start.date(), start, None)],
                          "tag_id long, tag string, item_id string, movie_title string, premiere date, track_from timestamp, "
                          "track_to timestamp").write.parquet(f"{tmp_path}/tracked_tags.parquet")
    reach = social.approx_tag_reach(spark, str(tmp_path))
    found = {r.day.day: (r.n_posts, r.approx_users) for r in reach.collect()}
    assert found == {1: (2000, pytest.approx(2000, rel=0.05)), 2: (2000, 7)}
    assert "approx_count_distinct" not in reach._jdf.queryExecution().executedPlan().toString()


def test_shares_are_fitted_by_compiled_columns(spark, monkeypatch):
    posts = spark.createDataFrame([("m", [0.4, 0.6])], "item_id string, p array<double>")
    start = spark.createDataFrame([("m", [0.5, 0.5], [0.5, 0.5])], "item_id string, prior array<double>, s array<double>")
    plans = []
    monkeypatch.setattr(reception, "stored", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or df)
    reception.corrected_shares(posts, start, 2, 2)
    assert plans and not any("lambdafunction" in plan for plan in plans)
