"""Reports over reviews, pages and posts against plain Python counts over the rows that they summarise."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from filmtone.functions import text as T
from filmtone.operators.tokens import porter_step1
from filmtone.plans import corpus, social, training
from filmtone.sources import tables


@pytest.fixture(params=["sf001", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stems_sum_up_their_terms(spark, base):
    expected = Counter()
    for r in training.term_frequency(spark, base).collect():
        expected[r.file_name, r.line_no, porter_step1(r.term)] += r.tf
    assert rows(training.stem_terms(spark, base)) == sorted(((*key, tf) for key, tf in expected.items()), key=str)
    assert {porter_step1(word) for word in ("like", "likes", "liked")} == {"like"}


def test_held_out_reports(spark, base):
    pairs = Counter((r.label, r.prediction) for r in training.classify_holdout(spark, base).collect())
    assert rows(training.confusion_matrix(spark, base)) == sorted(((*pair, n) for pair, n in pairs.items()), key=str)
    for r in training.holdout_accuracy(spark, base).collect():
        true = sum(n for (label, _), n in pairs.items() if label == r.label)
        made = sum(n for (_, prediction), n in pairs.items() if prediction == r.label)
        right = pairs[r.label, r.label]
        assert (r.n_true, r.n_pred, r.n_correct) == (true, made, right)
        assert r.precision == (right / made if made else None) and r.recall == (right / true if true else None)


def test_top_terms_of_each_class(spark, base):
    counts, vocabulary = defaultdict(Counter), set()
    for r in tables.labelled_documents(spark, base).collect():
        counts[r.label].update(r.tokens)
        vocabulary.update(r.tokens)
    found = defaultdict(list)
    for r in training.top_class_terms(spark, base, 7).orderBy("label", "rank").collect():
        found[r.label].append((r.term, r.n))
        assert math.isclose(r.log_theta, math.log((r.n + 1) / (counts[r.label].total() + len(vocabulary))))
    assert found == {label: sorted(terms.items(), key=lambda x: (-x[1], x[0]))[:7] for label, terms in counts.items() if terms}


def test_review_lengths(spark, base):
    sizes = defaultdict(list)
    reviews = training.review_file_scan(spark, base).withColumn("tokens", F.size(T.tokens(F.col("title"))))
    for r in reviews.collect():
        sizes[r.label].append((r.tokens, len(r.body), r.title == ""))
    found = {r.label: r for r in training.review_length_stats(spark, base).collect()}
    assert found.keys() == sizes.keys()
    for label, of_label in sizes.items():
        tokens, chars, empty = zip(*of_label)
        r = found[label]
        assert (r.n_docs, r.max_body_chars, r.empty_titles) == (len(chars), max(chars), sum(empty))
        assert math.isclose(r.avg_title_tokens, sum(tokens) / len(tokens)) and math.isclose(r.avg_body_chars, sum(chars) / len(chars))


def test_missing_and_orphan_pages(spark, base):
    links, listed = defaultdict(set), {r.item_id for r in corpus.listing_links(spark, base).collect()}
    for r in corpus.page_offsets(spark, base).collect():
        links[r.item_id, r.page_offset].add((r.item_id, r.next_offset))
    depth, frontier = {}, {(item, 0) for item in listed}
    while frontier:
        depth |= dict.fromkeys(frontier, max(depth.values(), default=-1) + 1)
        frontier = {page for known in frontier for page in links[known]} - depth.keys()
    assert rows(corpus.reachable_pages(spark, base).select("item_id", "page_offset", "depth")) == sorted(
        ((*page, steps) for page, steps in depth.items()), key=str)
    fetches = defaultdict(list)
    for r in tables.read_table(spark, base, "review_pages").select(
            "item_id", "page_offset", "fetched_at", "page_id", "status", F.col("html").isNotNull().alias("held")).collect():
        fetches[r.item_id, r.page_offset].append((r.fetched_at, r.page_id, r.status, r.status == 200 and r.held))
    missing = [(*page, steps, max(fetches[page])[2] if fetches.get(page) else None) for page, steps in depth.items()
               if not any(good for *_, good in fetches.get(page, []))]
    assert rows(corpus.missing_pages(spark, base).select("item_id", "page_offset", "depth", "last_status")) == sorted(missing, key=str)
    orphans = [(*page, "unlinked" if page[0] in listed else "unlisted", len(held)) for page, held in fetches.items()
               if held and page not in depth]
    assert rows(corpus.orphan_pages(spark, base)) == sorted(orphans, key=str)


def test_untracked_hashtags(spark, base):
    tracked = {r.g for r in social.tracked_tags(spark, base).collect()}
    posts, users = Counter(), defaultdict(set)
    for r in tables.unique_posts(spark, base).select("user_id", T.hashtags(F.col("text")).alias("tags")).collect():
        for tag in set(r.tags) - tracked:
            posts[tag] += 1
            users[tag].add(r.user_id)
    best = sorted(posts.items(), key=lambda x: (-x[1], x[0].encode()))[:50]
    assert [tuple(r) for r in social.untracked_hashtags(spark, base).orderBy("rank").collect()] == [
        (rank, tag, n, len(users[tag])) for rank, (tag, n) in enumerate(best, 1)]
