"""Merging review files, refreshing the model, the learning curve and the terms behind a reception."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from filmtone.operators import model_store
from filmtone.plans import experiments, review_files, social, training
from filmtone.sources.review_file import scan_reviews
from filmtone.sources.text_output import read_lines

LINES = "file_name string, line_no long, line string"


def tables(spark, folder, lines):
    spark.createDataFrame(lines, LINES).write.mode("overwrite").parquet(f"{folder}/review_lines.parquet")
    return str(folder)


def line(number, title, label=3, item="m1", body="text"):
    return f'{number};"{item}";"http://x";8;{label};"{title}";"{body}"'


def test_merged_files_keep_ids_when_a_file_is_added(spark, tmp_path):
    first = [("a", 1, line(5, "one")), ("a", 2, line(5, "two")), ("a", 3, line(9, "one", label="2.0")), ("a", 4, "broken"),
             ("b", 1, line(1, "one", item="m2")), ("b", 2, line(2, ""))]
    merge = lambda lines, name: review_files.merge_review_files(
        spark, tables(spark, tmp_path / name, lines), str(tmp_path / f"{name}-out"))
    before = sorted(map(tuple, merge(first, "x").collect()))
    assert [(r[0], r[1], r[5], r[7]) for r in before] == [(0, "m1", "one", 2), (1, "m1", "two", 1), (2, "m2", "one", 1), (3, "m1", "", 1)]
    added = merge([*first, ("c", 1, line(0, "one")), ("c", 2, line(0, "new"))], "y")
    after = sorted(map(tuple, added.collect()))
    assert [r[:7] for r in after[:4]] == [r[:7] for r in before] and after[4][5] == "new" and after[0][7] == 3
    path, = (tmp_path / "y-out").glob("reviews-*.csv")
    read = scan_reviews(read_lines(spark, str(path)).select(F.lit("f").alias("file_name"), F.lit(1).cast("long").alias("line_no"), "line"))
    assert sorted((r.review_id, r.item_id, r.url, r.rating, r.label, r.title, r.body) for r in read.collect()) == [r[:7] for r in after]
    assert spark.read.parquet(str(tmp_path / "y-out" / "bad_lines")).count() == 1


def test_refresh_keeps_the_better_model(spark, tmp_path, monkeypatch):
    good = [("a", i, line(i, "great", 3) if i % 2 else line(i, "awful", 1)) for i in range(1, 41)]
    wrong = [("b", i, line(100 + i, "awful", 3)) for i in range(1, 200) if i % 5]  # makes the model worse
    base, folder = tables(spark, tmp_path / "x", good + wrong), str(tmp_path / "model")
    rows = {r.model: r for r in experiments.model_refresh(spark, base, folder).collect()}
    assert rows["previous"].in_use and not rows["candidate"].in_use
    assert (rows["previous"].n_train, rows["previous"].n_test, rows["previous"].accuracy) == (32, 8, 1.0)
    kept = model_store.latest_version(spark, folder)
    monkeypatch.setattr(model_store, "commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        experiments.model_refresh(spark, base, folder)
    assert model_store.latest_version(spark, folder) == kept
    monkeypatch.undo()
    assert {r.model: r for r in experiments.model_refresh(spark, base, folder).collect()} == rows
    only = experiments.model_refresh(spark, tables(spark, tmp_path / "y", good), folder).collect()
    assert [(r.model, r.in_use) for r in only] == [("candidate", True)]
    assert experiments.model_refresh(spark, tables(spark, tmp_path / "z", [("a", 1, "broken")]), folder).count() == 0


def test_last_step_and_candidate_equal_the_held_out_job(spark, sf001):
    held_out = training.classify_holdout(spark, sf001).collect()
    correct = sum(r.prediction == r.label for r in held_out)
    curve = {r.step: r for r in experiments.learning_curve(spark, sf001).collect()}
    assert sorted(curve) == [1, 2, 4, 8, 16]
    assert curve[16].n_correct == correct and curve[16].accuracy == correct / len(held_out)
    docs = [r.doc_id for r in training.training_projection(spark, sf001).collect() if r.doc_id % 5]
    assert [curve[s].n_train for s in sorted(curve)] == [sum(d // 5 % 16 < s for d in docs) for s in sorted(curve)]
    refreshed = {r.model: r for r in experiments.model_refresh(spark, sf001).collect()}
    assert refreshed["candidate"].n_correct == correct


def test_strongest_terms_with_ties(spark):
    counts = spark.createDataFrame([(3.0, "fine", 8.0), (3.0, "nice", 8.0), (1.0, "dull", 8.0), (1.0, "even", 3.0), (3.0, "even", 3.0),
                                    (1.0, None, 9.0)], "label double, term string, n double")
    posts = [(1, "hot", "nice fine"), (2, "hot", "dull even even"), (2, "m2", "dull even even"), (3, "m2", "unknown"), (4, "m2", None)]
    posts += [(i, "hot", "dull") for i in range(10, 110)]
    found = social.strongest_terms(spark.createDataFrame(posts, "post_id long, item_id string, text string"), counts, 1)
    rows = {(r.item_id, r.direction, r.rank): (r.term, r.tf, r.n_posts, r.push) for r in found.collect()}
    push = math.log(9 / (19 + 4)) - math.log(1 / (11 + 4))
    dull = math.log(1 / (19 + 4)) - math.log(9 / (11 + 4))
    assert {key: value[:3] for key, value in rows.items()} == {
        ("hot", "good", 1): ("fine", 1, 1), ("hot", "bad", 1): ("dull", 101, 101), ("m2", "bad", 1): ("dull", 1, 1)}
    assert math.isclose(rows["hot", "good", 1][3], push) and math.isclose(rows["m2", "bad", 1][3], dull)
