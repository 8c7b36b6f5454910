"""Small hand-built inputs: tokenizer, review-file reader, markup cleaning, the model."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from filmtone.functions import text as T
from filmtone.functions.markup import strip_tags_exact
from filmtone.operators import extract as X
from filmtone.operators.naive_bayes import NaiveBayesModel, class_term_counts, doc_term_counts
from filmtone.operators.numbering import number_rows
from filmtone.operators.tokens import negate, porter_step1
from filmtone.sources.review_file import bad_lines, scan_reviews, scan_reviews_compat

TOKEN_CASES = [
    ("", [""]), ("!!!", [""]), (" ", []), ("! !", []), ("a  b ", ["a", "", "b"]),
    (" a", ["", "a"]), ("good - bad", ["good", "", "bad"]), ("Isn't well-made", ["isnt", "wellmade"]),
    ("a\nb\tc", ["abc"]), ("Café 10/10", ["caf", "1010"]), ('"Pure Awesome"', ["pure", "awesome"]),
]


def test_tokenizer_keeps_empty_tokens(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TOKEN_CASES)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", T.tokens(F.col("s")).alias("t")).collect()}
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected, TOKEN_CASES[i]


def test_post_tokens_turn_line_breaks_into_spaces(spark):
    df = spark.createDataFrame([("a\nb\t c",), (None,)], "s string")
    got = [r.t for r in df.select(T.post_tokens(F.col("s")).alias("t")).collect()]
    assert got == [["a", "b", "c"], [""]]


# The lines below are made up for the test: good, quoted ';', trailing backslash, and bad ones.
REVIEW_LINES = [
    '0;"tt1";"u";9;3;"Good; not great";"b"',
    '1;"tt1";"u";-1;0;"";"b"',
    '2;"tt1";"u";2;1;"bad :\\";"body"',
    '3;"tt1";"u";5;2.0;"six fields"',
    '4;"tt1";"u";5;2;"crlf";"x"\r',
    'x;a;a;1;1;"t";b',
    '1;a;a;1;x;"t";b',
    '1;a;a',
    '',
]


def _lines(spark):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(REVIEW_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_review_file_scan_honours_quotes(spark):
    got = {r.line_no: r for r in scan_reviews(_lines(spark)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1].title == "Good; not great" and got[1].label == 3.0
    assert got[2].title == "" and got[2].rating == -1
    assert got[3].title == "bad :\\" and got[3].body == "body"
    assert got[4].label == 2.0 and got[4].body == ""
    assert got[5].body == "x"


def test_bad_lines_have_first_failing_reason(spark):
    got = {r.line_no: r.reason for r in bad_lines(_lines(spark)).collect()}
    assert got == {6: "id", 7: "label", 8: "short", 9: "short"}


def test_compat_scan_cuts_title_at_semicolon(spark):
    got = {r.line_no: r.title for r in scan_reviews_compat(_lines(spark)).collect()}
    assert got[1] == '"Good'
    assert got[2] == '""'


def test_strict_scan_fails_on_bad_line(spark):
    with pytest.raises(Exception):
        scan_reviews(_lines(spark), strict=True).collect()


HTML = ('<hr size="1"><div><h2>Great &amp; fun</h2>\n<img width="102" alt="9/10"></div>'
        '<p> A &quot;must&quot;<br>see;\n really </p><hr size="1"><div><h2>No <i>stars</i></h2>'
        '</div><p>x &lt;b&gt;y&lt;/b&gt;</p>')


def test_review_extraction_from_markup(spark):
    pages = spark.createDataFrame([(1, HTML)], "page_id bigint, html string")
    rows = X.review_fields(X.exploded_blocks(pages, ["page_id"])).orderBy("pos").collect()
    assert [(r.title, r.rating, r.label, r.body) for r in rows] == [
        ("Great & fun", 9, 3, "A 'must'see; really"),
        ("", -1, 0, "x y"),
    ]


def test_rating_classes(spark):
    df = spark.createDataFrame([(r,) for r in [-1, 0, 3, 4, 7, 8, 10, 11]], "r int")
    got = [row.c for row in df.select(X.rating_class(F.col("r")).alias("c")).collect()]
    assert got == [0, 1, 1, 2, 2, 3, 3, 3]


def test_reachable_offsets_walk_cycles(spark):
    movies = spark.createDataFrame([("tt1",)], "item_id string")
    edges = spark.createDataFrame([("tt1", 0, 10), ("tt1", 10, 0), ("tt1", 10, 20), ("tt1", 40, 50)],
                                  "item_id string, page_offset int, next_offset int")
    got = sorted((r.page_offset, r.depth) for r in X.reachable_offsets(movies, edges).collect())
    assert got == [(0, 0), (10, 1), (20, 2)]


SAMPLE = [(1, 1.0, "Chinese Beijing Chinese"), (2, 1.0, "Chinese Chinese Shanghai"),
          (3, 1.0, "Chinese Macao"), (4, 2.0, "Tokyo Japan Chinese")]


def test_naive_bayes_on_textbook_sample(spark):
    docs = (spark.createDataFrame(SAMPLE, "doc_id bigint, label double, text string")
            .withColumn("tokens", T.tokens(F.col("text"))))
    model = NaiveBayesModel(class_term_counts(docs))
    classes = {r.label: r for r in model.class_table().collect()}
    assert math.isclose(math.exp(classes[1.0].log_prior), 2 / 3)
    assert math.isclose(math.exp(classes[2.0].log_prior), 1 / 3)
    lik = {(r.label, r.term): math.exp(r.log_theta) for r in model.likelihoods().collect()}
    assert math.isclose(lik[(1.0, "chinese")], 3 / 7) and math.isclose(lik[(2.0, "japan")], 2 / 9)
    tests = spark.createDataFrame([(1, "Chinese Chinese Chinese Tokyo Japan"), (2, "Tokyo Japan"),
                                   (3, "Chinese Macao"), (4, "pure awesome")], "k int, text string")
    scored = model.score(doc_term_counts(tests.withColumn("tokens", T.tokens(F.col("text"))),
                                         ["k"]), ["k"])
    got = {r.k: (r.prediction, r.scores) for r in scored.collect()}
    assert got[1][0] == 1.0 and math.isclose(got[1][1][0], -8.225473, abs_tol=1e-6)
    assert got[2][0] == 2.0 and math.isclose(got[2][1][1], -4.106767, abs_tol=1e-6)
    assert got[3][0] == 1.0
    assert got[4][0] == 1.0 and math.isclose(got[4][1][0], math.log(2 / 3))


def test_dense_numbering_has_no_gaps(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).cast("string").alias("t"))
    got = number_rows(df.repartition(13), ["t"], "i").collect()
    ids = sorted(r.i for r in got)
    assert ids == list(range(1000))
    by_term = sorted(got, key=lambda r: r.t)
    assert [r.i for r in by_term] == list(range(1000))


def test_negation_fuses_cue_with_next_token(spark):
    df = spark.createDataFrame([(["not", "not", "good"],), (["isnt", "awesome", "x"],),
                                (["no", ""],), (["never"],)], "t array<string>")
    got = [r.n for r in df.select(negate(F.col("t")).alias("n")).collect()]
    assert got == [["not", "not_good"], ["not_awesome", "x"], ["no", ""], ["never"]]


@pytest.mark.parametrize("word,stem", [("like", "like"), ("likes", "like"), ("liked", "like"),
                                       ("caresses", "caress"), ("ponies", "poni"), ("cats", "cat"),
                                       ("feed", "feed"), ("agreed", "agree"), ("plastered", "plaster"),
                                       ("motoring", "motor"), ("sing", "sing"), ("hopping", "hop"),
                                       ("filing", "file"), ("happy", "happi"), ("sky", "sky"),
                                       ("", ""), ("10", "10")])
def test_porter_step1(word, stem):
    assert porter_step1(word) == stem


def test_exact_tag_stripper():
    # made-up markup exercising comments, quoted brackets and an unclosed tag
    assert strip_tags_exact('a<b title="x>y">c</b>d') == "acd"
    assert strip_tags_exact("a<!-- <p> -->b") == "ab"
    assert strip_tags_exact("a < b") == "a < b"
    assert strip_tags_exact("keep<unclosed rest") == "keep"


def test_long_walks_over_review_pages_take_few_rounds(spark, monkeypatch):
    rounds = []
    checkpoint = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, *a, **k: rounds.append(1) or checkpoint(df, *a, **k))
    chain = [("a", i, j) for i in range(20) for j in (i + 1, i - 1, 0) if j >= 0]
    edges = spark.createDataFrame([*chain, ("b", 0, 8), ("b", 8, 9), ("b", 7, 6), ("c", 0, 1)],
                                  "item_id string, page_offset int, next_offset int")
    got = X.reachable_offsets(spark.createDataFrame([("a",), ("b",), ("d",)], "item_id string"), edges)
    assert sorted(map(tuple, got.collect())) == [*[("a", i, i) for i in range(21)], ("b", 0, 0), ("b", 8, 1), ("b", 9, 2), ("d", 0, 0)]
    assert len(rounds) <= 5


def test_tokens_hold_ascii_letters_and_digits_of_any_text(spark):
    text = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    row = spark.createDataFrame([(text,)], "text string").select("text", F.lower("text").alias("lower"), T.normalize(F.col("text")).alias("n")).head()
    assert row.n == "".join(c for c in row.lower if c in "abcdefghijklmnopqrstuvwxyz0123456789 ")
