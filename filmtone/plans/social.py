"""Jobs over public posts: tracked hashtags, labels and reception per movie.

Posts are de-duplicated per ``post_id`` first (copies differ only in arrival
time).  Matching a post to tracked tags is an equi-join between the post's
extracted hashtags and the canonical tag keys, so its cost grows with the
number of hashtags, not with posts x tags.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.functions import text as T
from filmtone.operators.naive_bayes import NaiveBayesModel, doc_term_counts, row_term_counts
from filmtone.operators.ranking import top_k, top_k_per_group
from filmtone.operators.threads import thread_depths
from filmtone.plans import training
from filmtone.session import stored
from filmtone.sources import tables

# Characters of a word in a tag, a tag that is one word, and what a tag is joined by: its first
# word or, if it starts with another character, this one.
WORD_CHARACTER = "[\\p{L}\\p{Nd}_]"
WORD_TAG = f"\\A{WORD_CHARACTER}+\\z"
TAG_START = f"({WORD_CHARACTER}+|[^\\p{{L}}\\p{{Nd}}_]?)"
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY))


def tracked_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked tag rows with ``g``, the canonical tag key."""
    return (tables.read_table(spark, base_dir, "tracked_tags")
            .select("tag_id", "tag", "item_id", "movie_title", "premiere", "track_from",
                    "track_to")
            .withColumn("g", T.tag_key(F.col("tag"))))


def tag_matches(posts: DataFrame, tags: DataFrame, windowed: bool = True) -> DataFrame:
    """(post columns..., tag_id, item_id, ...) for every post that mentions a tag row.

    A post mentions tag g when its text holds '#' + g (case ignored) not followed
    by a letter, digit or underscore.  Posts and tags are joined on the word that
    follows the '#'.  That decides it for tags that are one word, the usual case;
    others, such as ``spider-man``, are then looked up in the text.
    """
    tags = tags.select("tag_id", "item_id", "premiere", "track_from", "track_to", "g",
                       F.regexp_extract("g", f"\\A{TAG_START}", 1).alias("start"))
    text = F.lower(T.as_text(F.col("text")))
    starts = F.regexp_extract_all(text, F.lit(f"#(?={TAG_START})"), F.lit(1))
    bare = F.when(F.regexp_like(text, F.lit(f"#(?!{WORD_CHARACTER})")), F.array(F.lit("")))
    starts = F.array_union(starts, F.coalesce(bare, F.array().cast("array<string>")))
    quoted = F.concat(F.lit("#\\Q"), F.replace(F.col("g"), F.lit("\\E"), F.lit("\\E\\\\E\\Q")),
                      F.lit(f"\\E(?!{WORD_CHARACTER})"))
    matched = (posts.withColumn("start", F.explode(starts)).join(tags, "start")
               .filter(F.when(F.col("g").rlike(WORD_TAG), True).otherwise(F.regexp_like(text, quoted)))
               .drop("g", "start"))
    if windowed:
        matched = matched.filter(
            (F.col("track_from") <= F.col("created_at"))
            & (F.col("track_to").isNull() | (F.col("created_at") < F.col("track_to"))))
    return matched


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.unique_posts(spark, base_dir)


def _scored(model, posts: DataFrame) -> DataFrame:
    docs = tables.post_documents(posts.select("post_id", "text"))
    return model.score(doc_term_counts(docs, ["post_id"]), ["post_id"]).select(
        "post_id", "prediction", "score")


def matched_posts(spark: SparkSession, base_dir: str, *more: str) -> DataFrame:
    """(post_id, item_id, created_at, text, *more) of posts that mention a movie while it is tracked, written once."""
    posts = tables.unique_posts(spark, base_dir, ["post_id", "created_at", "text", *more])
    matches = tag_matches(posts, tracked_tags(spark, base_dir))
    return stored(matches.select("post_id", "item_id", "created_at", "text", *more).distinct(), "matched_posts")


def label_matches(model: NaiveBayesModel, matches: DataFrame) -> DataFrame:
    """Matched posts with ``prediction`` and ``score``; a post about two movies is scored once."""
    return matches.join(_scored(model, matches.dropDuplicates(["post_id"])), "post_id")


def classify_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label posts that mention a tracked movie hashtag while it is tracked."""
    model = training.train_model(training._docs(spark, base_dir))
    labelled = label_matches(model, matched_posts(spark, base_dir))
    return stored(labelled.select("post_id", "item_id", "created_at", "prediction", "score"), "labelled_posts")


def copied_text(text: Column) -> Column:
    """What copies of a post have in common: no case, repost marks, links or extra spaces."""
    spaced = F.trim(F.regexp_replace(F.lower(text), "[ \\t\\n\\x0B\\f\\r]+", " "))
    said = F.regexp_replace(F.regexp_replace(spaced, "\\A(?:rt @[^ :]+: ?)+", ""), "https?://[^ ]*", "")
    return F.trim(F.regexp_replace(said, " +", " "))


def repeated_posts(matches: DataFrame) -> DataFrame:
    """Texts that several posts about a movie share: their first post, time span, posts and authors."""
    return (matches.groupBy("item_id", copied_text(F.col("text")).alias("same")).agg(
        F.min(F.struct("created_at", "post_id", "text")).alias("first"), F.max("created_at").alias("last_at"),
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("n_users")).where("n_posts > 1")
        .select("item_id", F.col("first.post_id").alias("post_id"), F.col("first.created_at").alias("first_at"), "last_at",
                "n_posts", "n_users", F.col("first.text").alias("text")))


def copied_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts posted again and again about a tracked movie, to tell reposts and campaigns from opinions."""
    model = training.train_model(training._docs(spark, base_dir))
    copied = stored(repeated_posts(matched_posts(spark, base_dir, "user_id")), "copied_posts")
    return label_matches(model, copied).select("item_id", F.col("post_id").alias("first_post_id"), "first_at", "last_at",
                                               "n_posts", "n_users", "prediction")


def movie_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts about a tracked movie and all replies to them, however distant, each with its own label.

    Answers seldom repeat the hashtag, so without them much of a movie's reception is missed.
    """
    model = training.train_model(training._docs(spark, base_dir))
    posts = tables.unique_posts(spark, base_dir, ["post_id", "in_reply_to", "text"])
    threads = thread_depths(matched_posts(spark, base_dir), posts.select("post_id", "in_reply_to"))
    said = posts.join(threads.select("post_id").distinct(), "post_id", "left_semi")
    return (threads.join(_scored(model, said), "post_id")
            .select("post_id", "item_id", "depth", "prediction"))


def strongest_terms(matches: DataFrame, counts: DataFrame, k: int = 10) -> DataFrame:
    """Per movie, the ``k`` terms of its posts that speak most for a good and most for a bad reception.

    ``matches`` has (post_id, item_id, text), ``counts`` the training counts (label, term, n).  A term's
    ``push`` is its occurrences times the difference of its log likelihoods in good and bad reviews.
    """
    terms = doc_term_counts(tables.post_documents(matches), ["post_id", "item_id"]).where("term is not null")
    used = terms.groupBy("item_id", "term").agg(F.sum("tf").alias("tf"), F.count(F.lit(1)).alias("n_posts"))
    of_label = lambda label: F.coalesce(F.sum(F.when(F.col("label") == label, F.col("n"))), F.lit(0.0))
    known = stored(counts.where("term is not null").groupBy("term").agg(
        of_label(3).alias("good"), of_label(1).alias("bad")), "term_counts")
    totals = known.agg(F.sum("good").alias("_good"), F.sum("bad").alias("_bad"), F.count(F.lit(1)).alias("_terms"))
    theta = lambda name: F.ln((F.col(name) + 1) / (F.col(f"_{name}") + F.col("_terms")))
    pushed = (used.join(known, "term").crossJoin(F.broadcast(totals))  # one row
              .withColumn("push", F.col("tf") * (theta("good") - theta("bad")))
              .withColumn("_push", F.round("push", 9))  # equal but for rounding is equal
              .where("_push != 0").withColumn("direction", F.when(F.col("_push") > 0, "good").otherwise("bad")))
    order = [F.desc(F.abs("_push")), F.asc("term")]
    return (top_k_per_group(pushed, ["item_id", "direction"], order, k, salt_cols=["term"])
            .select("item_id", "direction", "rank", "term", "tf", "n_posts", "push"))


def reception_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The words that explain how posts about each tracked movie were labelled."""
    model = training.train_model(training._docs(spark, base_dir))
    return strongest_terms(matched_posts(spark, base_dir), model.counts, k)


def tag_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tracked tag row: posts and authors mentioning it inside its window."""
    tags = tracked_tags(spark, base_dir)
    posts = _posts(spark, base_dir).select("post_id", "user_id", "created_at", "text")
    matched = tag_matches(posts, tags).groupBy("tag_id").agg(
        F.count_distinct("post_id").alias("n_posts"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))
    return (tags.select("tag_id", "item_id").join(matched, "tag_id", "left")
            .select("tag_id", "item_id", F.coalesce("n_posts", F.lit(0)).alias("n_posts"),
                    F.coalesce("n_users", F.lit(0)).alias("n_users"),
                    "first_seen", "last_seen"))


def untracked_hashtags(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """The most used hashtags that match no tracked tag."""
    tags = tracked_tags(spark, base_dir).select(F.col("g").alias("tag")).distinct()
    posts = _posts(spark, base_dir).select("post_id", "user_id", "text")
    used = posts.select("post_id", "user_id", F.explode(T.hashtags(F.col("text"))).alias("tag"))
    counts = (used.join(tags, "tag", "left_anti").groupBy("tag")
              .agg(F.count(F.lit(1)).alias("n_posts"),
                   F.count_distinct("user_id").alias("n_users")))
    return top_k(counts, [F.desc("n_posts"), F.asc("tag")], k).select(
        "rank", "tag", "n_posts", "n_users")


def premiere_reception(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted reception of each tracked movie the week before and after its premiere."""
    model = training.train_model(training._docs(spark, base_dir))
    tags = tracked_tags(spark, base_dir)
    premieres = tags.groupBy("item_id").agg(utc_midnight(F.min("premiere")).alias("p"))
    posts = _posts(spark, base_dir).select("post_id", "created_at", "text")
    pairs = (tag_matches(posts, tags, windowed=False).select("post_id", "item_id", "created_at")
             .distinct().join(premieres, "item_id"))
    week = F.expr("INTERVAL 7 DAYS")
    period = (F.when((F.col("created_at") >= F.col("p") - week)
                     & (F.col("created_at") < F.col("p")), F.lit("before"))
              .when((F.col("created_at") >= F.col("p"))
                    & (F.col("created_at") < F.col("p") + week), F.lit("after")))
    in_period = pairs.withColumn("period", period).filter(F.col("period").isNotNull())
    mentioned = posts.join(in_period.select("post_id").distinct(), "post_id", "left_semi")
    labelled = in_period.join(_scored(model, mentioned), "post_id")
    counts = labelled.groupBy("item_id", "period").agg(
        F.count(F.lit(1)).alias("n_posts"),
        *[F.count_if(F.col("prediction") == float(c)).alias(name) for c, name in enumerate(["n_unrated", "n_bad", "n_moderate", "n_good"])])
    grid = premieres.select("item_id", F.explode(F.array(F.lit("before"), F.lit("after")))
                            .alias("period"))
    zero = F.lit(0).cast("bigint")
    out = grid.join(counts, ["item_id", "period"], "left")
    return out.select(
        "item_id", "period",
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ["n_posts", "n_unrated", "n_bad", "n_moderate", "n_good"]]
    ).withColumn("good_share", F.when(F.col("n_posts") > 0,
                                      F.col("n_good") / F.col("n_posts")))


def post_vocabulary_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of post tokens the review vocabulary knows, per post language."""
    vocab = stored(training._docs(spark, base_dir).select(F.explode("tokens").alias("term"))
                   .distinct().withColumn("_known", F.lit(True)), "vocabulary")
    posts = tables.post_documents(_posts(spark, base_dir).select("post_id", "lang", "text"))
    terms = row_term_counts(posts, ["post_id", "lang"])
    per_post = (terms.join(vocab, "term", "left").groupBy("post_id", "lang")
                .agg(F.sum("tf").alias("n_tokens"),
                     F.sum(F.when(F.col("_known"), F.col("tf")).otherwise(0)).alias("n_known")))
    return (per_post.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("n_tokens").cast("bigint").alias("n_tokens"),
        F.sum("n_known").cast("bigint").alias("n_known"),
        F.count(F.when(F.col("n_known") == 0, True)).alias("no_known_posts"))
        .withColumn("known_share", F.when(F.col("n_tokens") > 0,
                                          F.col("n_known") / F.col("n_tokens")))
        .select("lang", "n_posts", "n_tokens", "n_known", "known_share", "no_known_posts"))


def oov_terms_top(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The most frequent post terms missing from the review vocabulary."""
    unknown = training.unknown_terms(spark, base_dir)
    totals = unknown.groupBy("term").agg(F.sum("tf").cast("bigint").alias("total_tf"),
                                         F.count(F.lit(1)).alias("n_posts"))
    return top_k(totals, [F.desc("total_tf"), F.asc("term")], k).select(
        "rank", "term", "total_tf", "n_posts")


def approx_tag_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct authors per tracked movie and UTC day, estimated with HyperLogLog sketches.

    A sketch grows with its authors, so the many days with few posts take little memory.
    """
    posts = _posts(spark, base_dir).select("post_id", "user_id", "created_at", "text")
    pairs = (tag_matches(posts, tracked_tags(spark, base_dir))
             .select("post_id", "item_id", "user_id", "created_at").distinct())
    return (pairs.groupBy(utc_day(F.col("created_at")).alias("day"), "item_id")
            .agg(F.count("post_id").alias("n_posts"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).cast("double").alias("approx_users")))


def late_posts(spark: SparkSession, base_dir: str,
               allowed: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Posts whose first copy arrived more than ``allowed`` after posting."""
    first = tables.unique_posts(spark, base_dir, ["post_id", "created_at", "received_at"])
    delay = (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return (first.withColumn("delay_seconds", delay)
            .filter(F.col("delay_seconds") > F.lit(allowed.total_seconds()))
            .select("post_id", "created_at", "received_at", "delay_seconds"))
