"""How tracked movies are received: by posts, by people, by language, and from the crawl on in one job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.functions import text as T
from filmtone.operators import features as FE
from filmtone.operators import model_store
from filmtone.operators.naive_bayes import doc_term_counts, probabilities
from filmtone.plans import corpus, social, training
from filmtone.session import run_dir, stored
from filmtone.sources import tables
from filmtone.sources.text_output import write_lines

ROUNDS_PER_JOB = 5
CLASSES = {0.0: "n_unrated", 1.0: "n_bad", 2.0: "n_moderate", 3.0: "n_good"}


def movie_reception(labelled: DataFrame, movies: DataFrame) -> DataFrame:
    """Posts per class for every movie (item_id), also for those without posts."""
    counts = labelled.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_posts"), *[F.count_if(F.col("prediction") == c).alias(name) for c, name in CLASSES.items()])
    return (movies.select("item_id").distinct().join(counts, "item_id", "left").fillna(0)
            .withColumn("good_share", F.when(F.col("n_posts") > 0, F.col("n_good") / F.col("n_posts"))))


def crawl_to_reception(spark: SparkSession, base_dir: str, folder: str | None = None, when: dt.datetime | None = None
                       ) -> DataFrame:
    """From stored pages to each tracked movie's reception, without a review file from elsewhere.

    Leaves in ``folder`` what later jobs can use: the review file of the run's time ``when``, the trained
    model under ``model``, and ``results-*.txt`` with a line for each labelled post and movie.
    """
    folder, when = folder or run_dir(spark, "reception"), when or dt.datetime.now(dt.timezone.utc)
    reviews = corpus.corpus_build(spark, base_dir, folder, when)
    docs = reviews.select(F.col("review_id").alias("doc_id"), F.col("label").cast("double").alias("label"),
                          T.tokens(F.col("title")).alias("tokens"))
    model = training.train_model(docs)
    model_store.save_model(model, FE.vocabulary(docs), f"{folder}/model")
    labelled = stored(social.label_matches(model, social.matched_posts(spark, base_dir)), "labelled_posts")
    lines = labelled.select("post_id", T.result_line(F.col("text"), F.col("prediction")).alias("line"))
    write_lines(lines, "post_id", f"{folder}/results-{when:%Y%m%d-%H%M}.txt")
    return movie_reception(labelled, tables.read_table(spark, base_dir, "tracked_tags"))


def corrected_shares(posts: DataFrame, shares: DataFrame, n_classes: int, rounds: int) -> DataFrame:
    """(item_id, s): each movie's class shares, fitted to its posts' probabilities by expectation maximization.

    ``posts`` has (item_id, p), the probabilities ``p`` being those of a model that took classes to be as
    frequent as ``shares`` (item_id, prior, s) says in ``prior``; ``s`` is where the shares start.  A round is a
    join and an aggregate.  A few rounds at a time make one job, whose small result is written.
    """
    places = range(n_classes)
    # A column for each class, as Spark compiles sums of columns, but no functions of an array's items.
    priors, parts, chances = ([f"_{name}_{i}" for i in places] for name in ("prior", "s", "p"))
    split = lambda name, columns: [F.get(name, F.lit(i)).alias(c) for i, c in enumerate(columns)]
    posts = posts.select("item_id", *split("p", chances))
    shares = shares.select("item_id", *split("prior", priors), *split("s", parts))
    weights = [F.col(p) * (F.col(s) / F.col(prior)) for p, s, prior in zip(chances, parts, priors)]
    total = sum(map(F.col, chances), F.lit(0.0))
    for done in range(1, rounds + 1):
        weighted = posts.join(shares, "item_id").select("item_id", *priors, *[w.alias(c) for w, c in zip(weights, chances)])
        shares = weighted.withColumn("_total", total).groupBy("item_id", *priors).agg(
            *[F.avg(F.col(w) / F.col("_total")).alias(s) for w, s in zip(chances, parts)])
        if done % ROUNDS_PER_JOB == 0 or done == rounds:
            shares = stored(shares, "class_shares")
    return shares.select("item_id", F.array(*parts).cast("array<double>").alias("s"))


def corrected_reception(spark: SparkSession, base_dir: str, rounds: int = 100) -> DataFrame:
    """How each tracked movie's posts really divide into classes.

    The model expects the class mix of the reviews that it learned from, which pulls its predictions
    towards that mix.  Here every movie gets the mix that explains its own posts best.
    """
    model = training.train_model(training._docs(spark, base_dir))
    matches = social.matched_posts(spark, base_dir)
    scored = model.score(doc_term_counts(tables.post_documents(matches.dropDuplicates(["post_id"])), ["post_id"]), ["post_id"])
    posts = stored(matches.select("post_id", "item_id").join(scored, "post_id").select(
        "item_id", "prediction", probabilities(F.col("scores")).alias("p")), "post_probabilities")
    labels = model.labels
    priors = model.constants.select(F.array(*[F.exp(f"prior_{i}") for i in range(len(labels))]).cast("array<double>").alias("prior"))
    start = posts.select("item_id").distinct().crossJoin(F.broadcast(priors)).withColumn("s", F.col("prior"))  # one row
    fitted = corrected_shares(posts.select("item_id", "p"), stored(start, "class_shares"), len(labels), rounds)
    predicted = posts.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_posts"), F.array(*[
        F.avg((F.col("prediction") == label).cast("double")) for label in labels]).cast("array<double>").alias("predicted"))
    classes = F.arrays_zip(F.array(*map(F.lit, labels)).cast("array<double>").alias("label"), "predicted", "s")
    return (predicted.join(fitted, "item_id").select("item_id", "n_posts", F.inline(classes).alias("label", "predicted_share", "share"))
            .select("item_id", "label", "n_posts", "predicted_share",
                    F.when(F.col("share") >= 1e-9, F.col("share")).otherwise(0.0).alias("share")))


def _labelled_with(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    """Labelled posts about tracked movies with one more column of the post."""
    posts = tables.unique_posts(spark, base_dir, ["post_id", column])
    return stored(social.classify_posts(spark, base_dir).join(posts, "post_id"), "labelled_posts")


def votes(labelled: DataFrame) -> DataFrame:
    """(item_id, prediction, n_posts, post_share, n_users, user_share) from labelled posts with ``user_id``.

    Each author votes once per movie: for the class of most of their posts, ties to the lowest.
    """
    per_user = labelled.groupBy("item_id", "user_id", "prediction").agg(F.count(F.lit(1)).alias("n"))
    vote = (per_user.groupBy("item_id", "user_id").agg(F.max(F.struct("n", (-F.col("prediction")).alias("least"))).alias("v"))
            .select("item_id", (-F.col("v.least")).alias("prediction")))
    voted = vote.groupBy("item_id", "prediction").agg(F.count(F.lit(1)).alias("n_users"))
    counts = (per_user.groupBy("item_id", "prediction").agg(F.sum("n").alias("n_posts"))
              .join(voted, ["item_id", "prediction"], "left").fillna(0, ["n_users"]))
    totals = counts.groupBy("item_id").agg(F.sum("n_posts").alias("_posts"), F.sum("n_users").alias("_users"))
    return counts.join(totals, "item_id").select(
        "item_id", "prediction", "n_posts", (F.col("n_posts") / F.col("_posts")).alias("post_share"),
        "n_users", (F.col("n_users") / F.col("_users")).alias("user_share"))


def people_reception(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's reception by posts and by authors, so that accounts that post a lot show up."""
    return votes(_labelled_with(spark, base_dir, "user_id"))


def posts_by_language_reception(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's reception per post language, as the model has learnt from reviews in few of them."""
    counts = (_labelled_with(spark, base_dir, "lang").groupBy("item_id", "lang", "prediction")
              .agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy(F.col("item_id").alias("_item"), F.col("lang").alias("_lang")).agg(F.sum("n").alias("_n"))
    same = (F.col("item_id") == F.col("_item")) & F.col("lang").eqNullSafe(F.col("_lang"))
    return counts.join(totals, same).select(
        "item_id", "lang", "prediction", "n", (F.col("n") / F.col("_n")).alias("share"))
