"""Jobs over the review file: reading, corpus statistics, features and the model.

Each job is a function ``(spark, base_dir) -> DataFrame`` over the stored
tables under ``base_dir``; composition happens on lazy DataFrames, so Catalyst
sees the whole plan from the Parquet scan to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.functions import text as T
from filmtone.operators import features as FE
from filmtone.operators.naive_bayes import (NaiveBayesModel, class_term_counts,
                                            doc_term_counts, posteriors, row_term_counts)
from filmtone.operators.ranking import top_k, top_k_per_group
from filmtone.operators.tokens import negate, stem_table
from filmtone.session import run_dir, stored
from filmtone.sources import tables
from filmtone.sources.review_file import bad_lines, scan_reviews, scan_reviews_compat
from filmtone.sources.text_output import write_lines

DOC_KEY = FE.DOC_KEY


# -- reading ------------------------------------------------------------------------------

def review_file_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed review records of every good line, quotes honoured."""
    return tables.reviews(spark, base_dir)


def review_file_scan_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id, label and raw title read in compatible mode (split on every ';')."""
    return scan_reviews_compat(tables.review_lines(spark, base_dir))


def bad_review_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review-file lines that cannot be read, with the reason."""
    return bad_lines(tables.review_lines(spark, base_dir))


def training_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled training documents: doc_id, title text, class."""
    return tables.labelled_documents(spark, base_dir).drop("tokens")


def rated_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training documents without the unrated class 0."""
    return training_projection(spark, base_dir).filter(F.col("label") != 0)


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = training_projection(spark, base_dir)
    return docs.select(*DOC_KEY, "doc_id", T.normalize(F.col("text")).alias("normalized"))


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = tables.labelled_documents(spark, base_dir)
    return docs.select(*DOC_KEY, "doc_id", "tokens", F.size("tokens").alias("n_tokens"))


# -- corpus statistics --------------------------------------------------------------------

def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.labelled_documents(spark, base_dir)


def distinct_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.distinct_terms(_docs(spark, base_dir))


def term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.term_frequency(_docs(spark, base_dir))


def doc_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.doc_count(_docs(spark, base_dir))


def postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.postings(_docs(spark, base_dir))


def doc_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.doc_frequency(_docs(spark, base_dir))


def vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.vocabulary(_docs(spark, base_dir))


def frequent_terms(spark: SparkSession, base_dir: str, min_fraction: float = 0.05
                   ) -> DataFrame:
    return FE.frequent_terms(_docs(spark, base_dir), min_fraction).select("term", "df")


def idf(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.idf(_docs(spark, base_dir))


def tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.tfidf(_docs(spark, base_dir))


def tf_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.tf_binary(_docs(spark, base_dir))


def tf_augmented(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.tf_augmented(_docs(spark, base_dir))


def corpus_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row of the training corpus.

    The document-level numbers come from one aggregate over the documents;
    the term-level numbers from one aggregate over the document frequencies
    (the vocabulary is exactly the set of terms with a document frequency).
    """
    docs = _docs(spark, base_dir)
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    df = FE.doc_frequency(docs)
    per_term = df.agg(
        F.sum("df").cast("bigint").alias("n_postings"),
        F.count(F.lit(1)).alias("vocabulary_size"),
        F.count(F.when(F.col("df").cast("double") > n_docs.cast("double") * F.lit(0.05),
                       True)).alias("n_frequent"),
        F.coalesce(F.max(F.when(F.col("term") == "", F.col("df"))), F.lit(0))
        .cast("bigint").alias("empty_term_df"))
    n_tokens = docs.agg(F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("bigint")).scalar()
    distinct_ids = docs.agg(F.count_distinct("doc_id")).scalar()
    return per_term.select(n_docs.alias("n_docs"), n_tokens.alias("n_tokens"), "n_postings",
                           "vocabulary_size", "n_frequent", "empty_term_df",
                           distinct_ids.alias("distinct_ids"))


def approx_vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct terms per class estimated with HyperLogLog++ (1% relative error)."""
    docs = _docs(spark, base_dir)
    per_class = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    terms = (docs.select("label", F.explode(F.array_distinct("tokens")).alias("term"))
             .groupBy("label").agg(F.approx_count_distinct("term", 0.01).alias("approx")))
    return (per_class.join(terms, "label", "left")
            .select("label", F.coalesce(F.col("approx"), F.lit(0)).cast("double")
                    .alias("approx_terms"), "n_docs"))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _docs(spark, base_dir)
    total = docs.agg(F.count(F.lit(1))).scalar()
    return (docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
            .withColumn("share", F.col("n_docs") / total))


def empty_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose tokens hold no non-empty string."""
    docs = _docs(spark, base_dir)
    return (docs.filter(~F.exists("tokens", lambda t: t != ""))
            .select(*DOC_KEY, "doc_id", "label", F.size("tokens").alias("n_tokens")))


def distinct_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (doc_id, token list), with the smallest label and the row count."""
    return (_docs(spark, base_dir).groupBy("doc_id", "tokens")
            .agg(F.min("label").alias("label"), F.count(F.lit(1)).alias("n_rows")))


def item_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    reviews = tables.reviews(spark, base_dir)
    rated = F.col("rating").between(1, 10)
    graded = F.col("n_bad") + F.col("n_moderate") + F.col("n_good")
    return (reviews.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(F.col("label") == 0, True)).alias("n_unrated"),
        F.count(F.when(F.col("label") == 1, True)).alias("n_bad"),
        F.count(F.when(F.col("label") == 2, True)).alias("n_moderate"),
        F.count(F.when(F.col("label") == 3, True)).alias("n_good"),
        F.avg(F.when(rated, F.col("rating"))).alias("avg_rating"))
        .withColumn("good_share", F.when(graded > 0, F.col("n_good") / graded)))


def review_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    reviews = tables.reviews(spark, base_dir)
    body_len = F.char_length(F.col("body"))
    return (reviews.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.avg(F.size(T.tokens(F.col("title")))).alias("avg_title_tokens"),
        F.avg(body_len).alias("avg_body_chars"),
        F.max(body_len).cast("bigint").alias("max_body_chars"),
        F.count(F.when(F.coalesce(F.col("title"), F.lit("")) == "", True))
        .alias("empty_titles")))


def approx_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Body-length quartiles and 99th percentile per class (Greenwald-Khanna sketch)."""
    reviews = tables.reviews(spark, base_dir)
    length = F.char_length(F.col("body"))
    q = F.percentile_approx(length, [0.25, 0.5, 0.75, 0.99], 10000)
    return (reviews.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"), q.alias("_q"))
            .select("label", "n_docs",
                    *[F.get(F.col("_q"), i).cast("bigint").alias(name)
                      for i, name in enumerate(["p25", "p50", "p75", "p99"])]))


# -- stemming and negation ------------------------------------------------------------------

def negate_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _docs(spark, base_dir)
    return docs.select(*DOC_KEY, "doc_id", negate(F.col("tokens")).alias("tokens"))


def stem_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts re-summed per stem (Porter steps 1a to 1c on distinct terms)."""
    tf = FE.term_frequency(_docs(spark, base_dir))
    stems = stored(stem_table(tf), "stems")
    return (tf.join(stems, "term")
            .groupBy(*DOC_KEY, "stem").agg(F.sum("tf").cast("bigint").alias("tf")))


# -- vectors ------------------------------------------------------------------------------

def labeled_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _docs(spark, base_dir)
    return FE.labeled_examples(docs, FE.vocabulary(docs))


def _post_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = tables.post_documents(tables.unique_posts(spark, base_dir, ["post_id", "text"]))
    return row_term_counts(posts, ["post_id"])


def vectorize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts as sparse term counts over the training vocabulary."""
    vocab = stored(FE.vocabulary(_docs(spark, base_dir)), "vocabulary")
    return FE.vectorize(_post_terms(spark, base_dir), vocab, ["post_id"])


def unknown_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per post, the distinct terms the training vocabulary lacks."""
    vocab = stored(_docs(spark, base_dir).select(F.explode("tokens").alias("term")).distinct(), "vocabulary")
    return FE.unknown_terms(_post_terms(spark, base_dir), vocab, ["post_id"])


# -- the model ------------------------------------------------------------------------------

def train_model(docs: DataFrame, smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit multinomial Naive Bayes on documents with ``label`` and ``tokens``."""
    return NaiveBayesModel(class_term_counts(docs), smoothing)


def nb_train(spark: SparkSession, base_dir: str, smoothing: float = 1.0) -> DataFrame:
    """Per-class table of the model fitted on every training title."""
    model = train_model(_docs(spark, base_dir), smoothing)
    return model.class_table().select("label", "n_docs", "n_tokens", "log_prior")


def term_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    model = train_model(_docs(spark, base_dir))
    return (model.likelihoods()
            .select("label", "term", F.col("n").cast("bigint").alias("n"), "log_theta"))


def top_class_terms(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent terms of each class with their smoothed log likelihood."""
    model = train_model(_docs(spark, base_dir))
    lik = model.likelihoods().filter(F.col("n") > 0)
    return (top_k_per_group(lik, ["label"], [F.desc("n"), F.asc("term")], k,
                            salt_cols=["term"])
            .select("label", "rank", "term", F.col("n").cast("bigint").alias("n"),
                    "log_theta"))


def discriminative_terms(spark: SparkSession, base_dir: str, k: int = 25) -> DataFrame:
    """Terms favouring good (3) over bad (1) reviews and the reverse, by log odds."""
    model = train_model(_docs(spark, base_dir))
    lik = model.likelihoods()
    pivot = (lik.filter(F.col("label").isin(1.0, 3.0)).groupBy("term").agg(
        F.max(F.when(F.col("label") == 3.0, F.col("log_theta"))).alias("good"),
        F.max(F.when(F.col("label") == 1.0, F.col("log_theta"))).alias("bad"),
        F.max(F.when(F.col("label") == 3.0, F.col("n"))).alias("n_good"),
        F.max(F.when(F.col("label") == 1.0, F.col("n"))).alias("n_bad"))
        .filter(F.col("good").isNotNull() & F.col("bad").isNotNull())
        .withColumn("log_odds", F.col("good") - F.col("bad"))
        # rises with the log odds, and is equal for equal odds, which sums of logarithms are not
        .withColumn("ratio", (F.coalesce("n_good", F.lit(0)) + 1) / (F.coalesce("n_bad", F.lit(0)) + 1)))
    ranked = []
    for direction, order in (("good", F.desc("ratio")), ("bad", F.asc("ratio"))):
        top = top_k(pivot, [order, F.asc("term")], k)
        ranked.append(top.select(F.lit(direction).alias("direction"), "rank", "term",
                                 "log_odds", F.col("n_good").cast("bigint").alias("n_good"),
                                 F.col("n_bad").cast("bigint").alias("n_bad")))
    return ranked[0].unionByName(ranked[1])


def score_posts(model: NaiveBayesModel, spark: SparkSession, base_dir: str) -> DataFrame:
    """(post_id, prediction, score, scores) for every distinct post."""
    return model.score(_post_terms(spark, base_dir), ["post_id"])


def nb_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    model = train_model(_docs(spark, base_dir))
    return score_posts(model, spark, base_dir).select("post_id", "prediction", "score")


def class_posteriors(spark: SparkSession, base_dir: str) -> DataFrame:
    model = train_model(_docs(spark, base_dir))
    return posteriors(score_posts(model, spark, base_dir), model.labels, ["post_id"])


def prediction_report(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """One ``Result for '<text>': <label>`` line per post, also written to the text file ``path``."""
    model = train_model(_docs(spark, base_dir))
    posts = tables.unique_posts(spark, base_dir, ["post_id", "text"])
    scored = score_posts(model, spark, base_dir).select("post_id", "prediction")
    lines = stored(scored.join(posts, "post_id").select(
        "post_id", T.result_line(F.col("text"), F.col("prediction")).alias("line")), "result_lines")
    write_lines(lines, "post_id", path or f"{run_dir(spark, 'results')}/results.txt")
    return lines


#: The three phrases of the fixed report printed after training.
REPORT_PHRASES = ["the worst movie ever", "terrible boring but great on the other hand",
                  "pure awesome"]


def phrase_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the whole review file and label the three fixed phrases."""
    model = train_model(_docs(spark, base_dir))
    phrases = spark.createDataFrame(list(enumerate(REPORT_PHRASES, start=1)),
                                    "seq int, text string")
    docs = phrases.withColumn("tokens", T.tokens(F.col("text")))
    scored = model.score(doc_term_counts(docs, ["seq", "text"]), ["seq", "text"])
    return scored.select("seq", "text", "prediction",
                         T.result_line(F.col("text"), F.col("prediction")).alias("line"))


# -- held-out evaluation --------------------------------------------------------------------

def is_test(doc_id: F.Column, fold: int = 0) -> F.Column:
    """Held-out rows: doc_id mod 5 (non-negative) equals ``fold``."""
    return F.pmod(doc_id, F.lit(5)) == fold


def holdout_predictions(docs: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Train on doc_id mod 5 != 0 and predict every other row."""
    train = docs.filter(~is_test(F.col("doc_id")))
    test = docs.filter(is_test(F.col("doc_id")))
    model = train_model(train, smoothing)
    keys = DOC_KEY + ["doc_id", "label"]
    return model.score(doc_term_counts(test, keys), keys).select(
        *keys, "prediction", "score")


def classify_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: predict the class of every held-out review title."""
    return holdout_predictions(_docs(spark, base_dir))


def holdout_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    pred = classify_holdout(spark, base_dir)
    truth = pred.groupBy(F.col("label")).agg(F.count(F.lit(1)).alias("n_true"),
                                             F.count(F.when(F.col("prediction") == F.col("label"),
                                                            True)).alias("n_correct"))
    made = pred.groupBy(F.col("prediction").alias("label")).agg(
        F.count(F.lit(1)).alias("n_pred"))
    return (truth.join(made, "label", "full")
            .select("label", F.coalesce("n_true", F.lit(0)).alias("n_true"),
                    F.coalesce("n_pred", F.lit(0)).alias("n_pred"),
                    F.coalesce("n_correct", F.lit(0)).alias("n_correct"))
            .withColumn("precision", F.when(F.col("n_pred") > 0,
                                            F.col("n_correct") / F.col("n_pred")))
            .withColumn("recall", F.when(F.col("n_true") > 0,
                                         F.col("n_correct") / F.col("n_true"))))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return (classify_holdout(spark, base_dir).groupBy("label", "prediction")
            .agg(F.count(F.lit(1)).alias("n")))


def polarity_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of a bad-versus-good model on held-out bad and good reviews."""
    docs = _docs(spark, base_dir).filter(F.col("label").isin(1.0, 3.0))
    n_train = docs.filter(~is_test(F.col("doc_id"))).agg(F.count(F.lit(1))).scalar()
    pred = holdout_predictions(docs)
    return pred.agg(F.count(F.lit(1)).alias("n_test"),
                    F.count(F.when(F.col("prediction") == F.col("label"), True))
                    .alias("n_correct")).select(
        n_train.alias("n_train"), "n_test", "n_correct",
        F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test")).alias("accuracy"))


def lang_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language identification with the same classifier on shared documents."""
    langs = ["de", "en", "es", "fr"]
    label = F.coalesce(*[F.when(F.col("lang") == code, F.lit(float(i + 1)))
                         for i, code in enumerate(langs)])
    docs = (tables.read_table(spark, base_dir, "documents")
            .select("doc_id", "text", "lang").filter(F.col("lang").isin(*langs))
            .select("doc_id", label.alias("label"), T.post_tokens(F.col("text")).alias("tokens")))
    train = docs.filter(~is_test(F.col("doc_id")))
    test = docs.filter(is_test(F.col("doc_id")))
    model = train_model(train)
    keys = ["doc_id", "label"]
    return model.score(doc_term_counts(test, keys), keys).select(
        "doc_id", "label", "prediction", "score")
