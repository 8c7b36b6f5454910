"""Model jobs: storing and reusing the model, and held-out experiments.

Experiments that compare several models (folds, smoothing constants,
weighting schemes, text fields, token variants) fit all of them in one pass:
each training row is tagged with a ``variant`` and the class/term aggregation
groups by it.  Cross-validation goes further: counts are aggregated once per
fold and each fold's model is the sum of the *other* folds' counts, derived
from the small count table rather than by copying the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.functions import text as T
from filmtone.operators import features as FE
from filmtone.operators import model_store
from filmtone.operators.naive_bayes import (VARIANT, NaiveBayesModel, class_term_counts,
                                            doc_term_counts, weighted_class_term_counts)
from filmtone.operators.numbering import number_rows
from filmtone.operators.tokens import negate, stem_table
from filmtone.plans import training
from filmtone.session import run_dir, stored
from filmtone.sources import tables
from filmtone.sources.review_file import bad_lines, scan_reviews

DOC_KEY = FE.DOC_KEY
SMOOTHING_GRID = [0.1, 0.25, 0.5, 1.0, 2.0, 4.0]


# -- stored model ---------------------------------------------------------------------------

def train_and_store(spark: SparkSession, base_dir: str, folder: str) -> tuple[str, DataFrame]:
    """Read and validate the review file, fit the model and store it under ``folder``."""
    lines = tables.review_lines(spark, base_dir)
    docs = training._docs(spark, base_dir)
    model = training.train_model(docs)
    vocab = FE.number_terms(model.counts.where("term is not null").select("term"))  # not from the lines a second time
    version = model_store.save_model(model, vocab, folder,
                                     side_tables={"bad_lines": bad_lines(lines)})
    summary = lines.agg(F.count(F.lit(1)).alias("n_lines"))
    return version, summary


def model_train(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Fit the sentiment model and store it in ``folder``; one summary row of what was stored."""
    version, summary = train_and_store(spark, base_dir, folder or run_dir(spark, "model"))
    tables_of = {name: spark.read.parquet(f"{version}/{name}")
                 for name in ("classes", "term_counts", "vocabulary", "bad_lines")}
    return summary.select(
        "n_lines",
        tables_of["bad_lines"].agg(F.count(F.lit(1))).scalar().alias("n_bad"),
        tables_of["classes"].agg(F.sum("n_docs")).scalar().cast("bigint").alias("n_docs"),
        tables_of["classes"].agg(F.count(F.lit(1))).scalar().cast("int").alias("n_classes"),
        tables_of["vocabulary"].agg(F.count(F.lit(1))).scalar().alias("vocabulary_size"),
        tables_of["term_counts"].agg(F.count(F.lit(1))).scalar().alias("n_term_counts"))


def model_score_saved(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Score posts with the model stored in ``folder`` and store the labels beside it.

    Without a folder, a model is trained and stored first.
    """
    if folder is None:
        folder = run_dir(spark, "model")
        train_and_store(spark, base_dir, folder)
    model = model_store.load_model(spark, folder)
    posts = tables.post_documents(tables.unique_posts(spark, base_dir, ["post_id", "text"]))
    scored = model.score(doc_term_counts(posts, ["post_id"]), ["post_id"])
    out = f"{folder}/predictions"
    scored.select("post_id", "prediction", "score").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def model_increment(spark: SparkSession, base_dir: str, first_file: str | None = None
                    ) -> DataFrame:
    """Grow a stored model file by file by adding counts; equals training on all files."""
    folder = run_dir(spark, "increment")
    docs = training._docs(spark, base_dir)
    if first_file is None:
        first_file = docs.agg(F.min("file_name")).collect()[0][0]
    first = docs.filter(F.col("file_name") == first_file)
    state = {
        "counts": class_term_counts(first).drop(VARIANT),
        "files": first.select("file_name").distinct(),
        "vocabulary": FE.vocabulary(first),
    }
    version = _store_increment(spark, folder, state)
    version = merge_files(spark, folder, version, docs)
    counts = spark.read.parquet(f"{version}/counts").withColumn(VARIANT, F.lit(0))
    model = NaiveBayesModel(counts, 1.0, materialize=False)
    return model.class_table().select("label", "n_docs", "n_tokens", "log_prior")


def _store_increment(spark: SparkSession, folder: str, state: dict[str, DataFrame]) -> str:
    version = model_store.new_version(folder)
    for name, table in state.items():
        table.write.mode("overwrite").parquet(f"{version}/{name}")
    model_store.commit(spark, version)
    return version


def merge_files(spark: SparkSession, folder: str, version: str, docs: DataFrame) -> str:
    """Add the counts of files not merged yet; extend the vocabulary without renumbering."""
    counts = spark.read.parquet(f"{version}/counts")
    files = spark.read.parquet(f"{version}/files")
    vocab = spark.read.parquet(f"{version}/vocabulary")
    fresh = docs.join(files, "file_name", "left_anti")
    added = class_term_counts(fresh).drop(VARIANT)
    merged = (counts.unionByName(added).groupBy("label", "term")
              .agg(F.sum("n").alias("n")))
    new_terms = (fresh.select(F.explode("tokens").alias("term")).distinct()
                 .join(vocab, "term", "left_anti"))
    size = vocab.agg(F.count(F.lit(1))).scalar()
    extension = number_rows(new_terms, ["term"], "_rank").select(
        "term", (F.col("_rank") + size).cast("int").alias("term_id"))
    state = {"counts": merged,
             "files": files.unionByName(fresh.select("file_name").distinct()),
             "vocabulary": vocab.unionByName(extension)}
    return _store_increment(spark, folder, state)


def model_refresh(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Train with and without the newest review file and put the more accurate model into use.

    Both are judged on the same held-out reviews.  The chosen one becomes the newest version in
    ``folder``, where scoring jobs read it; until it is complete they keep the one before.
    """
    docs = training._docs(spark, base_dir)
    newest = docs.agg(F.max("file_name")).first()[0]
    names = {0: "previous", 1: "candidate"}
    older = F.col("file_name") != newest
    variants = F.when(older, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))
    train = docs.filter(~training.is_test(F.col("doc_id"))).withColumn(VARIANT, F.explode(variants))
    test = docs.filter(training.is_test(F.col("doc_id"))).withColumn(VARIANT, F.explode(F.array(F.lit(0), F.lit(1))))
    model = NaiveBayesModel(class_term_counts(train, variant_col=VARIANT), 1.0)
    keys = DOC_KEY + ["label"]
    n_train = model.class_table().groupBy(VARIANT).agg(F.sum("n_docs").alias("n_train"))
    correct = _accuracy(model.score(doc_term_counts(test, keys, keep_cols=[VARIANT]), keys, variant_col=VARIANT))
    judged = n_train.join(correct, VARIANT, "left").fillna(0).collect()  # two rows at most
    if judged:
        chosen = max(judged, key=lambda r: (r.n_correct, r.variant)).variant
        in_use = NaiveBayesModel(model.counts.filter(F.col(VARIANT) == chosen).withColumn(VARIANT, F.lit(0)), 1.0,
                                 materialize=False)
        model_store.save_model(in_use, FE.vocabulary(train.filter(F.col(VARIANT) == chosen)),
                               folder or run_dir(spark, "model"))
    return spark.createDataFrame(
        [(names[r.variant], r.n_train, r.n_test, r.n_correct, r.n_correct / r.n_test if r.n_test else None,
          r.variant == chosen) for r in judged],
        "model string, n_train long, n_test long, n_correct long, accuracy double, in_use boolean")


# -- held-out experiments -------------------------------------------------------------------

def _accuracy(pred: DataFrame) -> DataFrame:
    return pred.groupBy(VARIANT).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("prediction") == F.col("label"), True)).alias("n_correct"))


def _holdout(docs: DataFrame, variant_col: str, smoothing: float | dict = 1.0
             ) -> tuple[NaiveBayesModel, DataFrame]:
    train = docs.filter(~training.is_test(F.col("doc_id")))
    test = docs.filter(training.is_test(F.col("doc_id")))
    model = NaiveBayesModel(class_term_counts(train, variant_col=variant_col), smoothing)
    keys = DOC_KEY + ["label"]
    terms = doc_term_counts(test, keys, keep_cols=[variant_col])
    return model, model.score(terms, keys, variant_col=variant_col)


def fold_of(doc_id: Column, n_folds: int = 5) -> Column:
    """The fold that tests a document."""
    return F.pmod(doc_id, F.lit(n_folds)).cast("int")


def cross_fitted_model(docs: DataFrame, n_folds: int = 5) -> NaiveBayesModel:
    """A model per ``fold`` of the documents, trained on all other folds."""
    per_fold = class_term_counts(docs, variant_col="fold")
    folds = F.array(*[F.lit(f) for f in range(n_folds)])
    complement = (per_fold.select(F.explode(F.filter(folds, lambda f: f != F.col(VARIANT)))
                                  .alias("_f"), "label", "term", "n")
                  .groupBy(F.col("_f").alias(VARIANT), "label", "term")
                  .agg(F.sum("n").alias("n")))
    return NaiveBayesModel(complement, 1.0)


def fold_accuracy(spark: SparkSession, base_dir: str, n_folds: int = 5) -> DataFrame:
    """k-fold cross-validated accuracy; fold f tests doc_id mod k = f."""
    docs = training._docs(spark, base_dir).withColumn("fold", fold_of(F.col("doc_id"), n_folds))
    model = cross_fitted_model(docs, n_folds)
    keys = DOC_KEY + ["label"]
    scored = model.score(doc_term_counts(docs, keys, keep_cols=["fold"]), keys,
                         variant_col="fold")
    acc = _accuracy(scored)
    n_train = (model.class_table().groupBy(VARIANT)
               .agg(F.sum("n_docs").cast("bigint").alias("n_train")))
    grid = spark.range(n_folds).select(F.col("id").cast("int").alias(VARIANT))
    return (grid.join(n_train, VARIANT, "left").join(acc, VARIANT, "left")
            .select(F.col(VARIANT).alias("fold"),
                    F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
                    F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
                    F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"))
            .withColumn("accuracy", F.when(F.col("n_test") > 0,
                                           F.col("n_correct") / F.col("n_test"))))


LEARNING_GROUPS, LEARNING_STEPS = 16, [1, 2, 4, 8, 16]


def learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of models trained on 1 to 16 sixteenths of the training reviews.

    Shows whether more reviews would still help.  The reviews are counted once per sixteenth, and
    each step's model is the sum of its sixteenths.
    """
    docs = training._docs(spark, base_dir)
    group = F.pmod(F.floor(F.col("doc_id") / 5), F.lit(LEARNING_GROUPS)).cast("int")
    train = docs.filter(~training.is_test(F.col("doc_id"))).withColumn("group", group)
    steps = F.array(*map(F.lit, LEARNING_STEPS))
    counts = (class_term_counts(train, variant_col="group")
              .select(F.explode(F.filter(steps, lambda s: s > F.col(VARIANT))).alias("_step"), "label", "term", "n")
              .groupBy(F.col("_step").alias(VARIANT), "label", "term").agg(F.sum("n").alias("n")))
    model = NaiveBayesModel(counts, 1.0)
    test = docs.filter(training.is_test(F.col("doc_id"))).withColumn("step", F.explode(steps))
    keys = DOC_KEY + ["label"]
    scored = model.score(doc_term_counts(test, keys, keep_cols=["step"]), keys, variant_col="step")
    right, clear = F.col("prediction") == F.col("label"), F.col("label").isin(1.0, 3.0)
    tested = scored.groupBy(VARIANT).agg(
        F.count_if(right).alias("n_correct"), F.count(F.lit(1)).alias("n_test"),
        F.count_if(right & clear).alias("_clear_correct"), F.count_if(clear).alias("_clear"))
    n_train = model.class_table().groupBy(VARIANT).agg(F.sum("n_docs").alias("n_train"))
    terms = model.weights.groupBy(VARIANT).agg(F.count(F.lit(1)).alias("vocabulary_size"))
    grid = spark.createDataFrame([(step,) for step in LEARNING_STEPS], f"{VARIANT} int")
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return (grid.join(n_train, VARIANT, "left").join(terms, VARIANT, "left").join(tested, VARIANT, "left").fillna(0)
            .select(F.col(VARIANT).alias("step"), "n_train", "vocabulary_size", "n_correct",
                    share("n_correct", "n_test").alias("accuracy"), share("_clear_correct", "_clear").alias("good_bad_accuracy")))


def smoothing_search(spark: SparkSession, base_dir: str,
                     grid: list[float] | None = None) -> DataFrame:
    """Held-out accuracy for each smoothing constant; the best is flagged."""
    lambdas = grid or SMOOTHING_GRID
    docs = training._docs(spark, base_dir)
    train = docs.filter(~training.is_test(F.col("doc_id")))
    test = docs.filter(training.is_test(F.col("doc_id")))
    index = F.array(*[F.lit(i) for i in range(len(lambdas))])
    counts = (class_term_counts(train).drop(VARIANT)
              .withColumn(VARIANT, F.explode(index)))
    model = NaiveBayesModel(counts, {i: lam for i, lam in enumerate(lambdas)})
    keys = DOC_KEY + ["label"]
    terms = doc_term_counts(test, keys).withColumn(VARIANT, F.explode(index))
    acc = _accuracy(model.score(terms, keys, variant_col=VARIANT))
    n_test = test.agg(F.count(F.lit(1))).scalar()
    table = spark.createDataFrame(list(enumerate(lambdas)), f"{VARIANT} int, lambda double")
    ranked = table.join(acc.drop("n_test"), VARIANT, "left").select(
        "lambda", F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
        F.when(n_test > 0, F.coalesce("n_correct", F.lit(0)) / n_test).alias("accuracy"))
    best = ranked.orderBy(F.desc_nulls_last("accuracy"), F.asc("lambda")).limit(1).select(
        F.col("lambda").alias("_best"))
    return (ranked.join(best, F.col("lambda") == F.col("_best"), "left")
            .select("lambda", "n_correct", "accuracy",
                    F.col("_best").isNotNull().alias("best")))


def text_field_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy when the model reads the title, the body, or both."""
    reviews = tables.reviews(spark, base_dir)
    title = F.coalesce(F.col("title"), F.lit(""))
    body = F.coalesce(F.col("body"), F.lit(""))
    fields = F.array(
        F.struct(F.lit("title").alias("field"), title.alias("text")),
        F.struct(F.lit("body").alias("field"), body.alias("text")),
        F.struct(F.lit("both").alias("field"), F.concat(title, F.lit(" "), body).alias("text")))
    docs = (reviews.select(*DOC_KEY, F.col("review_id").alias("doc_id"), "label",
                           F.explode(fields).alias("_v"))
            .select(*DOC_KEY, "doc_id", "label", F.col("_v.field").alias("field"),
                    T.tokens(F.col("_v.text")).alias("tokens")))
    model, scored = _holdout(docs, "field")
    vocab = (model.counts.filter(F.col("term").isNotNull()).groupBy(VARIANT)
             .agg(F.count_distinct("term").alias("vocabulary_size")))
    return _variant_report(spark, scored, vocab, "field", ["title", "body", "both"],
                           docs.filter(training.is_test(F.col("doc_id"))))


def _variant_report(spark: SparkSession, scored: DataFrame, vocab: DataFrame, name: str,
                    variants: list[str], test_docs: DataFrame) -> DataFrame:
    acc = _accuracy(scored)
    n_test = (test_docs.filter(F.col(name) == variants[0])
              .agg(F.count(F.lit(1))).scalar())
    grid = spark.createDataFrame([(v,) for v in variants], f"{VARIANT} string")
    return (grid.join(vocab, VARIANT, "left").join(acc, VARIANT, "left")
            .select(F.col(VARIANT).alias(name),
                    F.coalesce("vocabulary_size", F.lit(0)).cast("bigint")
                    .alias("vocabulary_size"),
                    F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
                    F.when(n_test > 0, F.coalesce("n_correct", F.lit(0)) / n_test)
                    .alias("accuracy")))


def _train_test_terms(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    keys = DOC_KEY + ["doc_id", "label"]
    terms = doc_term_counts(docs, keys)
    test = training.is_test(F.col("doc_id"))
    return terms.filter(~test), terms.filter(test)


def weighting_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy with raw, binary, augmented and TF-IDF term weights."""
    docs = training._docs(spark, base_dir)
    train_docs = docs.filter(~training.is_test(F.col("doc_id")))
    train_terms, test_terms = _train_test_terms(docs)
    idf = FE.idf(train_docs).select("term", "idf")
    schemes = ["raw", "binary", "augmented", "tfidf"]

    def weighted(terms: DataFrame) -> DataFrame:
        max_tf = terms.groupBy(*DOC_KEY).agg(F.max("tf").alias("_max"))
        tf = F.col("tf").cast("double")
        options = F.array(
            F.struct(F.lit("raw").alias("s"), tf.alias("w")),
            F.struct(F.lit("binary").alias("s"), F.lit(1.0).alias("w")),
            F.struct(F.lit("augmented").alias("s"),
                     F.when(F.col("_max") > 0, F.lit(0.5) + F.lit(0.5) * tf / F.col("_max"))
                     .otherwise(F.lit(0.0)).alias("w")),
            F.struct(F.lit("tfidf").alias("s"),
                     (tf * F.coalesce(F.col("idf"), F.lit(0.0))).alias("w")))
        return (terms.join(max_tf, DOC_KEY).join(idf, "term", "left")
                .select(*DOC_KEY, "label", "term", F.explode(options).alias("_o"))
                .select(*DOC_KEY, "label", "term", F.col("_o.s").alias(VARIANT),
                        F.when(F.col("term").isNull(), F.lit(0.0))
                        .otherwise(F.col("_o.w")).alias("weight")))

    scheme_array = F.array(*[F.lit(s) for s in schemes])
    markers = train_docs.select("label", F.explode(scheme_array).alias(VARIANT))
    train_w = weighted(train_terms).filter(F.col("term").isNotNull())
    model = NaiveBayesModel(weighted_class_term_counts(train_w, markers, VARIANT), 1.0)
    keys = DOC_KEY + ["label"]
    scored = model.score(weighted(test_terms), keys, variant_col=VARIANT, weight_col="weight")
    acc = _accuracy(scored)
    grid = spark.createDataFrame([(s,) for s in schemes], f"{VARIANT} string")
    return (grid.join(acc, VARIANT, "left")
            .select(F.col(VARIANT).alias("scheme"),
                    F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
                    F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"))
            .withColumn("accuracy", F.when(F.col("n_test") > 0,
                                           F.col("n_correct") / F.col("n_test"))))


def stem_negate_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of base, stemmed, negation-marked and combined tokens."""
    docs = training._docs(spark, base_dir)
    keys = DOC_KEY + ["doc_id", "label"]
    token_sets = F.array(
        F.struct(F.lit("base").alias("v"), F.col("tokens").alias("t")),
        F.struct(F.lit("stem").alias("v"), F.col("tokens").alias("t")),
        F.struct(F.lit("negate").alias("v"), negate(F.col("tokens")).alias("t")),
        F.struct(F.lit("both").alias("v"), negate(F.col("tokens")).alias("t")))
    variants = (docs.select(*keys, F.explode(token_sets).alias("_s"))
                .select(*keys, F.col("_s.v").alias(VARIANT), F.col("_s.t").alias("tokens")))
    terms = doc_term_counts(variants, keys, keep_cols=[VARIANT])
    stems = stored(stem_table(terms.filter(F.col("term").isNotNull())), "stems")
    stemmed = F.col(VARIANT).isin("stem", "both")
    mapped = (terms.join(stems, "term", "left")
              .withColumn("term", F.when(stemmed, F.col("stem")).otherwise(F.col("term")))
              .groupBy(VARIANT, *keys, "term").agg(F.sum("tf").alias("tf")))
    test = training.is_test(F.col("doc_id"))
    train_terms = mapped.filter(~test & F.col("term").isNotNull()).withColumnRenamed(
        "tf", "weight")
    markers = variants.filter(~test).select(VARIANT, "label")
    model = NaiveBayesModel(weighted_class_term_counts(train_terms, markers, VARIANT), 1.0)
    scored = model.score(mapped.filter(test), DOC_KEY + ["label"], variant_col=VARIANT)
    vocab = (model.counts.filter(F.col("term").isNotNull()).groupBy(VARIANT)
             .agg(F.count_distinct("term").alias("vocabulary_size")))
    names = ["base", "stem", "negate", "both"]
    test_docs = variants.filter(test).withColumnRenamed(VARIANT, "variant_name")
    return _variant_report(spark, scored, vocab, "variant", names,
                           test_docs.withColumnRenamed("variant_name", "variant"))
