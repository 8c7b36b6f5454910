"""Jobs that question the training data and the choice of the classifier."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.operators.features import DOC_KEY
from filmtone.operators.naive_bayes import doc_term_counts, probabilities
from filmtone.plans import experiments, training
from filmtone.session import stored

#: Probabilities that differ by less are equal but for rounding.
ROUNDING = 1e-9
#: A term that no title has.  All documents get it, so that there is a vocabulary even without any token.
_EVERYWHERE = " "


def contradicted_labels(docs: DataFrame) -> DataFrame:
    """Documents whose label a model that hasn't seen them contradicts, with the label it suggests.

    A class comes into question for a document if it is at least as likely as it is, on average, for
    the documents labelled so.  Thus classes that the model is never sure of can be suggested too.
    """
    docs = docs.withColumn("fold", experiments.fold_of(F.col("doc_id")))
    model = experiments.cross_fitted_model(docs)
    keys = [*DOC_KEY, "doc_id", "label"]
    scored = model.score(doc_term_counts(docs, keys, keep_cols=["fold"]), keys, variant_col="fold")
    judged = stored(scored.select(*keys, probabilities(F.col("scores")).alias("p")), "judged_labels")
    if not model.labels:
        return judged.select(*keys, *[F.lit(0.0).alias(c) for c in ("suggested", "p_label", "p_suggested")])
    p = {label: F.coalesce(F.get("p", F.lit(i)), F.lit(0.0)) for i, label in enumerate(model.labels)}
    usual = judged.agg(*[F.avg(F.when(F.col("label") == label, p[label])).alias(f"usual_{i}") for i, label in enumerate(p)])
    possible = F.array(*[F.when((p[label] > 0) & (p[label] >= F.col(f"usual_{i}") - ROUNDING),
                                F.struct(F.round(p[label], 9).alias("_p"), F.lit(-label).alias("least"), p[label].alias("p")))
                         for i, label in enumerate(p)])
    own = F.coalesce(*[F.when(F.col("label") == label, p[label]) for label in p])
    return (judged.crossJoin(F.broadcast(usual))  # one row
            .select(*keys, own.alias("p_label"), F.array_max(possible).alias("best"))
            .select(*keys, (-F.col("best.least")).alias("suggested"), "p_label", F.col("best.p").alias("p_suggested"))
            .where("suggested <> label"))


def suspect_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated reviews whose stars contradict their title, to check or drop before training."""
    docs = training._docs(spark, base_dir).where(F.col("label").isin(1.0, 2.0, 3.0))
    return contradicted_labels(docs).select(*DOC_KEY, "doc_id", "label", "suggested", "p_label", "p_suggested")


def _quality(scored: DataFrame, labels: list[float]) -> DataFrame:
    """Hits and mean log loss of test rows (label, scores), the scores in the order of ``labels``."""
    place = F.array_position(F.array(*map(F.lit, labels)).cast("array<double>"), F.col("label"))
    best = F.array_max("scores")
    total = F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - best))
    loss = F.when(place > 0, F.ln(total) + best - F.get("scores", (place - 1).cast("int")))
    return scored.agg(F.count(F.lit(1)).alias("n_test"),
                      F.count_if(F.array_position("scores", best) == place).alias("n_correct"), F.avg(loss).alias("log_loss"))


def compare_classifiers(docs: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Held-out quality of Naive Bayes and of multinomial logistic regression on the same rows and terms.

    The linear model's weights are held by Spark's driver: one number per term and class.
    """
    train, test = docs.where(~training.is_test(F.col("doc_id"))), docs.where(training.is_test(F.col("doc_id")))
    bayes = training.train_model(train)
    labels, keys = bayes.labels, [*DOC_KEY, "label"]
    results = {"bayes": bayes.score(doc_term_counts(test, keys), keys).select("label", "scores")}
    if len(labels) > 1:
        marked = lambda rows: rows.select("label", F.array_append("tokens", F.lit(_EVERYWHERE)).alias("tokens"))
        place = F.array_position(F.array(*map(F.lit, labels)), F.col("label")) - 1
        terms = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=(1 << 31) - 1).fit(marked(train))
        examples = stored(terms.transform(marked(train)).select(place.cast("double").alias("class"), "features"), "examples")
        linear = LogisticRegression(labelCol="class", family="multinomial", regParam=penalty, standardization=False,
                                    maxIter=500, tol=1e-8).fit(examples)
        results["linear"] = linear.transform(terms.transform(marked(test))).select(
            "label", vector_to_array("rawPrediction").alias("scores"))
    else:  # nothing to tell apart
        results["linear"] = test.select("label", F.array(F.lit(0.0)).alias("scores"))
    n_train = train.agg(F.count(F.lit(1)).alias("n_train")).where("n_train > 0")
    rows = [n_train.crossJoin(_quality(scored, labels)).select(F.lit(name).alias("model"), "*")  # one row each
            for name, scored in results.items()]
    return rows[0].unionByName(rows[1]).select(
        "model", "n_train", "n_test", "n_correct",
        F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test")).alias("accuracy"), "log_loss")


def linear_vs_bayes(spark: SparkSession, base_dir: str, penalty: float = 0.001) -> DataFrame:
    """Whether a linear model would predict held-out review titles better than Naive Bayes."""
    return compare_classifiers(training._docs(spark, base_dir), penalty)
