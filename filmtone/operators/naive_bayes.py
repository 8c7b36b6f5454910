"""Multinomial Naive Bayes held as tables.

Training is one aggregation: every document contributes its tokens plus one
marker row (``term`` null), grouped by ``(variant, label, term)``.  The marker
rows count documents per class, the others count term occurrences per class.
Map-side partial aggregation absorbs frequent words, so no single task sees a
hot term's raw rows.

``variant`` lets one pass fit several models side by side (cross-validation
folds, smoothing constants, text fields, token variants); a plain model uses a
single variant.

Scoring never builds documents x classes pairs.  With ``lambda`` the smoothing,
``n_c``/``T_c`` documents/tokens of class c, ``T_ct`` the count of term t in c
and V the vocabulary size::

    score(c) = ln((n_c + l) / (N + K l))
             + sum over known terms of tf * ln((T_ct + l) / l)
             + L * ln(l / (T_c + V l))

where L is the number of known tokens.  The first and last parts are per-class
constants, kept as a table with one row per variant; the middle part is one left join of the document's term counts with a
one-row-per-term weight table followed by a per-document aggregate holding one
sum column per class.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmtone.session import ensure_checkpoint_dir, stored

VARIANT = "variant"


def _variant_col(df: DataFrame, variant_col: str | None) -> DataFrame:
    if variant_col is None:
        return df.withColumn(VARIANT, F.lit(0))
    if variant_col != VARIANT:
        return df.withColumnRenamed(variant_col, VARIANT)
    return df


def class_term_counts(docs: DataFrame, tokens_col: str = "tokens", label_col: str = "label",
                      variant_col: str | None = None) -> DataFrame:
    """Counts per (variant, label, term); rows with a null term count documents.

    ``docs`` holds one row per training document with a token array.
    """
    docs = _variant_col(docs, variant_col)
    marked = F.concat(F.col(tokens_col), F.array(F.lit(None).cast("string")))
    return (docs.select(VARIANT, F.col(label_col).cast("double").alias("label"),
                        F.explode(marked).alias("term"))
            .groupBy(VARIANT, "label", "term")
            .agg(F.count(F.lit(1)).cast("double").alias("n")))


def weighted_class_term_counts(doc_weights: DataFrame, docs: DataFrame,
                               variant_col: str | None = None) -> DataFrame:
    """Like :func:`class_term_counts` but summing per-document term weights.

    ``doc_weights`` has (variant, label, term, weight), one row per document
    and distinct term; ``docs`` has (variant, label), one row per document.
    """
    doc_weights = _variant_col(doc_weights, variant_col)
    docs = _variant_col(docs, variant_col)
    terms = doc_weights.select(VARIANT, F.col("label").cast("double").alias("label"),
                               "term", F.col("weight").cast("double").alias("n"))
    markers = docs.select(VARIANT, F.col("label").cast("double").alias("label"),
                          F.lit(None).cast("string").alias("term"),
                          F.lit(1.0).alias("n"))
    return (terms.unionByName(markers)
            .groupBy(VARIANT, "label", "term").agg(F.sum("n").alias("n")))


class NaiveBayesModel:
    """A fitted model: the class/term count table and what follows from it.

    ``smoothing`` is one number, or one per variant.  ``counts`` is
    checkpointed, so scoring, likelihoods and storage all read the same
    materialized table instead of re-reading the corpus.
    """

    def __init__(self, counts: DataFrame, smoothing: float | dict = 1.0,
                 materialize: bool = True):
        if materialize:
            ensure_checkpoint_dir(counts.sparkSession)
            counts = counts.checkpoint(eager=True)
        self.counts = counts
        self.smoothing = smoothing

    def _lambda(self) -> Column:
        if not isinstance(self.smoothing, dict):
            return F.lit(float(self.smoothing))
        pairs = [F.lit(x) for variant, lam in self.smoothing.items() for x in (variant, float(lam))]
        return F.try_element_at(F.create_map(*pairs), F.col(VARIANT))

    @cached_property
    def labels(self) -> list[float]:
        """The distinct labels, ascending; each is a column of the weight table."""
        return sorted(r[0] for r in self.counts.select("label").distinct().collect())

    # -- tables -------------------------------------------------------------------------

    def class_table(self) -> DataFrame:
        """One row per variant and class: its counts, smoothing and log constants.

        ``log_unseen`` is the log likelihood of a term the class never had; it
        is 0 where no class has any term.
        """
        is_term = F.col("term").isNotNull()
        classes = self.counts.groupBy(VARIANT, "label").agg(
            F.coalesce(F.sum(F.when(~is_term, F.col("n"))), F.lit(0.0)).alias("n_docs"),
            F.coalesce(F.sum(F.when(is_term, F.col("n"))), F.lit(0.0)).alias("n_tokens"))
        totals = classes.groupBy(VARIANT).agg(F.sum("n_docs").alias("_docs"),
                                              F.count(F.lit(1)).alias("_classes"))
        terms = (self.counts.filter(is_term).select(VARIANT, "term").distinct()
                 .groupBy(VARIANT).agg(F.count(F.lit(1)).alias("_terms")))
        # one row per variant
        table = (classes.join(F.broadcast(totals), VARIANT)
                 .join(F.broadcast(terms), VARIANT, "left").withColumn("smoothing", self._lambda()))
        lam = F.col("smoothing")
        return table.select(
            VARIANT, "label", F.col("n_docs").cast("bigint").alias("n_docs"),
            F.col("n_tokens").cast("bigint").alias("n_tokens"), "smoothing",
            F.ln((F.col("n_docs") + lam) / (F.col("_docs") + F.col("_classes") * lam)).alias("log_prior"),
            F.coalesce(F.ln(lam / (F.col("n_tokens") + F.col("_terms") * lam)), F.lit(0.0))
            .alias("log_unseen"))

    @cached_property
    def constants(self) -> DataFrame:
        """One row per variant: ``prior_i`` and ``unseen_i`` of every label."""
        of_label = [F.max(F.when(F.col("label") == F.lit(lab), F.col(f"log_{name}"))).alias(f"{name}_{i}")
                    for i, lab in enumerate(self.labels) for name in ("prior", "unseen")]
        return stored(self.class_table().groupBy(VARIANT).agg(F.count(F.lit(1)).alias("n_classes"), *of_label),
                      "class_constants")

    @cached_property
    def weights(self) -> DataFrame:
        """One row per (variant, vocabulary term): ``n_i`` counts and ``w_i`` log weights.

        The table is written out.  Joined while still being aggregated by term,
        it would keep Spark from splitting the rows of a frequent word.
        """
        lam = self._lambda()
        sums = [F.sum(F.when(F.col("label") == F.lit(lab), F.col("n"))).alias(f"n_{i}")
                for i, lab in enumerate(self.labels)]
        table = (self.counts.filter(F.col("term").isNotNull())
                 .groupBy(VARIANT, "term").agg(F.lit(True).alias("known"), *sums))
        logs = {f"w_{i}": F.coalesce(F.ln((F.col(f"n_{i}") + lam) / lam), F.lit(0.0))
                for i in range(len(self.labels))}
        return stored(table.withColumns(logs) if logs else table, "term_weights")

    def likelihoods(self) -> DataFrame:
        """(variant, label, term, n, log_theta) for every class and vocabulary term."""
        weights = self.weights.join(F.broadcast(self.constants), VARIANT)
        entries = [F.struct(F.lit(lab).alias("label"),
                            F.coalesce(F.col(f"n_{i}"), F.lit(0.0)).alias("n"),
                            (F.col(f"w_{i}") + F.col(f"unseen_{i}")).alias("log_theta"))
                   for i, lab in enumerate(self.labels)]
        if not entries:
            return self.counts.select(VARIANT, "label", "term", "n", F.col("n").alias("log_theta"))
        return (weights.select(VARIANT, "term", F.explode(F.array(*entries)).alias("e"))
                .filter(F.col("e.log_theta").isNotNull())
                .select(VARIANT, F.col("e.label").alias("label"), "term",
                        F.col("e.n").alias("n"), F.col("e.log_theta").alias("log_theta")))

    # -- scoring ------------------------------------------------------------------------

    def score(self, doc_terms: DataFrame, key_cols: list[str],
              variant_col: str | None = None, weight_col: str = "tf") -> DataFrame:
        """Score documents given as term-count rows.

        ``doc_terms`` has the key columns, ``term`` and ``weight_col`` (the
        count), one row per document and distinct term; a document without
        terms needs one row with a null term so that it is still scored.
        Returns the keys, ``variant``, ``scores`` (aligned with ``labels``),
        ``prediction`` (ties to the lowest label) and ``score``.
        """
        doc_terms = _variant_col(doc_terms, variant_col)
        places = range(len(self.labels))
        weights = self.weights.select(VARIANT, "term", "known", *[f"w_{i}" for i in places])
        joined = doc_terms.join(weights, [VARIANT, "term"], "left")
        tf = F.col(weight_col).cast("double")
        sums = [F.sum(F.coalesce(tf * F.col(f"w_{i}"), F.lit(0.0))).alias(f"_sum_{i}") for i in places]
        known = F.sum(F.when(F.col("known"), tf).otherwise(F.lit(0.0))).alias("_known")
        summed = (joined.groupBy(VARIANT, *key_cols).agg(known, *sums)
                  .join(F.broadcast(self.constants), VARIANT, "left"))
        scores = [F.col(f"prior_{i}") + F.col("_known") * F.col(f"unseen_{i}") + F.col(f"_sum_{i}")
                  for i in places]
        scored = summed.select(VARIANT, *key_cols, F.array(*scores).cast("array<double>").alias("scores"))
        return with_prediction(scored, self.labels)


def with_prediction(scored: DataFrame, labels: list[float]) -> DataFrame:
    """Add ``score`` (the best) and ``prediction`` (its label, ties to the lowest)."""
    items = [F.get(F.col("scores"), i) for i in range(len(labels))]
    if not items:
        nothing = F.lit(None).cast("double")
        return scored.withColumn("score", nothing).withColumn("prediction", nothing)
    best = F.greatest(*items) if len(items) > 1 else items[0]
    pick = F.coalesce(*[F.when(item == F.col("score"), F.lit(lab))
                        for item, lab in zip(items, labels)])
    return scored.withColumn("score", best).withColumn("prediction", pick)


def probabilities(scores: Column) -> Column:
    """Scores as probabilities that sum to 1; 0 for classes without a score."""
    chances = F.transform(scores, lambda s: F.coalesce(F.exp(s - F.array_max(scores)), F.lit(0.0)))
    return F.transform(chances, lambda p: p / F.aggregate(chances, F.lit(0.0), lambda total, x: total + x))


def posteriors(scored: DataFrame, labels: list[float], key_cols: list[str]) -> DataFrame:
    """Normalized class probabilities from score arrays, one row per key and class."""
    best = F.col("score")
    exps = F.transform(F.col("scores"), lambda s: F.exp(s - best))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    entries = F.arrays_zip(F.array(*[F.lit(lab) for lab in labels]).cast("array<double>").alias("label"),
                           exps.alias("p"))
    return (scored.select(*key_cols, total.alias("_total"),
                          F.explode(entries).alias("e"))
            .filter(F.col("e.p").isNotNull())
            .select(*key_cols, F.col("e.label").alias("label"),
                    (F.col("e.p") / F.col("_total")).alias("probability")))


def doc_term_counts(docs: DataFrame, key_cols: Iterable[str], tokens_col: str = "tokens",
                    keep_cols: Iterable[str] = ()) -> DataFrame:
    """Term counts per document: keys, kept columns, ``term`` and ``tf``.

    A document without tokens keeps one row with a null term and ``tf`` 0, so
    left joins downstream still see it.
    """
    keys = list(key_cols) + list(keep_cols)
    return (docs.select(*keys, F.explode_outer(F.col(tokens_col)).alias("term"))
            .groupBy(*keys, "term").agg(F.count("term").alias("tf")))


def row_term_counts(docs: DataFrame, key_cols: Iterable[str], tokens_col: str = "tokens") -> DataFrame:
    """:func:`doc_term_counts` of documents that have one row each.

    Terms are counted within the row, so no task holds or sorts the terms of all its documents.
    """
    def once(name: str, value: Column) -> Column:
        # An outer generator keeps the optimizer from computing the array again for each of its items.
        return F.explode_outer(F.array(value)).alias(name)

    keys, size = list(key_cols), F.size("_terms")
    begins = lambda i: (i == 0) | (F.get("_terms", i) != F.get("_terms", i - 1))
    starts = F.when(size > 0, F.filter(F.sequence(F.lit(0), size - 1), begins))
    counts = F.transform("_starts", lambda at, i: F.struct(
        F.get("_terms", at).alias("term"), (F.coalesce(F.get("_starts", i + 1), size) - at).cast("bigint").alias("tf")))
    return (docs.select(*keys, once("_terms", F.sort_array(tokens_col))).select(*keys, "_terms", once("_starts", starts))
            .select(*keys, F.inline_outer(counts).alias("term", "tf")).withColumn("tf", F.coalesce("tf", F.lit(0).cast("bigint"))))
