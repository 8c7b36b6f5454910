"""Corpus statistics and term features over tokenized documents.

Inputs are DataFrames with a ``tokens`` array column.  Documents are keyed by
``(file_name, line_no)``; ``doc_id`` may repeat.  All counts are hash
aggregates with map-side partial aggregation; tokens are de-duplicated per
document (``array_distinct``) before any shuffle that only needs presence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmtone.functions import text as T
from filmtone.operators.numbering import number_rows

DOC_KEY = ["file_name", "line_no"]


def with_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens`` (and keep the rest) using the title tokenizer."""
    return docs.withColumn("tokens", T.tokens(F.col(text_col)))


def distinct_terms(docs: DataFrame) -> DataFrame:
    """Each document's set of distinct tokens, sorted by code point."""
    terms = F.array_sort(F.array_distinct("tokens"))
    return docs.select(*DOC_KEY, "doc_id", terms.alias("terms"),
                       F.size(terms).alias("n_terms"))


def term_frequency(docs: DataFrame) -> DataFrame:
    """Raw count of each distinct token per document row; empty documents give no rows."""
    return (docs.select(*DOC_KEY, "doc_id", F.explode("tokens").alias("term"))
            .groupBy(*DOC_KEY, "doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))


def doc_count(docs: DataFrame, min_fraction: float = 0.05) -> DataFrame:
    """One row: number of document rows and the document-frequency threshold."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs")).withColumn(
        "threshold", F.col("n_docs").cast("double") * F.lit(float(min_fraction)))


def postings(docs: DataFrame) -> DataFrame:
    """Distinct (term, doc_id) pairs; rows sharing a doc_id merge."""
    return (docs.select(F.explode(F.array_distinct("tokens")).alias("term"), "doc_id")
            .distinct())


def doc_frequency(docs: DataFrame) -> DataFrame:
    """Number of distinct doc ids containing each term."""
    return postings(docs).groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def number_terms(terms: DataFrame) -> DataFrame:
    """Every distinct ``term`` with a dense 0-based index in code-point order."""
    return number_rows(terms.distinct(), ["term"], "term_id").select(
        "term", F.col("term_id").cast("int").alias("term_id"))


def vocabulary(docs: DataFrame) -> DataFrame:
    """Every term of the documents with a dense 0-based index in code-point order."""
    return number_terms(docs.select(F.explode("tokens").alias("term")))


def frequent_terms(docs: DataFrame, min_fraction: float = 0.05) -> DataFrame:
    """Terms whose document frequency is strictly above ``min_fraction`` of the rows."""
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    return (doc_frequency(docs)
            .filter(F.col("df").cast("double") > n_docs.cast("double") * F.lit(float(min_fraction)))
            .select("term", "df", n_docs.alias("n_docs")))


def idf(docs: DataFrame, min_fraction: float = 0.05) -> DataFrame:
    """Base-10 inverse document frequency of the frequent terms, unsmoothed."""
    return (frequent_terms(docs, min_fraction)
            .select("term", "df", F.log10(F.col("n_docs") / F.col("df")).alias("idf")))


def tfidf(docs: DataFrame, min_fraction: float = 0.05) -> DataFrame:
    """tf * idf for terms that have an IDF; other terms are dropped."""
    weights = idf(docs, min_fraction).select("term", "idf")
    return (term_frequency(docs).join(weights, "term")
            .select(*DOC_KEY, "term", (F.col("tf") * F.col("idf")).alias("weight")))


def tf_binary(docs: DataFrame) -> DataFrame:
    """Weight 1.0 for every distinct term of a document."""
    return (docs.select(*DOC_KEY, F.explode(F.array_distinct("tokens")).alias("term"))
            .select(*DOC_KEY, "term", F.lit(1.0).alias("weight")))


def tf_augmented(docs: DataFrame) -> DataFrame:
    """0.5 + 0.5 * tf / (largest tf in the same document row)."""
    tf = term_frequency(docs)
    per_doc = Window.partitionBy(*DOC_KEY)
    return tf.select(*DOC_KEY, "term", (F.lit(0.5) + F.lit(0.5) * F.col("tf")
                                        / F.max("tf").over(per_doc)).alias("weight"))


def vectorize(doc_terms: DataFrame, vocab: DataFrame, key_cols: list[str]) -> DataFrame:
    """Known terms of each document as (keys, term_id, tf); unknown terms dropped."""
    return (doc_terms.join(vocab, "term")
            .select(*key_cols, "term_id", "tf"))


def unknown_terms(doc_terms: DataFrame, vocab: DataFrame, key_cols: list[str]) -> DataFrame:
    """Distinct terms of each document that the vocabulary lacks, with their counts."""
    return (doc_terms.filter(F.col("term").isNotNull())
            .join(vocab.select("term"), "term", "left_anti")
            .select(*key_cols, "term", "tf"))


def labeled_examples(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Sparse term-count vector and label per document row, indices ascending.

    The per-document list is built from that document's own distinct terms,
    so its size is bounded by the document, not the corpus.
    """
    size = vocab.agg(F.count(F.lit(1)).cast("int")).scalar()
    tf = term_frequency(docs).join(vocab, "term")
    vectors = (tf.groupBy(*DOC_KEY)
               .agg(F.array_sort(F.collect_list(F.struct(
                   "term_id", F.col("tf").cast("double").alias("value")))).alias("_v")))
    return (docs.select(*DOC_KEY, "doc_id", "label")
            .join(vectors, DOC_KEY, "left")
            .select(*DOC_KEY, "doc_id", "label", size.alias("size"),
                    F.coalesce(F.col("_v.term_id"), F.array().cast("array<int>"))
                    .alias("indices"),
                    F.coalesce(F.col("_v.value"), F.array().cast("array<double>"))
                    .alias("values")))
