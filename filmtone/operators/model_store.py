"""Storing a fitted model as Parquet tables, with all-or-nothing replacement.

A model folder holds versions ``version=<time>-<id>/`` with the tables
``classes``, ``term_counts``, ``vocabulary`` (and any side tables).  A version
becomes visible only when its ``_COMMITTED`` marker is written, after every
table is complete; readers take the newest committed version.  A job stopped
half-way therefore leaves the previous model in place, and a rerun simply
commits a new, identical version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.operators.naive_bayes import VARIANT, NaiveBayesModel

COMMIT_MARKER = "_COMMITTED"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in ``folder``; none if it is not there."""
    fs, root = file_system(spark, folder)
    return [x.getPath().getName() for x in fs.listStatus(root) if x.isDirectory()] if fs.exists(root) else []


def new_version(folder: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{folder.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, version: str) -> None:
    fs, path = file_system(spark, f"{version}/{COMMIT_MARKER}")
    fs.create(path, True).close()


def committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the committed versions under ``folder``, oldest first."""
    fs, root = file_system(spark, folder)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(),
                                                                   COMMIT_MARKER)
        if name.startswith("version=") and fs.exists(marker):
            names.append(name)
    return sorted(names)


def latest_version(spark: SparkSession, folder: str) -> str:
    names = committed_versions(spark, folder)
    if not names:
        raise FileNotFoundError(f"no committed version under {folder}")
    return f"{folder.rstrip('/')}/{names[-1]}"


def save_model(model: NaiveBayesModel, vocabulary: DataFrame, folder: str,
               side_tables: dict[str, DataFrame] | None = None) -> str:
    """Write the model's tables as a new version and commit it; returns the version path."""
    spark = vocabulary.sparkSession
    version = new_version(folder)
    (model.class_table().select("label", "n_docs", "n_tokens", "log_prior", "smoothing")
     .write.mode("overwrite").parquet(f"{version}/classes"))
    (model.counts.filter(F.col("term").isNotNull() & (F.col("n") > 0))
     .select("label", "term", F.col("n").cast("bigint").alias("n"))
     .write.mode("overwrite").parquet(f"{version}/term_counts"))
    vocabulary.select("term", "term_id").write.mode("overwrite").parquet(f"{version}/vocabulary")
    for name, table in (side_tables or {}).items():
        table.write.mode("overwrite").parquet(f"{version}/{name}")
    commit(spark, version)
    return version


def load_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    version = latest_version(spark, folder)
    return {name: spark.read.parquet(f"{version}/{name}")
            for name in ("classes", "term_counts", "vocabulary")}


def load_model(spark: SparkSession, folder: str) -> NaiveBayesModel:
    """Rebuild the model from its stored tables, without retraining."""
    stored = load_tables(spark, folder)
    classes = stored["classes"]
    lam = classes.agg(F.coalesce(F.max("smoothing"), F.lit(1.0))).collect()[0][0]
    markers = classes.select(F.lit(0).alias(VARIANT), "label",
                             F.lit(None).cast("string").alias("term"),
                             F.col("n_docs").cast("double").alias("n"))
    # a class without tokens still has its row through the marker
    terms = stored["term_counts"].select(F.lit(0).alias(VARIANT), "label", "term",
                                         F.col("n").cast("double").alias("n"))
    return NaiveBayesModel(markers.unionByName(terms), lam, materialize=False)
