"""A corpus of reviews kept up to date page by page.

The store has two tables, split into buckets by url: ``reviews``, and ``pages``,
which remembers the latest good fetch of every url, also of pages that hold no
review any more.  A merge writes the buckets that it touches as a new version,
which counts once its marker is written; all other buckets stay where they are.
So a stopped merge changes nothing, and an old or repeated batch has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmtone.operators.model_store import commit, committed_versions, new_version, subfolders

#: Parts of the store.  A merge rewrites those that it touches, so large stores want more.
BUCKETS = 64
PAGES = "url string, fetched_at timestamp, page_id long"


def _folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """The newest version's folder of every bucket."""
    newest = {}
    for version in committed_versions(spark, folder):
        for bucket in subfolders(spark, f"{folder}/{version}/pages"):
            newest[bucket] = f"{folder}/{version}"
    return newest


def stored_table(spark: SparkSession, folder: str, table: str, schema: str | StructType,
                 buckets: set[str] | None = None) -> DataFrame:
    """The table ``pages`` or ``reviews`` as it is now, or some ``buckets`` of it; empty before the first merge."""
    held = {}
    for bucket, version in _folders(spark, folder).items():
        if buckets is None or bucket in buckets:
            held.setdefault(version, []).append(bucket)
    paths = [f"{version}/{table}/{bucket}" for version, wanted in held.items()
             for bucket in sorted({*wanted} & {*subfolders(spark, f"{version}/{table}")})]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_pages(folder: str, pages: DataFrame, reviews: DataFrame) -> None:
    """Bring in a batch: ``pages`` (url, fetched_at, page_id), one row per url, and their ``reviews`` (url, ...).

    A page replaces all reviews of its url if it was fetched later than the one known, ties
    by ``page_id``.
    """
    spark, bucket = pages.sparkSession, F.pmod(F.xxhash64("url"), F.lit(BUCKETS)).cast("int")
    before = stored_table(spark, folder, "pages", PAGES).select("url", F.struct("fetched_at", "page_id").alias("before"))
    pages = pages.select("url", "fetched_at", "page_id").join(before, "url", "left").where(
        F.col("before").isNull() | (F.struct("fetched_at", "page_id") > F.col("before"))).drop("before")
    version = new_version(folder)
    pages.write.parquet(f"{version}/newer")
    newer = spark.read.schema(PAGES).parquet(f"{version}/newer")
    touched = {f"bucket={row[0]}" for row in newer.select(bucket).distinct().collect()}  # BUCKETS at most
    if not touched:
        return
    batch = {"pages": newer, "reviews": reviews.join(newer.select("url"), "url", "left_semi")}
    for name, new in batch.items():
        kept = stored_table(spark, folder, name, new.schema, touched).join(newer.select("url"), "url", "left_anti")
        (new.unionByName(kept).withColumn("bucket", bucket).repartition("bucket")
         .write.partitionBy("bucket").parquet(f"{version}/{name}"))
    commit(spark, version)
