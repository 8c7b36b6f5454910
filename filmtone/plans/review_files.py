"""Jobs that combine the review files of several crawl runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.operators.numbering import number_rows
from filmtone.plans.corpus import write_review_file
from filmtone.session import run_dir, stored
from filmtone.sources import tables
from filmtone.sources.review_file import bad_lines, scan_reviews


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Every different review (movie, title and body) once, as it came first, under a new dense id.

    Ids follow file name and line, so a file that sorts last changes no id given before.
    ``n_rows`` counts the rows of each review.
    """
    first = F.min_by(F.struct("file_name", "line_no", "url", "rating", "label"), F.struct("file_name", "line_no"))
    found = reviews.groupBy("item_id", "title", "body").agg(first.alias("r"), F.count(F.lit(1)).alias("n_rows"))
    return number_rows(found.select("r.*", "item_id", "title", "body", "n_rows"), ["file_name", "line_no"], "review_id").select(
        "review_id", "item_id", "url", "rating", "label", "title", "body", "n_rows")


def review_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose review (movie, title and body) is also there under a smaller id, ``first_id``."""
    rows = scan_reviews(tables.review_lines(spark, base_dir)).select(
        "file_name", "line_no", "review_id", "item_id", F.sha2(F.to_json(F.array(*[
            F.coalesce(c, F.lit("")) for c in ("item_id", "title", "body")])), 256).alias("same"))
    first = stored(rows.groupBy("same").agg(F.min("review_id").alias("first_id"), F.max("review_id").alias("_last"))
                   .where("first_id < _last").drop("_last"), "first_reviews")
    return (rows.join(first, "same").where("review_id > first_id")
            .select("file_name", "line_no", "review_id", "item_id", "first_id"))


def training_lines(reviews: DataFrame) -> DataFrame:
    """(line_no, line) of the review file; whole labels are written without decimals."""
    quoted = lambda name: F.concat(F.lit('"'), F.coalesce(name, F.lit("")), F.lit('"'))
    whole = F.col("label").cast("bigint")
    label = F.when(F.col("label") == whole, whole.cast("string")).otherwise(F.col("label").cast("string"))
    return reviews.select((F.col("review_id") + 1).alias("line_no"), F.concat_ws(
        ";", "review_id", quoted("item_id"), quoted("url"), F.coalesce(F.col("rating").cast("string"), F.lit("")), label,
        quoted("title"), quoted("body")).alias("line"))


def merge_review_files(spark: SparkSession, base_dir: str, folder: str | None = None, when: dt.datetime | None = None
                       ) -> DataFrame:
    """Write one training file that holds every review of all crawl runs once.

    Movies listed twice and repeated crawls save the same review under several ids, and a model
    would count it each time.  Lines that cannot be read go to the table ``bad_lines`` beside the file.
    """
    lines, folder = tables.review_lines(spark, base_dir), folder or run_dir(spark, "merged_reviews")
    merged = distinct_reviews(scan_reviews(lines))
    bad_lines(lines).write.mode("overwrite").parquet(f"{folder}/bad_lines")
    write_review_file(training_lines(merged), folder, when)
    return merged
