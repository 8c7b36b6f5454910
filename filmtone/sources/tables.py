"""Readers for the stored tables the jobs start from.

Every table is one Parquet dataset ``<base_dir>/<name>.parquet``.  Readers
select only the columns a job needs, so the scan's ``ReadSchema`` stays narrow,
and filters written after them are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.functions import text as T
from filmtone.sources.review_file import scan_reviews, training_documents


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def review_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_lines").select("file_name", "line_no", "line")


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good review records of the review file; bad lines are set aside."""
    return scan_reviews(review_lines(spark, base_dir))


def labelled_documents(spark: SparkSession, base_dir: str, text_col: str = "title"
                       ) -> DataFrame:
    """Training documents (file_name, line_no, doc_id, text, label, tokens)."""
    docs = training_documents(reviews(spark, base_dir), text_col)
    return docs.withColumn("tokens", T.tokens(F.col("text")))


def unique_posts(spark: SparkSession, base_dir: str, columns: list[str] | None = None
                 ) -> DataFrame:
    """One row per post_id: its earliest delivered copy.

    Copies of a post agree on everything but ``received_at``, so the earliest
    copy is found with a ``min_by`` aggregate (partial aggregation, no sort).
    """
    cols = columns or ["post_id", "created_at", "received_at", "user_id", "lang", "text",
                       "in_reply_to"]
    wanted = list(dict.fromkeys(["post_id", "received_at", *cols]))
    posts = read_table(spark, base_dir, "posts").select(*wanted)
    others = [c for c in wanted if c not in ("post_id", "received_at")]
    first = F.min_by(F.struct(*others), F.col("received_at"))
    return (posts.groupBy("post_id")
            .agg(first.alias("_p"), F.min("received_at").alias("received_at"))
            .select("post_id", *[F.col(f"_p.{c}").alias(c) for c in others], "received_at")
            .select(*cols))


def post_documents(posts: DataFrame) -> DataFrame:
    """Posts with ``tokens`` from the free-text tokenizer (null text is '')."""
    return posts.withColumn("tokens", T.post_tokens(F.col("text")))
