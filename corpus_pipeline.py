"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, base_dir) and returns a DataFrame that is
written as Parquet and read again before the next stage starts, so a stopped
run loses one stage at most.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.llm import decontaminate, near_duplicates, packing, quality, repeated_lines
from filmtone.session import run_dir
from filmtone.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return quality.clean_documents(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return repeated_lines.without_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return near_duplicates.one_of_each_group(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return decontaminate.without_benchmark(docs, read_table(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    pieces = packing.encode_pieces(docs, packing.ranks_path())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns where each piece of text is packed."""
    docs, folder = read_table(spark, base_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
