"""Text files that appear only once they are whole.

A file is a folder of parts; joined in order of their names, they are its lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.operators.model_store import exists, file_system


def write_lines(lines: DataFrame, order: str, path: str) -> str:
    """Write the column ``line`` in ascending ``order``; returns ``path``.

    A stopped run leaves nothing at ``path``, and its rerun writes everything again.  A
    finished file stays as it is: a rerun with the same name has the same lines.
    """
    spark = lines.sparkSession
    if exists(spark, path):
        return path
    folder, _, name = path.rpartition("/")
    unfinished = f"{folder}/_unfinished-{name}-{uuid.uuid4().hex[:8]}"
    (lines.repartitionByRange(order).sortWithinPartitions(order).select("line")
     .write.option("lineSep", "\n").text(unfinished))
    fs, source = file_system(spark, unfinished)
    if not fs.rename(source, file_system(spark, path)[1]):
        raise OSError(f"could not rename {unfinished} to {path}")
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a file, in no order."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
