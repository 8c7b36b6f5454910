"""An order of hashed words or shingles that puts the rare ones first.

Joins on the rarest members of sets keep their groups small.  Any order gives
right results there, so counts of hash buckets do, in a table of fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spark's driver keeps the table once for each place in a plan that uses it, so it has to be small.
_BUCKETS = 1 << 15


def rarity_table(hashes: DataFrame) -> Column:
    """A byte for each bucket of the values of the only column: 0 (rarest) to 127, by the logarithm of its count."""
    bucket = F.col(hashes.columns[0]).bitwiseAND(F.lit(_BUCKETS - 1)).cast("int")
    counts = (hashes.groupBy(bucket.alias("bucket")).count()
              .select("bucket", F.least(F.lit(127), (4 * F.log2("count")).cast("int")).alias("rank")).collect())
    ranks = bytearray(_BUCKETS)
    for row in counts:
        ranks[row.bucket] = row.rank
    return F.lit(bytes(ranks))


def ranked(value: Column, table: Column) -> Column:
    """A number for a 64-bit hash: rare ones are smaller; 56 bits of the hash are kept."""
    bucket = value.bitwiseAND(F.lit(_BUCKETS - 1)).cast("int")
    rank = F.ascii(F.substring(table, bucket + 1, F.lit(1)).cast("string")).cast("bigint")
    return F.shiftleft(rank, 56).bitwiseOR(value.bitwiseAND(F.lit((1 << 56) - 1)))
