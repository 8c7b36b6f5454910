"""Reply chains followed upwards in steps of doubled length.

Round k knows what lies within 2**k replies above a post, so a chain of a
thousand replies takes ten rounds.  Replies in a circle, to themselves or to
posts that are not there lead nowhere new, and the rounds end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmtone.session import stored


def thread_depths(starts: DataFrame, replies: DataFrame) -> DataFrame:
    """(post_id, item_id, depth): posts of ``starts`` (post_id, item_id) at 0, and all that answer them.

    ``replies`` (post_id, in_reply_to) has one row per post.  ``depth`` is the fewest replies up to a
    post of ``starts`` with that item.  Each round adds the pairs that are not known yet; those known
    are nearer.
    """
    found = [stored(starts.select("post_id", "item_id").distinct().withColumn("depth", F.lit(0)), "threads")]
    above = replies.where("in_reply_to is not null and in_reply_to != post_id")
    above = stored(above.select("post_id", F.col("in_reply_to").alias("above")), "threads")
    distance = 1
    while True:
        known = reduce(DataFrame.union, found)
        reached = known.select(F.col("post_id").alias("above"), "item_id", (F.col("depth") + distance).alias("depth"))
        new = stored(above.join(reached, "above").select("post_id", "item_id", "depth")
                     .join(known.select("post_id", "item_id"), ["post_id", "item_id"], "left_anti"), "threads")
        if new.isEmpty():
            return known
        found.append(new)
        further = above.select(F.col("post_id").alias("above"), F.col("above").alias("_above"))
        above = stored(above.join(further, "above").select("post_id", F.col("_above").alias("above")), "threads")
        distance *= 2
