"""Structured Streaming jobs over the post stream.

Posts arrive as Parquet files in ``received_at`` order.  Every job first lands
them: a micro-batch keeps the earliest copy of each post it sees for the first
time.  What comes next (labels, counts) reads the landed posts.  Each
micro-batch writes to a folder named by its batch id, so a batch repeated after
a failure replaces its own output, and the work follows the new data, not the
history.

The functions taking ``(spark, base_dir, folder)`` read all that has arrived,
then stop.  Called again with the same ``folder``, they go on after the last
finished micro-batch, with the same model; without one they start afresh in a
new folder under the shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from filmtone.functions import text as T
from filmtone.operators import model_store
from filmtone.operators.naive_bayes import NaiveBayesModel, doc_term_counts
from filmtone.operators.ranking import top_k_per_group
from filmtone.plans import experiments, social
from filmtone.session import run_dir

POST_SCHEMA = Ty.StructType([
    Ty.StructField("post_id", Ty.LongType(), False),
    Ty.StructField("created_at", Ty.TimestampType(), False),
    Ty.StructField("received_at", Ty.TimestampType(), False),
    Ty.StructField("user_id", Ty.LongType(), False),
    Ty.StructField("lang", Ty.StringType(), True),
    Ty.StructField("text", Ty.StringType(), True),
    Ty.StructField("in_reply_to", Ty.LongType(), True),
])

LANDED_SCHEMA = Ty.StructType([*POST_SCHEMA.fields, Ty.StructField("day", Ty.DateType())])

LABELLED_SCHEMA = Ty.StructType([
    Ty.StructField("post_id", Ty.LongType(), False),
    Ty.StructField("item_id", Ty.StringType(), False),
    Ty.StructField("created_at", Ty.TimestampType(), False),
    Ty.StructField("prediction", Ty.DoubleType(), True),
    Ty.StructField("line", Ty.StringType(), True),
])

ALLOWED_DELAY = dt.timedelta(hours=24)
#: Posts of a micro-batch, in bytes of their files, so that the number of batches follows the data, not how many files hold it.
BATCH_BYTES = 256 << 20


def read_post_stream(spark: SparkSession, folder: str, file_glob: str = "posts*.parquet",
                     bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Post files under ``folder`` as a stream, oldest files first.

    What ``file_glob`` matches can be a file or a folder of part files.  A
    micro-batch takes about ``bytes_per_batch``, but one file at least.
    """
    return (spark.readStream.schema(POST_SCHEMA)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(f"{folder}/{file_glob}"))


def _interval(delay: dt.timedelta) -> str:
    return f"{int(delay.total_seconds())} seconds"


def _on_time(posts: DataFrame, allowed: dt.timedelta = ALLOWED_DELAY) -> DataFrame:
    """Posts whose earliest copy came within ``allowed`` of posting.

    As posts come in order of arrival, a watermark of ``allowed`` on
    ``created_at`` never drops one of them.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    return posts.filter(delay <= F.lit(int(allowed.total_seconds() * 1_000_000)))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch={batch_id:012d}"


def _read_batches(spark: SparkSession, table: str, schema: Ty.StructType) -> DataFrame:
    """All micro-batches written to ``table``, with their ``batch`` number; no rows if there are none."""
    schema = Ty.StructType([*schema.fields, Ty.StructField("batch", Ty.LongType())])
    if not model_store.exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


# -- landing ----------------------------------------------------------------------------------

def land_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Write the posts of a micro-batch that are new, by their earliest copy, in folders by day.

    Copies of a post share ``created_at`` and hence the day, so only the ids
    of the days in this batch are read to tell which posts are new.  Sorting
    by day before writing keeps each day in few files, while a long day is
    still shared out among tasks.
    """
    spark = batch.sparkSession
    others = [c for c in POST_SCHEMA.fieldNames() if c not in ("post_id", "received_at")]
    first = (batch.groupBy("post_id")
             .agg(F.min_by(F.struct(*others), F.col("received_at")).alias("_p"),
                  F.min("received_at").alias("received_at"))
             .select("post_id", *[F.col(f"_p.{c}").alias(c) for c in others], "received_at")
             .withColumn("day", social.utc_day(F.col("created_at"))).persist())
    days = [r.day for r in first.select("day").distinct().collect()]
    seen = (_read_batches(spark, table, LANDED_SCHEMA)
            .filter(F.col("day").isin(days) & (F.col("batch") < batch_id)).select("post_id"))
    (first.join(seen, "post_id", "left_anti").select(*LANDED_SCHEMA.fieldNames())
     .repartitionByRange("day", "post_id").write.mode("overwrite").partitionBy("day").parquet(_batch_folder(table, batch_id)))
    first.unpersist()


def _land_posts(spark: SparkSession, base_dir: str, folder: str) -> str:
    table = f"{folder}/posts"
    writer = read_post_stream(spark, base_dir).writeStream.foreachBatch(
        lambda df, batch_id: land_batch(df, batch_id, table))
    _run(writer, f"{folder}/_checkpoint_posts")
    return table


def stream_dedup_posts(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Land the post stream with exactly one row per post (its earliest copy)."""
    table = _land_posts(spark, base_dir, folder or run_dir(spark, "landed_posts"))
    return _read_batches(spark, table, LANDED_SCHEMA).select(*LANDED_SCHEMA.fieldNames())


# -- classification ---------------------------------------------------------------------------

def classify_batch(batch: DataFrame, batch_id: int, folder: str, model: NaiveBayesModel,
                   tags: DataFrame) -> None:
    """Land a micro-batch, and label its new posts that mention a tag while it is tracked."""
    spark = batch.sparkSession
    land_batch(batch, batch_id, f"{folder}/posts")
    landed = _on_time(spark.read.schema(LANDED_SCHEMA).parquet(_batch_folder(f"{folder}/posts", batch_id)))
    matches = (social.tag_matches(landed.select("post_id", "created_at", "text"), tags)
               .select("post_id", "item_id", "created_at", "text").distinct().persist())
    docs = matches.select("post_id", "text").distinct().withColumn("tokens", T.post_tokens(F.col("text")))
    scored = model.score(doc_term_counts(docs, ["post_id"]), ["post_id"])
    labelled = _batch_folder(f"{folder}/labelled", batch_id)
    (matches.join(scored.select("post_id", "prediction"), "post_id")
     .select("post_id", "item_id", "created_at", "prediction",
             T.result_line(F.col("text"), F.col("prediction")).alias("line"))
     .write.mode("overwrite").parquet(labelled))
    matches.unpersist()
    (spark.read.schema(LABELLED_SCHEMA).parquet(labelled).select("line")
     .write.mode("overwrite").text(_batch_folder(f"{folder}/lines", batch_id)))


def _label_posts(spark: SparkSession, base_dir: str, folder: str) -> str:
    """Classify the posts that have arrived, with the model kept in ``folder``; returns the table."""
    model_folder = f"{folder}/model"
    if not model_store.committed_versions(spark, model_folder):
        experiments.train_and_store(spark, base_dir, model_folder)
    model = model_store.load_model(spark, model_folder)
    tags = social.tracked_tags(spark, base_dir)
    writer = read_post_stream(spark, base_dir).writeStream.foreachBatch(
        lambda df, batch_id: classify_batch(df, batch_id, folder, model, tags))
    _run(writer, f"{folder}/_checkpoint_labels")
    return f"{folder}/labelled"


def stream_classify(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Posts about tracked movies with their label; the lines are also written as text."""
    table = _label_posts(spark, base_dir, folder or run_dir(spark, "classify_stream"))
    return _read_batches(spark, table, LABELLED_SCHEMA).drop("batch")


# -- counts kept up to date -------------------------------------------------------------------

def _write_counts(counts: DataFrame, mode: str, table: str, checkpoint: str) -> DataFrame:
    """Run a stream of counts and return all that it has ever written, with the ``batch`` number.

    Every micro-batch writes files of state for each shuffle partition, even an empty one, so a new
    stream gets one partition per core.  A stream that goes on keeps the number that it has.
    """
    spark = counts.sparkSession
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    writer = counts.writeStream.outputMode(mode).foreachBatch(
        lambda df, batch_id: df.write.mode("overwrite").parquet(_batch_folder(table, batch_id)))
    spark.conf.set("spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism)
    try:
        _run(writer, checkpoint)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    return _read_batches(spark, table, counts.schema)


def _daily_counts(labelled: DataFrame) -> DataFrame:
    return (labelled.groupBy(F.window("created_at", "1 day"), "item_id", "prediction")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "item_id", "prediction", "n"))


def closed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count the labelled posts of ``folder`` by day; a day is written once no more posts can join it."""
    labelled = spark.readStream.schema(LABELLED_SCHEMA).parquet(f"{folder}/labelled")
    counts = _daily_counts(labelled.withWatermark("created_at", _interval(ALLOWED_DELAY)))
    return _write_counts(counts, "append", f"{folder}/reception", f"{folder}/_checkpoint_reception").drop("batch")


def stream_reception(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Labelled posts per tracked movie, class and UTC day of posting.

    Closed days come from the stream's table; days still open are counted now.
    """
    folder = folder or run_dir(spark, "reception_stream")
    labelled = _read_batches(spark, _label_posts(spark, base_dir, folder), LABELLED_SCHEMA)
    closed = closed_days(spark, folder)
    end = closed.agg(F.max("window_end")).collect()[0][0]
    still_open = labelled if end is None else labelled.filter(F.col("created_at") >= F.lit(end))
    return closed.unionByName(_daily_counts(still_open))


def daily_shifts(counts: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Each movie's days from the second on, compared with all its earlier days together.

    ``counts`` has (window_start, item_id, prediction, n).  ``z`` is the difference of the shares of good
    posts in standard errors.  A day depends on earlier ones only, so its row is final once the day is.
    """
    days = counts.groupBy("item_id", "window_start").agg(
        F.sum("n").alias("n_posts"), F.sum(F.when(F.col("prediction") == 3, F.col("n")).otherwise(0)).alias("good"))
    earlier = Window.partitionBy("item_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    seen = (days.withColumns({"earlier_posts": F.sum("n_posts").over(earlier), "earlier_good": F.sum("good").over(earlier)})
            .where("earlier_posts is not null"))
    posts, good = F.col("n_posts") + F.col("earlier_posts"), F.col("good") + F.col("earlier_good")
    error = F.sqrt(good / posts * ((posts - good) / posts) * (1 / F.col("n_posts") + 1 / F.col("earlier_posts")))
    return (seen.withColumns({"good_share": F.col("good") / F.col("n_posts"),
                              "earlier_share": F.col("earlier_good") / F.col("earlier_posts")})
            .withColumn("z", F.when((good > 0) & (good < posts), (F.col("good_share") - F.col("earlier_share")) / error)
                        .otherwise(0.0))
            .select("item_id", "window_start", "n_posts", "good_share", "earlier_posts", "earlier_share", "z",
                    (F.abs("z") >= threshold).alias("turned")))


def reception_shifts(spark: SparkSession, base_dir: str, folder: str | None = None, threshold: float = 3.0) -> DataFrame:
    """Days on which a tracked movie's reception turned for the better or the worse, from the stream's daily counts."""
    return daily_shifts(stream_reception(spark, base_dir, folder), threshold)


def stream_reception_running(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Running totals of labelled posts per tracked movie and class."""
    folder = folder or run_dir(spark, "running_stream")
    labelled = spark.readStream.schema(LABELLED_SCHEMA).parquet(_label_posts(spark, base_dir, folder))
    counts = labelled.groupBy("item_id", "prediction").agg(F.count(F.lit(1)).alias("n"))
    written = _write_counts(counts, "update", f"{folder}/running", f"{folder}/_checkpoint_running")
    totals = written.groupBy("item_id", "prediction").agg(F.max_by("n", "batch").alias("n"))
    per_movie = totals.groupBy("item_id").agg(F.sum("n").alias("_total"))
    return (totals.join(per_movie, "item_id")
            .select("item_id", "prediction", "n", (F.col("n") / F.col("_total")).alias("share")))


def stream_tag_trends(spark: SparkSession, base_dir: str, folder: str | None = None, k: int = 10) -> DataFrame:
    """The k most used hashtags per UTC hour of posting."""
    folder = folder or run_dir(spark, "trends_stream")
    posts = _on_time(spark.readStream.schema(POST_SCHEMA).parquet(_land_posts(spark, base_dir, folder)))
    counts = (posts.withWatermark("created_at", _interval(ALLOWED_DELAY))
              .select("created_at", F.explode(T.hashtags(F.col("text"))).alias("tag"))
              .groupBy(F.window("created_at", "1 hour"), "tag")
              .agg(F.count(F.lit(1)).alias("n_posts"))
              .select(F.col("window.start").alias("hour_start"), "tag", "n_posts"))
    written = _write_counts(counts, "update", f"{folder}/hourly_tags", f"{folder}/_checkpoint_trends")
    latest = written.groupBy("hour_start", "tag").agg(F.max_by("n_posts", "batch").alias("n_posts"))
    return top_k_per_group(latest, ["hour_start"], [F.desc("n_posts"), F.asc("tag")], k,
                           salt_cols=["tag"]).select("hour_start", "rank", "tag", "n_posts")
