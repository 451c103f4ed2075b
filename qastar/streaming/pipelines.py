"""Structured Streaming jobs that keep models current as raw files arrive.

Each job reads a folder of raw Parquet files as a stream (files may arrive in
any order and split), and keeps a table current:

* ``start_silver_questions`` appends cleaned questions through the file sink,
  whose commit log makes the output exactly-once across restarts.
* ``start_answer_counts``, ``start_trending_tags`` and ``start_dim_users``
  upsert into tables with one row per key. Read these with ``read_answer_counts``,
  ``read_trending_tags`` and ``upserts.read_users``; a micro-batch replayed
  after a restart leaves them unchanged.

All jobs restart from their checkpoint folder. ``trigger_available_now``
processes what has arrived and stops; otherwise the query runs continuously
with the given processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from qastar.functions import parse_tag_list, utc_date
from qastar.operators.merge import DEFAULT_BUCKETS, merge_into, read_merged
from qastar.plans import silver, upserts
from qastar.session import prepare
from qastar.sources.raw import RAW_SCHEMAS

SILVER_STREAM_COLUMNS = [
    "question_id", "title", "tags_array", "question_url", "creation_ts", "last_activity_ts",
    "accepted_answer_id", "is_answered", "answer_count", "view_count", "asker_user_id",
]


def read_raw_stream(spark: SparkSession, table: str, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw table's folder as a stream of rows, with the table's declared schema."""
    reader = prepare(spark).readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_batches(stream: DataFrame, per_batch, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    """Hand each micro-batch of ``stream`` to ``per_batch(rows, batch_id)``."""
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_silver_questions(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    trigger_available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Clean raw question files as they arrive and append them to the Silver table at ``target``."""
    cleaned = silver.silver_questions(read_raw_stream(spark, "v_questions", source, files_per_batch))
    writer = (
        cleaned.select(*SILVER_STREAM_COLUMNS)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger_available_now, interval).start()


ANSWER_COUNTS = "question_id long, answers long, first_answer_ts timestamp, last_answer_ts timestamp"
TAG_DAYS = "tag string, day date, questions long"


def _time_range() -> list[Column]:
    return [F.min("first_answer_ts").alias("first_answer_ts"), F.max("last_answer_ts").alias("last_answer_ts")]


def _each_answer(df: DataFrame) -> DataFrame:
    """One row per answer of a question with its widest time range."""
    return df.groupBy("question_id", "answer_id").agg(*_time_range())


def _grown(df: DataFrame) -> DataFrame:
    """One row per question: the largest count and widest time range seen."""
    return df.groupBy("question_id").agg(F.max("answers").alias("answers"), *_time_range())


def start_answer_counts(
    spark: SparkSession,
    source: str,
    target: str,
    state: str,
    checkpoint: str,
    trigger_available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Keep per question the number of distinct answers and the first and last answer times.

    ``state`` holds every (question_id, answer_id) seen, in buckets by
    question. Each batch adds its answers there, then counts anew the
    questions of the buckets that it touched. A repeated answer row never adds
    to a count.
    """
    stream = read_raw_stream(spark, "v_answers", source, files_per_batch)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        answers = batch.where("answer_id is not null").select(
            "question_id", "answer_id", F.col("creation_date").alias("first_answer_ts"),
            F.col("creation_date").alias("last_answer_ts"))
        touched = merge_into(_each_answer(answers), state, ["question_id"], _each_answer, buckets)
        if touched:
            counted = read_merged(spark, state, touched).groupBy("question_id").agg(
                F.count("answer_id").alias("answers"), *_time_range())
            merge_into(counted, target, ["question_id"], _grown, buckets)

    return start_batches(stream, per_batch, checkpoint, trigger_available_now, interval)


def read_answer_counts(spark: SparkSession, target: str) -> DataFrame:
    """The table that ``start_answer_counts`` keeps, without rows before its first answer."""
    found = read_merged(spark, target)
    return spark.createDataFrame([], ANSWER_COUNTS) if found is None else found


def _largest_count(df: DataFrame) -> DataFrame:
    return df.groupBy("tag", "day").agg(F.max("questions").alias("questions"))


def start_trending_tags(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    trigger_available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
    state: str | None = None,
) -> StreamingQuery:
    """Count distinct new questions per tag and UTC creation day, late rows included.

    ``state`` (by default next to ``target``) holds every (question_id, tag,
    day) seen, in buckets by question, so a later version of a question adds to
    a day only if it brings a new tag. Each batch adds its own there and counts
    anew. Counts only grow, and are upserted with a maximum.
    """
    stream = read_raw_stream(spark, "v_questions", source, files_per_batch)
    seen = state or f"{target.rstrip('/')}_seen"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        used = batch.where("question_id is not null and creation_date is not null").select(
            "question_id", F.explode(parse_tag_list(F.col("tags"))).alias("tag"), utc_date(F.col("creation_date")).alias("day"))
        if merge_into(used.where("tag != ''").distinct(), seen, ["question_id"], DataFrame.distinct):
            counted = read_merged(spark, seen).groupBy("tag", "day").agg(F.count(F.lit(1)).alias("questions"))
            merge_into(counted, target, ["tag", "day"], _largest_count)

    return start_batches(stream, per_batch, checkpoint, trigger_available_now, interval)


def read_trending_tags(spark: SparkSession, target: str) -> DataFrame:
    """The table that ``start_trending_tags`` keeps, without rows before its first batch."""
    found = read_merged(spark, target)
    return spark.createDataFrame([], TAG_DAYS) if found is None else found


def start_dim_users(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    as_of: dt.date,
    trigger_available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Upsert the latest profile per user into the user dimension at ``target``."""
    stream = read_raw_stream(spark, "v_users", source, files_per_batch)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        upserts.merge_users(batch, target, as_of)

    return start_batches(stream, per_batch, checkpoint, trigger_available_now, interval)
