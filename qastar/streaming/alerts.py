"""Alerts for questions that nobody answers in time, from streams of questions and answers.

A table beside the alerts keeps when each question was asked and first
answered. Each batch merges its earliest times into it and moves the event
clock on. Then every question whose deadline has passed without a timely
answer gets an alert, even if the question is never heard of again, and a
timely answer that is delivered late withdraws one. Only alerts that change
are written.

Rows may come years late here, so none is dropped for its age. All merges
are idempotent: a batch that runs again after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from qastar.operators.dedup import latest_by_key
from qastar.operators.merge import merge_into, read_merged
from qastar.streaming.pipelines import read_raw_stream, start_batches

ALERTS = "question_id long, asked_ts timestamp, alert_ts timestamp"
_HELD = ALERTS + ", stands boolean, version long"


def _posts(questions: DataFrame, answers: DataFrame, clock: DataFrame) -> DataFrame:
    """(question_id, asked, answered, event): times in microseconds; rows of the clock have no question."""
    def post(df: DataFrame, question_id, asked, answered) -> DataFrame:
        return df.select(question_id.cast("long").alias("question_id"), asked.cast("long").alias("asked"),
                         answered.cast("long").alias("answered"), F.unix_micros("creation_date").alias("event"))

    none, at = F.lit(None), F.unix_micros("creation_date")
    return (
        post(questions.where("question_id is not null and creation_date is not null"), F.col("question_id"), at, none)
        .union(post(answers.where("answer_id is not null and question_id is not null and creation_date is not null"),
                    F.col("question_id"), none, at))
        .union(post(clock, none, none, none)))


def _earliest(df: DataFrame) -> DataFrame:
    """One row per question: when it was first asked and first answered."""
    return df.groupBy("question_id").agg(F.min("asked").alias("asked"), F.min("answered").alias("answered"))


def _latest_event(df: DataFrame) -> DataFrame:
    return df.groupBy("clock").agg(F.max("event").alias("event"))


def _changed_alerts(times: DataFrame, held: DataFrame, now: int, span: int) -> DataFrame:
    """New versions of the alerts that must be raised, moved or withdrawn at the time ``now``."""
    deadline = F.col("asked") + span
    late = times.where((deadline <= now) & (F.col("answered").isNull() | (F.col("answered") > deadline))).select(
        "question_id", F.timestamp_micros("asked").alias("due"))
    standing = F.when(F.col("stands"), F.col("asked_ts"))
    asked = F.coalesce("due", "asked_ts")
    return late.join(held, "question_id", "full_outer").where(~F.col("due").eqNullSafe(standing)).select(
        "question_id", asked.alias("asked_ts"), F.timestamp_micros(F.unix_micros(asked) + span).alias("alert_ts"),
        F.col("due").isNotNull().alias("stands"), (F.coalesce("version", F.lit(0)) + 1).cast("long").alias("version"))


def start_unanswered_alerts(
    spark: SparkSession,
    questions: str,
    answers: str,
    clock: str,
    target: str,
    checkpoint: str,
    hours: int = 24,
    trigger_available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep an alert for every question without an answer ``hours`` after it was asked.

    ``questions``, ``answers`` and ``clock`` are folders of Parquet files. Files of
    the clock hold a ``creation_date`` each and move event time on while no posts arrive.
    Rows without an id or a time are ignored. Read the alerts with ``read_alerts``.
    """
    span = hours * 3_600_000_000

    posts = _posts(
        read_raw_stream(spark, "v_questions", questions, files_per_batch), read_raw_stream(spark, "v_answers", answers, files_per_batch),
        spark.readStream.schema("creation_date timestamp").parquet(clock))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into(_earliest(batch), f"{target}/_times", ["question_id"], _earliest)
        merge_into(_latest_event(batch.select(F.lit(0).alias("clock"), "event")), f"{target}/_clock", ["clock"], _latest_event, 1)
        times, events = read_merged(spark, f"{target}/_times"), read_merged(spark, f"{target}/_clock")
        if times is None or events is None:
            return
        held = read_merged(spark, target)
        changed = _changed_alerts(
            times, spark.createDataFrame([], _HELD) if held is None else held.select("question_id", "asked_ts", "alert_ts", "stands", "version"),
            events.first()["event"], span)
        merge_into(changed, target, ["question_id"], lambda df: latest_by_key(df, "question_id", ["version"]))

    return start_batches(posts, per_batch, checkpoint, trigger_available_now, interval)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """(question_id, asked_ts, alert_ts) of every alert that stands."""
    found = read_merged(spark, target)
    if found is None:
        return spark.createDataFrame([], ALERTS)
    return found.where("stands").select("question_id", "asked_ts", "alert_ts")
