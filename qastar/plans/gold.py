"""Gold layer: the star schema (calendar, dimensions, bridge and facts).

Design notes for large inputs:

* Calendar keys are computed with a range test instead of a join to the
  calendar. The calendar is a contiguous run of days, so the result equals the
  lookup, and the facts need no join at all for their two date roles.
* The question-tag bridge is built from distinct (question_id, tag) pairs,
  which shuffle on both columns and so spread even the most popular tag
  evenly. Joining those pairs to the tag dimension only repeats a pair once
  per catalog variant of its tag; that multiplicity comes from the small tag
  catalog, broadcast behind a row-count check, so the pairs are never
  shuffled on the skewed tag column.
* Answer counts are aggregated per question before they are joined back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qastar.functions import (
    calendar_key,
    date_key,
    day_of_week,
    days_between,
    has_illegal_tag_chars,
    month_start,
    surrogate_key,
)
from qastar.operators.dedup import first_by_key
from qastar.operators.joins import broadcast_if_small, with_child_count


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; empty when ``end < start``."""
    days = spark.range(1).select(
        F.explode(
            F.when(
                F.lit(end) >= F.lit(start),
                F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("date")
    )
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        F.weekofyear(d).cast("long").alias("iso_week"),
        day_of_week(d).alias("dow"),
        day_of_week(d).isin(1, 7).alias("is_weekend"),
    )


def dim_questions(silver_questions: DataFrame) -> DataFrame:
    """Latest title and link per question."""
    q = silver_questions.select(
        "question_id", "title", "question_url", "creation_ts", "last_activity_ts"
    )
    latest = first_by_key(
        q,
        ["question_id"],
        [
            F.col("last_activity_ts").desc_nulls_last(),
            F.col("creation_ts").desc_nulls_last(),
            F.col("title").asc_nulls_last(),
            F.col("question_url").asc_nulls_last(),
        ],
    )
    return latest.select("question_id", "title", "question_url")


# Ranking that picks a user's profile: latest access date, then latest join
# date, then the smallest remaining attributes (NULLs last).
def profile_order() -> list[F.Column]:
    return [
        F.col("last_access_dt").desc_nulls_last(),
        F.col("join_dt").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("display_name", "reputation", "location", "country_guess")],
    ]


PROFILE_COLUMNS = ["user_id", "display_name", "reputation", "location", "country_guess", "join_dt", "last_access_dt"]


def latest_profile(users: DataFrame) -> DataFrame:
    """One row per user: the profile ``profile_order`` ranks first (all columns kept)."""
    return first_by_key(users, ["user_id"], profile_order())


def dim_users(silver_users: DataFrame, as_of: dt.date, active_days: int = 90) -> DataFrame:
    """Latest profile per user (ranked by access date, then join date) with tenure and activity."""
    latest = latest_profile(silver_users.select(*PROFILE_COLUMNS))
    as_of_col = F.lit(as_of)
    return latest.select(
        *PROFILE_COLUMNS,
        F.lit(None).cast("string").alias("website_url_norm"),
        days_between(F.col("join_dt"), as_of_col).alias("tenure_days"),
        (days_between(F.col("last_access_dt"), as_of_col) <= active_days).alias("is_active_90d"),
    )


def question_tag_pairs(silver_questions: DataFrame) -> DataFrame:
    """Distinct (question_id, tag) over every question row and non-blank tag.

    Tags from all delivered versions of a question count; a tag repeated on a
    question gives one pair.
    """
    return (
        silver_questions.select("question_id", F.explode("tags_array").alias("tag"))
        .where(F.col("tag") != "")
        .distinct()
    )


def used_tags(silver_questions: DataFrame) -> DataFrame:
    """Distinct non-blank tag names used on any question row."""
    return (
        silver_questions.select(F.explode("tags_array").alias("tag"))
        .where(F.col("tag") != "")
        .distinct()
    )


def _catalog_attrs(catalog: DataFrame) -> DataFrame:
    return catalog.select("tag", "tag_count_raw", "excerpt_post_id", "wiki_post_id")


def dim_tags(silver_questions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every tag used on a question, once per matching catalog row, with hygiene flags.

    A tag with k catalog rows gives k rows; an uncatalogued tag gives one row
    with NULL catalog columns; catalog-only tags are absent.
    """
    tags = used_tags(silver_questions).join(
        broadcast_if_small(_catalog_attrs(catalog)), "tag", "left"
    )
    return tags.select(
        surrogate_key(F.col("tag")).alias("tags_id"),
        "tag",
        "tag_count_raw",
        "excerpt_post_id",
        "wiki_post_id",
        has_illegal_tag_chars(F.col("tag")).alias("has_illegal_chars"),
        (F.coalesce(F.col("tag_count_raw"), F.lit(0)) == 0).alias("is_zero_count"),
    )


def bridge_question_tag(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """The question-tag bridge: each distinct pair once per ``dim_tags`` row of its tag.

    Every pair's tag is in ``dim_tags`` by construction, so the join to the
    dimension reduces to repeating a pair once per catalog row of its tag
    (once when uncatalogued).
    """
    variants = catalog.groupBy("tag").agg(F.count(F.lit(1)).alias("__variants"))
    joined = pairs.join(broadcast_if_small(variants), "tag", "left")
    return joined.select(
        "question_id",
        "tag",
        F.explode(F.array_repeat(F.lit(0), F.coalesce(F.col("__variants"), F.lit(1)).cast("int"))).alias("__copy"),
    ).drop("__copy")


def fact_questions(
    silver_questions: DataFrame,
    silver_answers: DataFrame,
    calendar_start: dt.date,
    as_of: dt.date,
) -> DataFrame:
    """One row per cleaned question row, with the recomputed answer count and calendar keys.

    ``answer_count`` counts distinct answer ids delivered for the question;
    the raw count is ignored. Keys are NULL for dates outside the calendar,
    while ``creation_month`` is kept.
    """
    q = silver_questions.select(
        "question_id", "asker_user_id", "accepted_answer_id", "creation_dt", "last_activity_dt",
        "view_count", "score", "comment_count", "favorite_count",
    )
    counted = with_child_count(q, silver_answers, "question_id", "answer_id", "answer_count")
    return counted.select(
        "question_id",
        "asker_user_id",
        "accepted_answer_id",
        "creation_dt",
        "last_activity_dt",
        "comment_count",
        month_start(F.col("creation_dt")).alias("creation_month"),
        calendar_key(F.col("creation_dt"), calendar_start, as_of).alias("creation_date_key"),
        calendar_key(F.col("last_activity_dt"), calendar_start, as_of).alias("last_activity_date_key"),
        F.col("answer_count").cast("long").alias("answer_count"),
        "view_count",
        "score",
        "favorite_count",
        (F.col("answer_count") > 0).alias("has_answers"),
        F.col("accepted_answer_id").isNotNull().alias("has_accepted_answer"),
    )


def fact_answers(
    silver_answers: DataFrame,
    silver_questions: DataFrame,
    calendar_start: dt.date,
    as_of: dt.date,
) -> DataFrame:
    """One row per cleaned answer and matching question row; acceptance as the question records it.

    A question delivered twice doubles its answers; answers to undelivered
    questions stay once, not accepted.
    """
    a = silver_answers.select(
        "answer_id", "question_id", "answerer_user_id", "creation_dt", "last_activity_dt",
        "score", "comment_count",
    )
    q = silver_questions.select("question_id", "accepted_answer_id")
    joined = a.join(q, "question_id", "left")
    return joined.select(
        "answer_id",
        "question_id",
        "answerer_user_id",
        "creation_dt",
        "last_activity_dt",
        month_start(F.col("creation_dt")).alias("creation_month"),
        calendar_key(F.col("creation_dt"), calendar_start, as_of).alias("creation_date_key"),
        calendar_key(F.col("last_activity_dt"), calendar_start, as_of).alias("last_activity_date_key"),
        "score",
        "comment_count",
        F.coalesce(F.col("answer_id") == F.col("accepted_answer_id"), F.lit(False)).alias("is_accepted"),
    )
