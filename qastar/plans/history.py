"""How profiles, the backlog and the use of tags changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qastar.functions import month_start, utc_date

_PROFILE = ["display_name", "reputation", "location", "country_guess"]

DIM_USERS_HISTORY = """
WITH one AS (
  SELECT *, last_access_ts AS seen, row_number() OVER (PARTITION BY user_id, last_access_ts
    ORDER BY join_dt DESC NULLS LAST, display_name NULLS LAST, reputation NULLS LAST, location NULLS LAST, country_guess NULLS LAST) AS nth
  FROM silver_users),
marked AS (
  SELECT *, lag((display_name, reputation, location, country_guess)) OVER w IS DISTINCT FROM
      (display_name, reputation, location, country_guess) OR lag(user_id) OVER w IS NULL AS opens
  FROM one WHERE nth = 1 WINDOW w AS (PARTITION BY user_id ORDER BY seen NULLS FIRST))
SELECT user_id, display_name, reputation, location, country_guess, seen AS valid_from,
  lead(seen) OVER (PARTITION BY user_id ORDER BY seen NULLS FIRST) AS valid_to
FROM marked WHERE opens"""

BACKLOG_HISTORY_MONTHLY = """
WITH firsts AS (
  SELECT question_id, min(date_trunc('month', timezone('UTC', creation_ts)))::DATE AS month, count(*) AS n FROM answers_latest GROUP BY ALL),
events AS (
  SELECT date_trunc('month', timezone('UTC', q.creation_ts))::DATE AS asked_in,
    CASE WHEN f.n > 0 THEN greatest(asked_in, coalesce(f.month, asked_in)) END AS answered_in
  FROM questions_latest q LEFT JOIN firsts f ON f.question_id = q.question_id WHERE q.creation_ts IS NOT NULL),
months AS (
  SELECT unnest(generate_series(min(asked_in), greatest(max(asked_in), max(answered_in)), INTERVAL 1 MONTH))::DATE AS month FROM events)
SELECT month, (SELECT count(*) FROM events WHERE asked_in = month) AS asked,
  (SELECT count(*) FROM events WHERE answered_in = month) AS answered,
  (SELECT count(*) FROM events WHERE asked_in <= month AND (answered_in IS NULL OR answered_in > month)) AS open_questions
FROM months"""

TAG_CHURN_MONTHLY = """
WITH uses AS (
  SELECT DISTINCT p.tag, date_trunc('month', q.creation_dt)::DATE AS month
  FROM pairs p JOIN questions_latest q ON q.question_id = p.question_id WHERE q.creation_dt IS NOT NULL)
SELECT month, count(*) AS used,
  count_if(month = (SELECT min(v.month) FROM uses v WHERE v.tag = u.tag)) AS appeared,
  count_if(month = (SELECT max(v.month) FROM uses v WHERE v.tag = u.tag) AND month < (SELECT max(month) FROM uses)) AS disappeared
FROM uses u GROUP BY month"""


def dim_users_history(silver_users: DataFrame) -> DataFrame:
    """One row per user and period in which name, reputation, location and country stayed the same.

    A profile takes effect when its user was last seen; one without that time
    comes first. Of several profiles with the same time one counts: the latest to
    join, then the smallest values. A period ends where the next one begins,
    and a profile that returns after a change opens a new period.
    """
    same_time = Window.partitionBy("user_id", "last_access_ts").orderBy(
        F.desc_nulls_last("join_dt"), *[F.asc_nulls_last(c) for c in _PROFILE])
    in_order = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("last_access_ts"))
    profile = F.struct(*_PROFILE)
    changes = (
        silver_users.select("user_id", *_PROFILE, "join_dt", "last_access_ts")
        .withColumn("nth", F.row_number().over(same_time)).where("nth = 1")
        .withColumn("before", F.lag(profile).over(in_order))
        .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(profile)))
    return changes.select(
        "user_id", *_PROFILE, F.col("last_access_ts").alias("valid_from"),
        F.lead("last_access_ts").over(in_order).alias("valid_to"))


def backlog_history_monthly(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per calendar month: questions asked, questions answered for the first time, and how many stood open at its end.

    A question is answered in the month of its earliest answer, never before
    its own; if no answer has a time, in its own month.
    """
    first = answers.groupBy("question_id").agg(F.min("creation_ts").alias("first_ts"), F.lit(True).alias("has_answer"))
    own = month_start(utc_date(F.col("creation_ts")))
    answered_in = F.when(F.col("has_answer"), F.greatest(own, month_start(utc_date(F.col("first_ts")))))
    months = questions.where("creation_ts is not null").select("question_id", "creation_ts").join(first, "question_id", "left").select(
        own.alias("asked_in"), answered_in.alias("answered_in")).groupBy("asked_in", "answered_in").agg(F.count(F.lit(1)).alias("n"))
    events = months.select("n", F.explode(F.array(
        F.struct(F.col("asked_in").alias("month"), F.col("n").alias("asked"), F.lit(0).cast("long").alias("answered")),
        F.struct(F.col("answered_in").alias("month"), F.lit(0).cast("long").alias("asked"), F.col("n").alias("answered")))).alias("e"))
    counted = events.select("e.*").where("month is not null").groupBy("month").agg(
        F.sum("asked").alias("asked"), F.sum("answered").alias("answered"))
    calendar = counted.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    # A row per month: the running balance needs one task.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(counted, "month", "left").na.fill(0, ["asked", "answered"]).select(
        "month", "asked", "answered", F.sum(F.col("asked") - F.col("answered")).over(so_far).alias("open_questions"))


def tag_use_monthly(questions: DataFrame, pairs: DataFrame) -> DataFrame:
    """(tag, month): each month in which a question with the tag was asked."""
    asked = questions.where("creation_dt is not null").select("question_id", month_start(F.col("creation_dt")).alias("month"))
    return pairs.select("question_id", "tag").join(asked, "question_id").select("tag", "month").distinct()


def tag_months(used: DataFrame) -> DataFrame:
    """(tag, first_month, last_month) of every tag."""
    return used.groupBy("tag").agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))


def tag_churn_monthly(used: DataFrame, months: DataFrame) -> DataFrame:
    """Per month: tags in use, used for the first time, and for the last time.

    The latest month's tags are still in use, so none disappears there.
    """
    latest = months.agg(F.max("last_month").alias("latest"))
    return used.join(months, "tag").crossJoin(F.broadcast(latest)).groupBy("month").agg(
        F.count(F.lit(1)).alias("used"), F.count_if(F.col("month") == F.col("first_month")).alias("appeared"),
        F.count_if((F.col("month") == F.col("last_month")) & (F.col("month") < F.col("latest"))).alias("disappeared"))
