"""Silver layer: one cleaned row per delivered raw row.

Each function takes a raw DataFrame and returns a lazy DataFrame. Rows without
a key are dropped; nothing else is removed, so repeated deliveries stay (use
``qastar.plans.latest`` for one row per key). The untouched source row is kept
as ``raw_record``; column pruning removes it from plans that do not read it.

Identifier columns are cast strictly (junk fails the job, as a broken key
should), while measures and times are parsed safely (junk becomes NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qastar.functions import (
    blank_to_null,
    canonical_url,
    last_token,
    normalize_key,
    parse_long,
    parse_tag_list,
    parse_timestamp,
    utc_date,
)
from qastar.options import ANSWER_URL_PREFIX, QUESTION_URL_PREFIX


def _raw_record(df: DataFrame) -> F.Column:
    return F.struct(*[F.col(c) for c in df.columns]).alias("raw_record")


def _typed(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.typeName()


def _long(df: DataFrame, name: str) -> F.Column:
    """Safe integer conversion; typed integers skip the text parser."""
    if _typed(df, name) in ("long", "integer", "short", "byte"):
        return F.col(name).cast("long")
    return parse_long(F.col(name))


def _ts_and_date(df: DataFrame, raw: str, name: str) -> list[F.Column]:
    """Safe timestamp conversion plus its UTC date; typed timestamps skip the parser."""
    kind = _typed(df, raw)
    if kind == "timestamp":
        ts = F.col(raw)
    elif kind in ("timestamp_ntz", "date"):
        ts = F.col(raw).cast("timestamp")
    else:
        ts = parse_timestamp(F.col(raw))
    return [ts.alias(f"{name}_ts"), utc_date(ts).alias(f"{name}_dt")]


def silver_questions(v_questions: DataFrame, url_prefix: str = QUESTION_URL_PREFIX) -> DataFrame:
    """Clean raw questions.

    Tags are split on ``|``; empty pieces are dropped before trimming and
    lower-casing, so a blank piece survives as ``''`` and a NULL list gives
    ``[]``. A missing link is built from the id. ``is_answered`` is the raw
    flag, or else whether an accepted answer or a positive answer count is
    recorded (NULL when neither is known).
    """
    q = v_questions.where(F.col("question_id").isNotNull())
    answer_count = _long(q, "answer_count")
    question_id = F.col("question_id").cast("long")
    return q.select(
        _raw_record(q),
        question_id.alias("question_id"),
        blank_to_null(F.col("title")).alias("title"),
        F.col("tags").cast("string").alias("tags_raw"),
        parse_tag_list(F.col("tags")).alias("tags_array"),
        canonical_url(F.col("question_url"), url_prefix, question_id).alias("question_url"),
        *_ts_and_date(q, "creation_date", "creation"),
        *_ts_and_date(q, "last_activity_date", "last_activity"),
        *_ts_and_date(q, "last_edit_date", "last_edit"),
        _long(q, "accepted_answer_id").alias("accepted_answer_id"),
        F.coalesce(
            F.col("is_answered").cast("boolean"),
            F.col("accepted_answer_id").isNotNull() | (answer_count > 0),
        ).alias("is_answered"),
        answer_count.alias("answer_count"),
        _long(q, "comment_count").alias("comment_count"),
        _long(q, "favorite_count").alias("favorite_count"),
        _long(q, "score").alias("score"),
        _long(q, "view_count").alias("view_count"),
        F.col("owner_user_id").cast("long").alias("asker_user_id"),
        blank_to_null(F.col("owner_display_name")).alias("asker_display_name"),
    )


def silver_answers(v_answers: DataFrame, url_prefix: str = ANSWER_URL_PREFIX) -> DataFrame:
    """Clean raw answers; ``last_edit_date`` may arrive as text in mixed formats."""
    a = v_answers.where(F.col("answer_id").isNotNull())
    answer_id = F.col("answer_id").cast("long")
    return a.select(
        _raw_record(a),
        answer_id.alias("answer_id"),
        F.col("question_id").cast("long").alias("question_id"),
        *_ts_and_date(a, "creation_date", "creation"),
        *_ts_and_date(a, "last_activity_date", "last_activity"),
        *_ts_and_date(a, "last_edit_date", "last_edit"),
        _long(a, "score").alias("score"),
        _long(a, "comment_count").alias("comment_count"),
        F.col("owner_user_id").cast("long").alias("answerer_user_id"),
        blank_to_null(F.col("owner_display_name")).alias("answerer_display_name"),
        canonical_url(F.col("answer_url"), url_prefix, answer_id).alias("answer_url"),
        F.col("is_accepted").cast("boolean").alias("is_accepted"),
    )


def silver_users(v_users: DataFrame) -> DataFrame:
    """Clean raw user profiles and guess a country from the location's last comma part."""
    u = v_users.where(F.col("user_id").isNotNull())
    return u.select(
        _raw_record(u),
        F.col("user_id").cast("long").alias("user_id"),
        blank_to_null(F.col("display_name")).alias("display_name"),
        _long(u, "reputation").alias("reputation"),
        blank_to_null(F.col("location")).alias("location"),
        last_token(F.col("location"), ",").alias("country_guess"),
        *_ts_and_date(u, "creation_date", "join"),
        *_ts_and_date(u, "last_access_date", "last_access"),
    )


def silver_tags(v_tags: DataFrame) -> DataFrame:
    """Clean the tag catalog; case and padding variants of a name stay separate rows."""
    t = v_tags.where(F.col("tag").isNotNull())
    return t.select(
        _raw_record(t),
        normalize_key(F.col("tag")).alias("tag"),
        _long(t, "tag_count").alias("tag_count_raw"),
        _long(t, "excerpt_post_id").alias("excerpt_post_id"),
        _long(t, "wiki_post_id").alias("wiki_post_id"),
    )
