"""One row per key: the latest delivered version of each question, answer and tag.

The raw tables deliver later versions of a record as new rows. These models
keep the newest version by activity time, breaking remaining ties on the other
columns so that the pick does not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qastar.operators.dedup import first_by_key, latest_by_key


def questions_latest(silver_questions: DataFrame) -> DataFrame:
    """Latest version of each question: newest activity, then newest creation."""
    q = silver_questions.drop("raw_record")
    return latest_by_key(q, "question_id", ["last_activity_ts", "creation_ts"])


def answers_latest(silver_answers: DataFrame) -> DataFrame:
    """Latest version of each answer: newest activity, then newest creation."""
    a = silver_answers.drop("raw_record")
    return latest_by_key(a, "answer_id", ["last_activity_ts", "creation_ts"])


def tags_latest(silver_tags: DataFrame) -> DataFrame:
    """One catalog row per normalised tag: the largest usage count wins; blank names are dropped."""
    t = silver_tags.drop("raw_record").where(F.col("tag") != "")
    return first_by_key(
        t,
        ["tag"],
        [
            F.col("tag_count_raw").desc_nulls_last(),
            F.col("excerpt_post_id").asc_nulls_last(),
            F.col("wiki_post_id").asc_nulls_last(),
        ],
    )
