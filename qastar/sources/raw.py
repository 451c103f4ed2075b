"""Reading the raw Q&A tables.

The four raw tables are questions, answers, users and the tag catalog. They
are read from Parquet (``<root>/<name>.parquet``, a file or a folder of part
files) or from the session catalog, and reach the cleaning jobs unchanged.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TABLES = ("v_questions", "v_answers", "v_users", "v_tags")

# The columns each raw table delivers, with the types the site's export uses.
# Streaming reads need a declared schema; batch reads take the file's own.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "v_questions": T.StructType([
        T.StructField("question_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("question_url", T.StringType()),
        T.StructField("creation_date", T.TimestampType()),
        T.StructField("last_activity_date", T.TimestampType()),
        T.StructField("last_edit_date", T.TimestampType()),
        T.StructField("accepted_answer_id", T.LongType()),
        T.StructField("is_answered", T.BooleanType()),
        T.StructField("answer_count", T.StringType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("owner_user_id", T.LongType()),
        T.StructField("owner_display_name", T.StringType()),
    ]),
    "v_answers": T.StructType([
        T.StructField("answer_id", T.LongType()),
        T.StructField("question_id", T.LongType()),
        T.StructField("creation_date", T.TimestampType()),
        T.StructField("last_activity_date", T.TimestampType()),
        T.StructField("last_edit_date", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("owner_user_id", T.LongType()),
        T.StructField("owner_display_name", T.StringType()),
        T.StructField("answer_url", T.StringType()),
        T.StructField("is_accepted", T.BooleanType()),
    ]),
    "v_users": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("reputation", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("creation_date", T.TimestampType()),
        T.StructField("last_access_date", T.TimestampType()),
    ]),
    "v_tags": T.StructType([
        T.StructField("tag", T.StringType()),
        T.StructField("tag_count", T.StringType()),
        T.StructField("excerpt_post_id", T.LongType()),
        T.StructField("wiki_post_id", T.LongType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


@dataclasses.dataclass(frozen=True)
class RawTables:
    """The four raw tables, as delivered."""

    questions: DataFrame
    answers: DataFrame
    users: DataFrame
    tags: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "RawTables":
        return cls(*(read_raw(spark, root, name) for name in RAW_TABLES))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> "RawTables":
        prefix = f"{database}." if database else ""
        return cls(*(spark.table(prefix + name) for name in RAW_TABLES))
