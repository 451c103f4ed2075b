"""Intermediate tables in the cluster's shared folder, and joins against short lists of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qastar.session import fresh_work_path

# A list of ids is copied to every executor up to this many bytes; a longer one is shuffled.
BROADCAST_BYTES = 64 << 20


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    What was expensive to make is then read from storage after an executor
    is lost, and plans built on it start from files.
    """
    path = fresh_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_short(table: DataFrame, row_bytes: int) -> bool:
    """Whether a stored table with rows of a fixed width fits in ``BROADCAST_BYTES``; counting it reads no data."""
    return table.count() * row_bytes <= BROADCAST_BYTES


def copied_if_short(table: DataFrame, row_bytes: int) -> DataFrame:
    """``table``, marked for a broadcast join if it is short. The join's result is the same either way."""
    return F.broadcast(table) if is_short(table, row_bytes) else table
