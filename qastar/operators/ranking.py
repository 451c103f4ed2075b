"""Exact ranks within groups of any size.

A window function sorts each group in one task, which a tag on a third of all
posts, or a ranking of a whole table, outgrows. Here the rows are dealt by
ranges of (group, order), so a large group spans several tasks, each numbers
its own rows, and the rows that earlier tasks hold are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qastar.session import fresh_work_path

_PLACE = "__place"
_PART = "__part"
# monotonically_increasing_id() keeps the partition above this bit and the row's place in it below.
_PART_BITS = 33


def ranked(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """``df`` with ``name``: each row's place from 1 under ``order``, within its values of ``by``.

    ``order`` should leave no ties between different rows. Rows with a null in
    ``by`` are dropped. The numbered rows are written to the shared folder, so
    ranks stay the same when a lost executor's work is done again.
    """
    spark = df.sparkSession
    keys = [F.col(c) for c in by]
    path = fresh_work_path(spark, "ranked")
    sort = [*keys, *order]
    numbered = df.dropna(subset=list(by)) if by else df
    numbered.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn(
        _PLACE, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path).withColumn(_PART, F.shiftright(_PLACE, _PART_BITS))
    # One row for each task that holds rows of a group: no more than groups and tasks together.
    held = numbered.groupBy(*by, _PART).agg(F.min(_PLACE).alias("__first"), F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    held = held.select(*by, _PART, (F.coalesce(F.sum("__rows").over(before), F.lit(0)) + 1 - F.col("__first")).alias("__shift"))
    return numbered.join(held, [*by, _PART]).select(
        *[numbered[c] for c in df.columns], (F.col(_PLACE) + F.col("__shift")).alias(name))
