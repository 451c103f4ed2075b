"""Join patterns used by the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every executor by ``broadcast_if_small``.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    Meant for lookup tables that are cheap to count (a catalog, a calendar).
    Above the bound the frame is returned unmarked, so the planner keeps a
    shuffle join, and adaptive execution may still broadcast it if its
    runtime size turns out small.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, spread: str, slices: int = 4) -> DataFrame:
    """Left join of ``rows`` to a ``lookup`` that is unique on ``key``, for keys that a large share of the rows have.

    Rows of one key are dealt into ``slices`` by their column ``spread``, and each
    slice meets a copy of the lookup row. Rows without a key match nothing
    and are dealt freely. So no key gathers its rows in one task.
    """
    dealt = F.xxhash64(spread)
    dealt = F.when(F.col(key).isNull(), dealt).otherwise(F.pmod(dealt, F.lit(slices)))
    copies = lookup.withColumn("__slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    return rows.withColumn("__slice", dealt).join(copies, [key, "__slice"], "left").drop("__slice")


def with_child_count(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    child_id: str,
    name: str,
) -> DataFrame:
    """Add the number of distinct non-NULL ``child_id`` per ``key``, 0 when none.

    Children are counted before the join, so the join adds no rows and the
    count is shuffled once per key, not once per child.
    """
    counts = (
        child.select(key, child_id)
        .where(F.col(child_id).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(child_id).alias(name))
    )
    return parent.join(counts, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))
