"""Exact per-group medians without gathering a group's values in one place.

``F.median`` is exact but keeps every value of a group in one aggregation
buffer, which fails when one group (a popular tag) holds a large share of all
rows. This operator computes the same exact median in three distributed
passes:

1. Per group, a mergeable quantile sketch gives two values ``lo`` and ``hi``
   that provably bracket the middle ranks (the sketch's rank error is at most
   n / accuracy, and the bracket is widened by more than that).
2. Per group, the rows below ``lo`` are counted, and the rows inside
   ``[lo, hi]`` are reduced to (value, multiplicity) pairs. Only about
   6 * n / accuracy rows fall inside the bracket, plus ties.
3. A running count over the few bracketed values locates the middle ranks.

Groups whose bracket did not contain both middle ranks (which the sketch's
guarantee rules out) would report NULL rather than a wrong value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qastar.operators.joins import broadcast_if_small


def exact_median_by_group(
    df: DataFrame,
    group: str | Sequence[str],
    value: str,
    accuracy: int = 10_000,
    extra_aggs: dict[str, F.Column] | None = None,
) -> DataFrame:
    """(group..., n, median, *extra) over non-NULL ``value``; the median of an even count
    is the mean of the two middle values.

    ``group`` is one column name or several. ``extra_aggs`` adds further
    aggregates computed in the first pass.
    """
    group = [group] if isinstance(group, str) else list(group)
    v = F.col(value)
    rows = df.select(*group, value).where(v.isNotNull())
    margin = 3.0 / accuracy
    extra_aggs = extra_aggs or {}
    stats = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx(value, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("__b"),
        *[c.alias(name) for name, c in extra_aggs.items()],
    )
    # One row per group: materialise it once, then broadcast it if its size allows.
    stats = stats.select(
        *group, "__n", F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi"), *extra_aggs
    ).checkpoint()
    bounds = broadcast_if_small(stats.select(*group, "__lo", "__hi"))

    tagged = rows.join(bounds, group)
    below = tagged.where(v < F.col("__lo")).groupBy(*group).agg(F.count(F.lit(1)).alias("__below"))
    inside = (
        tagged.where(v.between(F.col("__lo"), F.col("__hi")))
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("__m"))
    )
    running = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        inside.join(below, group, "left")
        .join(stats.select(*group, "__n"), group)
        .withColumn("__end", F.sum("__m").over(running) + F.coalesce(F.col("__below"), F.lit(0)))
        .withColumn("__start", F.col("__end") - F.col("__m") + 1)
    )
    k1 = F.floor((F.col("__n") + 1) / 2)
    k2 = F.floor(F.col("__n") / 2) + 1
    hit1 = (F.col("__start") <= k1) & (k1 <= F.col("__end"))
    hit2 = (F.col("__start") <= k2) & (k2 <= F.col("__end"))
    medians = placed.groupBy(*group).agg(
        ((F.max(F.when(hit1, v)) + F.max(F.when(hit2, v))) / 2.0).alias("median")
    )
    return stats.join(medians, group, "left").select(
        *group, F.col("__n").alias("n"), "median", *extra_aggs
    )
