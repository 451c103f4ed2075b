"""Data-quality checks as Spark jobs that return their violations.

Row rules (not-null, boolean expressions) for one model are evaluated together
in a single aggregation pass over that model. Key rules (uniqueness, accepted
values, references) each need one shuffle. Every check returns a small
DataFrame; no rows, or zero failures, means the rule passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(col: Column) -> Column:
    """Text form of a value: integers in plain decimal, dates as YYYY-MM-DD, strings unchanged."""
    return col.cast("string")


def _counts_to_rows(df: DataFrame, counts: Mapping[str, Column], model: str, label: str) -> DataFrame:
    """One aggregation pass computing ``counts``, unpivoted to (model, label, failures)."""
    names = list(counts)
    agg = df.agg(*[c.alias(f"__c{i}") for i, c in enumerate(counts.values())])
    stacked = ", ".join(f"'{n}', __c{i}" for i, n in enumerate(names)) if names else ""
    return agg.select(
        F.lit(model).alias("model"),
        F.expr(f"stack({len(names)}, {stacked}) as ({label}, failures)"),
    ).select("model", label, F.col("failures").cast("long"))


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """(model, column, failures): rows where each column is NULL, zero included."""
    return _counts_to_rows(df, {c: F.count_if(F.col(c).isNull()) for c in columns}, model, "column")


def expression_failures(df: DataFrame, model: str, rules: Sequence[str]) -> DataFrame:
    """(model, rule, failures): rows where each SQL rule is false; a NULL result passes."""
    return _counts_to_rows(
        df, {r: F.count_if(~F.coalesce(F.expr(r), F.lit(True))) for r in rules}, model, "rule"
    )


def duplicate_values(df: DataFrame, model: str, column: str) -> DataFrame:
    """(model, column, value, n): non-NULL values held by more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(model).alias("model"), F.lit(column).alias("column"),
                as_text(F.col(column)).alias("value"), "n")
    )


def duplicate_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(columns..., n): combinations held by more than one row."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def unexpected_values(df: DataFrame, model: str, column: str, accepted: Iterable) -> DataFrame:
    """(model, column, value, n): non-NULL values outside the accepted set."""
    accepted = list(accepted)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(model).alias("model"), F.lit(column).alias("column"),
                as_text(F.col(column)).alias("value"), "n")
    )


def orphan_values(
    child: DataFrame,
    child_name: str,
    child_column: str,
    parent: DataFrame,
    parent_name: str,
    parent_column: str,
) -> DataFrame:
    """(child, parent, value, n): non-NULL child values with no parent row; n = child rows."""
    parents = parent.select(F.col(parent_column).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    values = (
        child.where(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("__key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return values.join(parents, "__key", "left_anti").select(
        F.lit(child_name).alias("child"),
        F.lit(parent_name).alias("parent"),
        as_text(F.col("__key")).alias("value"),
        "n",
    )
