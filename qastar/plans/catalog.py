"""Models as named tables, so that SQL users and dashboards find them by schema and name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qastar.sources.tables import Generation

# The report is published under the name that its readers know.
_ALIASES = {"question_report": "major_report"}


def schema_of(model: str) -> str:
    """The schema of a model's layer."""
    if model in _ALIASES:
        return "semantic_layer"
    return "silver_layer" if model.startswith("silver_") else "gold_layer"


def _point(spark: SparkSession, name: str, written: DataFrame, path: str) -> None:
    """Let table ``name`` read the files under ``path``; a table of the same columns switches in one step."""
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == written.schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path, source="parquet")


def column_profile(schema: str, table: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df`` with its place, type, rows and NULLs, counted in one pass."""
    counts = df.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[
        F.struct(F.lit(schema).alias("schema"), F.lit(table).alias("table"), F.lit(field.name.lower()).alias("column"),
                 F.lit(i + 1).cast("long").alias("position"), F.lit(field.dataType.simpleString()).alias("data_type"),
                 F.col("n").alias("rows"), F.col(f"c{i}").alias("nulls"))
        for i, field in enumerate(df.schema.fields)])
    return counts.select(F.inline(rows))


def publish_catalog(spark: SparkSession, models: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each model under ``folder``, name it in the session's catalog, and return the profile of all columns.

    Running again replaces the tables. Whether the names outlast the session
    depends on its catalog.
    """
    generation = Generation(spark, folder)
    profiles = []
    for model, df in models.items():
        schema, table = schema_of(model), _ALIASES.get(model, model)
        written = generation.write(table, df)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
        _point(spark, f"{schema}.{table}", written, f"{folder}/{generation.name}/{table}")
        profiles.append(column_profile(schema, table, written))
    generation.finish("catalog")
    return reduce(DataFrame.unionByName, profiles)
