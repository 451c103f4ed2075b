"""Reading the text tables, and session settings for jobs that hand texts to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qastar.session import prepare

# Rows in one Arrow batch. Web texts run to megabytes, so Spark's default of
# 10,000 rows could put gigabytes into one Python worker.
TEXT_ROWS_PER_BATCH = 512


def text_session(spark: SparkSession) -> SparkSession:
    """Settings for jobs over long texts: the library's own, and small Arrow batches."""
    prepare(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXT_ROWS_PER_BATCH:
        spark.conf.set(key, str(TEXT_ROWS_PER_BATCH))
    return spark


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return text_session(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")
