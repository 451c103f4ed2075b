"""Publishing tables in generations that readers switch to in one step.

A run writes its tables to a new folder, their generation, and then adds one
small record that names it. Readers follow the newest record, so they see all
tables of a run or none. A stopped run leaves nothing that a reader sees, and a
table read earlier stays readable when its job runs again.

A generation that no record names any more, or that newer ones have replaced,
is not deleted here; remove it when no reader is left.
"""

from __future__ import annotations

import dataclasses
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORD = "number long, generation string, signature string, rows map<string,long>"


@dataclasses.dataclass(frozen=True)
class Published:
    """The newest finished generation in ``folder``; ``rows`` counts the rows of each table."""

    folder: str
    number: int
    generation: str
    signature: str
    rows: dict[str, int]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{self.generation}/{name}")


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The records under ``path``, or None if there are none yet. Records that can't be read are an error."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def newest(spark: SparkSession, folder: str) -> Published | None:
    """The newest finished generation in ``folder``, or None before the first."""
    records = read_records(spark, f"{folder}/_records", _RECORD)
    row = records and records.orderBy(F.desc("number"), F.desc("generation")).first()
    return Published(folder, row["number"], row["generation"], row["signature"], row["rows"]) if row else None


class Generation:
    """A new generation of the tables in ``folder``; readers see it once ``finish`` has recorded it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.name = uuid.uuid4().hex
        self.rows: dict[str, int] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` and return the written table."""
        path = f"{self.folder}/{self.name}/{name}"
        df.write.parquet(path)
        written = self.spark.read.parquet(path)
        self.rows[name] = written.count()
        return written

    def finish(self, signature: str) -> Published:
        """Switch readers to this generation."""
        before = newest(self.spark, self.folder)
        number = before.number + 1 if before else 1
        record = self.spark.createDataFrame([(number, self.name, signature, self.rows)], _RECORD)
        record.coalesce(1).write.mode("append").json(f"{self.folder}/_records")
        return Published(self.folder, number, self.name, signature, self.rows)


def table_location(base: str, layer: str, name: str) -> str:
    return f"{base.rstrip('/')}/{layer}/{name}"


def read_table(spark: SparkSession, base: str, layer: str, name: str) -> DataFrame:
    """Read a published table."""
    folder = table_location(base, layer, name)
    found = newest(spark, folder)
    if found is None:
        raise FileNotFoundError(f"no table was published under {folder}")
    return found.read(spark, name)


def completed_rows(spark: SparkSession, base: str, layer: str, name: str, signature: str) -> int | None:
    """Rows of a table published by a build with ``signature``, or None if it must be (re)built."""
    found = newest(spark, table_location(base, layer, name))
    return found.rows[name] if found and found.signature == signature else None


def publish(spark: SparkSession, df: DataFrame, base: str, layer: str, name: str, signature: str) -> int:
    """Publish ``df`` as table ``layer/name`` in place of any earlier run, and return its row count."""
    generation = Generation(spark, table_location(base, layer, name))
    generation.write(name, df)
    return generation.finish(signature).rows[name]


def build_signature(**settings: object) -> str:
    """A stable text signature of the settings a build ran with."""
    return json.dumps({k: str(v) for k, v in sorted(settings.items())}, sort_keys=True)


def files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A text that changes when the files under ``paths`` do: their names, sizes and times of change.

    Only folders are listed; no file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    marks = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = files.agg(F.count(F.lit(1)), F.sum(marks)).first()
    return f"{n}:{total}"


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """(model, rows) as a DataFrame, in build order."""
    return spark.createDataFrame(counts, "model string, rows long")
