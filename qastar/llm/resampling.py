"""Drawing the documents that look most like a target collection.

Importance resampling over hashed n-grams (DSIR, Xie et al., 2023): runs of
one to three words are counted in 10,000 buckets, over all documents and over
the target texts. A bucket's gain is the logarithm of its share in the target
over its share in the documents, and a document's weight the sum of the gains of its
runs. Adding Gumbel noise, which depends on the document's id alone, and
keeping the highest sums draws documents in proportion to their weights,
without replacement.

A text becomes lower-case words between single spaces. One regular expression
then runs over it with overlapping matches: it begins at each word and spans
up to three. The CRC of a longer run continues that of the shorter one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qastar.llm.inputs import read_table, text_session
from qastar.llm.tables import stored
from qastar.operators.ranking import ranked

# A word is made of ASCII letters, digits and everything beyond ASCII; A-Z are read as a-z, all else parts words.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_RUNS = regex.compile(rb"(?<![^ ])([^ ]++)( [^ ]++)?+( [^ ]++)?+")


@dataclass(frozen=True)
class ResamplingOptions:
    """``percent`` of the documents with ``min_words`` or more are drawn. ``seed`` fixes the noise."""

    percent: int = 5
    min_words: int = 20
    seed: int = 42
    buckets: int = 10_000


def run_codes(text: bytes | None) -> Iterator[int]:
    """The CRC-32 of every run of one, two and three words of a UTF-8 text."""
    spaced = b" ".join((text or b"").translate(_LETTERS).split())
    for match in _RUNS.finditer(spaced, overlapped=True):
        first, second, third = match.groups()
        code = crc32(first)
        yield code
        if second:
            code = crc32(second, code)
            yield code
            if third:
                yield crc32(third, code)


def _with_buckets(texts: DataFrame, options: ResamplingOptions) -> DataFrame:
    """(doc_id, n_features, buckets): each text's buckets, one for each run, as packed 16-bit numbers."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.fromiter(run_codes(t.as_py()), np.uint32) % options.buckets).astype(np.uint16)
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in found], pa.int64()),
                 pa.array([x.tobytes() for x in found], pa.binary())],
                names=["doc_id", "n_features", "buckets"])

    return texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, "doc_id long, n_features long, buckets binary")


def _counts(scanned: DataFrame, options: ResamplingOptions) -> DataFrame:
    """(bucket, n): how many runs fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(options.buckets, dtype=np.int64)
        for batch in batches:
            for held in batch.column("buckets"):
                n += np.bincount(np.frombuffer(held.as_buffer(), np.uint16), minlength=options.buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(options.buckets)), pa.array(n)], names=["bucket", "n"])

    return scanned.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def _gains(spark: SparkSession, source: DataFrame, target: DataFrame, options: ResamplingOptions) -> np.ndarray:
    """The gain of every bucket in thousandths; the table has a fixed number of rows."""
    buckets = spark.range(options.buckets).select(F.col("id").alias("bucket"))
    both = (
        buckets.join(source.withColumnRenamed("n", "s"), "bucket", "left")
        .join(target.withColumnRenamed("n", "t"), "bucket", "left").na.fill(0)
        .toPandas().sort_values("bucket"))
    s, t = (both[c].to_numpy(np.float64) for c in ("s", "t"))
    ratio = (t + 1) * (s.sum() + options.buckets) / ((s + 1) * (t.sum() + options.buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resampling_scores(
    docs: DataFrame, target: DataFrame, options: ResamplingOptions = ResamplingOptions(),
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank, n_words) of every row of ``docs``; ``rank`` is null unless it is drawn.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns
    are not read. A null or empty text has no runs and the weight 0. Rows without a doc_id have no
    noise, so their score is null and they are never drawn, though their runs
    count. Rows that repeat a doc_id share its noise and are drawn one by one.
    Equal scores go by doc_id.
    """
    spark = text_session(docs.sparkSession)
    scanned = stored(spark, _with_buckets(docs, options), "runs")
    aimed = _with_buckets(target.select(F.lit(0).alias("doc_id"), "text"), options)
    gains = _gains(spark, _counts(scanned, options), _counts(aimed, options), options)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(held.as_buffer(), np.uint16)].sum()) for held in batch.column("buckets")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_features"), pa.array(weights, pa.int64())],
                names=["doc_id", "n_features", "weight"])

    weighed = scanned.mapInArrow(weigh, "doc_id long, n_features long, weight long")
    drawn_from = F.sha2(F.concat(F.lit(f"{options.seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    h = F.conv(F.substring(drawn_from, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296.0)))
    # A text of w words has w + (w - 1) + (w - 2) runs, from two words on.
    n_words = F.when(F.col("n_features") < 2, F.col("n_features")).otherwise((F.col("n_features") / 3 + 1).cast("long"))
    scored = stored(spark, weighed.select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), n_words.alias("n_words")), "scores")
    eligible = scored.where((F.col("n_words") >= options.min_words) & F.col("score").isNotNull())
    n_drawn = eligible.count() * options.percent // 100
    places = ranked(eligible, [F.desc("score"), F.asc("doc_id"), F.asc("weight"), F.asc("n_features")])
    others = scored.where((F.col("n_words") < options.min_words) | F.col("score").isNull()).withColumn(
        "rank", F.lit(None).cast("long"))
    return (
        places.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank"))).unionByName(others)
        .select("doc_id", "n_features", "weight", "score", "rank", "n_words")
    )


def document_resampling(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, and which of them are drawn for looking like the benchmark texts."""
    return resampling_scores(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
