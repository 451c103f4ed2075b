"""Mining hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products of whole numbers, so they are exact. Every anchor is
compared with every row, block by block, twice. The first pass finds the best
rows of the anchor's own label, its positives. Each positive opens a window of
scores just below its own, and the second pass keeps, from every block, the
best rows of other labels in each window.

What the blocks kept is dealt by anchor and sorted by a packed key of (anchor,
descending score, id). An iterator then reads each anchor's rows in that
order: a positive opens its window, and every negative goes to the windows
that are open and not full. It holds a few open windows, never an anchor's rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qastar.llm.inputs import read_table, text_session
from qastar.llm.tables import stored


@dataclass(frozen=True)
class NegativeOptions:
    """Each anchor has up to ``positives`` positives, and each of these up to ``negatives`` negatives.

    A negative scores at least ``least_percent`` percent of its positive and
    no more than it. Components are multiplied by ``scale`` and rounded down.
    A task compares ``anchor_rows`` anchors with ``candidate_rows`` rows.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    scale: int = 256
    anchor_rows: int = 4096
    candidate_rows: int = 16_384


def _whole_vectors(rows: DataFrame, options: NegativeOptions) -> DataFrame:
    """(id, label, v): one row for each id, with whole-numbered components."""
    v = F.col("vector").cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), v.alias("v"))
    usable = usable.where("id is not null and label is not null and v is not null").where(finite)
    usable = usable.select("id", F.struct("label", F.transform("v", lambda x: F.floor(x * options.scale)).alias("v")).alias("row"))
    return usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.v")


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products. Doubles hold them, and multiply far faster, up to 2**53."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if largest < 2**53:
        return (anchors.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return anchors @ rows.T


def _best(scores: np.ndarray, ids: np.ndarray, fits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the first ``k`` fitting entries of each row, the highest first, then by id.

    ``ids`` must ascend. Entries that tie with the k-th come along at first, so that ids decide.
    """
    low = np.iinfo(np.int64).min
    held = np.where(fits, scores, low)
    k_th = np.partition(held, -k, axis=1)[:, -k] if held.shape[1] > k else np.full(len(held), low)
    row, column = np.nonzero(fits & (held >= k_th[:, None]))
    order = np.lexsort((column, -held[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def open_windows(batches: Iterator[pd.DataFrame], options: NegativeOptions) -> Iterator[pd.DataFrame]:
    """The negatives of every positive, from rows in the order (anchor, score descending, positives first, id)."""
    anchor, windows = None, []
    for batch in batches:
        out = []
        for of, other, negated, is_negative in zip(
                batch["anchor"], batch["id"], batch["descending"], batch["is_negative"]):
            score = -negated
            if of != anchor:
                anchor, windows = of, []
            if not is_negative:
                windows.append([other, score, 0])
                continue
            windows = [w for w in windows
                       if w[2] < options.negatives and options.least_percent * w[1] <= 100 * score]
            for window in windows:
                window[2] += 1
                out.append((of, window[0], window[2], other, window[1], score))
        yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, options: NegativeOptions = NegativeOptions(),
    id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    ``anchors`` holds ids of ``rows`` in a column named like the id column.
    Higher scores come first, equal ones by smaller id. An anchor's positives are its best
    other rows of the same label; ``rank`` counts the negatives of a positive
    from 1. A positive without any row in its window has no rows here. Rows
    with a null id, label or vector, or a component that is null, NaN or
    infinite, take no part, nor do vectors shorter or longer than most. Of
    rows that repeat an id, one counts: that with the smallest label, then vector. Scores must fit in 64 bits.
    """
    spark = text_session(rows.sparkSession)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    vectors = stored(spark, _whole_vectors(rows.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")), options), "vectors")
    size = vectors.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if size is None:
        return spark.createDataFrame([], schema)
    vectors = vectors.where(F.size("v") == size["d"])
    asked = vectors.join(anchors.select(F.col(id_column).cast("long").alias("id")).distinct(), "id", "left_semi")
    asked = stored(spark, asked, "anchors")
    n_parts = math.ceil(size["count"] / options.candidate_rows)
    n_groups = max(1, math.ceil(asked.count() / options.anchor_rows))
    part, group = F.pmod(F.xxhash64("id"), F.lit(n_parts)), F.pmod(F.xxhash64("id"), F.lit(n_groups))

    def everywhere(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    candidates = vectors.select(part.alias("part"), everywhere(n_groups).alias("group"), "id", "label", "v")

    def compared(asked: DataFrame, compare, schema: str) -> DataFrame:
        """``compare`` over every block of anchors and every block of rows."""
        left = asked.withColumn("group", group).withColumn("part", everywhere(n_parts))
        return left.groupBy("part", "group").cogroup(candidates.groupBy("part", "group")).applyInPandas(compare, schema)

    found = "anchor long, id long, score long"
    nothing = pd.DataFrame({"anchor": [], "id": [], "score": []}, dtype=np.int64)

    def listed(own: pd.DataFrame, others: pd.DataFrame, scores: np.ndarray, at: np.ndarray, of: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"anchor": own["id"].to_numpy()[at], "id": others["id"].to_numpy()[of], "score": scores[at, of]})

    def same_label(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return nothing
        others = others.sort_values("id")
        ids, scores = others["id"].to_numpy(), _scores(_matrix(own["v"]), _matrix(others["v"]))
        fits = (own["label"].to_numpy()[:, None] == others["label"].to_numpy()) & (own["id"].to_numpy()[:, None] != ids)
        return listed(own, others, scores, *_best(scores, ids, fits, options.positives))

    ahead = F.struct((-F.col("score")).alias("descending"), "id")
    positives = compared(asked, same_label, found).groupBy("anchor").agg(
        F.slice(F.array_sort(F.collect_list(ahead)), 1, options.positives).alias("positives"))
    positives = stored(spark, positives, "positives")

    def in_windows(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return nothing
        others = others.sort_values("id")
        ids, scores = others["id"].to_numpy(), _scores(_matrix(own["v"]), _matrix(others["v"]))
        differs = own["label"].to_numpy()[:, None] != others["label"].to_numpy()
        kept = np.zeros(scores.shape, dtype=bool)
        highest = own["tops"].to_list()
        for place in range(options.positives):
            top = np.array([t[place] if place < len(t) else -1 for t in highest], dtype=np.int64)[:, None]
            fits = differs & (100 * scores >= options.least_percent * top) & (scores <= top)
            kept[_best(scores, ids, fits, options.negatives)] = True
        return listed(own, others, scores, *np.nonzero(kept))

    windows = positives.select(F.col("anchor").alias("id"), F.transform("positives", lambda p: -p["descending"]).alias("tops"))
    negatives = compared(asked.join(windows, "id"), in_windows, found)

    keys = ["anchor", "descending", "is_negative", "id"]
    opened = positives.select("anchor", F.explode("positives").alias("p")).select(
        "anchor", "p.descending", F.lit(False).alias("is_negative"), "p.id")
    followed = negatives.select("anchor", (-F.col("score")).alias("descending"), F.lit(True).alias("is_negative"), "id")
    packed = opened.unionByName(followed).select(F.struct(*keys).alias("key"))
    ordered = packed.repartition(F.col("key.anchor")).sortWithinPartitions("key").select("key.*")
    return ordered.mapInPandas(lambda batches: open_windows(batches, options), schema)


def embedding_hard_negatives(spark: SparkSession, root: str, every: int = 100, labels: int = 10) -> DataFrame:
    """Hard negatives of each embedding whose id is divisible by ``every``.

    Every seventh id moves on to the next label, which stands in for the mistakes of labels given by people.
    """
    vectors = read_table(spark, root, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % labels).otherwise(F.col("label"))
    vectors = vectors.withColumn("label", moved)
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % every == 0))
