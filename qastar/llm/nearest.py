"""Approximate nearest neighbours by inner product, with a kd-tree over stable projections.

Vectors are lengthened by one coordinate so that the largest inner product
becomes the smallest Euclidean distance, and projected onto a few random
Gaussian directions. The square of a projected distance divided by the square
of the true one then follows a chi-square distribution (SRS, Sun et al.,
2014). A kd-tree over the projections deals the vectors into leaves.

A query first searches its own leaf. The distance found there tells how far
its projected neighbours must be followed: until the chance that a nearer
vector lies beyond, by the chi-square distribution, is below ``miss``. Only
leaves within that radius are searched, and only vectors within it verified.

Equal vectors are searched once, as a query and as a candidate, so a vector
that makes up much of a table costs no more than any other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from qastar.llm.inputs import read_table, text_session
from qastar.llm.tables import stored


@dataclass(frozen=True)
class NearestOptions:
    """``directions`` must be even. The tree's splits come from a sample of about ``sample`` projections.

    Every vector is indexed. A leaf with more than ``leaf_rows`` vectors, or
    more than ``leaf_queries`` queries, is searched in several tasks.
    """

    k: int = 20
    directions: int = 8
    miss: float = 0.03
    sample: int = 50_000
    leaf_rows: int = 8192
    leaf_queries: int = 2048
    seed: int = 7


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of degrees stays below with probability ``p``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < p else (low, middle)
    return high


class Splits:
    """The upper levels of a kd-tree: for each inner node an axis and a threshold, the root first."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.axis = np.zeros((1 << depth) - 1, dtype=np.int64)
        self.threshold = np.zeros((1 << depth) - 1)
        parts = [points]
        for node in range(len(self.axis)):
            own = parts[node]
            if len(own):
                self.axis[node] = np.argmax(own.max(axis=0) - own.min(axis=0))
                self.threshold[node] = np.median(own[:, self.axis[node]])
            right = own[:, self.axis[node]] > self.threshold[node]
            parts += [own[~right], own[right]]

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.threshold[node])
        return node - ((1 << self.depth) - 1)


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, v): rows with an id and a finite vector that isn't zero."""
    v = F.col(vector_column).cast("array<double>")
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & ~bad & F.exists("v", lambda x: x != 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, options: NearestOptions = NearestOptions(),
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product with each query, the best first.

    ``queries`` has the same two columns as ``vectors``; other columns are
    not read. A query's own id is no answer to it. Equal scores go by id.
    Fewer than ``k`` rows come back where there are fewer vectors. Vectors
    that are null, zero or hold a null, NaN or infinity take no part, nor do
    those shorter or longer than most. A repeated id counts once for each of
    its different vectors.
    """
    spark = text_session(vectors.sparkSession)
    k, m = options.k, options.directions
    rows = _usable(vectors, id_column, vector_column)
    sizes = rows.groupBy(F.size("v").alias("d")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("m"))
    most = sizes.orderBy(F.desc("n"), "d").first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimensions, longest = most["d"], math.sqrt(most["m"]) * (1 + 1e-12)
    rows = rows.where(F.size("v") == dimensions)

    # Of equal vectors no query needs more than the k + 1 smallest ids.
    ranked = rows.distinct().withColumn("place", F.row_number().over(Window.partitionBy("v").orderBy("id")))
    groups = ranked.where(F.col("place") <= k + 1).groupBy("v").agg(F.min("id").alias("id"), F.collect_list("id").alias("ids"))
    asked = _usable(queries, id_column, vector_column).where(F.size("v") == dimensions).distinct()
    asked = stored(spark, asked, "queries")
    distinct_queries = asked.groupBy("v").agg(F.min("id").alias("query"))

    random = np.random.default_rng(options.seed).standard_normal((dimensions + 1, m))

    def projected(v: np.ndarray, is_query: bool) -> np.ndarray:
        squares = (v * v).sum(axis=1)
        if is_query:
            return (v * (longest / np.sqrt(squares))[:, None]) @ random[:-1]
        return v @ random[:-1] + np.sqrt(np.maximum(longest**2 - squares, 0))[:, None] * random[-1]

    @F.pandas_udf(ArrayType(DoubleType()))
    def project(v: pd.Series) -> pd.Series:
        return pd.Series(list(projected(_matrix(v), False)))

    points = stored(spark, groups.withColumn("p", project("v")), "projections")
    n = points.count()
    share = min(1.0, options.sample / n)
    sample = points.select("p").sample(share, seed=options.seed).limit(2 * options.sample).toPandas()["p"]
    depth = max(0, min(12, math.ceil(math.log2(n / options.leaf_rows)))) if len(sample) else 0
    splits = Splits(_matrix(sample) if len(sample) else np.zeros((0, m)), depth)

    @F.pandas_udf(LongType())
    def leaf_of(p: pd.Series) -> pd.Series:
        return pd.Series(splits.leaf(_matrix(p)))

    points = stored(spark, points.withColumn("leaf", leaf_of("p")), "leaves")
    # At most 4096 leaves: their sizes and bounding boxes are small.
    boxes = points.groupBy("leaf").agg(
        F.count("*").alias("n"), F.array(*[F.min(F.col("p")[i]) for i in range(m)]).alias("low"),
        F.array(*[F.max(F.col("p")[i]) for i in range(m)]).alias("high")).toPandas()
    leaves, low, high = boxes["leaf"].to_numpy(), _matrix(boxes["low"]), _matrix(boxes["high"])
    parts = {int(leaf): math.ceil(count / options.leaf_rows) for leaf, count in zip(leaves, boxes["n"])}
    reach = chi_square_quantile(1 - options.miss, m)

    def leaves_within(batches):
        """Each query with the leaves that its projected ball of radius sqrt(``ball``) meets; its nearest leaf if null."""
        for batch in batches:
            p = projected(_matrix(batch["v"]), True)
            beside = np.maximum(np.maximum(low[None] - p[:, None], p[:, None] - high[None]), 0)
            gap = (beside**2).sum(axis=2)
            ball = batch["ball"].to_numpy(dtype=np.float64)
            meets = np.where(np.isnan(ball)[:, None], gap == gap.min(axis=1)[:, None], gap <= ball[:, None])
            at, leaf = np.nonzero(meets)
            yield pd.DataFrame({"query": batch["query"].to_numpy()[at], "v": batch["v"].to_numpy()[at],
                                "ball": ball[at], "leaf": leaves[leaf]})

    def each(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count.cast("long") - 1))

    def pieces(column: Column) -> Column:
        table = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])
        return table[column]

    def search(asked_of: DataFrame, found, schema: str) -> DataFrame:
        visits = asked_of.mapInPandas(leaves_within, "query long, v array<double>, ball double, leaf long")
        visits = stored(spark, visits, "visits")
        crowds = {r["leaf"]: math.ceil(r["count"] / options.leaf_queries) for r in visits.groupBy("leaf").count().collect()}
        if not crowds:
            return spark.createDataFrame([], schema)
        crowd = F.create_map(*[F.lit(x) for pair in crowds.items() for x in pair])[F.col("leaf")]
        left = visits.withColumn("crowd", F.pmod(F.xxhash64("query"), crowd)).withColumn(
            "part", each(pieces(F.col("leaf"))))
        right = points.where(F.col("leaf").isin([int(x) for x in crowds])).withColumn(
            "part", F.pmod(F.xxhash64("id"), pieces(F.col("leaf")))).withColumn(
            "crowd", each(crowd)).select("leaf", "part", "crowd", "id", "v", "p")
        keys = ["leaf", "part", "crowd"]
        return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(found, schema)

    nothing = pd.DataFrame({"query": [], "id": [], "score": [], "distance": []})

    def distances(own: pd.DataFrame, candidates: pd.DataFrame) -> np.ndarray:
        q = _matrix(own["v"])
        unit = q * (longest / np.sqrt((q * q).sum(axis=1)))[:, None]
        return np.maximum(2 * longest**2 - 2 * unit @ _matrix(candidates["v"]).T, 0)

    def scored(own: pd.DataFrame, candidates: pd.DataFrame, near: np.ndarray, d: np.ndarray) -> pd.DataFrame:
        at, of = np.nonzero(near)
        q, x = _matrix(own["v"])[at], _matrix(candidates["v"])[of]
        return pd.DataFrame({"query": own["query"].to_numpy()[at], "id": candidates["id"].to_numpy()[of],
                             "score": np.einsum("ij,ij->i", q, x), "distance": d[at, of]})

    def nearest_here(own: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if own.empty or candidates.empty:
            return nothing
        d = distances(own, candidates)
        near = np.zeros(d.shape, dtype=bool)
        np.put_along_axis(near, np.argsort(d, axis=1, kind="stable")[:, : k + 1], True, axis=1)
        return scored(own, candidates, near, d)

    def nearer_elsewhere(own: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if own.empty or candidates.empty:
            return nothing
        d, p, y = distances(own, candidates), projected(_matrix(own["v"]), True), _matrix(candidates["p"])
        apart = (p * p).sum(axis=1)[:, None] + (y * y).sum(axis=1)[None] - 2 * p @ y.T
        ball = own["ball"].to_numpy(dtype=np.float64)[:, None] * (1 + 1e-9)
        return scored(own, candidates, (apart <= ball) & (d <= ball / reach), d)

    columns = "query long, id long, score double, distance double"
    start = distinct_queries.select("query", "v", F.lit(None).cast("double").alias("ball"))
    first = search(start, nearest_here, columns).withColumn(
        "place", F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))).where(F.col("place") <= k + 1)
    first = stored(spark, first.drop("place"), "own-leaf")
    # Without k + 1 neighbours in its own leaf a query looks everywhere.
    bounds = first.groupBy("query").agg(
        F.when(F.count("*") > k, F.max("distance")).otherwise(float("inf")).alias("bound"))
    second = distinct_queries.join(bounds, "query").select("query", "v", (F.col("bound") * reach).alias("ball"))
    found = first.unionByName(search(second, nearer_elsewhere, columns)).groupBy("query", "id").agg(
        F.max("score").alias("score"))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    answers = found.join(points.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("vec_id"))
    whose = asked.join(distinct_queries, "v").select(F.col("id").alias("query_id"), "query").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        whose.join(answers, "query").where("query_id != vec_id")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, root: str, every: int = 20) -> DataFrame:
    """The 20 nearest embeddings of each embedding whose id is divisible by ``every``."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0))
