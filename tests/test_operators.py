"""Distributed operators checked against brute-force versions on small handmade inputs."""

from __future__ import annotations

import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from qastar.operators import dedup, graph, quality, quantiles
from qastar.operators.joins import broadcast_if_small, join_lookup, with_child_count
from qastar.operators.ranking import ranked


def test_latest_by_key_keeps_newest_and_collapses_repeats(spark):
    rows = [
        (1, 5, "old"), (1, 9, "new"), (1, 9, "new"),  # exact repeat of the newest version
        (2, None, "b"), (2, 3, "a"),                  # NULL version ranks last
        (3, 4, "y"), (3, 4, "x"),                     # tie on the version: smallest other column wins
        (None, 1, "no key"),
    ]
    df = spark.createDataFrame(rows, "k long, v long, s string")
    got = sorted(tuple(r) for r in dedup.latest_by_key(df, "k", ["v"]).collect())
    assert got == [(1, 9, "new"), (2, 3, "a"), (3, 4, "x")]


def test_exact_median_matches_statistics_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(40_000)]
    rows += [("even", x) for x in (1.0, 2.0, 10.0, 20.0)]
    rows += [("odd", x) for x in (5.0, 1.0, 3.0)]
    rows += [("ties", 7.0)] * 9 + [("ties", 8.0)]
    rows += [("single", 42.0), ("nulls", None), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    # A coarse sketch so the hot group's bracket really holds many values.
    got = {r["g"]: (r["n"], r["median"]) for r in quantiles.exact_median_by_group(df, "g", "x", accuracy=100).collect()}
    want = {}
    for g, vals in itertools.groupby(sorted((g, x) for g, x in rows if x is not None), key=lambda r: r[0]):
        xs = [x for _, x in vals]
        want[g] = (len(xs), statistics.median(xs))
    assert got == want


def brute_jaccard(sets, threshold):
    out = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        j = len(sa & sb) / len(sa | sb)
        if j >= threshold - 1e-9:
            out[(a, b)] = j
    return out


def test_connected_components_label_with_smallest_node(spark):
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (11, 10), (20, 20)]
    nodes = spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 10, 11, 20, 30)], "node long")
    got = dict(graph.connected_components(nodes, spark.createDataFrame(edges, "src long, dst long")).collect())
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, 20: 20, 30: 30}


def test_connected_components_long_chain(spark):
    n = 40
    edges = spark.createDataFrame([(i + 1, i) for i in range(n - 1)], "src long, dst long")
    nodes = spark.range(n).select(F.col("id").alias("node"))
    got = dict(graph.connected_components(nodes, edges).collect())
    assert got == {i: 0 for i in range(n)}


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(5)
    edges = [(rng.randint(0, 30), rng.randint(0, 30), float(rng.randint(1, 4))) for _ in range(120)]
    edges = [e for e in edges if e[0] != e[1]] + [(50, 51, 1.0)]  # 51 has no out-edges
    got = dict(graph.pagerank(spark.createDataFrame(edges, "src long, dst long, weight double"),
                              relative_tolerance=1e-9).collect())
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(5000):
        r = 0.15 / len(nodes) + 0.85 * (p @ r + r[out == 0].sum() / len(nodes))
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in nodes) < 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-9


def _keep_newest(df):
    return dedup.latest_by_key(df, "id", ["version"])


def test_quality_checks_report_violations(spark):
    df = spark.createDataFrame(
        [(1, "a", 5), (1, "b", -1), (2, None, 3), (None, "c", None)], "id long, name string, score long")
    nulls = {r["column"]: r["failures"] for r in quality.null_counts(df, "m", ["id", "name", "score"]).collect()}
    assert nulls == {"id": 1, "name": 1, "score": 1}
    rules = {r["rule"]: r["failures"] for r in quality.expression_failures(df, "m", ["score >= 0", "id < 2"]).collect()}
    assert rules == {"score >= 0": 1, "id < 2": 1}
    assert [tuple(r) for r in quality.duplicate_values(df, "m", "id").collect()] == [("m", "id", "1", 2)]
    bad = quality.unexpected_values(df, "m", "name", ["a", "b"]).collect()
    assert [tuple(r) for r in bad] == [("m", "name", "c", 1)]
    parents = spark.createDataFrame([(2,), (None,)], "pid long")
    orphans = sorted(tuple(r) for r in quality.orphan_values(df, "m", "id", parents, "p", "pid").collect())
    assert orphans == [("m", "p", "1", 2)]
    combos = quality.duplicate_combinations(df.select("id"), ["id"]).collect()
    assert [tuple(r) for r in combos] == [(1, 2)]


def test_with_child_count_counts_distinct_children(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    child = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, None), (4, 12)], "k long, c long")
    got = sorted(tuple(r) for r in with_child_count(parent, child, "k", "c", "n").collect())
    assert got == [(1, 2), (2, 0), (3, 0)]


def test_join_lookup_spreads_frequent_and_missing_keys(spark):
    rows = spark.range(4000).selectExpr("id", "case when id % 2 = 0 then null when id % 4 = 1 then 7L else id end as user")
    users = spark.createDataFrame([(7, "ann"), (11, "bo")], "user long, name string")
    # Join by shuffles, as large tables do, and keep all partitions apart.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = join_lookup(rows, users, "user", "id").withColumn("part", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r.id for r in got) == list(range(4000))
    assert all(r.name == {7: "ann", 11: "bo"}.get(r.user) for r in got)
    assert max(sum(r.part == part for r in got) for part in {r.part for r in got}) < 1500


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    assert "broadcast" in broadcast_if_small(small, max_rows=10)._jdf.queryExecution().analyzed().toString().lower()
    assert broadcast_if_small(small, max_rows=9) is small


def test_connected_components_equal_union_find_on_random_graphs(spark):
    rng = random.Random(11)
    n = 300
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(260)]
    edges += [(1000 + i, 1000 + i + 1) for i in range(60)]  # a long path
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    node_ids = set(range(n)) | {x for e in edges for x in e}
    members = {}
    for v in node_ids:
        members.setdefault(find(v), []).append(v)
    want = {v: min(m) for m in members.values() for v in m}
    nodes = spark.createDataFrame([(v,) for v in sorted(node_ids)], "node long")
    got = dict(graph.connected_components(nodes, spark.createDataFrame(edges, "src long, dst long")).collect())
    assert got == want


def test_ranks_are_exact_in_groups_that_span_tasks(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["hot"] * 8 + ["cold", "cool", None]), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "tag string, score int, id int")
    found = ranked(df, [F.desc("score"), F.asc("id")], by=["tag"]).collect()
    by_tag = {t: sorted((-s, i) for u, s, i in rows if u == t) for t in ("hot", "cold", "cool")}
    assert {(r.tag, r.id, r["rank"]) for r in found} == {
        (t, i, n + 1) for t, held in by_tag.items() for n, (_, i) in enumerate(held)}
    whole = ranked(df, [F.asc("id")], name="place").collect()
    assert all(r.place == r.id + 1 for r in whole) and len(whole) == 3000
    assert ranked(df.limit(0), [F.asc("id")]).count() == 0
