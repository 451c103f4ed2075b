"""Jobs keep what one task holds, and what they shuffle, in proportion as tables grow. The rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from qastar import jobs
from qastar.plans import analyses, report
from qastar.session import prepare

REPORT_ROWS = "question_id long, asker_user_id long, accepted_answer_id long, aa_answer_id long, aa_answerer_user_id long, " \
    "answer_count long, view_count long, favorite_count long, title string, tags_array array<string>"


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_report_groups_count_each_id_once(spark):
    rows = [
        (1, 7, 11, 11, 5, 1, 10, None, "a", ["x", "y"]), (1, 7, 11, 11, 5, 1, 20, None, "a", ["x", "y"]),  # one question twice
        (2, 7, None, None, None, 0, 1, 3, None, None), (3, 8, None, None, None, 0, 1, None, None, None),  # two without a title
        (4, None, 12, 12, None, 2, 5, 1, "a", ["x"]),
    ]
    found = report._summed_by_group(spark.createDataFrame(rows, REPORT_ROWS), ["title", "tags_array"])
    names = [*report._REPORT_IDS.values(), *report._REPORT_SUMS.values()]
    assert {(r["title"], str(r["tags_array"])): tuple(r[n] for n in names) for r in found.collect()} == {
        ("a", "['x', 'y']"): (1, 1, 1, 1, 1, 2, 30, None),
        (None, "None"): (2, 2, 0, 0, 0, 0, 2, 3),
        ("a", "['x']"): (1, 0, 1, 1, 0, 2, 5, 1),
    }


@pytest.mark.parametrize("job", [jobs.dq_relationships, jobs.dq_unique])
def test_quality_checks_give_each_task_little(spark, tiny, job):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    job(spark, tiny)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


def test_yearly_growth_compares_with_the_year_before_only(spark):
    asked = [(1, 2015), (2, 2015), (3, 2016), (4, 2018)]
    facts = spark.createDataFrame([(i, dt.date(y, 5, 1)) for i, y in asked], "question_id long, creation_dt date")
    pairs = spark.createDataFrame([(i, "spark") for i, _ in asked], "question_id long, tag string")
    growth = analyses.tag_growth_yearly(facts, pairs)
    assert {tuple(r) for r in growth.collect()} == {
        ("spark", 2015, 2, 0, 2, None), ("spark", 2016, 1, 2, -1, 0.5), ("spark", 2018, 1, 0, 1, None)}
    # Questions are joined to their tags once, not once for each of the two years.
    assert plan_of(growth).count("Join ") == 1


def test_report_copies_only_rows_of_groups_with_several_ids(spark):
    rows = spark.createDataFrame([(1, 7, None, None, None, 0, 1, None, "a", ["x"])], REPORT_ROWS)
    plan = plan_of(report._summed_by_group(rows, ["title", "tags_array"]))
    # Counting several ids at once expands rows; those it reads have passed the join to such groups.
    assert plan.count("Expand") == 1 and "Join LeftSemi" in plan[plan.index("Expand"):]


def test_a_joined_key_with_many_rows_is_split(spark):
    assert prepare(spark).conf.get("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes") == "64m"


def test_a_shuffle_starts_with_many_partitions_whatever_the_session_has(spark):
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == 8
    counted = prepare(spark).range(100).groupBy((F.col("id") % 7).alias("key")).count()
    assert ", 400), ENSURE_REQUIREMENTS" in counted._jdf.queryExecution().executedPlan().toString()
    assert counted.rdd.getNumPartitions() <= 8
