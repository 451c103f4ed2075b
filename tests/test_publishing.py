"""Published tables: switching to new ones, the analysis layer, the report kept current, and named tables."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from qastar import jobs
from qastar.plans import gold
from qastar.sources.raw import RAW_TABLES


def copy_raw(spark, source, target, questions=None):
    for name in RAW_TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "v_questions" and questions is not None:
            df = df.where(questions)
        df.write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_analyses_follow_changed_input_and_earlier_tables_stay_readable(spark, tiny, tmp_path, monkeypatch):
    root = str(tmp_path / "raw")
    copy_raw(spark, tiny, root, "question_id % 2 = 0")
    first = jobs.time_to_first_answer(spark, root)
    model = jobs.fact_questions(spark, root)
    n, n_model = first.count(), model.count()
    copy_raw(spark, tiny, root)
    with monkeypatch.context() as m:
        # A build that stops leaves the tables as they were.
        m.setattr(gold, "question_tag_pairs", lambda q: q.select(F.raise_error(F.lit("stop"))))
        with pytest.raises(Exception, match="stop"):
            jobs.time_to_first_answer(spark, root)
    assert jobs.time_to_first_answer(spark, root).count() > n == first.count()
    assert jobs.fact_questions(spark, root).count() > n_model == model.count()


def test_every_input_row_is_accounted_for(spark, odd):
    rows = {r["table"]: r for r in jobs.analysis_layer_build(spark, odd).collect()}
    assert set(rows) == {"questions_latest", "answers_latest", "tags_latest", "question_tags"}
    for r in rows.values():
        assert r["input_rows"] == r["without_key"] + r["replaced"] + r["rows"] and r["without_key"] >= 0 and r["replaced"] >= 0


def rows_of(df):
    return {r["question_id"]: r for r in df.collect()}


def test_models_are_named_tables_with_column_profiles(spark, tiny):
    jobs.model_catalog(spark, tiny)
    profile = jobs.model_catalog(spark, tiny).collect()
    tables = {(r["schema"], r["table"]) for r in profile}
    assert len(tables) == 12 and ("semantic_layer", "major_report") in tables
    for schema, table in sorted(tables):
        df = spark.newSession().table(f"{schema}.{table}")
        own = sorted((r for r in profile if r["table"] == table), key=lambda r: r["position"])
        assert [r["column"] for r in own] == df.columns and {r["rows"] for r in own} == {df.count()}
        assert own[-1]["nulls"] == df.where(F.col(df.columns[-1]).isNull()).count()
