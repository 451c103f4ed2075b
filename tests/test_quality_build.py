"""The rule suite agrees with the single checks; raw validation sets rows aside;
the layered build is restartable and idempotent."""

from __future__ import annotations

import collections

import pytest

from qastar import jobs
from qastar.plans import gold
from qastar.session import work_path
from qastar.sources.tables import read_table


def test_suite_agrees_with_each_check(spark, odd):
    suite = collections.defaultdict(dict)
    for r in jobs.dq_suite(spark, odd).collect():
        suite[r["check"]][(r["model"], r["column"])] = r["failures"]
    assert set(suite) == {"not_null", "unique", "unique_combination", "accepted_values", "relationships", "expression"}

    assert suite["not_null"] == {(r[0], r[1]): r[2] for r in jobs.dq_not_null(spark, odd).collect()}
    assert suite["expression"] == {(r[0], r[1]): r[2] for r in jobs.dq_expression(spark, odd).collect()}

    def distinct_values(rows):
        return collections.Counter((r[0], r[1]) for r in rows)

    for check, rows in (("unique", jobs.dq_unique(spark, odd).collect()),
                        ("accepted_values", jobs.dq_accepted_values(spark, odd).collect())):
        found = distinct_values(rows)
        assert set(found) <= set(suite[check])
        assert {k: found.get(k, 0) for k in suite[check]} == suite[check]

    combos = jobs.dq_unique_combination(spark, odd).collect()
    assert suite["unique_combination"] == {("bridge_question_tag", "question_id,tag"): len(combos)}

    orphans = collections.Counter(tuple(r["child"].split(".", 1)) for r in jobs.dq_relationships(spark, odd).collect())
    per_child = collections.Counter()
    for key, failures in suite["relationships"].items():
        per_child[key] += failures
    assert {k: orphans.get(k, 0) for k in per_child} == dict(per_child)


def test_odd_rows_break_the_declared_rules(spark, odd):
    failing = {(r["check"], r["model"]) for r in jobs.dq_suite(spark, odd).collect() if r["failures"] > 0}
    # Repeated deliveries survive cleaning row for row, so keys repeat.
    assert ("unique", "silver_questions") in failing
    assert ("expression", "silver_questions") in failing


def test_raw_validation_quarantines_rows_without_a_key(spark, odd, tmp_path):
    counts = {(r[0], r[1]): r[2] for r in jobs.raw_validation(spark, odd, str(tmp_path / "q")).collect()}
    for table, key in (("v_questions", "question_id"), ("v_answers", "answer_id"),
                       ("v_users", "user_id"), ("v_tags", "tag")):
        held = spark.read.parquet(str(tmp_path / "q" / table))
        assert held.count() == counts[(table, "null_key")]
        assert held.where(f"{key} IS NOT NULL").count() == 0
    # A second run replaces the quarantined rows instead of adding to them.
    jobs.raw_validation(spark, odd, str(tmp_path / "q"))
    assert spark.read.parquet(str(tmp_path / "q" / "v_questions")).count() == counts[("v_questions", "null_key")]


MODEL_JOBS = {
    "silver_questions": jobs.silver_questions, "silver_answers": jobs.silver_answers,
    "silver_users": jobs.silver_users, "silver_tags": jobs.silver_tags, "dim_date": jobs.dim_date,
    "dim_questions": jobs.dim_questions, "dim_users": jobs.dim_users, "dim_tags": jobs.dim_tags,
    "bridge_question_tag": jobs.bridge_question_tag, "fact_questions": jobs.fact_questions,
    "fact_answers": jobs.fact_answers, "question_report": jobs.question_report,
}

LAYER = {"question_report": ("semantic", "major_report"), "silver_questions": ("silver", "silver_questions")}


def table_rows(spark, target, model):
    layer, name = LAYER.get(model, ("silver" if model.startswith("silver") else "gold", model))
    return sorted(map(tuple, read_table(spark, target, layer, name).collect()), key=repr)


def test_build_is_restartable_and_idempotent(spark, odd, tmp_path, monkeypatch):
    want = {name: fn(spark, odd).count() for name, fn in MODEL_JOBS.items()}
    target = str(tmp_path / "warehouse")

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped part-way")

    with monkeypatch.context() as m:
        m.setattr(gold, "fact_answers", stopped)
        with pytest.raises(RuntimeError, match="stopped part-way"):
            jobs.star_schema_build(spark, odd, target)

    first = dict(tuple(r) for r in jobs.star_schema_build(spark, odd, target).collect())
    assert first == want
    snapshot = {m: table_rows(spark, target, m) for m in ("silver_questions", "fact_answers", "question_report")}
    again = dict(tuple(r) for r in jobs.star_schema_build(spark, odd, target).collect())
    assert again == want
    assert {m: table_rows(spark, target, m) for m in snapshot} == snapshot
    assert len(snapshot["fact_answers"]) == want["fact_answers"]


def test_models_are_written_and_replaced(spark, tiny):
    for layer, name, job in (("gold", "fact_questions", jobs.fact_questions), ("silver", "silver_tags", jobs.silver_tags)):
        rows = job(spark, tiny).count()
        assert job(spark, tiny).count() == rows > 0
        assert read_table(spark, work_path(spark, "models"), layer, name).count() == rows
    jobs.question_report(spark, tiny)
    assert spark.table("major_report").count() > 0
