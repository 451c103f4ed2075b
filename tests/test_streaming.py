"""Streaming jobs over small handmade file waves: restart from the checkpoint,
repeated rows and late rows. The rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt

from qastar.plans import silver
from qastar.sources.raw import RAW_SCHEMAS
from qastar.streaming import pipelines
from qastar.streaming.alerts import read_alerts, start_unanswered_alerts


def ts(day, hour=0):
    return dt.datetime(2022, 3, day, hour)


def answer(answer_id, question_id, created):
    return (answer_id, question_id, created, created, None, 1, 0, 7, "someone", None, False)


def question(question_id, tags, created, activity=None):
    return (question_id, f"title {question_id}", tags, None, created, activity or created, None, None,
            None, "0", 0, 0, 0, 10, 5, "asker")


def user(user_id, name, location, access):
    return (user_id, name, "12", location, ts(1), access)


def write_wave(spark, rows, table, folder):
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).repartition(2).write.parquet(folder)


def run_waves(spark, tmp_path, table, waves, start):
    for i, rows in enumerate(waves):
        write_wave(spark, rows, table, str(tmp_path / "source" / f"wave{i}"))
        query = start(str(tmp_path / "source" / "*"))
        query.awaitTermination()
        assert query.exception() is None


def test_answer_counts_survive_restart_and_repeats(spark, tmp_path):
    waves = [
        [answer(1, 10, ts(2)), answer(2, 10, ts(3)), answer(3, 11, ts(4)), answer(None, 11, ts(4))],
        # A repeated answer, a late answer for question 10 and a new question.
        [answer(2, 10, ts(3)), answer(4, 10, ts(1)), answer(5, 12, ts(6)), answer(6, None, ts(6))],
    ]
    run_waves(spark, tmp_path, "v_answers", waves, lambda src: pipelines.start_answer_counts(
        spark, src, str(tmp_path / "counts"), str(tmp_path / "state"), str(tmp_path / "cp"), buckets=4))
    got = {r[0]: tuple(r[1:]) for r in pipelines.read_answer_counts(spark, str(tmp_path / "counts"))
           .select("question_id", "answers", "first_answer_ts", "last_answer_ts").collect()}
    assert got == {10: (3, ts(1), ts(3)), 11: (1, ts(4), ts(4)), 12: (1, ts(6), ts(6))}


def test_trending_tags_count_late_rows_once(spark, tmp_path):
    waves = [
        [question(1, "Python|spark", ts(5)), question(2, "python", ts(5)), question(3, None, ts(6))],
        # A late question for day 5, a new version of question 1 with one more tag, a repeat.
        [question(4, " python |", ts(5, 23)), question(1, "python|spark|sql", ts(5), ts(9)),
         question(2, "python", ts(5))],
    ]
    run_waves(spark, tmp_path, "v_questions", waves, lambda src: pipelines.start_trending_tags(
        spark, src, str(tmp_path / "tags"), str(tmp_path / "cp")))
    got = {(r[0], r[1]): r[2] for r in pipelines.read_trending_tags(spark, str(tmp_path / "tags")).select("tag", "day", "questions").collect()}
    day = dt.date(2022, 3, 5)
    assert got == {("python", day): 3, ("spark", day): 1, ("sql", day): 1}


def test_silver_stream_equals_batch_cleaning(spark, tmp_path):
    waves = [[question(1, "a|b", ts(1)), question(None, "x", ts(1))],
             [question(2, " C ", ts(2)), question(1, "a|b", ts(1))]]
    run_waves(spark, tmp_path, "v_questions", waves, lambda src: pipelines.start_silver_questions(
        spark, src, str(tmp_path / "silver"), str(tmp_path / "cp")))
    got = spark.read.parquet(str(tmp_path / "silver")).select(*pipelines.SILVER_STREAM_COLUMNS)
    every_row = spark.createDataFrame([r for w in waves for r in w], RAW_SCHEMAS["v_questions"])
    want = silver.silver_questions(every_row, "https://stackoverflow.com/questions/").select(
        *pipelines.SILVER_STREAM_COLUMNS)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_alerts_are_raised_by_time_and_withdrawn_by_late_answers(spark, tmp_path):
    waves = [
        # Question 1 gets no answer, 2 a timely one, 3 one that is too late; 4 is not due yet.
        ([question(1, "a", ts(2)), question(2, "a", ts(2)), question(3, "a", ts(2)), question(4, "a", ts(20)), question(None, "a", ts(2))],
         [answer(1, 2, ts(2, 5)), answer(2, 3, ts(4)), answer(None, 1, ts(2, 1)), answer(3, 1, None)], ts(20, 1), {1, 3}),
        # A timely answer to question 1 is delivered late, and question 5 comes with its time already up.
        ([question(5, "a", ts(3)), question(1, "a", ts(2), ts(9))], [answer(4, 1, ts(1))], ts(20, 2), {3, 5}),
        # Only the clock moves on.
        ([question(None, None, ts(1))], [answer(None, None, ts(1))], ts(22), {3, 4, 5}),
    ]
    for i, (questions, answers, clock, want) in enumerate(waves):
        write_wave(spark, questions, "v_questions", str(tmp_path / "q" / f"wave{i}"))
        write_wave(spark, answers, "v_answers", str(tmp_path / "a" / f"wave{i}"))
        spark.createDataFrame([(clock,)], "creation_date timestamp").write.parquet(str(tmp_path / "clock" / f"wave{i}"))
        query = start_unanswered_alerts(
            spark, *[str(tmp_path / name / "*") for name in ("q", "a", "clock")], str(tmp_path / "alerts"), str(tmp_path / "cp"))
        query.awaitTermination()
        assert query.exception() is None
        found = read_alerts(spark, str(tmp_path / "alerts")).collect()
        assert sorted(r.question_id for r in found) == sorted(want)
        assert all(r.alert_ts - r.asked_ts == dt.timedelta(days=1) for r in found)


def test_trending_tags_keep_what_they_saw_in_a_table(spark, tmp_path):
    run_waves(spark, tmp_path, "v_questions", [[question(1, "spark", ts(5))], [question(1, "spark|sql", ts(5), ts(6))]],
              lambda src: pipelines.start_trending_tags(spark, src, str(tmp_path / "tags"), str(tmp_path / "cp")))
    assert {tuple(r) for r in pipelines.read_trending_tags(spark, str(tmp_path / "tags")).select("tag", "questions").collect()} == {
        ("spark", 1), ("sql", 1)}
    assert not (tmp_path / "cp" / "state").exists()
