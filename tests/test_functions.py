"""Column helpers on small handmade rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from qastar.functions import dates, keys, text


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def mapped(spark, fn, values, kind="string"):
    return [r[0] for r in one_column(spark, values, kind).select(fn(F.col("v"))).collect()]


def test_trim_strips_unicode_white_space(spark):
    values = ["  a b\t", " x　", "  y\u0085", "\x1cz\x1f", "plain", None]
    assert mapped(spark, text.trim, values) == ["a b", "x", "y", "z", "plain", None]


def test_blank_to_null(spark):
    assert mapped(spark, text.blank_to_null, ["   ", "\t ", "", " k ", None]) == [None, None, None, "k", None]


def test_parse_long_is_strict(spark):
    values = [" 42 ", "+7", "-3", "4.2", "1e3", "99999999999999999999", "", "abc", "0x1F", "12 3", None]
    assert mapped(spark, text.parse_long, values) == [42, 7, -3, None, None, None, None, None, None, None, None]


def test_parse_long_passes_typed_numbers(spark):
    assert mapped(spark, text.parse_long, [5, -9, None], "long") == [5, -9, None]


def test_last_token(spark):
    assert mapped(spark, text.last_token, ["Austin, TX", "Oslo,", "Norway", " , ", None]) == [
        "TX", None, "Norway", None, None]


def test_illegal_tag_characters(spark):
    values = ["c++", "c#", "node.js", "objective-c", "my tag", "Ünicode", "UPPER"]
    assert mapped(spark, text.has_illegal_tag_chars, values) == [False, False, False, False, True, True, True]


def test_word_tokens_are_distinct_lowercase_runs(spark):
    got = mapped(spark, text.word_tokens, ["Héllo, wörld! hello HELLO 42_x", "", None])
    assert got[0] == ["héllo", "wörld", "hello", "42", "x"]
    assert got[1] == []
    assert got[2] is None


def test_parse_tag_list_keeps_order_and_repeats(spark):
    got = mapped(spark, keys.parse_tag_list, ["a| B |c||a", None, "| |", "Python"])
    assert got == [["a", "b", "c", "a"], [], [""], ["python"]]


def test_surrogate_key_is_stable_and_non_negative(spark):
    got = mapped(spark, keys.surrogate_key, ["python", "java", "python", ""])
    assert got[0] == got[2]
    assert len({got[0], got[1], got[3]}) == 3
    assert all(k >= 0 for k in got)


def test_parse_timestamp_accepts_only_real_instants(spark):
    values = ["2019-03-04", "2019-03-04 10:00:00", " 2019-03-04T10:00:00.25Z ", "2019-03-04T10:00:00+02:00",
              "31/02/2015", "0000-00-00 00:00:00", "2019-02-30", "junk", "", None]
    got = mapped(spark, dates.parse_timestamp, values)
    assert got[:4] == [
        dt.datetime(2019, 3, 4), dt.datetime(2019, 3, 4, 10), dt.datetime(2019, 3, 4, 10, 0, 0, 250000),
        dt.datetime(2019, 3, 4, 8)]
    assert got[4:] == [None] * 6


def test_utc_date_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        df = spark.createDataFrame([("2020-01-01 23:30:00",)], "t string").select(F.col("t").cast("timestamp").alias("t"))
        df = df.checkpoint()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(dates.utc_date(F.col("t"))).first()[0] == dt.date(2020, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_calendar_key_is_null_outside_the_calendar(spark):
    start, end = dt.date(2010, 1, 1), dt.date(2022, 9, 25)
    got = mapped(spark, lambda c: dates.calendar_key(c, start, end),
                 [dt.date(2009, 12, 31), dt.date(2010, 1, 1), dt.date(2022, 9, 25), dt.date(2022, 9, 26), None], "date")
    assert got == [None, 20100101, 20220925, None, None]


def test_hours_and_days_between(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 0), dt.datetime(2020, 1, 2, 6))], "a timestamp, b timestamp")
    row = df.select(dates.hours_between(F.col("a"), F.col("b")), dates.hours_between(F.col("b"), F.col("a")),
                    dates.days_between(F.col("a").cast("date"), F.col("b").cast("date"))).first()
    assert tuple(row) == (30.0, -30.0, 1)


def test_day_of_week_starts_on_sunday(spark):
    got = mapped(spark, dates.day_of_week, [dt.date(2022, 9, 25), dt.date(2022, 9, 24)], "date")
    assert got == [1, 7]
