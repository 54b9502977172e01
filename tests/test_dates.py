"""Date-style parsing, formatting and calendar arithmetic."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crema.functions import dates as D

T = dt.datetime


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


def test_every_style_round_trips_and_matches_only_itself(spark):
    moment = T(2019, 11, 5, 8, 5, 9)
    rows = spark.createDataFrame([(moment,)], "t timestamp_ntz").select(
        *[D.format_time("t", s).alias(f"s{i}") for i, s in enumerate(D.STYLES)]
    ).first()
    texts = [rows[f"s{i}"] for i in range(len(D.STYLES))]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select("v", D.detect_style("v").alias("style"), D.normalize_times("v").alias("ts")).collect()
    for (text, style, parsed), expected in zip([(r.v, r.style, r.ts) for r in got], D.STYLES):
        assert style == expected, text
        fields = D.style_fields(expected)
        want = T(
            moment.year if "yyyy" in fields else 1970,
            moment.month if "MM" in fields else 1,
            moment.day if "dd" in fields else 1,
            moment.hour if "HH" in fields else 0,
            moment.minute if "mm" in fields else 0,
            moment.second if "ss" in fields else 0,
        )
        assert parsed == want, text
    fits = df.select("v", *[D.parse_time("v", s).isNotNull().alias(f"p{i}") for i, s in enumerate(D.STYLES)])
    by_text = dict(zip(texts, D.STYLES))
    for row in fits.collect():
        matching = [s for i, s in enumerate(D.STYLES) if row[f"p{i}"]]
        assert matching == [by_text[row.v]], row.v


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2019年11月30日 08:05", T(2019, 11, 30, 8, 5)),
        ("2019-1-5", T(2019, 1, 5)),
        ("2019/11", T(2019, 11, 1)),
        ("11-30", T(1970, 11, 30)),
        ("08:05", T(1970, 1, 1, 8, 5)),
        ("  2019-11-05 08:05:09 ", T(2019, 11, 5, 8, 5, 9)),
        ("\t2019/1/5\n", T(2019, 1, 5)),
        ("2019-02-30", None),
        ("02-29", None),
        ("2019-11-30 x", None),
        ("2019-13-01", None),
        ("20191105", None),
        ("2019.11.05", None),
        ("2019-11-05T08:05:09", None),
        ("25:00", None),
        ("N/A", None),
        ("", None),
        (None, None),
        ("12019-11-05", None),
        ("019-11-05", None),
    ],
)
def test_parse_cases(spark, text, expected):
    assert one(spark, D.normalize_times, text) == expected
    assert one(spark, D.is_date, text) is (expected is not None)


def test_parse_one_pattern(spark):
    assert one(spark, lambda c: D.parse_time(c, "yyyy-MM-dd HH:mm:ss"), "2019-1-5 8:5:9") == T(2019, 1, 5, 8, 5, 9)
    assert one(spark, lambda c: D.parse_time(c, "yyyy-MM-dd HH:mm:ss"), "2019-01-05") is None
    with pytest.raises(ValueError):
        D.parse_time("v", "dd.MM.yyyy")


def test_reformat_and_shift_text(spark):
    assert one(spark, lambda c: D.reformat_time(c, "yyyy/MM/dd HH:mm"), "2019年1月5日") == "2019/01/05 00:00"
    assert one(spark, lambda c: D.shift_time_text(c, "day", 1), "23:30") == "23:30"
    assert one(spark, lambda c: D.shift_time_text(c, "day", 1), "12-31") == "01-01"
    assert one(spark, lambda c: D.shift_time_text(c, "month", 1), "2019/1/31 10:00") == "2019/02/28 10:00"
    assert one(spark, lambda c: D.shift_time_text(c, "day", 1), "bad") is None


@pytest.mark.parametrize(
    "start, unit, n, expected",
    [
        (T(2019, 1, 31, 10), "month", 1, T(2019, 2, 28, 10)),
        (T(2020, 2, 29, 10), "year", 1, T(2021, 2, 28, 10)),
        (T(2019, 3, 1, 0, 0, 5), "second", -10, T(2019, 2, 28, 23, 59, 55)),
        (T(2019, 11, 30, 23), "hour", 2, T(2019, 12, 1, 1)),
        (T(2019, 3, 10, 2, 30), "day", -1, T(2019, 3, 9, 2, 30)),
    ],
)
def test_shift_time(spark, start, unit, n, expected):
    assert one(spark, lambda c: D.shift_time(c, unit, n), start, "timestamp_ntz") == expected


def test_parts_weekday_and_days(spark):
    df = spark.createDataFrame([(T(2019, 11, 26, 7, 8, 9),), (None,)], "t timestamp_ntz")
    parts = df.select(*[c.alias(k) for k, c in D.time_parts("t").items()]).collect()
    assert parts[0].asDict() == {"year": 2019, "month": 11, "day": 26, "hour": 7, "minute": 8, "second": 9}
    assert all(v is None for v in parts[1].asDict().values())
    info = df.select(*[c.alias(k) for k, c in D.weekday_info("t").items()]).first()
    assert (info.weekday_no, info.name_en, info.name_short, info.name_cn) == (2, "Tuesday", "Tues.", "星期二")
    texts = df.select(D.date_text("t").alias("d"), D.time_text("t").alias("h")).first()
    assert (texts.d, texts.h) == ("2019-11-26", "07:08:09")
    pair = spark.createDataFrame([(T(2019, 11, 1, 23), T(2019, 11, 30, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert pair.select(D.days_between("a", "b").alias("x"), D.days_between("b", "a").alias("y")).first() == (29, 29)


def test_session_time_zone_does_not_move_parsed_times(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one(spark, D.normalize_times, "2019-03-10 02:30") == T(2019, 3, 10, 2, 30)
        assert one(spark, lambda c: D.format_time(c, "yyyy-MM-dd HH:mm"), T(2019, 3, 10, 2, 30), "timestamp_ntz") == "2019-03-10 02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_plan_stays_compiled(spark):
    df = spark.createDataFrame([("2019-1-5",)], "v string").select(
        D.normalize_times("v"), D.detect_style("v"), D.shift_time_text("v", "day", 1)
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_letters_never_pass_for_digits(spark):
    texts = ["n/n", "n-n", "n:n", "Y-n-n", "Y-5-3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(D.normalize_times("t").alias("at")).collect()
    assert [r["at"] for r in rows] == [None] * len(texts)


def test_second_sixty_is_no_time(spark):
    text = "2019-11-30 23:59:60"
    assert one(spark, D.normalize_times, text) is None
    assert one(spark, lambda c: D.parse_time(c, "yyyy-MM-dd HH:mm:ss"), text) is None
    assert one(spark, D.detect_style, text) is None
    assert one(spark, D.is_date, text) is False
    assert one(spark, lambda c: D.reformat_time(c, "HH:mm:ss"), text) is None
    assert one(spark, lambda c: D.shift_time_text(c, "day", 1), text) is None
    assert one(spark, D.normalize_times, "23:59:59") == T(1970, 1, 1, 23, 59, 59)
