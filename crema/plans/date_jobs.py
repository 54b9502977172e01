"""Date cleaning and calendar jobs over the sign-up sheets, members and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crema.functions import dates as D
from crema.sources.sinks import job_folder, write_table
from crema.sources.tables import load_tables

DEFAULT_PARSE_STYLE = "yyyy-MM-dd HH:mm:ss"
DEFAULT_FORMAT_STYLE = "yyyy年MM月dd日 HH:mm:ss"


def parse_time_pattern(spark: SparkSession, source: str, style: str = DEFAULT_PARSE_STYLE) -> DataFrame:
    """Sign-up texts read with one known style, NULL where they do not fit."""
    s = load_tables(spark, source).store_signups
    return s.select("row_id", D.parse_time("signup_text", style).alias("parsed"))


def detect_time_styles(spark: SparkSession, source: str) -> DataFrame:
    """Number of sign-up texts per detected style (NULL: no style parses)."""
    s = load_tables(spark, source).store_signups
    return s.groupBy(D.detect_style("signup_text").alias("style")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def time_text_validity(spark: SparkSession, source: str) -> DataFrame:
    """Whether each sign-up and birthday text is a valid date in some style."""
    s = load_tables(spark, source).store_signups
    return s.select(
        "row_id",
        D.is_date("signup_text").alias("signup_valid"),
        D.is_date("birthday_text").alias("birthday_valid"),
    )


def format_times(spark: SparkSession, source: str, style: str = DEFAULT_FORMAT_STYLE) -> DataFrame:
    """Members' sign-up times written in a chosen style."""
    m = load_tables(spark, source).members
    return m.select(F.col("id").alias("member_id"), D.format_time("create_time", style).alias("text"))


def reformat_time_texts(spark: SparkSession, source: str, style: str = DEFAULT_PARSE_STYLE) -> DataFrame:
    """Sign-up texts of any style rewritten in one target style."""
    s = load_tables(spark, source).store_signups
    return s.select("row_id", D.reformat_time("signup_text", style).alias("text"))


def shift_times(spark: SparkSession, source: str, unit: str = "month", n: int = 1) -> DataFrame:
    """Order times moved by a calendar amount."""
    o = load_tables(spark, source).member_orders
    return o.select("order_id", D.shift_time("create_time", unit, n).alias("shifted"))


def shift_time_texts(spark: SparkSession, source: str, unit: str = "day", n: int = 1) -> DataFrame:
    """Sign-up texts shifted by a calendar amount, written back in their own style."""
    s = load_tables(spark, source).store_signups
    return s.select("row_id", D.shift_time_text("signup_text", unit, n).alias("text"))


def time_parts(spark: SparkSession, source: str) -> DataFrame:
    """Calendar fields of each order time."""
    o = load_tables(spark, source).member_orders
    parts = D.time_parts("create_time")
    return o.select("order_id", *[c.alias(k) for k, c in parts.items()])


def date_and_time_text(spark: SparkSession, source: str) -> DataFrame:
    """Members' sign-up times split into date and time texts."""
    m = load_tables(spark, source).members
    return m.select(
        F.col("id").alias("member_id"),
        D.date_text("create_time").alias("date_text"),
        D.time_text("create_time").alias("time_text"),
    )


def weekday_info(spark: SparkSession, source: str) -> DataFrame:
    """Weekday number and names of each order time."""
    o = load_tables(spark, source).member_orders
    return o.select("order_id", *[c.alias(k) for k, c in D.weekday_info("create_time").items()])


def days_between(spark: SparkSession, source: str) -> DataFrame:
    """Calendar days between each member's sign-up and each of their orders."""
    t = load_tables(spark, source)
    members = t.members.select(F.col("id").alias("member_id"), F.col("create_time").alias("signed_up"))
    return t.member_orders.join(members, "member_id", "inner").select(
        "order_id", "member_id", D.days_between("signed_up", "create_time").alias("days")
    )


def clean_signups(signups: DataFrame) -> DataFrame:
    """Sign-up sheets with parsed sign-up time, its style and parsed birthday."""
    return signups.select(
        "row_id",
        "store_code",
        "member_id",
        "phone",
        D.normalize_times("signup_text").alias("signup_time"),
        D.detect_style("signup_text").alias("signup_style"),
        D.normalize_times("birthday_text").alias("birthday"),
        "signup_text",
    )


def signup_time_cleaning(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Parse sign-up and birthday texts; store the cleaned table and quarantine
    rows whose non-empty sign-up text did not parse, with the raw text.

    The parse runs once: its result is written, and the clean table and the
    quarantine are both read from that written copy.
    """
    cleaned = clean_signups(load_tables(spark, source).store_signups)
    folder = job_folder(spark, "signup_cleaning", source, out)
    write_table(cleaned, f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    quarantine = parsed.where(
        F.col("signup_time").isNull() & (D.trimmed("signup_text") != "")
    ).select("row_id", "store_code", "signup_text")
    write_table(quarantine, f"{folder}/quarantine")
    result = parsed.drop("signup_text")
    write_table(result, f"{folder}/clean")
    return spark.read.parquet(f"{folder}/clean")


# ------------------------------------------------------------------ reference SQL
# DuckDB statements of the same results. Parsing is written out per style with
# regular expressions and explicit calendar checks.

_STRFTIME = {"yyyy": "%Y", "MM": "%m", "dd": "%d", "HH": "%H", "mm": "%M", "ss": "%S"}


def _strftime(style: str) -> str:
    out = style
    for k, v in _STRFTIME.items():
        out = out.replace(k, v)
    return out


def _month_days(y: str, m: str) -> str:
    return (
        f"(CASE WHEN {m} = 2 THEN (CASE WHEN ({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0 "
        f"THEN 29 ELSE 28 END) WHEN {m} IN (4, 6, 9, 11) THEN 30 ELSE 31 END)"
    )


def _branch(t: str, style: str) -> tuple[str, str]:
    rx = D.style_regex(style)
    fields = D.style_fields(style)
    defaults = {"yyyy": "1970", "MM": "1", "dd": "1", "HH": "0", "mm": "0", "ss": "0"}
    v = {
        f: (f"TRY_CAST(regexp_extract({t}, '{rx}', {fields.index(f) + 1}) AS INTEGER)" if f in fields else defaults[f])
        for f in _STRFTIME
    }
    ok = (
        f"regexp_full_match({t}, '{rx}') AND {v['MM']} BETWEEN 1 AND 12 "
        f"AND {v['dd']} BETWEEN 1 AND {_month_days(v['yyyy'], v['MM'])} "
        f"AND {v['HH']} < 24 AND {v['mm']} < 60 AND {v['ss']} < 60"
    )
    ts = f"make_timestamp({v['yyyy']}, {v['MM']}, {v['dd']}, {v['HH']}, {v['mm']}, {v['ss']})"
    return ok, ts


def duck_parse(col: str) -> tuple[str, str]:
    """(timestamp, style) SQL expressions parsing ``col`` in any style."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    ts_cases, style_cases = [], []
    for style in D.STYLES:
        ok, ts = _branch(t, style)
        ts_cases.append(f"WHEN {ok} THEN {ts}")
        style_cases.append(f"WHEN {ok} THEN '{style}'")
    return "CASE " + " ".join(ts_cases) + " END", "CASE " + " ".join(style_cases) + " END"


def _parse_one(col: str, style: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    ok, ts = _branch(t, style)
    return f"CASE WHEN {ok} THEN {ts} END"


_SIGNUP_TS, _SIGNUP_STYLE = duck_parse("signup_text")
_BIRTHDAY_TS, _ = duck_parse("birthday_text")

PARSE_TIME_PATTERN_SQL = f"""
SELECT row_id, {_parse_one("signup_text", DEFAULT_PARSE_STYLE)} AS parsed FROM store_signups
"""

DETECT_TIME_STYLES_SQL = f"""
SELECT {_SIGNUP_STYLE} AS style, count(*) AS rows FROM store_signups GROUP BY 1
"""

TIME_TEXT_VALIDITY_SQL = f"""
SELECT row_id, ({_SIGNUP_TS}) IS NOT NULL AS signup_valid, ({_BIRTHDAY_TS}) IS NOT NULL AS birthday_valid
FROM store_signups
"""

FORMAT_TIMES_SQL = f"""
SELECT id AS member_id, strftime(create_time, '{_strftime(DEFAULT_FORMAT_STYLE)}') AS text FROM members
"""

REFORMAT_TIME_TEXTS_SQL = f"""
SELECT row_id, strftime({_SIGNUP_TS}, '{_strftime(DEFAULT_PARSE_STYLE)}') AS text FROM store_signups
"""

SHIFT_TIMES_SQL = """
SELECT order_id, create_time + INTERVAL 1 MONTH AS shifted FROM member_orders
"""

SHIFT_TIME_TEXTS_SQL = f"""
SELECT row_id,
       CASE {" ".join(f"WHEN s = '{st}' THEN strftime(ts + INTERVAL 1 DAY, '{_strftime(st)}')" for st in D.STYLES)}
       END AS text
FROM (SELECT row_id, {_SIGNUP_TS} AS ts, {_SIGNUP_STYLE} AS s FROM store_signups)
"""

TIME_PARTS_SQL = """
SELECT order_id, CAST(year(create_time) AS INTEGER) AS year, CAST(month(create_time) AS INTEGER) AS month,
       CAST(day(create_time) AS INTEGER) AS day, CAST(hour(create_time) AS INTEGER) AS hour,
       CAST(minute(create_time) AS INTEGER) AS minute, CAST(second(create_time) AS INTEGER) AS second
FROM member_orders
"""

DATE_AND_TIME_TEXT_SQL = """
SELECT id AS member_id, strftime(create_time, '%Y-%m-%d') AS date_text,
       strftime(create_time, '%H:%M:%S') AS time_text
FROM members
"""

WEEKDAY_INFO_SQL = f"""
SELECT order_id, CAST(isodow(create_time) AS INTEGER) AS weekday_no,
       {list(D.WEEKDAY_CN)}[isodow(create_time)] AS name_cn,
       {list(D.WEEKDAY_EN)}[isodow(create_time)] AS name_en,
       {list(D.WEEKDAY_SHORT)}[isodow(create_time)] AS name_short
FROM member_orders
"""

DAYS_BETWEEN_SQL = """
SELECT o.order_id, o.member_id,
       CAST(abs(date_diff('day', CAST(m.create_time AS DATE), CAST(o.create_time AS DATE))) AS INTEGER) AS days
FROM member_orders o JOIN members m ON o.member_id = m.id
"""

SIGNUP_TIME_CLEANING_SQL = f"""
SELECT row_id, store_code, member_id, phone, {_SIGNUP_TS} AS signup_time, {_SIGNUP_STYLE} AS signup_style,
       {_BIRTHDAY_TS} AS birthday
FROM store_signups
"""
