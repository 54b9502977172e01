"""Column functions for typed-in date texts and timestamp arithmetic.

Texts come in 23 styles: seven shapes in dash, slash and Chinese notation plus
two time-only ones. Parsing is strict on the whole text after trimming
surrounding white space: year has four digits, month, day, hour, minute and
second one or two; fields a style lacks default to 1970-01-01 00:00:00; an
impossible date or time gives NULL. Each valid text fits exactly one style.

Everything is built from native Spark expressions (regular expressions and
``try_make_timestamp_ntz``, and the zone-free text of TIMESTAMP_NTZ), so it runs
inside whole-stage code generation and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 23 date styles, as Java date pattern texts.
STYLES = (
    "MM-dd",
    "yyyy-MM",
    "yyyy-MM-dd",
    "MM-dd HH:mm",
    "MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd HH:mm:ss",
    "MM/dd",
    "yyyy/MM",
    "yyyy/MM/dd",
    "MM/dd HH:mm",
    "MM/dd HH:mm:ss",
    "yyyy/MM/dd HH:mm",
    "yyyy/MM/dd HH:mm:ss",
    "MM月dd日",
    "yyyy年MM月",
    "yyyy年MM月dd日",
    "MM月dd日 HH:mm",
    "MM月dd日 HH:mm:ss",
    "yyyy年MM月dd日 HH:mm",
    "yyyy年MM月dd日 HH:mm:ss",
    "HH:mm",
    "HH:mm:ss",
)

# Weekday names, Monday first: Chinese, English and the short English forms.
WEEKDAY_CN = ("星期一", "星期二", "星期三", "星期四", "星期五", "星期六", "星期日")
WEEKDAY_EN = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
WEEKDAY_SHORT = ("Mon.", "Tues.", "Wed.", "Thur.", "Fri.", "Sat.", "Sun.")

_FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss")
_DEFAULTS = {"yyyy": 1970, "MM": 1, "dd": 1, "HH": 0, "mm": 0, "ss": 0}
_UNITS = {"year": "YEAR", "month": "MONTH", "day": "DAY", "hour": "HOUR", "minute": "MINUTE", "second": "SECOND"}


def _tokens(style: str) -> list[str]:
    out, i = [], 0
    while i < len(style):
        for f in _FIELDS:
            if style.startswith(f, i):
                out.append(f)
                i += len(f)
                break
        else:
            out.append(style[i])
            i += 1
    return out


def style_regex(style: str) -> str:
    """Anchored regular expression of a style's shape (one or two digit fields).

    The literal characters of the styles (``- / : 年 月 日`` and space) are
    not regular-expression operators, so they stand for themselves.
    """
    parts = []
    for tok in _tokens(style):
        if tok == "yyyy":
            parts.append(r"(\d{4})")
        elif tok in _FIELDS:
            parts.append(r"(\d{1,2})")
        else:
            parts.append(tok)
    return "^" + "".join(parts) + "$"


def style_fields(style: str) -> list[str]:
    """The date fields a style holds, in text order."""
    return [t for t in _tokens(style) if t in _FIELDS]


# Text of a TIMESTAMP_NTZ cast to string, and where each field sits in it.
_TS_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d+)?$"
_GROUPS = {"yyyy": "$1", "MM": "$2", "dd": "$3", "HH": "$4", "mm": "$5", "ss": "$6"}


def style_template(style: str) -> str:
    """Replacement template writing a style from the text of a timestamp."""
    return "".join(_GROUPS.get(t, t) for t in _tokens(style))


def _check_style(style: str) -> str:
    if style not in STYLES:
        raise ValueError(f"unknown date style {style!r}; use one of {', '.join(STYLES)}")
    return style


def _as_col(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed(col) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(_as_col(col), r"^\s+|\s+$", "")


def _from_fields(values: dict[str, Column]) -> Column:
    # Spark takes second 60 for the next minute; here it is no time at all.
    return F.try_make_timestamp_ntz(
        values["yyyy"], values["MM"], values["dd"], values["HH"], values["mm"], F.nullif(values["ss"], F.lit(60))
    )


def style_shape(style: str) -> str:
    """Shape key of a style: ``Y`` for the year, ``n`` for other fields, literals kept."""
    return "".join("Y" if t == "yyyy" else "n" if t in _FIELDS else t for t in _tokens(style))


def text_shape(text: Column) -> Column:
    """Shape key of a text: four-digit runs become ``Y``, then runs of one or two
    digits ``n``. Longer runs turn into sequences no style has (``YY``, ``Yn``,
    ``nn``), so they match nothing. Letters Y and n of the text itself count as
    neither."""
    digits_only = F.translate(text, "Yn", "??")
    return F.regexp_replace(F.regexp_replace(digits_only, r"\d{4}", "Y"), r"\d{1,2}", "n")


def _map(pairs: dict) -> Column:
    args = []
    for k, v in pairs.items():
        args += [F.lit(k), F.lit(v)]
    return F.create_map(*args)


def _parse_styles(col, styles) -> tuple[Column, Column]:
    """(style pattern text, parsed timestamp) of text in one of ``styles``.

    The text's shape key selects the style through a literal map; each field is
    then the digit run at the position that style gives it. No shared part sits
    under a conditional, so Spark evaluates the shape and the digit runs once
    per row (common subexpressions), whatever the number of styles. A text of
    no known shape gets a NULL year, which makes the timestamp NULL.
    """
    text = trimmed(col)
    shape = text_shape(text)
    digits = F.regexp_extract_all(text, F.lit(r"(\d+)"), 1)
    by_shape = {style_shape(s): s for s in styles}
    known = F.try_element_at(_map({k: 0 for k in by_shape}), shape)
    values = {}
    for f in _FIELDS:
        positions = {k: style_fields(s).index(f) + 1 for k, s in by_shape.items() if f in style_fields(s)}
        if positions:
            pos = F.try_element_at(_map(positions), shape)
            value = F.coalesce(F.try_element_at(digits, pos).cast("int"), F.lit(_DEFAULTS[f]))
        else:
            value = F.lit(_DEFAULTS[f])
        values[f] = value
    values["yyyy"] = values["yyyy"] + known
    ts = _from_fields(values)
    style = F.try_element_at(_map(by_shape), shape)
    return F.when(ts.isNotNull(), style), ts


def parse_time(col, style: str) -> Column:
    """Parse text of one known style; NULL when it does not fit or is impossible."""
    return _parse_styles(col, [_check_style(style)])[1]


def normalize_times(col) -> Column:
    """Parse text in whichever of the 23 styles it is in; NULL otherwise."""
    return _parse_styles(col, STYLES)[1]


def detect_style(col) -> Column:
    """The style pattern text a value parses in, or NULL."""
    return _parse_styles(col, STYLES)[0]


def normalize_time_columns(df, columns, suffix: str = "_time", style_suffix: str | None = None):
    """Add a parsed timestamp (and optionally the detected style) for each text column.

    ``normalize_time_columns(df, ["signup_text"], suffix="_at")`` adds
    ``signup_text_at``; with ``style_suffix`` also ``signup_text<style_suffix>``.
    """
    out = df
    for c in columns:
        out = out.withColumn(f"{c}{suffix}", normalize_times(c))
        if style_suffix:
            out = out.withColumn(f"{c}{style_suffix}", detect_style(c))
    return out


def is_date(col) -> Column:
    """True when the text parses in one of the styles; false for NULL and junk."""
    return normalize_times(col).isNotNull()


def _format_with(ts: Column, template: Column) -> Column:
    # Casting TIMESTAMP_NTZ to text is zone-free and yields every field with
    # two digits; one rewrite then lays the fields out in the style.
    return F.regexp_replace(ts.cast("string"), F.lit(_TS_TEXT), template)


def format_time(col, style: str) -> Column:
    """Write a timestamp in a style with two-digit fields.

    Built from the zone-free text of the value, so the session time zone
    plays no part (a TIMESTAMP_NTZ in a daylight-saving gap prints as stored).
    """
    return _format_with(_as_col(col), F.lit(style_template(_check_style(style))))


def _format_in(ts: Column, style: Column) -> Column:
    templates = _map({s: style_template(s) for s in STYLES})
    return _format_with(ts, F.try_element_at(templates, style))


def reformat_time(col, to: str, source: str | None = None) -> Column:
    """Convert text to style ``to``; the source style is detected unless given."""
    ts = parse_time(col, source) if source else normalize_times(col)
    return format_time(ts, to)


def shift_time(col, unit: str, n) -> Column:
    """Calendar arithmetic keeping the time of day; a day missing in the target
    month becomes that month's last day (Jan 31 plus one month is Feb 28)."""
    if unit not in _UNITS:
        raise ValueError(f"unit must be one of {', '.join(_UNITS)}")
    amount = F.lit(n) if isinstance(n, int) else _as_col(n)
    return F.timestamp_add(_UNITS[unit], amount, _as_col(col))


def shift_time_text(col, unit: str, n) -> Column:
    """Shift text by a calendar amount and write it back in its own style."""
    style, ts = _parse_styles(col, STYLES)
    return _format_in(shift_time(ts, unit, n), style)


def time_parts(col) -> dict[str, Column]:
    """Calendar fields: year, month (1-12), day, hour, minute, whole second."""
    c = _as_col(col)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "hour": F.hour(c),
        "minute": F.minute(c),
        "second": F.second(c),
    }


def date_text(col) -> Column:
    """``yyyy-MM-dd`` text of a timestamp."""
    return format_time(col, "yyyy-MM-dd")


def time_text(col) -> Column:
    """``HH:mm:ss`` text of a timestamp (fractions dropped)."""
    return format_time(col, "HH:mm:ss")


def weekday_info(col) -> dict[str, Column]:
    """Weekday number (Monday 1 .. Sunday 7) and its Chinese, English and short names."""
    no = F.weekday(_as_col(col)) + 1
    return {
        "weekday_no": no.cast("int"),
        "name_cn": F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_CN]), no),
        "name_en": F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_EN]), no),
        "name_short": F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_SHORT]), no),
    }


def days_between(a, b) -> Column:
    """Absolute difference in calendar days; times of day are ignored."""
    return F.abs(F.datediff(F.to_date(_as_col(a)), F.to_date(_as_col(b)))).cast("int")
