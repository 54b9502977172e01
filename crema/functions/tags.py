"""Tag predicates over profile columns.

A tag is ``(name, value, type)`` with string fields, as an audience request
sends it. ``Tag.holds`` turns it into a Boolean Column over a profile frame:

* ``match``      field equals value; on an array some element does
* ``notMatch``   used to exclude members for whom ``match`` would hold
* ``rangeBoth``  ``lo <= field <= hi`` ("lo-hi" text or a pair); on an array one
                 element must meet both bounds
* ``rangeGte``   ``field >= value``
* ``rangeLte``   ``field <= value``
* ``exists``     field is non-NULL and, for arrays, non-empty

Predicates are two-valued: a NULL field never holds a tag, so excluding with
``notMatch`` never removes a member whose field is NULL.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAG_TYPES = ("match", "notMatch", "rangeBoth", "rangeGte", "rangeLte", "exists")

# Field names used by the search-index documents and the tag picker that do not
# follow from snake_case conversion.
FIELD_ALIASES = {
    "memberid": "member_id",
    "member_channel": "channel",
    "feedBack": "feedback",
    "mp_open_id": "sub_open_id",
}


class UnknownTag(ValueError):
    """A tag names no profile field or has an unknown type."""


def _snake(name: str) -> str:
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def resolve_field(name: str, schema: T.StructType) -> T.StructField:
    """The profile field a tag name refers to (snake_case or camelCase)."""
    fields = {f.name: f for f in schema.fields}
    for candidate in (name, FIELD_ALIASES.get(name), _snake(name)):
        if candidate and candidate in fields:
            return fields[candidate]
    raise UnknownTag(f"unknown profile field {name!r}")


def _convert(value: Any, dtype: T.DataType):
    """Python value of the column's type for a tag value given as text."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        if isinstance(value, int):
            return value
        try:
            d = Decimal(str(value).strip())
        except InvalidOperation as e:
            raise ValueError(f"{value!r} is not a number") from e
        return int(d) if d == d.to_integral_value() else d
    if isinstance(dtype, T.DecimalType):
        try:
            return Decimal(str(value).strip())
        except InvalidOperation as e:
            raise ValueError(f"{value!r} is not a number") from e
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(value)
    if isinstance(dtype, T.DateType):
        if isinstance(value, dt.date):
            return value
        return dt.date.fromisoformat(str(value).strip())
    if isinstance(dtype, T.StringType):
        return str(value)
    raise ValueError(f"tags on {dtype.simpleString()} fields are not supported")


def _range_bounds(value: Any, dtype: T.DataType) -> tuple[Any, Any]:
    """``(lo, hi)`` from a pair or from ``"lo-hi"`` text.

    Text is split at the first ``-`` that leaves two valid values, so dates
    (``2019-11-01-2019-11-30``) and negative numbers (``-5--1``) work.
    """
    if isinstance(value, (list, tuple)):
        if len(value) != 2:
            raise ValueError(f"a range needs two bounds, got {value!r}")
        return _convert(value[0], dtype), _convert(value[1], dtype)
    text = str(value)
    for i, ch in enumerate(text):
        if ch != "-":
            continue
        try:
            return _convert(text[:i], dtype), _convert(text[i + 1 :], dtype)
        except ValueError:
            continue
    raise ValueError(f"cannot read range {value!r}")


@dataclass(frozen=True)
class Tag:
    name: str
    value: Any
    type: str

    def __post_init__(self):
        if self.type not in TAG_TYPES:
            raise UnknownTag(f"unknown tag type {self.type!r}")

    @property
    def negative(self) -> bool:
        return self.type == "notMatch"

    def _raw(self, schema: T.StructType) -> Column:
        field = resolve_field(self.name, schema)
        col = F.col(field.name)
        dtype = field.dataType
        is_array = isinstance(dtype, T.ArrayType)
        elem = dtype.elementType if is_array else dtype

        kind = "match" if self.type == "notMatch" else self.type
        if kind == "exists":
            return col.isNotNull() & (F.size(col) > 0) if is_array else col.isNotNull()
        if kind == "rangeBoth":
            lo, hi = _range_bounds(self.value, elem)
            if is_array:
                # one element must meet both bounds
                return F.exists(col, lambda x: (x >= F.lit(lo)) & (x <= F.lit(hi)))
            return (col >= F.lit(lo)) & (col <= F.lit(hi))
        v = F.lit(_convert(self.value, elem))
        # On arrays the one-sided tests reduce to the largest or smallest element,
        # and equality to array_contains: built-ins that stay in generated code.
        if kind == "match":
            return F.array_contains(col, v) if is_array else col == v
        if kind == "rangeGte":
            return (F.array_max(col) if is_array else col) >= v
        return (F.array_min(col) if is_array else col) <= v

    def holds(self, schema: T.StructType) -> Column:
        """Two-valued predicate: the tag holds (for notMatch: match holds)."""
        return F.coalesce(self._raw(schema), F.lit(False))


def parse_tags(request: Any) -> list[Tag]:
    """Tags from ``{"selectedTags": [...]}`` (dict or JSON text) or a list of tags.

    Each tag is a Tag, a ``(name, value, type)`` tuple or a dict with those
    keys; other keys (such as a display label) are ignored. A request without
    ``selectedTags`` is an error, since no tags would select every member.
    """
    if request is None:
        return []
    if isinstance(request, str):
        request = json.loads(request)
    if isinstance(request, dict):
        if request.get("selectedTags") is None:
            raise ValueError("the request has no selectedTags")
        request = request["selectedTags"]
    tags = []
    for item in request:
        if isinstance(item, Tag):
            tags.append(item)
        elif isinstance(item, dict):
            tags.append(Tag(item["name"], item.get("value", ""), item["type"]))
        else:
            name, value, kind = item
            tags.append(Tag(name, value, kind))
    return tags


def selection_predicate(tags, schema: T.StructType) -> Column:
    """Combination rule of an audience request.

    Selected when (there is no positive tag or any positive tag holds) and no
    notMatch tag matches. Tags are ORed across groups; an empty selection
    matches everyone.
    """
    tags = parse_tags(tags)
    positives = [t.holds(schema) for t in tags if not t.negative]
    negatives = [t.holds(schema) for t in tags if t.negative]
    cond = F.lit(True)
    if positives:
        any_pos = positives[0]
        for p in positives[1:]:
            any_pos = any_pos | p
        cond = any_pos
    for n in negatives:
        cond = cond & ~n
    return cond
