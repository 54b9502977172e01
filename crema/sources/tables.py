"""Typed access to the shop's raw tables.

Every table has a declared schema. Reading checks the stored schema against it
and fails on a missing column or a column of another type, so a bad upstream
export stops the job at load time instead of producing quietly wrong numbers.
Only the declared columns are selected, so Parquet scans read nothing else.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# Declared input schemas, one per raw table.
SCHEMAS: dict[str, T.StructType] = {
    "members": _schema(
        ("id", T.LongType()),
        ("phone", T.StringType()),
        ("sex", T.IntegerType()),
        ("member_channel", T.IntegerType()),
        ("mp_open_id", T.StringType()),
        ("address_default_id", T.LongType()),
        ("create_time", TS),
    ),
    "member_orders": _schema(
        ("order_id", T.LongType()),
        ("member_id", T.LongType()),
        ("order_status", T.IntegerType()),
        ("origin_price", MONEY),
        ("pay_price", MONEY),
        ("create_time", TS),
    ),
    "order_items": _schema(
        ("order_id", T.LongType()),
        ("commodity_id", T.LongType()),
    ),
    "coupons": _schema(
        ("id", T.LongType()),
        ("coupon_price", MONEY),
        ("coupon_name", T.StringType()),
    ),
    "coupon_grants": _schema(
        ("member_id", T.LongType()),
        ("coupon_id", T.LongType()),
        ("coupon_channel", T.IntegerType()),
        ("create_time", TS),
    ),
    "deliveries": _schema(
        ("member_id", T.LongType()),
        ("pick_time", TS),
        ("arrive_time", TS),
    ),
    "feedback": _schema(
        ("id", T.LongType()),
        ("member_id", T.LongType()),
        ("feedback_type", T.IntegerType()),
        ("content", T.StringType()),
        ("create_time", TS),
    ),
    "app_events": _schema(
        ("event_id", T.LongType()),
        ("member_id", T.LongType()),
        ("event_time", TS),
        ("event_type", T.StringType()),
        ("page", T.StringType()),
        ("props", T.StringType()),
        ("recv_time", TS),
    ),
    "store_signups": _schema(
        ("row_id", T.LongType()),
        ("store_code", T.StringType()),
        ("member_id", T.LongType()),
        ("phone", T.StringType()),
        ("signup_text", T.StringType()),
        ("birthday_text", T.StringType()),
    ),
}

# The seven tables a member profile is folded from.
PROFILE_SOURCES = (
    "members",
    "member_orders",
    "order_items",
    "coupons",
    "coupon_grants",
    "deliveries",
    "feedback",
)


# Formats without stored column types.
TEXT_FORMATS = ("csv", "json")


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name} ({f.dataType.simpleString()})")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``base``: ``base/name.fmt`` if present, else ``base/name``."""
    candidate = f"{base.rstrip('/')}/{name}.{fmt}"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base.rstrip('/')}/{name}"


def read_table(
    spark: SparkSession,
    base: str | None,
    name: str,
    *,
    fmt: str = "parquet",
    database: str | None = None,
) -> DataFrame:
    """Read one table with its declared schema.

    ``base`` is a folder holding ``<name>.parquet`` (file or folder); with
    ``database`` the table is read from the session catalog instead.
    """
    declared = SCHEMAS[name]
    if database is not None:
        df = spark.table(f"{database}.{name}")
    elif fmt in TEXT_FORMATS:
        # Text files carry no types: read them with the declared schema and fail
        # on the first value that does not parse.
        df = (
            spark.read.format(fmt)
            .schema(declared)
            .option("mode", "FAILFAST")
            .option("header", "true")
            .load(table_path(base, name, fmt))
        )
    else:
        df = spark.read.format(fmt).load(table_path(base, name, fmt))
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


@dataclass
class Tables:
    """Lazily loaded, schema-checked raw tables of one source folder or database."""

    spark: SparkSession
    base: str | None = None
    database: str | None = None
    fmt: str = "parquet"
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(
                self.spark, self.base, name, fmt=self.fmt, database=self.database
            )
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def load_all(self, names=PROFILE_SOURCES) -> "Tables":
        """Read (and so schema-check) the named tables now."""
        for n in names:
            self[n]
        return self


def load_tables(
    spark: SparkSession,
    base: str | None = None,
    *,
    database: str | None = None,
    fmt: str = "parquet",
) -> Tables:
    """Open the shop's tables from a folder of files or from a catalog database."""
    if base is None and database is None:
        raise ValueError("give a source folder or a database")
    return Tables(spark, base=base, database=database, fmt=fmt)
