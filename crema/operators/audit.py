"""Load-time audit of the raw tables: row counts, repeated rows and dangling references.

Every check is an aggregate that reduces its table to one row. Reference
checks first count rows per key (combined map-side), then anti-join the
distinct keys with the referenced table, so a key holding a large share of
the rows crosses the shuffle as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables whose member_id must name a member.
MEMBER_REFERENCES = (
    "member_orders",
    "coupon_grants",
    "deliveries",
    "feedback",
    "app_events",
    "store_signups",
)
AUDITED_TABLES = (
    "members",
    "member_orders",
    "order_items",
    "coupons",
    "coupon_grants",
    "deliveries",
    "feedback",
    "app_events",
    "store_signups",
)


def _check(df: DataFrame, table: str, check: str, value) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check"),
        F.coalesce(value, F.lit(0)).cast("bigint").alias("rows"),
    )


def row_checks(df: DataFrame, table: str) -> DataFrame:
    """``rows`` and ``repeated_rows`` (rows minus distinct rows) from one aggregate.

    Rows are told apart by 128 bits of hashes over all columns, so only those
    are shuffled. The hashes skip NULLs, so where they stand is hashed as well.
    """
    parts = [*(F.col(c) for c in df.columns), *(F.col(c).isNull() for c in df.columns)]
    digests = df.select(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(1), *parts).alias("h2"))
    per_row = digests.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"))
    totals = per_row.agg(F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeated"))
    both = totals.select(
        F.stack(F.lit(2), F.lit("rows"), F.col("rows"), F.lit("repeated_rows"), F.col("repeated")).alias(
            "check", "value"
        )
    )
    return both.select(
        F.lit(table).alias("table_name"),
        "check",
        F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("rows"),
    )


def unknown_references(
    df: DataFrame, key: str, target: DataFrame, target_key: str, table: str, check: str
) -> DataFrame:
    """Rows of ``df`` whose non-NULL ``key`` does not occur in ``target.target_key``."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    known = target.select(F.col(target_key).alias(key)).where(F.col(key).isNotNull())
    dangling = per_key.join(known, key, "left_anti").agg(F.sum("n").alias("n"))
    return _check(dangling, table, check, F.col("n"))


def audit_tables(tables) -> DataFrame:
    """``(table_name, check, rows)`` for every audited table and check, zeros included."""
    parts = [row_checks(tables[name], name) for name in AUDITED_TABLES]
    members = tables["members"]
    for name in MEMBER_REFERENCES:
        parts.append(
            unknown_references(tables[name], "member_id", members, "id", name, "unknown_member")
        )
    parts.append(
        unknown_references(
            tables["order_items"], "order_id", tables["member_orders"], "order_id",
            "order_items", "unknown_order",
        )
    )
    parts.append(
        unknown_references(
            tables["coupon_grants"], "coupon_id", tables["coupons"], "id",
            "coupon_grants", "unknown_coupon",
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
