"""Audience selection over stored profiles.

Selection is one filter over the profile table (a scan, no shuffle); paging
is a top-k by member id, which Spark runs as a per-partition top-k plus one
small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crema.functions.tags import parse_tags, selection_predicate

# Rows an audience download holds when no limit is given.
DEFAULT_PAGE_SIZE = 1000


def select_audience(profiles: DataFrame, tags=None) -> DataFrame:
    """Profiles of the members a tag request selects.

    ``tags`` is a list of tags or a ``{"selectedTags": [...]}`` request (dict or
    JSON text). Unknown field names or tag types raise ``UnknownTag``.
    """
    return profiles.where(selection_predicate(parse_tags(tags), profiles.schema))


def audience_page(
    audience: DataFrame,
    offset: int = 0,
    limit: int | None = DEFAULT_PAGE_SIZE,
    columns: tuple[str, ...] = ("member_id", "phone"),
) -> DataFrame:
    """Rows ``offset .. offset+limit`` of the audience in ascending member id.

    ``limit=None`` returns everything after ``offset``: the id at the offset is
    looked up first, and the rest is a filter on it that stays spread over all
    tasks.
    """
    rows = audience.select(*columns)
    if offset and limit is None:
        skipped = rows.select("member_id").orderBy("member_id").limit(offset)
        edge = skipped.groupBy("member_id").count().orderBy(F.col("member_id").desc_nulls_last()).first()
        if edge is None:
            return rows
        is_edge = F.col("member_id").eqNullSafe(F.lit(edge["member_id"]))
        after = F.col("member_id").isNotNull() if edge["member_id"] is None else F.col("member_id") > edge["member_id"]
        same_id = rows.where(is_edge).offset(edge["count"])
        return rows.where(after).unionByName(same_id).orderBy("member_id")
    ordered = rows.orderBy("member_id")
    if offset:
        ordered = ordered.offset(offset)
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered


def audience_sizes(profiles: DataFrame, selections: dict) -> DataFrame:
    """Members selected by each named tag request, all in one scan.

    Every selection becomes one ``count_if`` in a single global aggregate, so
    any number of candidate audiences costs one pass over the profiles.
    """
    if not selections:
        raise ValueError("give at least one selection")
    names = list(selections)
    schema = profiles.schema
    counts = profiles.agg(
        *[
            F.count_if(selection_predicate(parse_tags(selections[n]), schema)).alias(f"s{i}")
            for i, n in enumerate(names)
        ]
    )
    pairs = []
    for i, n in enumerate(names):
        pairs += [F.lit(n), F.col(f"s{i}")]
    return counts.select(F.stack(F.lit(len(names)), *pairs).alias("selection", "members")).select(
        "selection", F.col("members").cast("bigint")
    )


def campaign_members(profiles: DataFrame, campaigns: dict) -> DataFrame:
    """``(campaign, member_id, phone)`` for every member each named tag request selects.

    One scan for all campaigns: each profile yields the names of the campaigns
    that select it, so the plan has no shuffle and no join.
    """
    schema = profiles.schema
    names = [F.when(selection_predicate(tags, schema), F.lit(name)) for name, tags in campaigns.items()]
    chosen = F.array_compact(F.array(*names)).cast("array<string>")
    return profiles.select(F.explode(chosen).alias("campaign"), "member_id", "phone")


def shared_members(first: DataFrame, second: DataFrame) -> DataFrame:
    """Members of ``first`` whose member_id is also in ``second``, with the columns of ``first``."""
    return first.join(second.select("member_id"), "member_id", "left_semi").select("member_id", "phone")
