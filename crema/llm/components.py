"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crema.llm.common import stored


def _point_at_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours, and the node itself, to the least of them.

    ``links`` run from the greater to the smaller node. Read both ways, only
    greater neighbours are relinked (the large star), else the smaller ones
    and the node (the small star). Minima are aggregated before the join, so a
    node with very many links is never gathered in one task.
    """
    around = links.unionByName(links.select(F.col("small").alias("big"), F.col("big").alias("small"))) if both_ways else links
    least = around.groupBy("big").agg(F.min("small").alias("least")).select(
        "big", F.least("big", "least").alias("least")
    )
    joined = around.join(least, "big")
    if both_ways:
        relinked = joined.where("small > big").select(F.col("small").alias("big"), F.col("least").alias("small"))
    else:
        relinked = joined.select(F.col("small").alias("big"), F.col("least").alias("small")).unionByName(
            least.select("big", F.col("least").alias("small"))
        )
    return relinked.where("big <> small").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (columns a and b): the least node it can reach.

    Runs to the fixed point, which takes a number of steps that grows with the
    logarithm of the longest chain. Links to itself and repeated links change
    nothing; a link with a NULL end is none. Nodes without links are left out.
    """
    stars = stored(
        links.select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small"))
        .where("a is not null and b is not null and a <> b")
        .distinct()
    )
    state = None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()
        if mark == state or mark[0] == 0:
            break
        state = mark
        stars = stored(_point_at_least(_point_at_least(stars, both_ways=True), both_ways=False))
    return stars.select(F.col("big").alias("node"), F.col("small").alias("component")).unionByName(
        stars.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
    )
