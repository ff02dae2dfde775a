"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import keep


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))


def _lift(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the node's own smallest neighbour."""
    least = _smallest_neighbour(links).withColumnRenamed("node", "low")
    return links.join(least, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")).distinct()


def _gather(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = _smallest_neighbour(links).withColumnRenamed("node", "high")
    met = links.join(least, "high")
    moved = met.select(F.explode(F.array(
        F.struct("high", F.col("least").alias("low")),
        F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
    return moved.select("link.*").where("high <> low").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(node, component)`` for every node that has a link to another.

    ``component`` is the smallest node reachable. Links with a null end and
    links of a node to itself say nothing and are ignored; an empty link table
    gives an empty result.

    Alternating star contractions: each pass replaces the links by as many or
    fewer that point to smaller nodes, until every component is a star around
    its smallest node. The number of passes grows with the logarithm of the
    component size. Each pass is written to the working folder.
    """
    links = keep(
        links.where(F.col(left) != F.col(right)).select(
            F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct(),
        "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        state = now
        links = keep(_gather(_lift(links)), "links")
