"""Connected components of members that share groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import lookup
from marketlake.workspace import Snapshot, materialize


def find_connected_components(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Label each member with its `component`: the smallest member reachable through shared groups.

    Members are connected to their group's smallest member, which avoids pairwise edges. The graph
    is then contracted by alternating large-star and small-star steps (Kiveris et al., 2014), which
    never increase the edge count and shorten paths of any length geometrically.
    """
    distinct_memberships = materialize(
        memberships.select(member_col, group_col).distinct()
    )
    min_members = distinct_memberships.groupBy(group_col).agg(
        F.min(member_col).alias("low")
    )
    star_edges = lookup(distinct_memberships, min_members, group_col).select(
        F.col(member_col).alias("high"), "low"
    )
    edges = Snapshot(
        star_edges.filter(F.col("high") != F.col("low")).distinct(), moved=F.count("*")
    )
    while edges.metrics["moved"]:
        previous_edges = edges
        edges = Snapshot(
            _small_star(_large_star(edges.rows)), moved=F.count_if("moved")
        )
        previous_edges.discard()
    roots = edges.rows.select(F.col("high").alias(member_col), "low")
    return (
        distinct_memberships.select(member_col)
        .distinct()
        .join(roots, member_col, "left")
        .select(member_col, F.coalesce("low", member_col).alias("component"))
    )


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that endpoint's smallest lower neighbour, if any."""
    return lookup(edges, _get_min_neighbours(edges, "low"), "low", "left").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to the node's smallest neighbour."""
    needs_rewiring = F.col("low") != F.col("lowest")
    return (
        lookup(edges, _get_min_neighbours(edges, "high"), "high")
        .select(
            F.when(needs_rewiring, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("lowest").alias("low"),
            (F.col("moved") | needs_rewiring).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
