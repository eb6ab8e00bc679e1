"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from panelrisk.operators.skew import join_lookup
from panelrisk.session import materialise, resolve_output_folder
from panelrisk.sources.tables import write_table


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its connected component.

    Root nodes have no output row. A long chain converges in a logarithmic number of iterations, each written to the
    shared folder. The neighbours of a high-degree node are only aggregated, never collected.
    """
    folder = resolve_output_folder(df.sparkSession, None, "components")
    edges = df.select(
        greatest(*df.columns).alias("node"), least(*df.columns).alias("root")
    )
    for iteration in count():
        # Unlike checkpointing, writing a table also resets the plan's size estimate, which every join would square.
        edges = write_table(
            edges.filter(col("node") != col("root")).distinct(), f"{folder}/{iteration}"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialise(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller id has no other edges."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("root", lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("points") & (F.count("*") > 1)).alias("inner")
    )
    return nodes.filter("inner").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("root").alias("lowest"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_ids_df = _min_neighbours(edges).select(col("node").alias("root"), "lowest")
    return join_lookup(edges, min_ids_df, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = join_lookup(edges, _min_neighbours(edges), ["node"], frequency="degree")
    return joined_df.select(source_node.alias("node"), col("lowest").alias("root"))
