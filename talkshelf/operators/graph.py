"""Graph algorithms whose number of iterations is logarithmic in the length of the longest chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least

from talkshelf.operators.joins import salted_join
from talkshelf.sources.folders import checkpoint
from talkshelf.sources.tables import write_stage


def resolve_pointer_chains(pointers: DataFrame, max_hops: int) -> DataFrame:
    """Resolve ``(source, target)`` pointers, one per source, to their final target; add ``hops``.

    Cycles and chains longer than ``max_hops`` are returned with ``hops > max_hops``. Uses pointer
    jumping: each iteration doubles the distance covered, and resolved chains are not joined again.
    """
    chains = checkpoint(pointers.selectExpr("source", "target", "1L AS hops"))
    current_hops = 1
    while current_hops <= max_hops:
        successors = chains.selectExpr(
            "source AS target", "target AS further", "hops AS more"
        )
        active = chains.filter(f"hops = {current_hops}")
        if active.isEmpty():
            break
        extended = salted_join(
            active, successors, ["target"], ["source"], "left"
        ).selectExpr(
            "source",
            "coalesce(further, target) AS target",
            "hops + coalesce(more, 0) AS hops",
        )
        chains = checkpoint(
            extended.unionByName(chains.filter(f"hops < {current_hops}"))
        )
        current_hops *= 2
    return chains


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, as ``(node, root)``; roots are omitted.

    ``edges`` has two columns of node ids. Alternates the large-star and small-star operations of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the
    number of edges, until every component is a star.
    """
    src, dst = (edges[name] for name in edges.columns)
    oriented_edges = edges.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    # Written tables have accurate size statistics; checkpoint estimates would compound per iteration.
    oriented_edges = write_stage(oriented_edges.distinct(), None, "links")
    while not _is_star_forest(oriented_edges):
        oriented_edges = write_stage(
            _small_star(checkpoint(_large_star(oriented_edges))), None, "links"
        )
    return oriented_edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined_df = salted_join(edges, min_neighbours, ["low"], ["high"], "left")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined_df = salted_join(edges, min_neighbours, ["high"], ["low"])
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    violates_star = bool_or("is_high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
