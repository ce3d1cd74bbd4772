"""Connected components of nodes joined by links, or by hubs they share.

A hub (a product code, a labeler code) links every node that carries it.
Rather than emitting every pair of nodes of a hub, each node is linked to
the hub's smallest node, so a hub costs one link per node.

Components are found by contracting the links until every node points
straight at the smallest node of its component. Links are kept as
(high, low) pairs, and each round does two rewrites with ``least``, the
smallest lower neighbour of each node:

1. a node's lower neighbours are linked to the node's ``least``, and so is
   the node itself, which keeps connections while removing forks;
2. a link to a node that itself has a ``least`` jumps to it, which halves
   the length of chains.

The number of rounds therefore grows with the logarithm of the longest
chain. ``least`` is a grouped minimum with map-side combine. It is
written before it is joined back: both sides of that join then come
from plain exchanges, and adaptive execution can split the partition of a
node that most links point to. Files go to the session's shared
folder, so a lost executor only costs the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesift.sources.lake import ensure_checkpoint_dir, work_folder


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Unlike a checkpoint, files have a known size. A checkpoint keeps the
    estimate of the joins before it, which grows with every round until
    planning takes longer than the work.
    """
    path = work_folder(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _least(links: DataFrame) -> DataFrame:
    return written(links.groupBy(F.col("high").alias("_node")).agg(F.min("low").alias("_least")))


def _remove_forks(links: DataFrame) -> DataFrame:
    joined = links.join(_least(links), F.col("high") == F.col("_node"))
    ends = F.array(
        F.struct(F.col("high").alias("high"), F.col("_least").alias("low")),
        F.struct(F.col("low").alias("high"), F.col("_least").alias("low")),
    )
    return written(joined.select(F.inline(ends)).where("high <> low").distinct())


def _shorten_chains(links: DataFrame) -> DataFrame:
    joined = links.join(_least(links), F.col("low") == F.col("_node"), "left")
    return written(joined.select("high", F.coalesce("_least", "low").alias("low")).distinct())


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def linked_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """(node, component) for every node named by a link; the component is its smallest node.

    A link of a node to itself makes the node known without joining it to
    another. Links with a null end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.col(left).alias("_a"), F.col(right).alias("_b")).where("_a IS NOT NULL AND _b IS NOT NULL")
    known = ends.select(F.greatest("_a", "_b").alias("high"), F.least("_a", "_b").alias("low")).distinct().checkpoint()
    current = known.where("high <> low")
    before, after = None, _state(current)
    while after[0] and before != after:
        current = _shorten_chains(_remove_forks(current))
        before, after = after, _state(current)
    nodes = known.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    return nodes.join(current, F.col("node") == F.col("high"), "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )


def connected_components(edges: DataFrame, node: str = "node", hub: str = "hub") -> DataFrame:
    """(node, component, component_size) for every node with at least one hub."""
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(node).alias("node"), F.col(hub).alias("hub")).distinct().checkpoint()
    centre = e.groupBy("hub").agg(F.min("node").alias("centre")).checkpoint()
    labels = linked_components(e.join(centre, "hub"), "node", "centre").checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    return labels.join(sizes, "component").select("node", "component", F.col("component_size").cast("bigint"))
