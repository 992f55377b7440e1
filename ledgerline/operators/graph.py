"""Connected components of an undirected graph held as DataFrames.

Groups of linked ids are turned into star edges (every member to the group's
smallest id), which keeps connectivity with one edge per member instead of
one per pair. Components are then found by minimum-label propagation with
pointer jumping: every round each node takes the smallest label among itself
and its neighbours, then the label of its label. Each round is a pair of
joins and an aggregate; labels are checkpointed so lineage stays short and a
lost executor costs one round at most. The label of a component is its
smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import reliable_checkpoint


def star_edges(members: DataFrame, group: list[str], node: str) -> DataFrame:
    """Edges (src, dst) linking each member of a group to the group's smallest node."""
    distinct = members.select(*group, node).where(F.col(node).isNotNull()).distinct()
    hubs = distinct.groupBy(*group).agg(F.min(node).alias("_hub"))
    joined = distinct.join(hubs, [distinct[g].eqNullSafe(hubs[g]) for g in group]) if group else distinct
    return joined.select(F.col(node).alias("src"), F.col("_hub").alias("dst")).where(F.col("src") != F.col("dst"))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """``(node, component)``: the smallest node id reachable from each node.

    Rounds go on until no label changes; labels only fall, so this ends.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = reliable_checkpoint(both.distinct())
    labels = reliable_checkpoint(nodes.select(F.col(node).alias("v"), F.col(node).alias("label")).distinct())
    while True:
        own = labels.select("v", "label", F.col("label").alias("old"))
        offers = both.join(labels, both["dst"] == labels["v"]).select(F.col("src").alias("v"), "label", F.lit(None).alias("old"))
        proposed = own.unionByName(offers).groupBy("v").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        parent = proposed.select(F.col("v").alias("_pv"), F.col("label").alias("_pl"))
        jumped = reliable_checkpoint(proposed.join(parent, proposed["label"] == parent["_pv"], "left").select(
            "v", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label"), "old"))
        labels = jumped.select("v", "label")
        if jumped.where("label <> old").isEmpty():
            return labels.select(F.col("v").alias(node), F.col("label").alias("component"))
