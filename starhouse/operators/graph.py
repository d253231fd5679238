"""Connected components of the platform-device graph by label propagation.

Every node starts with its own label; each round, a node takes the smallest
label among itself and its neighbours, until no label changes.  Each round is a
join and a grouped minimum, checkpointed so the plan does not grow with the
number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.sources.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node label reachable) for every node of ``edges(src, dst)``."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = checkpoint(both.distinct())
    labels = checkpoint(both.select(F.col("src").alias("node")).distinct().withColumn("component", F.col("node")))
    while True:
        offers = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "component"
        )
        updated = checkpoint(labels.unionByName(offers).groupBy("node").agg(F.min("component").alias("component")))
        changed = updated.join(labels.withColumnRenamed("component", "_old"), "node").where(
            F.col("component") != F.col("_old")
        )
        labels = updated
        if changed.limit(1).count() == 0:
            return labels


def platform_device_components(prepared: DataFrame) -> DataFrame:
    """Components of platforms and device types linked by shared attempts: node_type, name, component."""
    pairs = prepared.where(F.col("platform").isNotNull() & F.col("device").isNotNull()).select(
        F.concat(F.lit("platform:"), "platform").alias("src"), F.concat(F.lit("device:"), "device").alias("dst")
    ).distinct()
    nodes = (
        prepared.where(F.col("platform").isNotNull()).select(F.concat(F.lit("platform:"), "platform").alias("node"))
        .unionByName(prepared.where(F.col("device").isNotNull()).select(F.concat(F.lit("device:"), "device").alias("node")))
        .distinct()
    )
    components = connected_components(pairs)
    # Nodes without any edge form their own component.
    labelled = nodes.join(components, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
    node_type = F.substring_index("node", ":", 1)
    return labelled.select(
        node_type.alias("node_type"),
        F.expr("substring(node, length(substring_index(node, ':', 1)) + 2)").alias("name"),
        "component",
    )
