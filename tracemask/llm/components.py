"""Connected components of a table of links, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemask.session import saved


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has columns ``a`` and ``b`` of one orderable type; repeated
    links, self links and either direction are fine, rows with a null end are
    ignored. Returns ``node, component``; an empty table gives an empty table.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so chains shrink by half. Each round is
    written and read again: a checkpoint would carry what the optimizer knows of all
    earlier rounds along in the plan, which fills the driver. Both joins leave large
    labels to adaptive skew handling.
    """
    links = links.where("a is not null and b is not null")
    ways = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(ways.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (ways.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        nearer = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        after = saved(nearer.join(jump, "via").select("node", "old", F.least("via", "far").alias("component")), "labels")
        changed = not after.where("component <> old").isEmpty()
        labels = after.select("node", "component")
        if not changed:
            return labels
