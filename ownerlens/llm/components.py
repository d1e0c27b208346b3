"""Connected components of a large undirected graph.

Every round joins each edge with the labels of its ends and lowers labels to the
smallest one seen next door, at the own label's node, and at that node's label.
Labels jump along chains this way, so a chain of n links needs about log n
rounds.  Each round's labels are written to the shared folder: no lineage grows,
and nothing but one count per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerlens.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the smallest node names the component."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.distinct(), "edges")
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = materialize(labels, "labels")
    while True:
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("top"))
        known = materialize(labels.join(up, "label").select("node", "label", "top"), "labels")
        near = (
            both.join(known.select(F.col("node").alias("b"), "top"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("top").alias("near"))
        )
        met = known.join(near, "node").select("node", "label", F.least("near", "top").alias("low"))
        lowered = (
            met.select("node", "low", "label")
            .unionByName(met.select(F.col("label").alias("node"), "low", F.lit(None).cast("long").alias("label")))
            .groupBy("node")
            .agg(F.min("low").alias("label"), F.max("label").alias("old"))
        )
        lowered = materialize(lowered, "labels")
        labels = lowered.select("node", "label")
        if lowered.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
