"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component, the least node that links reach, for every linked node.

    ``links`` has the columns a and b and should be cheap to read again. Each round takes the
    least label among a node's neighbours and then the label of that label, so long chains
    shrink by more than one link a round. Labels are written to the checkpoint folder.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("component")
    ).checkpoint()
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        closer = labels.join(near, "node").select("node", F.least("component", "near").alias("via"), "component")
        jumps = closer.select(F.col("node").alias("via"), F.col("via").alias("next"))
        moved = closer.join(jumps, "via").select(
            "node", F.least("via", "next").alias("component"), F.col("component").alias("before")
        ).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component < before").isEmpty():
            return labels
