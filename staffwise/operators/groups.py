"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.session import stored


def smallest_linked(links: DataFrame) -> DataFrame:
    """For every node in ``links`` (a, b) the smallest node it is linked with through any chain.

    In each round a node takes the smallest label among its neighbours', then the label
    that this one has itself, so the length of chains halves from round to round. Labels
    are reduced before they are shuffled, which keeps a node with very many links light.
    Every round is written, so that a lost executor repeats one round at most.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).withColumn("label", F.least("node", "label")), "labels")
    while True:
        heard = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("heard"))
        nearer = labels.join(heard, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "heard").alias("label"))
        of_label = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        renewed = nearer.join(of_label, "label").select("node", "old", F.least("label", "further").alias("label"))
        renewed = stored(renewed, "labels")
        labels = renewed.select("node", "label")
        if renewed.where(F.col("label") < F.col("old")).isEmpty():
            return labels
