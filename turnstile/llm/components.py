"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.workspace import materialize, release


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in the links (a, b).

    Each round gives a node the smallest label among its own, its neighbours' and
    that of the node its label names, so a chain's unlabelled length halves every
    round. Labels are written between rounds, which lets any of them be redone
    after an executor is lost, and only sums of labels reach the driver.
    """
    links = materialize(links.union(links.select("b", "a")).distinct(), "links")
    labels = materialize(links.groupBy(F.col("a").alias("node")).agg(
        F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    total = _total(labels)
    while True:
        of_neighbours = links.join(labels, links["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        of_label = labels.select(F.col("node").alias("component"), F.col("component").alias("far"))
        lower = materialize(labels.join(of_neighbours, "node").join(of_label, "component").select(
            "node", F.least("component", "near", "far").alias("component")), "labels")
        release(labels)
        labels, before, total = lower, total, _total(lower)
        if total == before:
            release(links)
            return labels


def _total(labels: DataFrame):
    """Falls whenever any label does."""
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
