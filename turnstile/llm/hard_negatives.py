"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Anchors are clustered by direction. For a row at some angle to a cluster's centre, no
member can score higher than the row's length times its own, times the cosine of
that angle less the cluster's radius. So a task sorts its rows by this bound once for
each cluster, and every member walks down the shared list until the bound falls
below what it has already found. What tasks find is merged for each anchor.

Positives come first, as their scores limit which negatives count. Anchors reach the
tasks in waves of bounded size, each of which meets all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.vectors import is_usable, matrix
from turnstile.workspace import materialize

POSITIVES = 5
NEGATIVES = 5
# A negative's score, in percent of the positive's.
PERCENT = (80, 100)
# Components are counted in steps of 1 / STEPS, which makes scores exact whole numbers.
STEPS = 256

ANCHORS_AT_ONCE = 20_000
CLUSTER_MEMBERS = 250
CLUSTERING_ROUNDS = 5
# Entries of a list that its walkers look at first; each further look takes twice as many, up to the second number.
LOOKS = (256, 4096)
# Angles are widened by so much, as a margin for rounding.
ANGLE_MARGIN = 1e-6

FOUND = "anchor_id long, wish int, score long, id long"


def _directions(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows' lengths, and the rows scaled to length 1 (zero stays zero)."""
    lengths = np.sqrt((points * points).sum(axis=1))
    return lengths, points / np.where(lengths > 0, lengths, 1)[:, None]


def cluster_directions(points: np.ndarray, members: int = CLUSTER_MEMBERS) -> np.ndarray:
    """A cluster number for each row: k-means by direction, with about ``members`` rows to a cluster."""
    directions = _directions(points)[1]
    centres = directions[::members]
    for _ in range(CLUSTERING_ROUNDS):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        centres = _directions(sums)[1]
    return nearest


class Walkers:
    """The anchors of one cluster, and the best rows that each has found for each of its wishes.

    A wish is a range of scores, ``lowest`` to ``highest``; NaN stands for none.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, lowest: np.ndarray, highest: np.ndarray,
                 same_label: bool, n_best: int):
        self.ids, self.labels, self.points, self.highest = ids, labels, points, highest
        self.same_label, self.n_best = same_label, n_best
        self.needed = np.where(np.isnan(lowest), np.inf, lowest)
        self.lengths, directions = _directions(points)
        self.centre = _directions(directions.sum(axis=0, keepdims=True))[1][0]
        self.radius = np.arccos(np.clip(directions @ self.centre, -1, 1)).max() + ANGLE_MARGIN
        self.best = np.zeros((4, 0), np.int64)

    def walk(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> None:
        lengths, directions = _directions(points)
        angles = np.arccos(np.clip(directions @ self.centre, -1, 1))
        bounds = lengths * np.cos(np.clip(angles - self.radius, 0, None))
        order = np.argsort(-bounds)
        walking, at, look = np.arange(len(self.ids)), 0, LOOKS[0]
        while at < len(order):
            reach = self.lengths[walking] * bounds[order[at]]
            walking = walking[reach + np.abs(reach) * 1e-9 + 0.5 >= self.needed[walking].min(axis=1)]
            if not len(walking):
                break
            here = order[at:at + look]
            self._look(walking, ids[here], labels[here], self.points[walking] @ points[here].T)
            at, look = at + look, min(2 * look, LOOKS[1])

    def _look(self, walking: np.ndarray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
        suits = (self.labels[walking, None] == labels) == self.same_label
        suits &= self.ids[walking, None] != ids
        found = [self.best]
        for wish in range(self.needed.shape[1]):
            a, b = np.nonzero(suits & (scores >= self.needed[walking, wish, None]) & (scores <= self.highest[walking, wish, None]))
            found.append(np.stack([walking[a], np.full(len(a), wish), scores[a, b].astype(np.int64), ids[b]]))
        best = np.concatenate(found, axis=1)
        if best.shape[1] == self.best.shape[1]:
            return
        best = best[:, np.lexsort((best[3], -best[2], best[1], best[0]))]
        wishes = best[0] * self.needed.shape[1] + best[1]
        place = np.arange(len(wishes)) - np.searchsorted(wishes, wishes)
        self.best = best[:, place < self.n_best]
        last = best[:, place == self.n_best - 1]
        self.needed[last[0], last[1]] = last[2]


def _search(rows: DataFrame, anchors: DataFrame, same_label: bool, n_best: int) -> DataFrame:
    """The ``n_best`` rows for each wish of each anchor, with their ``place`` from 1.

    ``anchors`` has ``anchor_id``, ``label``, ``point``, ``wave``, ``cluster`` and the arrays
    ``lowest`` and ``highest``, one entry for each wish.
    """
    context = rows.sparkSession.sparkContext

    def searcher(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            walkers = _walkers(shared.value, same_label, n_best)
            for batch in batches:
                ids, labels, points = batch.columns
                lengths = points.value_lengths().to_numpy()
                for size, clusters in walkers.items():
                    some = pa.array(np.flatnonzero(lengths == size))
                    listed = ids.take(some).to_numpy(), labels.take(some).to_numpy(), matrix(points.take(some))
                    for cluster in clusters:
                        cluster.walk(*listed)
            for cluster in (cluster for clusters in walkers.values() for cluster in clusters):
                walker, wish, score, found = cluster.best
                yield pa.RecordBatch.from_arrays([pa.array(cluster.ids[walker]), pa.array(wish, pa.int32()), pa.array(score), pa.array(found)],
                                                 ["anchor_id", "wish", "score", "id"])
        return run

    found = None
    for wave in range((anchors.agg(F.max("wave")).first()[0] or 0) + 1):
        shared = context.broadcast(anchors.where(F.col("wave") == wave).drop("wave").toArrow())
        of_wave = rows.select("id", "label", "point").mapInArrow(searcher(shared), FOUND)
        found = of_wave if found is None else found.union(of_wave)
    best_first = Window.partitionBy("anchor_id", "wish").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= n_best)


def _walkers(anchors: pa.Table, same_label: bool, n_best: int) -> dict[int, list[Walkers]]:
    """The clusters of anchors by the length of their vectors."""
    anchors = anchors.combine_chunks()
    lengths, cluster = anchors["point"].combine_chunks().value_lengths().to_numpy(), anchors["cluster"].to_numpy()
    walkers: dict[int, list[Walkers]] = {}
    for size, number in sorted(set(zip(lengths.tolist(), cluster.tolist(), strict=True))):
        some = anchors.take(np.flatnonzero((lengths == size) & (cluster == number)))
        for first in range(0, len(some), 4 * CLUSTER_MEMBERS):
            part = some.slice(first, 4 * CLUSTER_MEMBERS).combine_chunks()
            point, lowest, highest = (matrix(part[c].combine_chunks()) for c in ("point", "lowest", "highest"))
            walkers.setdefault(size, []).append(Walkers(part["anchor_id"].to_numpy(), part["label"].to_numpy(), point, lowest, highest,
                                                        same_label, n_best))
    return walkers


def _clustered(anchors: DataFrame, anchors_at_once: int) -> DataFrame:
    """``anchors`` dealt out over waves, with a cluster number within their wave."""
    waves = max(1, math.ceil(anchors.count() / anchors_at_once))
    dealt = anchors.withColumn("wave", F.pmod(F.xxhash64("anchor_id"), F.lit(waves)).cast("int"))

    def cluster(wave: pa.Table) -> pa.Table:
        points = wave["point"].combine_chunks()
        lengths, numbers = points.value_lengths().to_numpy(), np.zeros(len(wave), np.int64)
        for size in np.unique(lengths).tolist():
            numbers[lengths == size] = cluster_directions(matrix(points.filter(pa.array(lengths == size))))
        return wave.append_column("cluster", pa.array(numbers, pa.int32()))

    return materialize(dealt.groupBy("wave").applyInArrow(cluster, "anchor_id long, label long, point array<double>, wave int, cluster int"), "anchors")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                        positives: int = POSITIVES, negatives: int = NEGATIVES, percent: tuple[int, int] = PERCENT,
                        anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """The hardest negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    A score is the inner product with the anchor, of components rounded down to whole
    steps; higher ones come first, ties by smaller id. An anchor's positives are the first
    ``positives`` other rows of its label, and a positive's negatives the first
    ``negatives`` rows of other labels that score ``percent`` of the positive's score.
    Scores must stay below 2**53.

    Rows take no part if their id, label or vector is NULL, or the vector is empty or holds
    NULL or non-finite components. Vectors of different length don't score with one another.
    Repeated rows each count; of anchors with the same id, the one with the smallest
    label and vector counts, and no row is its own positive or negative.
    """
    steps = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * STEPS).cast("double"))
    usable = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & is_usable(embedding)
    rows = vectors.where(usable).select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                                        steps.alias("point"), is_anchor.alias("is_anchor"))
    anchors = rows.where("is_anchor").groupBy(F.col("id").alias("anchor_id")).agg(F.min(F.struct("label", "point")).alias("own"))
    anchors = _clustered(anchors.select("anchor_id", "own.label", "own.point"), anchors_at_once)

    any_score = [F.array(F.lit(limit)).alias(name) for name, limit in (("lowest", -math.inf), ("highest", math.inf))]
    nearest = materialize(_search(rows, anchors.select("*", *any_score), True, positives), "positives").drop("wish")
    # The smallest whole score that is at least the lower percentage, and the largest that is at most the upper one.
    limits = {"lowest": F.ceil(F.col("score") * percent[0] / 100), "highest": F.floor(F.col("score") * percent[1] / 100)}
    wishes = nearest.groupBy("anchor_id").agg(*[
        F.array(*[F.coalesce(F.max(F.when(F.col("place") == place, limit)).cast("double"), F.lit(math.nan))
                  for place in range(1, positives + 1)]).alias(name) for name, limit in limits.items()])
    found = _search(rows, anchors.join(wishes, "anchor_id"), False, negatives)
    negative = found.select("anchor_id", (F.col("wish") + 1).alias("place"), F.col("place").alias("rank"), F.col("id").alias("negative_id"),
                            F.col("score").alias("negative_score"))
    positive = nearest.select("anchor_id", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return positive.join(negative, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
