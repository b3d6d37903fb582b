import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.llm.hard_negatives import Walkers, cluster_directions, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def by_hand(rows, is_anchor, positives, negatives, percent):
    """All scores of every anchor, sorted; rows have an id, a label and a usable vector."""
    ids, labels = (np.array([row[i] for row in rows]) for i in (0, 1))
    points = np.floor(256 * np.array([row[2] for row in rows], np.float64)).astype(np.int64)
    found = []
    for anchor in np.flatnonzero([is_anchor(i) for i in ids.tolist()]):
        scores = points @ points[anchor]
        order = [i for i in np.lexsort((ids, -scores)).tolist() if ids[i] != ids[anchor]]
        for positive in [i for i in order if labels[i] == labels[anchor]][:positives]:
            hard = [i for i in order if labels[i] != labels[anchor]
                    and percent[0] * scores[positive] <= 100 * scores[i] <= percent[1] * scores[positive]]
            found += [(ids[anchor], ids[positive], rank, ids[i], scores[positive], scores[i]) for rank, i in enumerate(hard[:negatives], 1)]
    return sorted(tuple(map(int, row)) for row in found)


def labelled_vectors(rng, n, size=6):
    """Vectors around a few directions, many of them equal, with labels that only partly follow."""
    centres = rng.normal(size=(5, size))
    groups = rng.integers(0, 5, n)
    vectors = (centres[groups] + rng.choice([0, 0.3], (n, 1)) * rng.normal(size=(n, size))).astype(np.float32)
    labels = np.where(rng.random(n) < 0.7, groups, rng.integers(0, 5, n))
    return [(i, int(label), vector.tolist()) for i, (label, vector) in enumerate(zip(labels, vectors))]


@pytest.mark.parametrize("limits", [(5, 5, (80, 100)), (2, 3, (50, 95))])
def test_negatives_match_all_scores(spark, limits):
    rows = labelled_vectors(np.random.default_rng(6), 900)
    unusable = [(901, None, [1.0] * 6), (910, 1, None), (920, 1, []), (930, 1, [1.0, None] * 3), (940, 1, [float("inf")] * 6), (None, 1, [1.0] * 6)]
    table = spark.createDataFrame([*rows, *unusable], SCHEMA).withColumns({"id": F.lit("own"), "point": F.lit(0)}).repartition(5)
    positives, negatives, percent = limits
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=positives, negatives=negatives, percent=percent, anchors_at_once=40)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, lambda i: i % 10 == 0, positives, negatives, percent)


def test_other_lengths_zero_vectors_and_single_labels(spark):
    rows = [(0, 1, [1.0, 1.0]), (1, 1, [0.5, 1.0]), (2, 2, [0.5, 0.9]), (3, 2, [0.0, 0.0]), (4, 1, [9.0]), (10, 3, [1.0, 0.0]), (20, 1, [0.0, 0.0])]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == by_hand([row for row in rows if row[0] != 4], lambda i: i % 10 == 0, 5, 5, (80, 100))


def test_empty_table_and_no_anchors(spark):
    rows = spark.createDataFrame([(1, 1, [1.0])], SCHEMA)
    assert mine_hard_negatives(rows.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(rows, F.lit(False)).count() == 0


def test_walk_ends_before_the_list_does():
    rng = np.random.default_rng(2)
    points = np.floor(256 * np.concatenate([rng.normal([5, 0, 0], 0.1, (50, 3)), rng.normal([0, 5, 0], 0.1, (5000, 3))]))
    ids, labels, seen = np.arange(len(points)), np.zeros(len(points), np.int64), []
    no_limits = np.full((10, 1), -np.inf), np.full((10, 1), np.inf)
    walkers = Walkers(ids[:10], labels[:10], points[:10], *no_limits, True, 5)
    look = walkers._look
    walkers._look = lambda walking, ids, *rest: (seen.append(len(ids)), look(walking, ids, *rest))
    walkers.walk(ids, labels, points)
    assert sum(seen) < 500 and walkers.best.shape == (4, 50)


def test_clusters_hold_similar_directions():
    points = np.repeat(np.eye(3), 400, axis=0) * np.arange(1, 1201)[:, None]
    clusters = cluster_directions(points)
    assert all(len(set(points[clusters == c].argmax(axis=1))) == 1 for c in set(clusters))
