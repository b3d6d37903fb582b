import numpy as np
import pytest

from turnstile.llm.components import connected_components
from turnstile.llm.lattice_dedup import NEIGHBOURS, count_links, lattice_points, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>"


def vectors_with_near_copies(rng, size=24):
    """Random vectors, some with near copies at various cosines, some with exact ones."""
    made = []
    for group in (1, 1, 2, 5, 40, 120):
        centre = rng.normal(size=size)
        made += [centre / np.linalg.norm(centre) + rng.normal(size=size) * rng.choice([0, 0.01, 0.03, 0.05]) for _ in range(group)]
    return [v.astype(np.float32).tolist() for v in made]


def by_hand(vectors, min_cosine=0.95):
    """Links and smallest reachable place for each vector, from all pairs."""
    usable = np.array([bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in vectors])
    size = max(len(v) for v in vectors if v)
    rows = np.array([v + [0.0] * (size - len(v)) if good else [1.0] * size for v, good in zip(vectors, usable)])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    length = np.array([len(v or []) for v in vectors])
    linked = (rows @ rows.T >= min_cosine) & usable & usable[:, None] & (length == length[:, None])
    np.fill_diagonal(linked, False)
    label = np.arange(len(vectors))
    for _ in vectors:
        label = np.minimum(label, np.where(linked, label, len(vectors)).min(axis=1))
    return {i: (int(n), int(c)) for i, (n, c) in enumerate(zip(linked.sum(axis=1), label))}


def test_groups_match_all_pairs(spark):
    vectors = vectors_with_near_copies(np.random.default_rng(3))
    vectors += [None, [], [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] * 24, [3e38] * 24, [1e-30] * 24, [1.0] * 8, [2.0] * 8]
    rows = near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == by_hand(vectors)


@pytest.mark.parametrize("block_members", [7, 1000])
def test_full_cells_are_compared_in_blocks(spark, block_members):
    vectors = vectors_with_near_copies(np.random.default_rng(4))
    distinct = sorted({tuple(v) for v in vectors})
    table = spark.createDataFrame([(i, 1, list(v)) for i, v in enumerate(distinct)], "node long, copies long, embedding array<float>")
    met = count_links(table, block_members=block_members).cache()
    links = {r.node: r.links for r in met.groupBy("node").sum("links").toDF("node", "links").collect()}
    components = {r.node: r.component for r in connected_components(met.select("near", "node").toDF("a", "b")).collect()}
    assert {i: (links.get(i, 0), components.get(i, i)) for i in range(len(distinct))} == by_hand([list(v) for v in distinct])


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (None, [1.0, 0.01]), (None, [0.0, 1.0]), (7, [-1.0, 0.0])]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA + ", node long, component_id long")
    got = sorted(map(tuple, near_duplicate_vectors(table).collect()), key=str)
    assert got == sorted([(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 0, None), (7, 0, 7)], key=str)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_lattice_points():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(500, 8)) * 2
    nearest = lattice_points(points)
    assert len(np.unique(NEIGHBOURS, axis=0)) == 240 and ((NEIGHBOURS ** 2).sum(axis=1) == 2).all()
    distance = ((points - nearest) ** 2).sum(axis=1)
    assert (distance <= 1 + 1e-9).all()
    beside = ((points[:, None] - nearest[:, None] - NEIGHBOURS) ** 2).sum(axis=2)
    assert (distance <= beside.min(axis=1) + 1e-9).all()
