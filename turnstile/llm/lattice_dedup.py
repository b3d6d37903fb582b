"""Near-duplicate embeddings by hashing them to cells of the E8 lattice.

Each table projects the vectors at random to eight dimensions, where every point
belongs to the nearest point of the E8 lattice. A vector is at home in that cell and
visits the next nearest ones. Vectors that meet in a cell that is home to one of them
are compared by their cosine. Two vectors with a cosine of 0.95 meet in some table with a
probability of about 0.998, closer ones more surely.

Vectors that are exactly equal are compared once for all of them. Members of a very
full cell are dealt out over blocks, and every two blocks are compared by a task of
their own. What leaves a task are counts and a tree of links, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.components import connected_components
from turnstile.llm.vectors import is_not_zero, is_usable, matrix, unit_length
from turnstile.workspace import materialize

MIN_COSINE = 0.95
TABLES = 4
VISITS = 4
# How many lattice units a unit vector's projection is long in each dimension, on average.
SCALE = 0.7
SEED = 8
# Members of a cell that one block holds.
BLOCK_MEMBERS = 1000

# The 240 steps from a lattice point to its nearest neighbours: two whole steps, or eight half ones, evenly many of them down.
NEIGHBOURS = np.array([*(np.bincount(axes, signs, 8) for axes in combinations(range(8), 2) for signs in product((1, -1), repeat=2)),
                       *(steps for steps in product((0.5, -0.5), repeat=8) if sum(steps) % 2 == 0)])

PLACED = "cell long, at_home boolean, node long, copies long"
MET = "node long, links long, near long"


def _even_integers(points: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum."""
    nearest = np.rint(points)
    odd = np.flatnonzero(nearest.sum(axis=1) % 2)
    off = (points - nearest)[odd]
    worst = np.abs(off).argmax(axis=1)
    nearest[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return nearest


def lattice_points(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point to each row."""
    whole, halves = _even_integers(points), _even_integers(points - 0.5) + 0.5
    is_whole = ((points - whole) ** 2).sum(axis=1) <= ((points - halves) ** 2).sum(axis=1)
    return np.where(is_whole[:, None], whole, halves)


def cells_of(vectors: np.ndarray, tables: int = TABLES, visits: int = VISITS) -> np.ndarray:
    """Per unit vector and table, the numbers of its home cell and of the cells that it visits."""
    size = vectors.shape[1]
    random = np.random.default_rng([SEED, size])
    projection = random.normal(scale=SCALE, size=(tables * 8, size))
    weights = random.integers(1, 1 << 62, size=(tables, 9))
    # Unlike a matrix product, this gives a vector the same cells whatever rows are beside it.
    points = np.einsum("nd,td->nt", vectors, projection).reshape(-1, 8)
    home = lattice_points(points)
    nearest = np.argpartition((home - points) @ NEIGHBOURS.T, visits, axis=1)[:, :visits]
    cells = np.concatenate([home[:, None], home[:, None] + NEIGHBOURS[nearest]], axis=1)
    coordinates = (2 * cells).astype(np.int64).reshape(-1, tables, visits + 1, 8)
    return (coordinates * weights[:, None, :8]).sum(axis=3) + weights[:, None, 8]


def _place(batches: Iterator[pa.RecordBatch], tables: int, visits: int) -> Iterator[pa.RecordBatch]:
    """Every vector once in each of its cells."""
    for batch in batches:
        node, copies, vectors = batch.columns
        lengths = vectors.value_lengths().to_numpy()
        for size in np.unique(lengths).tolist():
            some = pa.array(np.flatnonzero(lengths == size))
            rows = vectors.take(some)
            cells = cells_of(unit_length(matrix(rows)), tables, visits)
            for table, visit in product(range(tables), range(visits + 1)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells[:, table, visit]), pa.array([visit == 0] * len(some)), node.take(some), copies.take(some), rows],
                    ["cell", "at_home", "node", "copies", "embedding"])


def _meet_first_here(cell: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether ``cell`` is the smallest of the cells where two vectors (rows of ``a`` and ``b``, their cells) meet."""
    first = np.full(len(a), np.iinfo(np.int64).max)
    for one, other in ((a, b), (b, a)):
        home = one[:, :, 0]
        for visit in range(a.shape[2]):
            meets = home == other[:, :, visit]
            np.minimum(first, np.where(meets, home, np.iinfo(np.int64).max).min(axis=1), out=first)
    return first == cell


def _compare(cell: int, at_home: np.ndarray, part: np.ndarray, vectors: np.ndarray, min_cosine: float, tables: int,
             visits: int) -> tuple[np.ndarray, np.ndarray]:
    """The members' pairs with at least ``min_cosine`` that this cell has to count."""
    vectors = unit_length(vectors)
    if part[0] == part[-1]:
        a, b = np.nonzero(np.triu(vectors @ vectors.T >= min_cosine, 1))
    else:
        split = int(np.searchsorted(part, part[-1]))
        a, b = np.nonzero(vectors[:split] @ vectors[split:].T >= min_cosine)
        b += split
    met = at_home[a] | at_home[b]
    a, b = a[met], b[met]
    if not len(a):
        return a, b
    linked, place = np.unique([a, b], return_inverse=True)
    cells = cells_of(vectors[linked], tables, visits)
    place = place.reshape(2, -1)
    first = _meet_first_here(cell, cells[place[0]], cells[place[1]])
    return a[first], b[first]


def _smallest_connected(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node, the smallest one that the pairs (a, b) of places connect it with."""
    near = nodes.copy()
    while True:
        before = near.copy()
        np.minimum.at(near, a, near[b])
        np.minimum.at(near, b, near[a])
        if (near == before).all():
            return near


def _meet(batches: Iterator[pa.RecordBatch], min_cosine: float, tables: int, visits: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of members; rows come sorted by cell, block pair and block."""
    waiting: list[pa.RecordBatch] = []

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        cell, low, high, part, at_home, node, copies = (table[c].to_numpy() for c in table.column_names[:7])
        vectors = table["embedding"].chunk(0)
        starts = np.flatnonzero(np.append(True, (np.diff(cell) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)))
        stops = np.append(starts[1:], len(cell))
        homes = np.add.reduceat(at_home.astype(np.int64), starts)
        found = []
        for k in np.flatnonzero((homes > 0) & (stops - starts > 1)).tolist():
            here = slice(starts[k], stops[k])
            a, b = _compare(cell[starts[k]], at_home[here], part[here], matrix(vectors[here]), min_cosine, tables, visits)
            if len(a):
                size = stops[k] - starts[k]
                links = np.bincount(a, copies[here][b], size) + np.bincount(b, copies[here][a], size)
                linked = np.flatnonzero(links)
                found.append([node[here][linked], links[linked].astype(np.int64), _smallest_connected(node[here], a, b)[linked]])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["node", "links", "near"])

    for batch in batches:
        keys = [batch.column(i).to_numpy() for i in range(3)]
        changes = np.flatnonzero(np.any([np.diff(k) != 0 for k in keys], axis=0)) + 1
        starts_new = waiting and any(k[0] != waiting[-1].column(i)[-1].as_py() for i, k in enumerate(keys))
        last = int(changes[-1]) if len(changes) else 0
        if last or starts_new:
            yield from compare(pa.Table.from_batches([*waiting, batch.slice(0, last)] if last else waiting))
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield from compare(pa.Table.from_batches(waiting))


def count_links(distinct: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES, visits: int = VISITS,
                block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """Links among different vectors (``node``, ``copies``, ``embedding``).

    Each row (``node``, ``links``, ``near``) tells of some of a node's links: the copies that they lead to
    in total, and a node that they connect it with.
    """
    placed = distinct.select("node", "copies", "embedding").mapInArrow(
        lambda batches: _place(batches, tables, visits), f"{PLACED}, embedding {distinct.schema['embedding'].dataType.simpleString()}")
    full = placed.groupBy("cell").count().where(F.col("count") > block_members)
    full = materialize(full.select("cell", F.ceil(F.col("count") / block_members).cast("int").alias("parts")), "full-cells")
    dealt = placed.join(full, "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    blocks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "at_home", "node",
        "copies", "embedding")
    grouped = blocks.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high", "part")
    return grouped.mapInArrow(lambda batches: _meet(batches, min_cosine, tables, visits), MET)


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links`` and ``component_id``.

    ``n_links`` counts the other rows whose vector has a cosine of at least
    ``min_cosine`` with this one, ``component_id`` is the smallest id that can be
    reached over links, itself included. Vectors that are NULL, empty or zero, or hold
    NULL or non-finite components, link with nothing, and vectors of different length
    never link. Repeated rows and ids each keep their row and count as one another's
    copies. NULL ids name a component only if it has no other id.
    """
    usable = is_usable("vector") & is_not_zero("vector")
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("vector")).withColumn("vector", F.when(usable, F.col("vector")))
    distinct = materialize(rows.where("vector is not null").groupBy(F.col("vector").alias("embedding")).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    met = materialize(count_links(distinct, min_cosine), "vector-links")
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(met.where("node != near").select(F.col("near").alias("a"), F.col("node").alias("b")))
    grouped = distinct.join(links, "node", "left").join(components, "node", "left").select(
        "embedding", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_vector = grouped.join(smallest, "component").select("embedding", "n_links", "component_id")
    return rows.join(of_vector, rows["vector"] == of_vector["embedding"], "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's near duplicates: how many, their group, and whether it is the one to keep."""
    groups = near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
