"""Link embeddings whose cosine similarity is above a threshold.

Coarse random projections split the vectors into cells, again in every run, so
that only vectors of one cell are looked at together. There, each vector is the
centre of a window on many one-dimensional projections. Two vectors that lie in
each other's windows often enough to be near with the target recall are
verified by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasforge.llm.pair_blocks import comparison_tasks, linked_nodes
from gwasforge.llm.storage import stored

MIN_COSINE = 0.9
# Recall to reach for a pair exactly at the threshold, by cells and by collision counts.
CELL_RECALL = 0.99
COUNT_RECALL = 0.999
# Vectors that one cell should hold on average.
CELL_ROWS = 256
# One-dimensional projections on which collisions are counted.
PROJECTIONS = 24


def cell_plan(n_vectors: int, min_cosine: float) -> tuple[int, int]:
    """Signs that name a cell, and runs that reach the recall with them."""
    signs = max(0, math.ceil(math.log2(max(1, n_vectors) / CELL_ROWS)))
    together = (1 - math.acos(min_cosine) / math.pi) ** signs
    return signs, 1 if signs == 0 else math.ceil(math.log(1 - CELL_RECALL) / math.log(1 - together))


def collision_rule(min_cosine: float, projections: int = PROJECTIONS) -> tuple[float, int]:
    """Half the window's width, and the collisions that a pair at the threshold reaches with the target recall.

    A projection of the difference of two unit vectors is normal with their
    distance as its deviation, which gives the chance of a collision.
    """
    distance = math.sqrt(max(2 - 2 * min_cosine, 1e-12))
    window = 1.5 * distance
    chance = 2 * NormalDist().cdf(1.5) - 1
    missed = 0.0
    for count in range(projections + 1):
        missed += math.comb(projections, count) * chance**count * (1 - chance) ** (projections - count)
        if missed > 1 - COUNT_RECALL:
            return window, count
    return window, projections


def vector_cells(vectors: DataFrame, signs: int, runs: int) -> DataFrame:
    """``vec_id, node, buckets, payload``: a hash of each vector, its cell in every run and its direction.

    Vectors that are NULL, empty, zero or hold NULL or non-finite components have no node.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            buckets, payload = [], []
            for values in batch["embedding"]:
                vector = np.array([] if values is None else values, np.float64)
                scale = np.abs(vector).max(initial=0.0)
                if not (0 < scale < np.inf):
                    buckets.append(None)
                    payload.append(None)
                    continue
                vector = vector / scale
                size = len(vector)
                if size not in planes:
                    planes[size] = np.random.default_rng(size).standard_normal((size, runs, signs))
                sides = np.tensordot(vector, planes[size], 1) > 0
                # Vectors of different lengths never share a cell.
                buckets.append((sides @ (1 << np.arange(signs)) if signs else np.zeros(runs, np.int64)) + 1 + (size << 40))
                payload.append(vector / np.sqrt(vector @ vector))
            yield batch[["vec_id", "node"]].astype({"vec_id": "Int64"}).assign(buckets=buckets, payload=payload)

    named = vectors.select("vec_id", F.xxhash64("embedding").alias("node"), "embedding")
    placed = named.mapInPandas(place, "vec_id long, node long, buckets array<long>, payload array<double>")
    return placed.withColumn("node", F.when(F.col("buckets").isNotNull(), F.col("node")))


def near_in_windows(left: list, right: list, min_cosine: float) -> np.ndarray:
    """Which vectors collide in enough windows and have the cosine, in double precision."""
    left, right = np.array(left, np.float64), np.array(right, np.float64)
    window, needed = collision_rule(min_cosine)
    lines = np.random.default_rng(11).standard_normal((left.shape[1], PROJECTIONS))
    collisions = np.zeros((len(left), len(right)), np.int8)
    for a, b in zip((left @ lines).T, (right @ lines).T):
        order = np.argsort(b)
        low, high = np.searchsorted(b[order], [a - window, a + window])
        place = np.empty(len(b), np.int64)
        place[order] = np.arange(len(b))
        collisions += (place >= low[:, None]) & (place < high[:, None])
    near = np.zeros(collisions.shape, bool)
    i, j = np.nonzero(collisions >= needed)
    for begin in range(0, len(i), 100_000):
        part = slice(begin, begin + 100_000)
        near[i[part], j[part]] = np.einsum("ij,ij->i", left[i[part]], right[j[part]]) >= min_cosine
    return near


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    ``n_links`` counts the other vectors with a cosine of at least
    ``min_cosine``, equal ones included; ``component_id`` is the smallest vec_id
    that links lead to, and the vector of that id is ``kept``. Vectors without a
    direction are linked with nothing.
    """
    signs, runs = cell_plan(vectors.count(), min_cosine)
    cells = stored(vector_cells(vectors, signs, runs), "vector-cells")
    members = cells.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
        F.first("buckets").alias("buckets"), F.first("payload").alias("payload"),
    )
    members = stored(members, "vector-members")
    tasks = stored(comparison_tasks(members, runs), "vector-tasks")
    links = linked_nodes(
        tasks, members.drop("first_id"), lambda left, right: near_in_windows(left, right, min_cosine)
    )
    grouped = members.select("node", "first_id", "copies").join(links, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = stored(grouped.join(lowest, "root"), "vector-groups")
    rows = cells.select("vec_id", "node").join(grouped, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
