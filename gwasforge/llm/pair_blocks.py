"""Compare the members of shared buckets in blocks, without writing out pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasforge.llm.components import connected_components
from gwasforge.llm.storage import stored

# Members compared with each other in one matrix.
BLOCK_ROWS = 400

# Says for each member of one list and each of another whether they are linked.
Similar = Callable[[list, list], np.ndarray]


def comparison_tasks(members: DataFrame, runs: int) -> DataFrame:
    """``node, task, run, side, whole``: which members meet in which comparison.

    ``members`` has ``node`` and ``buckets``, its bucket in each run (0: none).
    A bucket is left out when all its members also share the bucket of an
    earlier run, where they are compared already. A bucket of many members is
    cut into blocks, and every two blocks meet in a task of their own.
    """
    placed = members.select("node", "buckets", F.posexplode("buckets").alias("run", "bucket")).where("bucket != 0")
    shared = F.lit(False)
    for run in range(runs):
        own = F.get("buckets", F.lit(run))
        shared = shared | ((F.col("run") > run) & (F.min(own) == F.max(own)) & (F.min(own) != 0))
    sizes = placed.groupBy("run", "bucket").agg(F.count(F.lit(1)).alias("members"), shared.alias("compared"))
    sizes = sizes.where("members > 1 and not compared").select(
        "run", "bucket", F.ceil(F.col("members") / BLOCK_ROWS).alias("blocks")
    )
    rows = placed.drop("buckets").join(sizes, ["run", "bucket"])
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node", "run"), F.col("blocks"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    )
    return rows.select(
        "node",
        F.xxhash64("run", "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        "run",
        (F.col("own") > F.col("other")).alias("side"),
        (F.col("own") == F.col("other")).alias("whole"),
    )


def compare(members: pd.DataFrame, similar: Similar) -> pd.DataFrame:
    """Links of the members of one task: how many documents each is linked to, and its smallest partner by links."""
    side = members["side"].to_numpy(bool)
    run, whole = int(members["run"].iloc[0]), bool(members["whole"].iloc[0])
    left = np.flatnonzero(~side) if not whole else np.arange(len(members))
    right = np.flatnonzero(side) if not whole else left
    linked = np.zeros((len(members), len(members)), bool)
    if len(left) and len(right):
        payload = members["payload"].tolist()
        found = similar([payload[i] for i in left], [payload[i] for i in right])
        # A pair counts in the first run in which its members share a bucket.
        buckets = np.array(members["buckets"].tolist())[:, :run]
        for earlier in buckets.T:
            found &= (earlier[left][:, None] != earlier[right][None, :]) | (earlier[left] == 0)[:, None]
        linked[np.ix_(left, right)] = found
        linked |= linked.T
        np.fill_diagonal(linked, False)
    nodes = members["node"].to_numpy()
    root = nodes.copy()
    some = np.flatnonzero(linked.any(axis=1))
    near, top = linked[np.ix_(some, some)], np.iinfo(np.int64).max
    while len(some):
        lower = np.minimum(root[some], np.where(near, root[some][None, :], top).min(axis=1))
        if (lower == root[some]).all():
            break
        root[some] = lower
    links = linked @ members["copies"].to_numpy(np.int64)
    return pd.DataFrame({"node": nodes, "links": links, "root": root})[links > 0]


def compare_all(batches: Iterator[pd.DataFrame], similar: Similar) -> Iterator[pd.DataFrame]:
    """``compare`` for each task of rows that come sorted by task."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        starts = np.flatnonzero(np.diff(batch["task"].to_numpy(), prepend=batch["task"].iloc[0]) != 0)
        if rest and rest[-1]["task"].iloc[-1] != batch["task"].iloc[0]:
            yield compare(pd.concat(rest), similar)
            rest = []
        cuts = [0, *starts, len(batch)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin and rest:
                yield compare(pd.concat(rest), similar)
                rest = []
            rest.append(batch.iloc[begin:end])
    if rest:
        yield compare(pd.concat(rest), similar)


def linked_nodes(tasks: DataFrame, members: DataFrame, similar: Similar) -> DataFrame:
    """``node, links, root`` of all nodes with links.

    ``members`` has ``node, copies, buckets, payload``. ``links`` counts the
    copies of every linked node; ``root`` is the smallest node that links lead to.
    """
    rows = tasks.join(members, "node").repartition("task").sortWithinPartitions("task")
    found = stored(
        rows.mapInPandas(lambda batches: compare_all(batches, similar), "node long, links long, root long"), "pair-links"
    )
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return found.groupBy("node").agg(F.sum("links").alias("links")).join(roots, "node")
