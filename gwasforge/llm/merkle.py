"""Fingerprint a dataset by a tree of hashes, and check single rows against it.

Every row is a leaf. The leaves of each source form a tree, and the roots of all
sources form one more tree above them. At each level the node at slot zero of
each run computes the places of its siblings, meets them in an equijoin and emits
the parent. A row can later be checked with the hashes of its siblings alone:
they fold its leaf up to the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gwasforge.llm.storage import stored
from gwasforge.operators.numbering import number_rows

# Nodes that share a parent.
FAN_OUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Hex SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row's values, each with its length in bytes; NULL differs from empty text."""
    texts = [value.cast("string") for value in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts))


def runs_of(nodes: DataFrame) -> DataFrame:
    """``tree, place, run``: the digests of each run of siblings, and the place of its parent.

    The node at slot zero asks for the nodes at all slots of its run.
    """
    first = nodes.where(F.col("place") % FAN_OUT == 0)
    asked = first.select("tree", upper("place").alias("parent"), F.explode(F.sequence("place", F.col("place") + FAN_OUT - 1)).alias("place"))
    met = asked.join(nodes.select("tree", "place", "digest"), ["tree", "place"])
    # A run has no more than FAN_OUT nodes.
    run = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]
    return met.groupBy("tree", F.col("parent").alias("place")).agg(run.alias("run"))


def upper(place: str) -> Column:
    """Place of a node's parent."""
    return F.floor(F.col(place) / FAN_OUT)


def is_root() -> Column:
    """Whether a run is the only node of its tree, which has no parent."""
    return (F.col("place") == 0) & (F.size("run") == 1)


def tree_levels(nodes: DataFrame) -> list[DataFrame]:
    """The runs of all trees, level by level, up to the last root."""
    levels = []
    while not levels or not nodes.isEmpty():
        levels.append(stored(runs_of(nodes), "merkle-runs"))
        nodes = levels[-1].where(~is_root()).select("tree", "place", digest(F.array_join("run", "")).alias("digest"))
    return levels


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """``tree, digest`` of the root of each tree."""
    roots = [level.where(is_root()).select("tree", F.col("run")[0].alias("digest")) for level in levels]
    return reduce(DataFrame.unionByName, roots)


def climbed(nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """``nodes`` with ``subroot`` and ``steps``, the siblings met on the way up, as text before and after the node.

    ``runs`` has the same two columns for the way that follows each run.
    """
    slot = (F.col("child") % FAN_OUT).cast("int")
    step = F.struct(
        F.array_join(F.slice("run", F.lit(1), slot), "").alias("before"),
        F.array_join(F.slice("run", slot + 2, F.lit(FAN_OUT)), "").alias("after"),
    )
    steps = F.when(is_root(), F.col("steps")).otherwise(F.concat(F.array(step), "steps"))
    met = nodes.withColumnRenamed("place", "child").withColumn("place", upper("child")).join(runs, ["tree", "place"])
    own = [F.col(name) for name in nodes.columns if name != "place"]
    return met.select(*own, F.col("child").alias("place"), steps.alias("steps"), "subroot")


def with_steps(nodes: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of all trees with their ``steps`` and ``subroot``.

    ``above`` has the ``steps`` and ``subroot`` that follow the root of each ``tree``.
    """
    runs = None
    for level in reversed(levels):
        tops = level.where(is_root()).join(above, "tree")
        if runs is not None:
            inner = level.where(~is_root()).withColumnRenamed("run", "lower")
            tops = tops.unionByName(climbed(inner, runs).withColumnRenamed("lower", "run"))
        runs = stored(tops, "merkle-steps")
    return climbed(nodes, runs)


def fold(leaf: Column, steps: Column) -> Column:
    """Root that a leaf leads to with the given siblings."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def manifest(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for each row of ``docs``.

    ``received`` replaces columns by the values that arrived elsewhere, which are
    to be checked: ``folded_root`` is the root that they lead to with the siblings
    of the original rows, and ``verified`` says whether it is the true one.
    ``proof_sha256`` is the digest of all those siblings.

    A row is hashed over ``COLUMNS``; others are ignored, whatever their names. Rows without
    a source form a tree of their own, before all others. Rows without a doc_id
    come first in their tree; rows that repeat a doc_id are ordered by their
    leaves, and full copies are leaves of their own. An empty table gives no rows.
    """
    now = [(received or {}).get(name, F.col(name)) for name in COLUMNS]
    leaves = docs.select(
        # Keeps a missing source apart from every name, and before it.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        "doc_id",
        row_digest([F.col(name) for name in COLUMNS]).alias("digest"),
        row_digest(now).alias("received"),
    )
    leaves = number_rows(stored(leaves, "merkle-rows"), ["tree", "doc_id", "digest"], "place", group="tree")
    leaves = stored(leaves.withColumn("place", F.col("place") - 1), "merkle-leaves")
    levels = tree_levels(leaves.select("tree", "place", "digest"))

    sources = number_rows(tree_roots(levels), ["tree"], "place").withColumn("place", F.col("place") - 1)
    sources = stored(sources, "merkle-sources")
    top = tree_levels(sources.select(F.lit("").alias("tree"), "place", "digest"))
    found = tree_roots(top).first()
    root = F.lit(found["digest"] if found else None).cast("string")
    end = docs.sparkSession.createDataFrame([("", [], "")], "tree string, steps array<struct<before: string, after: string>>, subroot string")
    above = with_steps(sources.select(F.lit("").alias("tree"), "place", F.col("tree").alias("source"), "digest"), top, end)
    above = stored(above.select(F.col("source").alias("tree"), "steps", F.col("digest").alias("subroot")), "merkle-above")

    siblings = F.flatten(F.transform("steps", lambda step: F.array(step["before"], step["after"])))
    rows = with_steps(leaves, levels, above).select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        root.alias("root"),
        digest(F.array_join(siblings, "")).alias("proof_sha256"),
        fold(F.col("received"), F.col("steps")).alias("folded_root"),
    )
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
