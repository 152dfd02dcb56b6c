"""Link documents whose word shingles have a Jaccard similarity above a threshold.

Sets are split again and again on sampled shared tokens: in each run, documents
go to the bucket of their smallest shingle under a random order, and buckets
that are still large are split on the next such shingle. Documents that share a
small bucket are compared exactly. A pair of similarity s stays together
through d splits with probability s^d, so several runs reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gwasforge.llm.pair_blocks import BLOCK_ROWS, comparison_tasks, linked_nodes
from gwasforge.llm.records import record, record_columns
from gwasforge.llm.storage import stored
from gwasforge.llm.text_shingles import mixed, shingles

MIN_SIMILARITY = 0.8
# Splits in one run, and the recall to reach for pairs that go through all of them.
MAX_SPLITS = 3
TARGET_RECALL = 0.99
# Elements of a similarity matrix worked on at a time.
MATRIX_CELLS = 8_000_000


def runs_needed(similarity: float, splits: int, recall: float) -> int:
    """Runs after which a pair of this similarity has met with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**splits))


def sketch(hashes: np.ndarray, tokens: int) -> np.ndarray:
    """The smallest element of a set under each of ``tokens`` random orders."""
    seeds = np.random.default_rng(7).integers(1, 1 << 63, (2, tokens), np.uint64) | np.uint64(1)
    lowest = np.full(tokens, np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(hashes), 4096):
        part = hashes[begin : begin + 4096, None] * seeds[0] + seeds[1]
        lowest = np.minimum(lowest, (part ^ (part >> np.uint64(32))).min(axis=0))
    return lowest


def shingle_sets(docs: DataFrame, tokens: int) -> DataFrame:
    """``doc_id, key, node, tokens`` per document; equal shingle sets have the same ``node``, none is NULL."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, sketches = [], []
            for text in batch["text"]:
                hashes = shingles(text)
                total = mixed(np.array([mixed(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))]))
                nodes.append(int(total.view(np.int64)[0]) if len(hashes) else None)
                sketches.append(sketch(hashes, tokens).view(np.int64) if len(hashes) else None)
            out = batch[["doc_id", "key"]].astype({"doc_id": "Int64"})
            yield out.assign(node=pd.array(nodes, "Int64"), tokens=sketches)

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    return keyed.mapInPandas(describe, "doc_id long, key long, node long, tokens array<long>")


def split_into_buckets(sets: DataFrame, runs: int, splits: int) -> DataFrame:
    """``node, buckets``: the bucket of each set in each run, 0 where it is alone."""
    active = sets.select("node", "tokens", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")).select(
        "node", "run", F.slice("tokens", F.col("run") * splits + 1, splits).alias("tokens"), F.lit(0).cast("long").alias("bucket")
    )
    settled = None
    for depth in range(splits):
        active = active.withColumn("bucket", F.xxhash64("run", "bucket", F.get("tokens", F.lit(depth))))
        active = stored(active, "jaccard-split")
        sizes = active.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        level = stored(active.join(sizes, "bucket"), "jaccard-level")
        small = level if depth == splits - 1 else level.where(F.col("members") <= BLOCK_ROWS)
        small = small.select("node", "run", "bucket")
        settled = small if settled is None else settled.unionByName(small)
        active = level.where(F.col("members") > BLOCK_ROWS).drop("members")
    in_run = [F.coalesce(F.max(F.when(F.col("run") == run, F.col("bucket"))), F.lit(0)) for run in range(runs)]
    return settled.groupBy("node").agg(F.array(*in_run).alias("buckets"))


def jaccard_matrix(left: list, right: list) -> np.ndarray:
    """Exact Jaccard similarity of every set on the left with every set on the right."""
    sets = [*left, *right]
    sizes = np.array([len(s) for s in sets], np.float32)
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    # Elements of a single set add nothing to an intersection.
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], column[common]
    column = np.unique(column, return_inverse=True)[1]
    shared, width = np.zeros((len(left), len(right)), np.float32), max(1, MATRIX_CELLS // len(sets))
    for begin in range(0, int(column.max(initial=-1)) + 1, width):
        first, last = np.searchsorted(column, [begin, begin + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[first:last], column[first:last] - begin] = 1
        shared += held[: len(left)] @ held[len(left) :].T
    return shared / (sizes[: len(left), None] + sizes[None, len(left) :] - shared)


def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id, key, class_id, n_links, component_id, kept`` for every document.

    Documents of equal shingle sets form a class, named by its smallest doc_id.
    ``n_links`` counts the other documents within ``min_similarity``, copies
    included; ``component_id`` is the smallest doc_id that links lead to. One
    document of each component is ``kept``. Texts without words are linked with
    nothing and always kept. ``key`` hashes doc_id and text.
    """
    runs = runs_needed(min_similarity, MAX_SPLITS, TARGET_RECALL)
    described = stored(shingle_sets(docs, runs * MAX_SPLITS), "jaccard-documents")
    classes = stored(
        described.where("node is not null")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("class_id"),
            F.min(F.struct("doc_id", "key"))["key"].alias("key"),
            F.count(F.lit(1)).alias("copies"),
            F.first("tokens").alias("tokens"),
        ),
        "jaccard-classes",
    )
    buckets = stored(split_into_buckets(classes, runs, MAX_SPLITS), "jaccard-buckets")
    tasks = stored(comparison_tasks(buckets, runs), "jaccard-tasks")
    compared = stored(
        tasks.select("node").distinct().join(buckets, "node").join(classes.select("node", "key", "copies"), "node"),
        "jaccard-compared",
    )

    def with_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(payload=[shingles(text).view(np.int64) for text in batch["text"]]).drop(columns="text")

    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text").join(compared, "key")
    # Rows repeated with id and text give the same set; one of them is enough.
    members = texts.select("node", "copies", "buckets", "text").mapInPandas(
        with_shingles, "node long, copies long, buckets array<long>, payload array<long>"
    ).dropDuplicates(["node"])
    links = linked_nodes(tasks, members, lambda left, right: jaccard_matrix(left, right) >= min_similarity - 1e-6)

    grouped = classes.join(links, "node", "left").select(
        "node", "class_id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root"),
        F.struct("class_id", "key").alias("first"),
    )
    lowest = grouped.groupBy("root").agg(F.min("first").alias("first"))
    grouped = stored(grouped.drop("first").join(lowest, "root"), "jaccard-groups")
    rows = described.drop("tokens").join(grouped, "node", "left")
    return rows.select(
        "doc_id",
        "key",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce(F.col("first")["class_id"], "doc_id").alias("component_id"),
        (F.col("node").isNull() | (F.col("key") == F.col("first")["key"])).alias("kept"),
    )


def distinct_documents(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One document of each group of near duplicates, with the columns of ``docs``.

    Texts without words all stay. Of rows that repeat both id and text, one stays,
    whatever the order of the rows. Other columns may have any name.
    """
    kept = stored(near_duplicates(docs, min_similarity).where("kept").select("key").distinct(), "jaccard-kept")
    found = docs.select(F.xxhash64("doc_id", "text").alias("key"), record(docs)).join(kept, "key")
    first = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("row")))
    has_words = F.coalesce(F.rlike("row.text", F.lit(r"[\p{L}\p{N}_]")), F.lit(False))
    return found.withColumn("no", first).where((F.col("no") == 1) | ~has_words).select(*record_columns(docs))
