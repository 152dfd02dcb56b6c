"""Deal documents to shards of near equal bytes, with equal texts together.

Records are put in the order of a hash of their text. A sample of keys, drawn
by size, gives the quantiles that cut this order into ranges, and those with too
many rows are subdivided. Texts repeated so often that they outweigh a range are
found exactly and placed first, whole if they fit into a shard and else divided;
all other texts then fill the room that is left, in key order. The documents
then move to their shards, whole.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwasforge.llm.offsets import with_offsets
from gwasforge.llm.records import record, record_columns
from gwasforge.llm.storage import stored

N_SHARDS = 24
# Bytes that a record takes besides its text.
RECORD_OVERHEAD = 8
# Ranges per shard at the least, and rows that one range should hold.
RANGES_PER_SHARD = 16
ROWS_PER_RANGE = 500_000
# Keys sampled per range to place its boundaries.
SAMPLES_PER_RANGE = 16
# A repeated text is placed by itself when it has more than this part of a shard's bytes, or more rows than a range.
LARGE_GROUP = 1 / 100


def text_size(text: str = "text") -> Column:
    """Bytes of a record with its overhead; a NULL text has none of its own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long")


def keyed(docs: DataFrame) -> DataFrame:
    """``row, size, key, tie``: each document as a struct, with its bytes and the ordering keys."""
    return docs.select(
        record(docs),
        text_size().alias("size"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"),
        F.xxhash64("doc_id").alias("tie"),
    )


def sampled_splitters(sizes: DataFrame, total: int, n_ranges: int) -> list[int]:
    """Keys that cut the records into ranges of about equal bytes.

    A record is drawn with a probability in proportion to its size (certainly
    when it is larger than the sampling step), so about ``SAMPLES_PER_RANGE``
    keys per range reach the driver, however many records there are.
    """
    step = max(1, total // (n_ranges * SAMPLES_PER_RANGE))
    draw = F.pmod(F.xxhash64("key", "tie", "size"), F.lit(step))
    sample = sorted(
        (row["key"], max(row["size"], step)) for row in sizes.where(draw < F.col("size")).select("key", "size").collect()
    )
    per_range = sum(weight for _, weight in sample) / n_ranges
    splitters, seen = [], 0.0
    for key, weight in sample:
        if seen >= per_range * (len(splitters) + 1):
            splitters.append(key)
        seen += weight
    return sorted(set(splitters))


def range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters that are not above ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    cuts = F.array(*map(F.lit, splitters))
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda found, step: F.when(F.get(cuts, found + step - 1) <= key, found + step).otherwise(found),
    )


def place_large_groups(
    groups: list[tuple[int, int, int]], capacity: float, n_shards: int
) -> tuple[list[tuple[int, int, int, int]], list[float]]:
    """Give each (key, bytes, copies) to the emptiest shard, in parts if it is larger than a shard.

    Returns ``(key, part, parts, shard)`` and the bytes that each shard then holds.
    """
    loads = [(0.0, shard) for shard in range(n_shards)]
    placed = []
    for key, size, copies in sorted(groups, key=lambda group: (-group[1], group[0])):
        parts = 1 + copies // ROWS_PER_RANGE
        whole = size <= capacity or copies == 1
        if not whole:
            # Small parts, so that they level the shards they go to.
            parts = min(copies, max(parts, int(size / (capacity * LARGE_GROUP)) + 1))
        load, shard = heapq.heappop(loads)
        for part in range(parts):
            placed.append((key, part, parts, shard))
            load += size / parts
            if not whole:
                heapq.heappush(loads, (load, shard))
                load, shard = heapq.heappop(loads)
        heapq.heappush(loads, (load, shard))
    return placed, [load for load, _ in sorted(loads, key=lambda entry: entry[1])]


def shard_plan(sizes: DataFrame, n_shards: int) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``shard, piece`` to rows with ``key`` and ``tie``.

    ``sizes`` is a stored table of ``size, key, tie`` of all documents. A piece
    is a part of a shard that one task can sort; pieces follow each other in a shard.
    """
    n_rows, total = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    capacity = total / n_shards
    splitters = sampled_splitters(sizes, total, max(n_shards * RANGES_PER_SHARD, n_rows // ROWS_PER_RANGE))

    # No more than n_shards / LARGE_GROUP texts can have this size, and n_rows / ROWS_PER_RANGE so many copies.
    by_text = sizes.groupBy("key").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("copies"))
    texts = stored(by_text.withColumn("range", range_of(F.col("key"), splitters)), "shard-texts")
    is_large = (F.col("bytes") > capacity * LARGE_GROUP) | (F.col("copies") > ROWS_PER_RANGE)
    large = [tuple(row) for row in texts.where(is_large).select("key", "bytes", "copies").collect()]
    placed, held = place_large_groups(large, capacity, n_shards)
    parts = sizes.sparkSession.createDataFrame(placed, "key long, part int, parts int, placed int")

    # The other texts fill what room is left, in key order: shard by shard up to these bytes.
    room = [max(0.0, capacity - load) for load in held]
    scale = (total - sum(size for _, size, _ in large)) / max(1.0, sum(room))
    ends = [scale * end for end in itertools.accumulate(room[:-1])]
    filling = with_offsets(texts.where(~is_large), [], "range", ["key"], {"before": F.col("bytes"), "rows": F.col("copies")})
    filled = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("before"))) if ends else F.lit(0)
    # Ranges with too many rows are subdivided: a cut follows wherever another ROWS_PER_RANGE rows are full.
    full = F.floor(F.col("rows") / ROWS_PER_RANGE).alias("full")
    cuts = sorted((row["start"], row["shard"]) for row in filling.groupBy(filled.alias("shard"), full).agg(F.min("key").alias("start")).collect())
    splitters = sorted({*splitters, *(key for key, _ in cuts)})
    starts = [next(group) for _, group in itertools.groupby(cuts, key=lambda cut: cut[1])]
    shards = F.array(*(F.lit(shard) for _, shard in starts or [(0, 0)]))

    def located(rows: DataFrame) -> DataFrame:
        return (
            rows.join(F.broadcast(parts.select("key", "parts").distinct()), "key", "left")
            .withColumn("part", F.coalesce(F.pmod("tie", F.col("parts")), F.lit(0)).cast("int"))
            .join(F.broadcast(parts.drop("parts")), ["key", "part"], "left")
            .withColumn("shard", F.coalesce("placed", F.get(shards, range_of(F.col("key"), [key for key, _ in starts[1:]]))))
            .withColumn("piece", range_of(F.col("key"), splitters) * F.lit(1 << 20).cast("long") + F.col("part"))
            .drop("part", "parts", "placed")
        )

    return located


def sharded_documents(docs: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """All columns of ``docs`` with ``shard, slot``, range-partitioned by shard and in the order of the slots.

    Shards have near equal bytes, equal texts share a shard unless they outweigh
    one, and ``slot`` numbers the documents of a shard from 0. The shards are
    planned on keys and sizes alone, so each document moves once. A column of
    ``docs`` named ``shard`` or ``slot`` gets an underscore at its end.
    """
    sizes = stored(keyed(docs).drop("row"), "shard-sizes")
    located = shard_plan(sizes, n_shards)
    counts = stored(located(sizes).groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("rows")), "shard-pieces")
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "piece", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    rows = located(keyed(docs)).join(F.broadcast(starts), ["shard", "piece"]).repartitionByRange("shard", "piece")
    inside = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("key", "tie"))
    return rows.select("row", "shard", (F.col("start") + inside - 1).alias("slot")).select(
        *record_columns(docs, ("shard", "slot")), "shard", "slot"
    )


def assign_shards(docs: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every document, whose shards are stored whole.

    The law is ``bytes``: shards have near equal bytes. ``text_crc32`` of a NULL
    text is that of the empty one. ``grown_shard`` is NULL: another shard count
    deals the documents anew.
    """
    return stored(sharded_documents(docs, n_shards), "shards").select(
        "doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
