"""Consecutive row numbers in a sort order, computed without one task holding everything.

``row_number()`` over an unpartitioned window (or one partition per study)
sorts all rows of the group in a single task. Here the rows are
range-partitioned on the sort order, numbered inside each partition, and
shifted by the row counts of the partitions before them (a table with one
row per partition). Numbers restart at 1 per group when a group column is
given; a group may span many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwasforge import config
from gwasforge.operators.intervals import sized_broadcast


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                group: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (ties broken by all columns).

    With ``group``, numbering restarts per group value, and ``order`` should
    start with the group column so each group is one contiguous range.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Ties are broken by every column, so the numbering does not depend on how
    # rows happened to arrive.
    ties = [F.col(c) for c in df.columns if c not in [o for o in order if isinstance(o, str)]]
    keys = cols + ties
    ranged = (df.repartitionByRange(partitions, *keys) if partitions
              else df.repartitionByRange(*keys))
    # The ids hold the partition and the place in it. They are stored with the
    # rows, so both sides of the join below see the same partitions.
    config.shared_dir(df.sparkSession)
    stable = ranged.sortWithinPartitions(*keys).withColumn("_range_id", F.monotonically_increasing_id()).checkpoint()
    local = stable.withColumns({
        "_range_part": F.shiftright("_range_id", 33),
        "_range_local": F.col("_range_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1,
    }).drop("_range_id")
    sizes = local.groupBy("_range_part").agg(F.count(F.lit(1)).alias("_range_n"))
    # One row per range partition, a bound the partition count sets.
    offsets = sizes.withColumn(
        "_range_offset",
        F.coalesce(F.sum("_range_n").over(Window.orderBy("_range_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_range_part", "_range_offset")
    numbered = local.join(F.broadcast(offsets), "_range_part").withColumn(
        name, (F.col("_range_offset") + F.col("_range_local")).cast("bigint")
    ).drop("_range_part", "_range_local", "_range_offset")
    if group is None:
        return numbered
    # One row per group (per study): counted, then broadcast under the row
    # bound, so a study holding most rows is never gathered by a join shuffle.
    starts = sized_broadcast(numbered.groupBy(group).agg(F.min(name).alias("_group_start")),
                             config.BROADCAST_MAX_ROWS)
    return numbered.join(starts, group).withColumn(
        name, (F.col(name) - F.col("_group_start") + 1).cast("bigint")
    ).drop("_group_start")


def number_in_place(df: DataFrame, group: str, name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each value of ``group``, in no particular order.

    Rows are spread by group and a hash of the row and only sorted by group, never by their
    other values. A group of any size is numbered by as many tasks as hold it:
    each adds the number of the group's rows in the partitions before its own.
    """
    config.shared_dir(df.sparkSession)
    spread = df.repartitionByRange(F.col(group), F.xxhash64(*df.columns)).sortWithinPartitions(group)
    # Stored with the rows, so that the counts below see the same places.
    placed = spread.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    runs = placed.groupBy(group, "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_first", F.col("_first") - F.coalesce(F.sum("_rows").over(before), F.lit(0)) - 1)
    starts = sized_broadcast(runs.select(group, "_part", "_first"), config.BROADCAST_MAX_ROWS)
    joined = placed.join(starts, [group, "_part"])
    return joined.select(*df.columns, (F.col("_place") - F.col("_first")).alias(name))


def close_gaps(df: DataFrame, group: str, name: str, block: int = 100_000) -> DataFrame:
    """Number the rows of each ``group`` 1, 2, ... again after some were dropped, in the order of ``name``.

    Rows are numbered within blocks of ``block`` old numbers, each shifted by the rows
    in the blocks before it, so many tasks number a large group.
    """
    rows = df.withColumn("_block", F.floor(F.col(name) / block))
    sizes = rows.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(group, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    place = F.row_number().over(Window.partitionBy(group, "_block").orderBy(name))
    numbered = rows.withColumn(name, place).join(shifts, [group, "_block"])
    return numbered.withColumn(name, F.col(name) + F.col("_shift")).select(*df.columns)
