"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasforge.config import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage, survives a lost executor, and gives the planner the real
    size of the table, so it broadcasts a join side only when that side is small.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Hash keys that are sent to every executor at the most: 2 million take about 32 MB.
BROADCAST_KEYS = 2_000_000


def key_side(keys: DataFrame) -> DataFrame:
    """A stored table of one 64-bit key column, as a join side: broadcast if it is small, else shuffled."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
