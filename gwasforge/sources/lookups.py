"""Lookup tables prepared once and shared by all rounds and restarts of an export run.

The variant index is keyed, hashed into buckets by variant key and sorted there.
A join on the key then shuffles only the study rows; the index is read where it
lies. The panel's variant keys are resolved once as well.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gwasforge.functions.paths import with_slash
from gwasforge.operators.annotate import id_lookup, panel_keys
from gwasforge.sources.sinks import hadoop_fs, path_exists

# Index rows that one bucket should hold; a row takes about 50 bytes.
BUCKET_ROWS = 4_000_000


class Lookups(NamedTuple):
    """The keyed index and the panel's keys, in the form that every export takes."""

    index: DataFrame
    panel: DataFrame | None


def bucket_count(index: DataFrame) -> int:
    """Buckets for an index: at least as many as a shuffle has partitions, or Spark would shuffle the index too."""
    least = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-index.count() // BUCKET_ROWS))


def store_index(variant_index: DataFrame, folder: str) -> DataFrame:
    """Write the keyed index under ``folder``, bucketed and sorted by ``snpid``, and open it.

    A folder inside names the number of buckets. Its ``_SUCCESS`` marker comes
    last, so an index that a stopped run left half-written is never opened.
    """
    buckets = bucket_count(variant_index)
    path = f"{with_slash(folder)}{buckets}-{uuid.uuid4().hex[:12]}"
    rows = id_lookup(variant_index).repartition(buckets, "snpid")
    writer = rows.write.bucketBy(buckets, "snpid").sortBy("snpid").option("path", path)
    writer.saveAsTable(table_name(path))
    return variant_index.sparkSession.table(table_name(path))


def table_name(path: str) -> str:
    return "variant_index_" + path.rstrip("/").rsplit("-", 1)[1]


def open_index(spark: SparkSession, folder: str) -> DataFrame | None:
    """The index stored under ``folder``, also by an earlier session; None if there is none."""
    fs, pattern = hadoop_fs(spark, f"{with_slash(folder)}*/_SUCCESS")
    found = sorted(marker.getPath().getParent().toString() for marker in fs.globStatus(pattern) or [])
    if not found:
        return None
    path, name = found[0], table_name(found[0])
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in spark.read.parquet(path).schema)
        buckets = int(path.rsplit("/", 1)[1].split("-")[0])
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (snpid) SORTED BY (snpid) "
                  f"INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(name)


def prepared_lookups(folder: str, variant_index: DataFrame, panel: DataFrame | None = None) -> Lookups:
    """The lookups stored under ``folder``; those that are missing are built and stored first.

    Use one folder per version of the index and the panel.
    """
    spark, root = variant_index.sparkSession, with_slash(folder)
    index = open_index(spark, root + "index")
    if index is None:
        index = store_index(variant_index, root + "index")
    if panel is None:
        return Lookups(index, None)
    if not path_exists(spark, f"{root}panel/_SUCCESS"):
        # Left by a run that stopped, a folder without the marker gets more files; keys are read as a set.
        panel_keys(variant_index, panel).write.mode("append").parquet(root + "panel")
    return Lookups(index, spark.read.parquet(root + "panel"))
