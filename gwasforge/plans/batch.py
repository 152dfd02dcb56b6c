"""Multi-study runs: choose studies, export them in one job, commit and record each.

A run takes the studies to export as a DataFrame of ids (a listing slice, a
manifest, or the pending studies), restricts the study rows to them, runs an
export pipeline over all of them at once and writes one folder per study with
one partitioned write. Each study is committed with its own ``_SUCCESS``
marker after its data, then recorded in a completion table, so a stopped run
resumes by skipping exactly the recorded or committed studies.

Only study ids and per-study row counts reach the driver; the rows stay on
the executors.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasforge import config
from gwasforge.sources import catalog, sinks

Pipeline = Callable[[DataFrame], DataFrame]
# Study rows: one table of all studies, or a reader that opens only the studies it is given.
Studies = DataFrame | Callable[[list[str]], DataFrame]


def requested_ids(selected: DataFrame) -> list[str]:
    """The ids of the studies a run covers (metadata: one string per study)."""
    return sorted(r.study_id for r in selected.select("study_id").distinct().collect())


# Up to this many ids go into the scan as an IN filter; longer lists are joined.
MAX_IN_LIST = 5000


def restrict(studies: Studies, ids: list[str]) -> DataFrame:
    """Study rows of the given studies; a reader opens no others.

    A batch's id list (1,000 by default) is pushed into the scan as an IN
    filter; a longer list is a semi-join with a broadcast id table, which is
    one row per requested study and so bounded by the catalog.
    """
    if callable(studies):
        return studies(ids)
    if len(ids) <= MAX_IN_LIST:
        return studies.where(F.col("study_id").isin(ids))
    spark = studies.sparkSession
    wanted = spark.createDataFrame([(i,) for i in ids], "study_id STRING")
    if len(ids) <= config.BROADCAST_MAX_ROWS:
        wanted = F.broadcast(wanted)
    return studies.join(wanted, "study_id", "left_semi")


def _with_zeros(spark: SparkSession, counts: DataFrame, ids: list[str]) -> DataFrame:
    every = spark.createDataFrame([(i,) for i in ids], "study_id STRING")
    return every.join(counts, "study_id", "left").select(
        "study_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


class BatchResult(NamedTuple):
    """What a run wrote: per-study counts, the rows (read from a checkpoint) and the root."""

    counts: DataFrame
    rows: DataFrame
    root: str


def run_batch(
    studies: Studies,
    selected: DataFrame,
    pipeline: Pipeline,
    out_root: str,
    mode: str = "error",
    sep: str = ",",
    completion_table: str | None = None,
) -> BatchResult:
    """Export the ``selected`` studies with ``pipeline`` and commit each under ``out_root``.

    ``pipeline`` maps study rows to export rows (``study_id`` first). The
    rows are checkpointed to the shared folder once: the per-study counts,
    the write and the returned ``rows`` all read that materialised result,
    so the joins run once and a lost executor does not recompute them.
    Knowing which studies have rows now lets "replace" overwrite a study
    that became empty. Counts are ``study_id, n_rows`` for every selected
    study, zeros included. With ``completion_table``, one record per study is
    appended after its data committed.
    """
    spark = selected.sparkSession
    ids = requested_ids(selected)
    if not ids:
        empty = pipeline(restrict(studies, []))
        return BatchResult(spark.createDataFrame([], "study_id STRING, n_rows BIGINT"), empty, out_root)
    if mode == "error":
        # Before any row is read.
        sinks.refuse_written(spark, out_root, ids)
    config.shared_dir(spark)
    rows = pipeline(restrict(studies, ids)).checkpoint(eager=True)
    per_study = rows.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_rows")).collect()
    counts = _with_zeros(spark, spark.createDataFrame(per_study, "study_id STRING, n_rows BIGINT"), ids)
    sinks.write_studies(rows, out_root, ids, sep=sep, mode=mode,
                        nonempty={r.study_id for r in per_study if r.n_rows > 0})
    if completion_table:
        sinks.record_completion(spark, completion_table, counts, uuid.uuid4().hex)
    return BatchResult(counts, rows, out_root)


def finished_ids(export_listing: DataFrame | None, export_root: str | None,
                 completion_table: str | None) -> DataFrame:
    """Studies finished by an earlier run: committed in a listing or recorded as done."""
    spark = None
    parts = []
    if export_listing is not None:
        parts.append(catalog.finished_studies(export_listing, export_root).select("study_id"))
        spark = export_listing.sparkSession
    if completion_table:
        spark = spark or SparkSession.getActiveSession()
        parts.append(sinks.completed_studies(spark, completion_table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def resume(
    studies: Studies,
    study_catalog: DataFrame,
    pipeline: Pipeline,
    out_root: str,
    completion_table: str,
    export_listing: DataFrame | None = None,
    export_root: str | None = None,
    sep: str = ",",
    limit: int | None = None,
) -> BatchResult:
    """Export every listed study not yet finished; half-written ones are replaced.

    Finished means committed under the listed export root or recorded in the
    completion table. ``limit`` caps how many pending studies this call takes
    (a round of a larger run); the others stay pending for the next call.
    Returns what ``run_batch`` wrote for the studies exported now.
    """
    done = finished_ids(export_listing, export_root, completion_table)
    pending = catalog.pending_studies(study_catalog, done)
    if limit is not None:
        pending = pending.orderBy("path").limit(int(limit))
    return run_batch(studies, pending, pipeline, out_root, mode="replace", sep=sep,
                     completion_table=completion_table)


def export_until_done(
    studies: Studies,
    study_catalog: DataFrame,
    pipeline: Pipeline,
    out_root: str,
    completion_table: str,
    export_listing: DataFrame | None = None,
    export_root: str | None = None,
    round_size: int = config.BATCH_SIZE,
) -> DataFrame:
    """Repeat ``resume`` in rounds of at most ``round_size`` studies until none is pending.

    Returns ``study_id, n_rows, round`` for every study exported in any round.
    """
    spark = study_catalog.sparkSession
    results = []
    for rnd in itertools.count(1):
        done = resume(studies, study_catalog, pipeline, out_root, completion_table,
                      export_listing, export_root, limit=round_size)
        got = done.counts.collect()
        if not got:
            break
        results.extend((r.study_id, r.n_rows, rnd) for r in got)
    return spark.createDataFrame(results, "study_id STRING, n_rows BIGINT, round INT")
