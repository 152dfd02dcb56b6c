"""The study catalog: which studies exist, which are exported, which are pending.

Everything starts from an object listing (``path, modification_time,
length``), as a store's listing or ``list_objects`` gives it. Study datasets
are ``<raw root><id>.parquet/``; exports are ``<export root><id>/`` or
``<export root>study_id=<id>/``. A study is finished only when its export
folder holds a ``_SUCCESS`` marker; a folder without it is half-written.

These tables have one row per object or per study, so they are small next to
the study rows; all the work is still DataFrame aggregation and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasforge import config
from gwasforge.operators.numbering import number_rows
from gwasforge.functions.paths import (
    export_layout, export_study_id, first_segment, is_folder_member, raw_study_id,
    study_path, under_root, with_slash,
)


def object_study_ids(raw_listing: DataFrame | None, raw_root: str | None,
                     export_listing: DataFrame | None = None,
                     export_root: str | None = None) -> DataFrame:
    """The study each listed object belongs to: ``source, path, study_id``.

    ``source`` is ``raw`` or ``export``. The roots themselves are left out;
    objects deeper in a folder, markers and ``_temporary`` ones included,
    name their folder's study.
    """
    parts = []
    if raw_listing is not None:
        parts.append(raw_listing.where(under_root("path", raw_root)).select(
            F.lit("raw").alias("source"), "path",
            F.regexp_replace(first_segment("path", raw_root), r"\.parquet$", "").alias("study_id"),
        ))
    if export_listing is not None:
        parts.append(export_listing.where(under_root("path", export_root)).select(
            F.lit("export").alias("source"), "path",
            export_study_id("path", export_root).alias("study_id"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def discover_studies(raw_listing: DataFrame, raw_root: str) -> DataFrame:
    """One row per study dataset under the raw root.

    Columns: study_id (text), path (``<root><id>.parquet/``), n_objects and
    has_success (whether ``<folder>_SUCCESS`` exists). A dataset without a
    marker or holding only ``_temporary`` objects still counts.
    """
    root = with_slash(raw_root)
    seg = first_segment("path", root)
    objs = raw_listing.where(under_root("path", root) & seg.endswith(".parquet")).select(
        raw_study_id("path", root).alias("study_id"),
        F.col("path"),
        seg.alias("_seg"),
    ).where(F.col("study_id").isNotNull())
    marker = F.concat(F.lit(root), F.col("_seg"), F.lit("/_SUCCESS"))
    return objs.groupBy("study_id", "_seg").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.max((F.col("path") == marker).cast("int")).alias("_ok"),
    ).select(
        "study_id",
        F.concat(F.lit(root), F.col("_seg"), F.lit("/")).alias("path"),
        "n_objects",
        (F.col("_ok") == 1).alias("has_success"),
    )


def finished_studies(export_listing: DataFrame, export_root: str) -> DataFrame:
    """Studies whose export committed: ``study_id, layout``.

    A study is finished when ``<root><id>/_SUCCESS`` or
    ``<root>study_id=<id>/_SUCCESS`` exists. ``layout`` is ``plain`` or
    ``keyed``; ``plain`` wins when both exist.
    """
    root = with_slash(export_root)
    seg = first_segment("path", root)
    markers = export_listing.where(
        F.col("path") == F.concat(F.lit(root), seg, F.lit("/_SUCCESS"))
    ).select(export_study_id("path", root).alias("study_id"),
             export_layout("path", root).alias("layout"))
    # "plain" sorts after "keyed", so the greatest layout prefers plain folders.
    return markers.groupBy("study_id").agg(F.max("layout").alias("layout"))


def half_written_exports(export_listing: DataFrame, export_root: str) -> DataFrame:
    """Export folders holding objects but no ``_SUCCESS``: runs that stopped.

    Columns: folder, study_id, n_objects (``_temporary`` ones included),
    last_modified.
    """
    root = with_slash(export_root)
    seg = first_segment("path", root)
    objs = export_listing.where(is_folder_member("path", root)).select(
        seg.alias("_seg"), "path", "modification_time",
        export_study_id("path", root).alias("study_id"),
    )
    per_folder = objs.groupBy("_seg", "study_id").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.max("modification_time").alias("last_modified"),
        F.max((F.col("path") == F.concat(F.lit(root), F.col("_seg"), F.lit("/_SUCCESS")))
              .cast("int")).alias("_ok"),
    )
    return per_folder.where(F.col("_ok") == 0).select(
        F.concat(F.lit(root), F.col("_seg"), F.lit("/")).alias("folder"),
        "study_id", "n_objects", "last_modified",
    )


def superseded_folders(export_listing: DataFrame, export_root: str, commits: DataFrame) -> DataFrame:
    """Export folders that a later export of their study replaced: ``folder, study_id, n_objects, n_bytes``.

    ``commits`` has the valid ``folder`` of each ``study_id`` (``sinks.commit_records``).
    No reader of this library opens the folders listed here; whoever owns the root
    can remove them.
    """
    root = with_slash(export_root)
    objects = export_listing.where(is_folder_member("path", root)).select(
        export_study_id("path", root).alias("study_id"), first_segment("path", root).alias("_seg"), "length")
    valid = commits.select("study_id", F.col("folder").alias("_valid"))
    old = objects.join(valid, "study_id").where(F.col("_seg") != F.col("_valid"))
    return old.groupBy(F.concat(F.lit(root), F.col("_seg"), F.lit("/")).alias("folder"), "study_id").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("length").alias("n_bytes"))


def pending_studies(catalog: DataFrame, finished: DataFrame) -> DataFrame:
    """Listed studies without a committed export; half-written ones included."""
    return catalog.join(finished.select("study_id"), "study_id", "left_anti")


def study_batches(catalog: DataFrame, batch_size: int = config.BATCH_SIZE) -> DataFrame:
    """Number studies by dataset path (code-point order) from 1 and cut batches.

    Columns: study_id, path, position, batch = (position - 1) div batch_size + 1.
    """
    numbered = number_rows(catalog.select("study_id", "path"), ["path"], "position")
    return numbered.withColumn(
        "batch", (F.floor((F.col("position") - 1) / F.lit(int(batch_size))) + 1).cast("int")
    )


def study_slice(catalog: DataFrame, start: int = 1, stop: int | None = None) -> DataFrame:
    """Studies at listing positions ``start <= p < stop`` (``stop`` None: no end)."""
    numbered = study_batches(catalog)
    cond = F.col("position") >= int(start)
    if stop is not None:
        cond = cond & (F.col("position") < int(stop))
    return numbered.where(cond).join(catalog, ["study_id", "path"]).select(*catalog.columns, "position")


def manifest_unknown_ids(manifest_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct manifest values naming no listed study, with their line counts."""
    counts = manifest_lines.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_entries"))
    return counts.join(catalog.select("study_id"), "study_id", "left_anti")


def select_studies(catalog: DataFrame, manifest: DataFrame) -> DataFrame:
    """The catalog restricted to the manifest's studies, compared exactly as text.

    Raises ``ValueError`` naming the unknown ids before anything is read or
    written. Only those ids (manifest lines, usually none) reach the driver.
    """
    unknown = sorted(r.study_id for r in manifest_unknown_ids(manifest, catalog).collect())
    if unknown:
        shown = ", ".join(repr(i) for i in unknown[:20])
        more = f" and {len(unknown) - 20} more" if len(unknown) > 20 else ""
        raise ValueError(f"manifest names {len(unknown)} studies that are not listed: {shown}{more}")
    return catalog.join(manifest.select("study_id").distinct(), "study_id", "left_semi")


def study_paths(catalog: DataFrame, raw_root: str) -> DataFrame:
    """``study_id, path`` of each catalog study's dataset folder."""
    return catalog.select("study_id", study_path(raw_root, "study_id").alias("path"))
