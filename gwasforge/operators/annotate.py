"""Annotation of study rows from the variant index, and the panel selection.

The variant index is a large dimension (hundreds of millions of rows in
practice), so it is never broadcast: annotation is a shuffle join on the
variant key. Every whole-row ``distinct`` that follows keeps ``snpid`` among
its columns, so the join's hash partitioning on ``snpid`` already satisfies
the aggregate and no second shuffle of the study rows happens. Both join
sides are plain shuffles, so adaptive execution can split a hot key (with
``spark.sql.adaptive.forceOptimizeSkewedJoin`` it does so even though the
dedupe then needs its own exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasforge import config
from gwasforge.functions.keys import with_index_key, with_variant_key
from gwasforge.operators.intervals import sized_broadcast
from gwasforge.schemas import ANNOTATION_COLUMNS, STUDY_COLUMNS


def id_lookup(variant_index: DataFrame) -> DataFrame:
    """Key the index and narrow it to ``snpid, chr_id_b37, position_b37, rs_id``.

    One row per index row: twins and repeats that share a key are all kept,
    because annotation must pair a study row with each of them. An index that is
    keyed already (``sources.lookups``) is taken as it is.
    """
    if "snpid" in variant_index.columns:
        return variant_index.select("snpid", "chr_id_b37", "position_b37", "rs_id")
    keyed = with_index_key(variant_index, pair_name=None)
    return keyed.select("snpid", "chr_id_b37", "position_b37", "rs_id")


def resolve_panel(panel: DataFrame, variant_index: DataFrame) -> DataFrame:
    """Panel rsIDs to the variant keys they name: distinct ``rs_id, snpid, chr_id_b37, position_b37``.

    rsIDs compare exactly (no trimming, case kept). One rsID may give
    several keys; ids absent from the index give nothing.
    """
    ids = panel.select("rs_id").distinct()
    lookup = id_lookup(variant_index)
    return lookup.join(ids, "rs_id", "left_semi").select(
        "rs_id", "snpid", "chr_id_b37", "position_b37"
    ).distinct()


def panel_keys(variant_index: DataFrame, panel: DataFrame) -> DataFrame:
    """Distinct variant keys of index rows whose rsID is on the panel (one column, ``snpid``).

    A panel that was resolved to keys before is taken as it is.
    """
    if "snpid" in panel.columns:
        return panel.select("snpid").distinct()
    return resolve_panel(panel, variant_index).select("snpid").distinct()


def panel_flag(keyed: DataFrame, variant_index: DataFrame, panel: DataFrame | None,
               flag: str = "_panel", max_rows: int = config.BROADCAST_MAX_ROWS) -> DataFrame:
    """Add ``flag`` = 1 to rows whose ``snpid`` is that of an index row on the panel (0 everywhere without one).

    The panel's keys (about one per panel entry) are checkpointed, counted and
    broadcast when under ``max_rows``, so the rows are marked where they are.
    Above the bound the keys are joined by a shuffle instead.
    """
    if panel is None:
        return keyed.withColumn(flag, F.lit(0))
    keys = sized_broadcast(panel_keys(variant_index, panel).withColumn("_on", F.lit(1)), max_rows)
    marked = keyed.join(keys, "snpid", "left")
    return marked.withColumn(flag, F.coalesce(F.col("_on"), F.lit(0))).drop("_on")


def annotate(df: DataFrame, lookup: DataFrame, keep_key: bool = False) -> DataFrame:
    """Pair each keyed study row with every index row of equal key; equal pairs once.

    ``df`` must carry ``snpid``. Unindexed rows drop. Output: the study
    columns unchanged (alleles and effects never flipped) plus ``rs_id``,
    ``chr_id_b37``, ``position_b37``, and ``snpid`` when ``keep_key``.
    """
    study_cols = [c for c in df.columns if c != "snpid"]
    extra = [c for c in lookup.columns if c not in ("snpid", *ANNOTATION_COLUMNS)]
    joined = df.join(lookup, "snpid", "inner")
    # snpid stays inside the distinct: the join is hash-partitioned on it, so
    # the dedupe runs in the same stage without another exchange.
    out = joined.select("snpid", *study_cols, *ANNOTATION_COLUMNS, *extra).distinct()
    return out if keep_key else out.drop("snpid")


def on_panel(df: DataFrame, variant_index: DataFrame, panel: DataFrame) -> DataFrame:
    """Keep study rows whose key is that of an index row on the panel; each once."""
    keys = sized_broadcast(panel_keys(variant_index, panel), config.BROADCAST_MAX_ROWS)
    keyed = with_variant_key(df, pair_name=None)
    return keyed.join(keys, "snpid", "left_semi").select(*df.columns).distinct()


def unindexed(df: DataFrame, variant_index: DataFrame) -> DataFrame:
    """Study rows whose key matches no index row, with the key as ``snpid``."""
    keys = id_lookup(variant_index).select("snpid")
    keyed = with_variant_key(df, pair_name=None)
    return keyed.join(keys, "snpid", "left_anti").select(*df.columns, "snpid")


def annotated_studies(studies: DataFrame, variant_index: DataFrame) -> DataFrame:
    """Every study row annotated with each index entry of its key; equal rows once."""
    keyed = with_variant_key(studies.select(*STUDY_COLUMNS), pair_name=None)
    out = annotate(keyed, id_lookup(variant_index))
    return out.select("study_id", "rs_id", *[c for c in STUDY_COLUMNS if c != "study_id"],
                      "chr_id_b37", "position_b37")
