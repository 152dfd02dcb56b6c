"""Per-study and per-key summaries.

All are hash aggregates with a partial (map-side) step, so only one small
row per group and partition crosses the shuffle, however skewed the studies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasforge import config
from gwasforge.functions.keys import variant_key, with_index_key
from gwasforge.operators.annotate import panel_keys
from gwasforge.operators.filters import is_hit
from gwasforge.operators.intervals import sized_broadcast


def hit_counts(df: DataFrame, threshold: float = config.HIT_THRESHOLD) -> DataFrame:
    """Rows and hits of every study, keeping studies without hits (``n_hits`` 0)."""
    return df.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(is_hit(threshold), F.lit(False))).cast("bigint").alias("n_hits"),
    )


def gene_chromosomes(genes: DataFrame) -> DataFrame:
    """Chromosome names that carry genes, exact text, with their gene counts."""
    return genes.groupBy("chr").agg(F.count(F.lit(1)).alias("n_genes"))


def shared_index_keys(variant_index: DataFrame) -> DataFrame:
    """Variant keys held by two or more index rows, where annotation multiplies rows."""
    keyed = with_index_key(variant_index, pair_name=None)
    return keyed.groupBy("snpid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("rs_id").alias("n_rs_ids"),
    ).where(F.col("n_rows") >= 2)


def study_sizes_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximately distinct variant keys per study.

    ``approx_count_distinct`` is a HyperLogLog++ sketch merged across
    partitions: it never gathers a study's keys in one place, so the biobank
    study costs the same per row as any other. ``rsd`` 0.01 keeps the
    estimate well inside 5% of the exact count.
    """
    key = variant_key("chrom", "pos", "ref", "alt")
    return df.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(key, rsd).cast("bigint").alias("n_variants_approx"),
    )


def panel_coverage(studies: DataFrame, variant_index: DataFrame, panel: DataFrame,
                   catalog: DataFrame) -> DataFrame:
    """How much of the panel each listed study carries.

    Columns: study_id, panel_keys_carried (distinct panel variant keys among
    the study's rows), panel_keys (distinct keys the panel resolves to in the
    index). The panel's keys are a bounded set (about one per panel entry),
    broadcast under a counted bound; per-study distinct counts are exact
    aggregates over (study, key) pairs.
    """
    keys = sized_broadcast(panel_keys(variant_index, panel), config.BROADCAST_MAX_ROWS)
    n_keys = keys.count()
    keyed = studies.select("study_id", variant_key("chrom", "pos", "ref", "alt").alias("snpid"))
    carried = keyed.join(keys, "snpid", "left_semi").groupBy("study_id").agg(
        F.count_distinct("snpid").alias("panel_keys_carried")
    )
    return catalog.select("study_id").join(carried, "study_id", "left").select(
        "study_id",
        F.coalesce("panel_keys_carried", F.lit(0)).cast("bigint").alias("panel_keys_carried"),
        F.lit(n_keys).cast("bigint").alias("panel_keys"),
    )
