"""Analyses over the rows of many studies: lookups, pooling, gene scores and regression input.

``alt`` is the effect allele of a study row. Where studies are compared, effects
are turned to one allele per variant: the greater of the two by code point.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gwasforge import config
from gwasforge.functions.keys import with_index_key, with_variant_key
from gwasforge.operators.annotate import resolve_panel
from gwasforge.operators.filters import frequency_band, significant
from gwasforge.operators.intervals import bin_intervals, bin_of, gene_windows, sized_broadcast


def is_finite(column: str) -> Column:
    """Neither NULL, NaN nor infinite."""
    return F.abs(column) < F.lit(math.inf)


def common_allele() -> Column:
    """The allele that effects are turned to."""
    return F.greatest(F.upper("ref"), F.upper("alt"))


def cross_study_lookup(studies: DataFrame, threshold: float = config.HIT_THRESHOLD) -> DataFrame:
    """Every row, in any study, of a variant that is significant in some study; equal rows once.

    ``beta`` and ``eaf`` refer to ``effect_allele``; ``n_hit_studies`` counts the
    studies in which the variant is significant.
    """
    hits = with_variant_key(significant(studies, threshold), pair_name=None)
    counts = hits.groupBy("snpid").agg(F.count_distinct("study_id").alias("n_hit_studies"))
    rows = with_variant_key(studies, pair_name=None).join(sized_broadcast(counts, config.BROADCAST_MAX_ROWS), "snpid")
    same = F.upper("alt") == common_allele()
    return rows.select(
        "snpid", "study_id", common_allele().alias("effect_allele"),
        F.when(same, F.col("beta")).otherwise(-F.col("beta")).alias("beta"), "se", "pval",
        F.when(same, F.col("eaf")).otherwise(1 - F.col("eaf")).alias("eaf"), "n_hit_studies",
    ).distinct()


@F.pandas_udf(DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Probability of a standard normal value at least as far from 0; exact in the far tails."""
    return z.map(lambda value: math.erfc(abs(value) / math.sqrt(2)))


def turned_effects(studies: DataFrame) -> DataFrame:
    """Study rows with ``snpid`` and ``effect``, a struct of the effect ``b`` on the common allele and its ``se``.

    Rows without a finite effect and a positive, finite standard error are left out.
    """
    usable = studies.where(is_finite("beta") & is_finite("se") & (F.col("se") > 0))
    # Adding 0 makes a negative zero equal to zero.
    turned = F.when(F.upper("alt") == common_allele(), F.col("beta")).otherwise(-F.col("beta")) + F.lit(0.0)
    return with_variant_key(usable, pair_name=None).withColumn("effect", F.struct(turned.alias("b"), "se"))


def meta_analysis(studies: DataFrame, requested: DataFrame) -> DataFrame:
    """Fixed-effect pooling of the requested studies, one row per variant.

    Rows without a finite effect and a positive, finite standard error are left
    out, and so is a study that gives several different effects for a variant.
    """
    effects = turned_effects(studies.join(requested.select("study_id").distinct(), "study_id", "left_semi")).select(
        "study_id", "snpid", common_allele().alias("effect_allele"), "effect")
    each = effects.groupBy("snpid", "effect_allele", "study_id").agg(
        F.min("effect").alias("effect"), F.max("effect").alias("other")).where("effect = other")
    weight = 1 / (F.col("effect.se") * F.col("effect.se"))
    pooled = each.groupBy("snpid", "effect_allele").agg(
        F.count(F.lit(1)).alias("n_studies"),
        (F.sum(weight * F.col("effect.b")) / F.sum(weight)).alias("beta"),
        (1 / F.sqrt(F.sum(weight))).alias("se"),
    )
    return pooled.withColumn("pval", two_sided_p(F.col("beta") / F.col("se")))


def gene_association(studies: DataFrame, variant_index: DataFrame, genes: DataFrame) -> DataFrame:
    """Per study and gene: the indexed variants inside it, the strongest, and its p-value times their number.

    Variants need an allele frequency in the export band and an rsID. Repeated
    rows of a variant count once, with their lowest p-value.
    """
    usable = with_variant_key(frequency_band(studies).where(F.col("pval").between(0, 1)), pair_name=None)
    lowest = usable.groupBy("snpid", "study_id", "chrom", "pos").agg(F.min("pval").alias("pval"))
    indexed = with_index_key(variant_index.where("rs_id is not null"), pair_name=None).select("snpid")
    variants = lowest.join(indexed, "snpid", "left_semi").withColumn("_bin", bin_of("pos"))
    spans = gene_windows(genes.where(F.col("start") <= F.col("end")), keep=("gene_id", "gene_name", F.col("chr").alias("chrom")))
    binned = sized_broadcast(bin_intervals(spans), config.BROADCAST_MAX_ROWS)
    inside = variants.join(binned, ["chrom", "_bin"]).where(F.col("pos").between(F.col("window_start"), F.col("window_end")))
    scored = inside.groupBy("study_id", "gene_id", "gene_name").agg(
        F.count(F.lit(1)).alias("n_variants"), F.min(F.struct("pval", "snpid")).alias("top"))
    return scored.select(
        "study_id", "gene_id", "gene_name", "n_variants", F.col("top.pval").alias("min_pval"),
        F.col("top.snpid").alias("top_snpid"), F.least(F.lit(1.0), F.col("n_variants") * F.col("top.pval")).alias("gene_pval"))


def ld_score_input(studies: DataFrame, variant_index: DataFrame, panel: DataFrame) -> DataFrame:
    """Panel variants of each study as ``study_id, rs_id, a1, a2, z, n``, one row per rsID.

    Only single-letter variants whose alleles differ on both strands are kept.
    An rsID with different results in a study is left out of that study.
    """
    a1, a2 = F.upper("alt"), F.upper("ref")
    plain = F.concat(a1, a2).isin("AC", "AG", "CA", "CT", "GA", "GT", "TC", "TG") & (F.length("alt") == 1)
    usable = studies.where(plain & is_finite("beta") & is_finite("se") & (F.col("se") > 0) & F.col("n_total").isNotNull())
    ids = sized_broadcast(resolve_panel(panel, variant_index).select("rs_id", "snpid").distinct(), config.BROADCAST_MAX_ROWS)
    z = F.col("beta") / F.col("se") + F.lit(0.0)
    result = F.struct(a1.alias("a1"), a2.alias("a2"), z.alias("z"), F.col("n_total").alias("n"))
    found = with_variant_key(usable, pair_name=None).join(ids, "snpid").select("study_id", "rs_id", result.alias("result"))
    each = found.groupBy("study_id", "rs_id").agg(F.min("result").alias("result"), F.max("result").alias("other"))
    return each.where("result = other").select("study_id", "rs_id", "result.*")


def split_deliveries(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The newest sound delivery of each study, and all faulty ones, both as ``study_id, delivered_at``.

    A delivery is faulty when any of its rows lacks an allele.
    """
    faulty = F.max(F.col("ref").isNull() | F.col("alt").isNull())
    each = deliveries.groupBy("study_id", "delivered_at").agg(faulty.alias("faulty"))
    newest = each.where("not faulty").groupBy("study_id").agg(F.max("delivered_at").alias("delivered_at"))
    return newest, each.where("faulty").drop("faulty")


def redelivered(studies: DataFrame, deliveries: DataFrame, newest: DataFrame) -> DataFrame:
    """Study rows in which the ``newest`` delivery of a study replaces all its earlier rows."""
    kept = studies.join(newest, "study_id", "left_anti")
    fresh = deliveries.join(newest, ["study_id", "delivered_at"], "left_semi")
    return kept.unionByName(fresh.select(*studies.columns))


def redelivery_changes(current: DataFrame, deliveries: DataFrame, newest: DataFrame,
                       threshold: float = config.HIT_THRESHOLD) -> DataFrame:
    """What each study's ``newest`` delivery changes: variants added, removed and altered, hits gained and lost.

    A variant is altered if its distinct rows differ in any column; repeated rows
    and row order change nothing. All rows of a variant meet in one shuffle.
    """
    old = current.join(newest.select("study_id"), "study_id", "left_semi")
    new = redelivered(current.limit(0), deliveries, newest)
    sides = [rows.select(*current.columns, F.lit(side).alias("side")) for side, rows in (("old", old), ("new", new))]
    keyed = with_variant_key(sides[0].unionByName(sides[1]), pair_name=None).repartition("study_id", "snpid")
    rows = keyed.groupBy("snpid", *current.columns).agg(*(F.bool_or(F.col("side") == side).alias(side) for side in ("old", "new")))
    hit = F.coalesce(F.col("pval") <= threshold, F.lit(False))
    variants = rows.groupBy("study_id", "snpid").agg(
        F.bool_or("old").alias("old"), F.bool_or("new").alias("new"), F.bool_or(F.col("old") != F.col("new")).alias("differs"),
        F.bool_or(F.col("old") & hit).alias("old_hit"), F.bool_or(F.col("new") & hit).alias("new_hit"))
    counts = variants.groupBy("study_id").agg(
        F.count_if(~F.col("old")).alias("n_added"), F.count_if(~F.col("new")).alias("n_removed"),
        F.count_if(F.col("old") & F.col("new") & F.col("differs")).alias("n_changed"),
        F.count_if(F.col("new_hit") & ~F.col("old_hit")).alias("n_hits_gained"),
        F.count_if(F.col("old_hit") & ~F.col("new_hit")).alias("n_hits_lost"))
    names = [name for name in counts.columns if name != "study_id"]
    return newest.join(counts, "study_id").select("study_id", "delivered_at", *names)
