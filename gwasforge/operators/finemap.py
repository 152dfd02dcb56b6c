"""Credible sets: the variants near a lead that hold the causal one with a given probability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gwasforge import config
from gwasforge.functions.keys import with_variant_key
from gwasforge.operators.association import is_finite
from gwasforge.operators.intervals import bin_intervals, bin_of, sized_broadcast
from gwasforge.operators.leads import independent_leads

# Prior variance of a causal effect.
PRIOR_VARIANCE = 0.04
COVERAGE = 0.95


def log_evidence(studies: DataFrame) -> DataFrame:
    """``study_id, chrom, pos, snpid, evidence``: log of the approximate Bayes factor of each variant, the greatest of its rows."""
    shrink = F.lit(PRIOR_VARIANCE) / (PRIOR_VARIANCE + F.col("se") * F.col("se"))
    z = F.col("beta") / F.col("se")
    rows = with_variant_key(studies, pair_name=None).withColumn("evidence", (F.log1p(-shrink) + shrink * z * z) / 2)
    return rows.groupBy("study_id", "chrom", "pos", "snpid").agg(F.max("evidence").alias("evidence"))


def credible_sets(studies: DataFrame, coverage: float = COVERAGE, threshold: float = config.HIT_THRESHOLD,
                  flank: int = config.HIT_FLANK) -> DataFrame:
    """``study_id, lead_snpid, snpid, posterior``: the smallest set of variants near each lead that reaches ``coverage``.

    Exactly one variant near a lead is taken to be causal, each with equal prior
    chance. Rows without a finite effect and a positive standard error are left
    out. A variant between two leads can belong to the sets of both. Weights are
    compared as logarithms, so the strongest signals do not overflow.
    """
    usable = studies.where(is_finite("beta") & is_finite("se") & (F.col("se") > 0))
    leads = independent_leads(usable, threshold, flank).select(
        "study_id", "chrom", F.col("snpid").alias("lead_snpid"),
        (F.col("pos") - flank).alias("window_start"), (F.col("pos") + flank).alias("window_end"))
    near = sized_broadcast(bin_intervals(leads), config.BROADCAST_MAX_ROWS)
    variants = log_evidence(usable).withColumn("_bin", bin_of("pos"))
    met = variants.join(near, ["study_id", "chrom", "_bin"]).where("pos between window_start and window_end")
    # A window holds the variants of one megabase at the most.
    lead = Window.partitionBy("study_id", "lead_snpid")
    weighed = met.withColumn("weight", F.exp(F.col("evidence") - F.max("evidence").over(lead)))
    ranked = weighed.withColumn("posterior", F.col("weight") / F.sum("weight").over(lead))
    before = lead.orderBy(F.desc("evidence"), "snpid").rowsBetween(Window.unboundedPreceding, -1)
    held = ranked.withColumn("before", F.coalesce(F.sum("posterior").over(before), F.lit(0.0)))
    return held.where(F.col("before") < coverage).select("study_id", "lead_snpid", "snpid", "posterior")
