"""Colocalisation: whether the signals of two studies at a locus come from one variant."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gwasforge import config
from gwasforge.operators.association import is_finite
from gwasforge.operators.filters import significant
from gwasforge.operators.finemap import log_evidence
from gwasforge.operators.intervals import bin_intervals, bin_of, merge_intervals, range_match, sized_broadcast

# Prior chances that a variant causes one trait, and that it causes both.
CAUSES_ONE = 1e-4
CAUSES_BOTH = 1e-5
# Evidence is summed apart for every so many units of its logarithm, so that no sum overflows.
LOG_STEP = 300


def study_loci(studies: DataFrame, threshold: float, flank: int) -> DataFrame:
    """``study_id, chrom, window_start, window_end``: runs of close hits of each study, each with ``flank`` after its end."""
    hits = significant(studies.select("study_id", "chrom", "pos", "pval"), threshold)
    reach = hits.select("study_id", "chrom", F.col("pos").alias("window_start"), (F.col("pos") + flank).alias("window_end"))
    return merge_intervals(reach, ["study_id", "chrom"]).drop("n_merged")


def pair_loci(loci: DataFrame, carriers: DataFrame) -> DataFrame:
    """``study_a, study_b, chrom, locus_start, locus_end``, with the flank still in the end.

    ``carriers`` names the studies that have variants on each chromosome. The loci
    of a pair are those of either study, merged where they are close.
    """
    other = sized_broadcast(carriers.withColumnRenamed("study_id", "other"), config.BROADCAST_MAX_ROWS)
    met = loci.join(other, "chrom").where("study_id != other")
    pairs = met.select(F.least("study_id", "other").alias("study_a"), F.greatest("study_id", "other").alias("study_b"),
                       "chrom", "window_start", "window_end")
    return merge_intervals(pairs, ["study_a", "study_b", "chrom"]).select(
        "study_a", "study_b", "chrom", F.col("window_start").alias("locus_start"), F.col("window_end").alias("locus_end"))


def log_sum(parts: Column, field: str) -> Column:
    """Logarithm of the sum of values given as structs of logarithms."""
    logs = F.transform(parts, lambda part: part[field])
    top = F.array_max(logs)
    return top + F.log(F.aggregate(logs, F.lit(0.0), lambda total, value: total + F.exp(value - top)))


def colocalisation(studies: DataFrame, requested: DataFrame, threshold: float = config.HIT_THRESHOLD,
                   flank: int = config.HIT_FLANK) -> DataFrame:
    """``study_a, study_b, chrom, locus_start, locus_end, n_variants, p_shared, p_distinct``.

    One row per two requested studies and locus with variants that both have
    within ``flank`` of it. A locus is a run of hits of either study without a gap
    over ``flank``. At most one variant per trait is taken to be causal there:
    ``p_shared`` is the probability that it is the same one, ``p_distinct`` that
    there are two. Rows without a finite effect and a positive standard error
    carry no evidence, but their hits still open loci.
    """
    chosen = studies.join(requested.select("study_id").distinct(), "study_id", "left_semi")
    config.shared_dir(studies.sparkSession)
    loci = study_loci(chosen, threshold, flank).checkpoint()
    near = loci.select("chrom", (F.col("window_start") - flank).alias("window_start"), "window_end")
    usable = chosen.where(is_finite("beta") & is_finite("se") & (F.col("se") > 0))
    variants = log_evidence(range_match(usable, near, ["chrom"])).checkpoint()
    pairs = pair_loci(loci, variants.select("study_id", "chrom").distinct())
    # The end of a locus already has its flank.
    spans = pairs.withColumns({"window_start": F.col("locus_start") - flank, "window_end": F.col("locus_end")})
    spans = sized_broadcast(bin_intervals(spans), config.BROADCAST_MAX_ROWS)

    a = variants.select("snpid", "chrom", "pos", F.col("study_id").alias("study_a"), F.col("evidence").alias("a"))
    b = variants.select("snpid", F.col("study_id").alias("study_b"), F.col("evidence").alias("b"))
    shared = a.join(b, "snpid").where("study_a < study_b").withColumn("_bin", bin_of("pos"))
    met = shared.join(spans, ["study_a", "study_b", "chrom", "_bin"]).where("pos between window_start and window_end")

    locus = ["study_a", "study_b", "chrom", "locus_start", "locus_end"]
    steps = {"step_a": F.floor(F.col("a") / LOG_STEP) * LOG_STEP, "step_b": F.floor(F.col("b") / LOG_STEP) * LOG_STEP}
    over_a, over_b = F.col("a") - F.col("step_a"), F.col("b") - F.col("step_b")
    sums = met.withColumns(steps).groupBy(*locus, "step_a", "step_b").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.exp(over_a)).alias("a"), F.sum(F.exp(over_b)).alias("b"),
        F.sum(F.exp(over_a + over_b)).alias("both"))
    part = F.struct((F.log("a") + F.col("step_a")).alias("a"), (F.log("b") + F.col("step_b")).alias("b"),
                    (F.log("both") + F.col("step_a") + F.col("step_b")).alias("both"))
    parts = sums.groupBy(*locus).agg(F.sum("n").alias("n_variants"), F.collect_list(part).alias("parts"))
    logs = parts.select(*locus, "n_variants", *(log_sum(F.col("parts"), name).alias(name) for name in ("a", "b", "both")))

    one, any_two = math.log(CAUSES_ONE), 2 * math.log(CAUSES_ONE)
    top = F.greatest(F.lit(0.0), F.col("a") + one, F.col("b") + one, F.col("a") + F.col("b") + any_two,
                     F.col("both") + math.log(CAUSES_BOTH))
    scaled = logs.withColumn("top", top).withColumns({
        "shared": F.exp(F.col("both") + math.log(CAUSES_BOTH) - F.col("top")),
        "distinct": F.greatest(F.lit(0.0), F.exp(F.col("a") + F.col("b") + any_two - F.col("top"))
                               - F.exp(F.col("both") + any_two - F.col("top"))),
        "single": F.exp(-F.col("top")) + F.exp(F.col("a") + one - F.col("top")) + F.exp(F.col("b") + one - F.col("top")),
    })
    total = F.col("shared") + F.col("distinct") + F.col("single")
    return scaled.select(
        "study_a", "study_b", "chrom", "locus_start", (F.col("locus_end") - flank).alias("locus_end"), "n_variants",
        (F.col("shared") / total).alias("p_shared"), (F.col("distinct") / total).alias("p_distinct"))
