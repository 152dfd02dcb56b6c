"""Mendelian randomisation: the causal effect of one trait on another, from the lead variants of the first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasforge import config
from gwasforge.functions.keys import with_variant_key
from gwasforge.operators.association import turned_effects, two_sided_p
from gwasforge.operators.filters import significant
from gwasforge.operators.intervals import sized_broadcast
from gwasforge.operators.leads import leads_among


def effects_of_hits(studies: DataFrame, threshold: float) -> DataFrame:
    """``study_id, chrom, pos, snpid, pval, effect`` in all studies of the variants that are significant in any.

    A study that gives several different effects for a variant is left out for
    it. Only rows of significant variants are shuffled.
    """
    hits = with_variant_key(significant(studies.select("chrom", "pos", "ref", "alt", "pval"), threshold), pair_name=None)
    keys = sized_broadcast(hits.select("snpid").distinct(), config.BROADCAST_MAX_ROWS)
    rows = turned_effects(studies).join(keys, "snpid", "left_semi")
    each = rows.groupBy("study_id", "chrom", "pos", "snpid").agg(
        F.min(F.when(~F.isnan("pval"), F.col("pval"))).alias("pval"),
        F.min("effect").alias("effect"), F.max("effect").alias("other"))
    return each.where("effect = other").drop("other")


def mendelian_randomisation(studies: DataFrame, threshold: float = config.HIT_THRESHOLD,
                            flank: int = config.HIT_FLANK) -> DataFrame:
    """``exposure, outcome, n_instruments, beta, se, pval`` for every two studies that share an instrument.

    Instruments are the exposure's independent lead variants that the outcome
    has too. Their effect ratios are pooled by inverse variance; the estimate is
    NULL where no instrument has an effect on the exposure.
    """
    config.shared_dir(studies.sparkSession)
    effects = effects_of_hits(studies, threshold).checkpoint()
    leads = leads_among(effects.where(F.col("pval") <= threshold).drop("effect"), flank).select("study_id", "snpid")
    exposures = leads.join(effects, ["study_id", "snpid"]).select(
        "snpid", F.col("study_id").alias("exposure"), F.col("effect.b").alias("x"))
    outcomes = effects.select("snpid", F.col("study_id").alias("outcome"), F.col("effect.b").alias("y"), "effect.se")
    met = outcomes.join(sized_broadcast(exposures, config.BROADCAST_MAX_ROWS), "snpid").where("exposure != outcome")
    x, y, weight = F.col("x"), F.col("y"), 1 / F.col("se") / F.col("se")
    sums = met.groupBy("exposure", "outcome").agg(
        F.count(F.lit(1)).alias("n_instruments"), F.sum(weight * x * y).alias("xy"),
        F.nullif(F.sum(weight * x * x), F.lit(0.0)).alias("xx"))
    found = sums.select("exposure", "outcome", "n_instruments",
                        (F.col("xy") / F.col("xx")).alias("beta"), (1 / F.sqrt("xx")).alias("se"))
    z = F.col("beta") / F.col("se")
    return found.withColumn("pval", F.when(z.isNotNull(), two_sided_p(z)))
