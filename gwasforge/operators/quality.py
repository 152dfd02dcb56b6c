"""Checks of study data before it is exported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasforge import config
from gwasforge.functions.keys import with_index_key, with_variant_key
from gwasforge.operators.association import is_finite
from gwasforge.operators.numbering import number_rows

# Median of the chi-square distribution with one degree of freedom.
CHI_SQUARE_MEDIAN = 0.4549364


def study_quality(studies: DataFrame, variant_index: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per study of ``listed``: its rows, repeated, unindexed and unusable ones, and its inflation.

    ``lambda_gc`` is the exact median of the squared test statistics over that
    of chance. The median is found by rank over range partitions, so no task
    holds all statistics of a study. Studies without rows have zeros and a
    NULL ``lambda_gc``.
    """
    known = with_index_key(variant_index, pair_name=None).select("snpid").distinct().withColumn("indexed", F.lit(1))
    # The join leaves equal rows in one partition, where they are counted without another shuffle.
    marked = with_variant_key(studies, pair_name=None).join(known, "snpid", "left")
    usable = is_finite("beta") & is_finite("se") & (F.col("se") > 0)
    z = F.try_divide("beta", "se")
    config.shared_dir(studies.sparkSession)
    distinct = marked.groupBy(*marked.columns).agg(F.count(F.lit(1)).alias("copies")).select(
        "study_id", "copies",
        F.when(F.col("indexed").isNull(), F.col("copies")).otherwise(0).alias("unindexed"),
        F.when(F.coalesce(F.col("pval").between(0, 1), F.lit(False)), 0).otherwise(F.col("copies")).alias("bad_pval"),
        F.when(usable, z * z).alias("chi_square"),
    ).checkpoint()
    counts = distinct.groupBy("study_id").agg(
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeats"),
        F.sum("unindexed").alias("n_unindexed"),
        F.sum("bad_pval").alias("n_bad_pval"),
        F.count("chi_square").alias("tests"),
    )
    tests = distinct.where("chi_square is not null").select("study_id", "chi_square")
    ranked = number_rows(tests, ["study_id", "chi_square"], "rank", group="study_id")
    middle = ranked.join(counts.select("study_id", "tests"), "study_id").where(
        "rank in (floor((tests + 1) / 2), floor(tests / 2) + 1)"
    )
    inflation = middle.groupBy("study_id").agg((F.avg("chi_square") / CHI_SQUARE_MEDIAN).alias("lambda_gc"))
    report = listed.select("study_id").join(counts, "study_id", "left").join(inflation, "study_id", "left")
    numbers = ("n_rows", "n_repeats", "n_unindexed", "n_bad_pval")
    return report.select("study_id", *(F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in numbers), "lambda_gc")
