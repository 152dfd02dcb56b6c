"""Independent lead variants: the strongest hit of each neighbourhood, with the nearest gene."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gwasforge import config
from gwasforge.functions.keys import with_variant_key
from gwasforge.operators.filters import significant


def strongest_apart(hits: pd.DataFrame, flank: int) -> pd.DataFrame:
    """The hits left when the strongest takes all within ``flank``, then the strongest of the rest, and so on."""
    hits = hits.sort_values("pos", ignore_index=True)
    pos = hits["pos"].to_numpy()
    first, last = np.searchsorted(pos, pos - flank, "left"), np.searchsorted(pos, pos + flank, "right")
    free, leads, taken = np.ones(len(hits), bool), [], []
    for i in hits.sort_values(["pval", "pos", "snpid"]).index:
        if free[i]:
            leads.append(i)
            taken.append(int(free[first[i] : last[i]].sum()))
            free[first[i] : last[i]] = False
    return hits.iloc[leads].assign(n_hits=taken)


def independent_leads(studies: DataFrame, threshold: float = config.HIT_THRESHOLD,
                      flank: int = config.HIT_FLANK) -> DataFrame:
    """``study_id, chrom, pos, snpid, pval, n_hits``: one row per neighbourhood of hits; rows of one variant count as one hit."""
    rows = significant(studies.select("study_id", "chrom", "pos", "ref", "alt", "pval"), threshold)
    hits = with_variant_key(rows, pair_name=None).groupBy("study_id", "chrom", "pos", "snpid").agg(F.min("pval").alias("pval"))
    return leads_among(hits, flank)


def leads_among(hits: DataFrame, flank: int = config.HIT_FLANK) -> DataFrame:
    """The leads of ``study_id, chrom, pos, snpid, pval``, which has one row per study and variant.

    Hits further apart than ``flank`` never touch each other, so each run of
    close hits is worked on by itself; it holds at most the variants of one chromosome.
    """
    along = Window.partitionBy("study_id", "chrom").orderBy("pos")
    apart = F.coalesce(F.col("pos") - F.lag("pos").over(along) > flank, F.lit(True))
    runs = hits.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(along))
    return runs.select("study_id", "chrom", "pos", "snpid", "pval", "run").groupBy("study_id", "chrom", "run").applyInPandas(
        lambda run: strongest_apart(run, flank).drop(columns="run"),
        "study_id string, chrom string, pos long, snpid string, pval double, n_hits long",
    )


def with_nearest_gene(rows: DataFrame, genes: DataFrame) -> DataFrame:
    """Add ``gene_id`` and ``gene_distance`` of the closest gene, the lesser id on ties; NULL without genes.

    The genes of a chromosome travel as one array, so no pair of a row and a gene is written out.
    """
    spans = genes.groupBy(F.col("chr").alias("chrom")).agg(F.collect_list(F.struct("start", "end", "gene_id")).alias("spans"))
    nearest = F.array_min(F.transform("spans", lambda gene: F.struct(
        F.greatest(F.lit(0).cast("long"), gene["start"] - F.col("pos"), F.col("pos") - gene["end"]).alias("distance"),
        gene["gene_id"].alias("gene_id"),
    )))
    found = rows.join(spans, "chrom", "left").withColumn("nearest", nearest)
    return found.select(*rows.columns, F.col("nearest.gene_id"), F.col("nearest.distance").alias("gene_distance"))
