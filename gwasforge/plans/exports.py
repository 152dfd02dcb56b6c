"""The export pipelines: region, slim and wide exports and the gene-proximity table.

Each pipeline is one lazy DataFrame plan over all studies at once; the study
is a column, never a driver loop. The region export's plan is

    study rows --(hit flag: binned range join, broadcast when small)
               --(gene flag: binned range join on merged genes, broadcast when small)
               --(shuffle join on snpid with the keyed index carrying a panel flag)
               --filter(hit OR gene OR panel)--distinct--project

so the study rows are scanned once for the selection (plus one narrow pass
over four columns for the hits) and shuffled once, for the annotation join;
the dedupe reuses that join's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasforge import config
from gwasforge.functions.keys import with_index_key, with_variant_key
from gwasforge.operators.annotate import annotate, id_lookup, panel_flag
from gwasforge.operators.filters import frequency_band, is_hit
from gwasforge.operators.intervals import (
    flag_in_gene, gene_windows, merge_intervals, range_match,
)
from gwasforge.schemas import (
    REGION_COLUMNS, STUDY_COLUMNS, WIDE_COLUMNS, region_columns, slim_columns,
)


def _hit_loci(studies: DataFrame, threshold: float, flank: int) -> DataFrame:
    f = F.lit(int(flank)).cast("bigint")
    windows = studies.where(is_hit(threshold)).select(
        "study_id", "chrom",
        (F.col("pos") - f).alias("window_start"), (F.col("pos") + f).alias("window_end"),
    )
    return merge_intervals(windows, ["study_id", "chrom"])


def hit_flag(rows: DataFrame, hits: DataFrame, flag: str = "_hit",
             threshold: float = config.HIT_THRESHOLD, flank: int = config.HIT_FLANK,
             bin_size: int = config.BIN_SIZE, broadcast: bool | None = None) -> DataFrame:
    """Add ``flag`` = 1 to rows within ``flank`` of a hit among ``hits`` (same study and chromosome)."""
    loci = _hit_loci(hits, threshold, flank)
    return range_match(rows, loci, ["study_id", "chrom"], how="flag", flag=flag,
                       merged=True, bin_size=bin_size, broadcast=broadcast)


def gene_flag(rows: DataFrame, genes: DataFrame | None, flag: str = "_gene",
              flank: int = config.GENE_FLANK, bin_size: int = config.BIN_SIZE,
              broadcast: bool | None = None) -> DataFrame:
    """Add ``flag`` = 1 to rows inside a gene span padded by ``flank`` (0 everywhere without genes)."""
    if genes is None:
        return rows.withColumn(flag, F.lit(0))
    windows = merge_intervals(gene_windows(genes, flank, keep=("chr",)), ["chr"])
    return range_match(rows, windows, ["chr"], row_keys=["chrom"], how="flag", flag=flag,
                       merged=True, bin_size=bin_size, broadcast=broadcast)


def selection_flags(
    studies: DataFrame,
    genes: DataFrame | None,
    threshold: float = config.HIT_THRESHOLD,
    hit_flank: int | None = config.HIT_FLANK,
    gene_flank: int = config.GENE_FLANK,
    bin_size: int = config.BIN_SIZE,
    broadcast: bool | None = None,
    hits: DataFrame | None = None,
) -> DataFrame:
    """Add ``_hit`` (near a same-study hit) and ``_gene`` (in a padded gene) 0/1 flags.

    Hits come from ``studies`` itself unless ``hits`` gives them; ``hit_flank``
    None switches the hit rule off.
    """
    if hit_flank is None:
        out = studies.withColumn("_hit", F.lit(0))
    else:
        out = hit_flag(studies, studies if hits is None else hits, "_hit", threshold, hit_flank,
                       bin_size, broadcast)
    return gene_flag(out, genes, "_gene", gene_flank, bin_size, broadcast)


def select_and_annotate(flagged: DataFrame, lookup: DataFrame, keep_key: bool = False,
                        reasons: bool = False, rule=None) -> DataFrame:
    """Join keyed rows to the lookup, keep those a rule selects by the flags of either, dedupe."""
    rule = rule if rule is not None else (
        (F.col("_hit") == 1) | (F.col("_gene") == 1) | (F.col("_panel") == 1))
    joined = flagged.join(lookup, "snpid", "inner").where(rule)
    why = [(F.col("_hit") == 1).alias("near_hit"), (F.col("_gene") == 1).alias("in_gene"),
           (F.col("_panel") == 1).alias("on_panel")] if reasons else []
    out = joined.select("snpid", *STUDY_COLUMNS, "rs_id", "chr_id_b37", "position_b37", *why).distinct()
    return out if keep_key else out.drop("snpid")


def region_rows(
    studies: DataFrame,
    variant_index: DataFrame,
    genes: DataFrame | None,
    panel: DataFrame | None,
    threshold: float = config.HIT_THRESHOLD,
    hit_flank: int | None = config.HIT_FLANK,
    gene_flank: int = config.GENE_FLANK,
    bin_size: int = config.BIN_SIZE,
    broadcast: bool | None = None,
    keep_key: bool = False,
    reasons: bool = False,
    hits: DataFrame | None = None,
) -> DataFrame:
    """Annotated study rows selected by a hit window, a gene span or the panel.

    A row is selected when (a) a hit (``pval <= threshold``) of the same
    study and chromosome lies within ``hit_flank`` bases, (b) a gene on the
    same chromosome, padded by ``gene_flank``, contains it, or (c) its key is
    that of an index row whose rsID is on ``panel``. ``hit_flank`` None,
    ``genes`` None or ``panel`` None switch a rule off; ``hits`` supplies the
    hit rows when they are not all among ``studies``. Selected rows pair
    with every index row of their key; equal output rows appear once. With
    ``reasons``, boolean columns ``near_hit``, ``in_gene`` and ``on_panel``
    tell which rules selected the row (they depend only on the row, so the
    dedupe is unchanged).
    """
    rows = with_variant_key(studies.select(*STUDY_COLUMNS), pair_name=None)
    flagged = selection_flags(rows, genes, threshold, hit_flank, gene_flank, bin_size, broadcast, hits)
    # All flags belong to the study rows, so rows that no rule selects go before the annotation shuffle.
    flagged = panel_flag(flagged, variant_index, panel)
    return select_and_annotate(flagged, id_lookup(variant_index), keep_key, reasons)


def region_export(
    studies: DataFrame,
    variant_index: DataFrame,
    genes: DataFrame,
    panel: DataFrame | None,
    threshold: float = config.HIT_THRESHOLD,
    hit_flank: int = config.HIT_FLANK,
    gene_flank: int = config.GENE_FLANK,
    bin_size: int = config.BIN_SIZE,
    broadcast: bool | None = None,
) -> DataFrame:
    """The region export: ``study_id`` plus its 13 fields, one row per distinct output row."""
    out = region_rows(studies, variant_index, genes, panel, threshold, hit_flank, gene_flank,
                      bin_size, broadcast)
    return region_columns(out)


def region_selection_reasons(studies: DataFrame, variant_index: DataFrame, genes: DataFrame,
                             panel: DataFrame | None, **rules) -> DataFrame:
    """Region export rows with the rules that selected each: near_hit, in_gene, on_panel."""
    out = region_rows(studies, variant_index, genes, panel, reasons=True, **rules)
    return out.select("study_id", *REGION_COLUMNS, "near_hit", "in_gene", "on_panel")


def panel_only_export(studies: DataFrame, variant_index: DataFrame, panel: DataFrame) -> DataFrame:
    """The region export with only the panel rule."""
    return region_export_rules(studies, variant_index, None, panel, hit_flank=None)


def region_export_rules(studies, variant_index, genes, panel, threshold=config.HIT_THRESHOLD,
                        hit_flank=config.HIT_FLANK, gene_flank=config.GENE_FLANK,
                        bin_size=config.BIN_SIZE, broadcast=None) -> DataFrame:
    """The region export with caller-set rules; any rule can be switched off with None."""
    out = region_rows(studies, variant_index, genes, panel, threshold, hit_flank, gene_flank,
                      bin_size, broadcast)
    return out.select("study_id", *REGION_COLUMNS)


def slim_export(studies: DataFrame, variant_index: DataFrame, lo: float = config.EAF_LOW,
                hi: float = config.EAF_HIGH) -> DataFrame:
    """``study_id, rs_id, pval, n_total`` of indexed rows with ``lo <= eaf <= hi``.

    Pairs are deduplicated on all study and annotation columns before the
    projection, so two alleles of one site that share an rsID still give two
    equal output rows. The band filter is applied before the join (it reads
    only study columns, so this equals filtering after it) and reaches the
    Parquet scan.
    """
    banded = frequency_band(studies.select(*STUDY_COLUMNS), lo, hi)
    keyed = with_variant_key(banded, pair_name=None)
    pairs = annotate(keyed, id_lookup(variant_index), keep_key=True)
    return slim_columns(pairs)


def wide_export(
    studies: DataFrame,
    variant_index: DataFrame,
    genes: DataFrame,
    threshold: float = config.HIT_THRESHOLD,
    hit_flank: int = config.WIDE_FLANK,
    gene_flank: int = config.WIDE_FLANK,
    bin_size: int = config.BIN_SIZE,
    broadcast: bool | None = None,
) -> DataFrame:
    """Every column of rows near a hit or a padded gene, with key and annotation. No panel rule."""
    out = region_rows(studies, variant_index, genes, None, threshold, hit_flank, gene_flank,
                      bin_size, broadcast, keep_key=True)
    return out.select(*WIDE_COLUMNS)


def gene_proximity(variant_index: DataFrame, genes: DataFrame,
                   flank: int = config.PROXIMITY_FLANK, bin_size: int = config.BIN_SIZE,
                   broadcast: bool | None = None) -> DataFrame:
    """Every index row with ``lexa1a2``, ``snpid`` and ``ingene`` (1 within ``flank`` of a gene)."""
    keyed = with_index_key(variant_index)
    return flag_in_gene(keyed, genes, flank, bin_size=bin_size, broadcast=broadcast)


def near_gene_variants(variant_index: DataFrame, genes: DataFrame,
                       flank: int = config.PROXIMITY_FLANK, bin_size: int = config.BIN_SIZE,
                       broadcast: bool | None = None) -> DataFrame:
    """Index rows within ``flank`` of a gene, each once (repeated index rows repeat)."""
    keyed = with_index_key(variant_index, pair_name=None)
    windows = gene_windows(genes, flank, keep=("chr",))
    return range_match(keyed, windows, ["chr"], row_keys=["chr_id"], pos="position",
                       bin_size=bin_size, broadcast=broadcast)


def export_row_counts(catalog: DataFrame, region: DataFrame, slim: DataFrame) -> DataFrame:
    """Rows of the region and slim exports per listed study, zeros included."""
    r = region.groupBy("study_id").agg(F.count(F.lit(1)).alias("region_rows"))
    s = slim.groupBy("study_id").agg(F.count(F.lit(1)).alias("slim_rows"))
    return catalog.select("study_id").join(r, "study_id", "left").join(s, "study_id", "left").select(
        "study_id",
        F.coalesce("region_rows", F.lit(0)).cast("bigint").alias("region_rows"),
        F.coalesce("slim_rows", F.lit(0)).cast("bigint").alias("slim_rows"),
    )
