"""Genomic intervals and the range joins built on them.

A plain range join (``chrom = chr AND pos BETWEEN lo AND hi``) is planned by
Spark as an equi-join on the chromosome alone: two dozen keys, every row
tested against every interval of its chromosome. Here every range join is

1. **merged**: overlapping or touching intervals of a key collapse into
   disjoint ones, so a position falls in at most one;
2. **binned**: each merged interval is exploded over the fixed-width position
   bins it touches;
3. **equi-joined** on the key columns plus the bin, then tested with
   ``BETWEEN``.

Because merged intervals are disjoint and a position has one bin, a row
matches at most one interval: a left join yields a 0/1 flag with no
duplicates, and a semi join keeps each row once. The interval side is
broadcast only when its counted size is under a bound; otherwise both sides
shuffle on ``(keys, bin)``, which spreads even a study holding a third of all
rows over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwasforge import config
from gwasforge.operators.filters import is_hit


def hit_windows(df: DataFrame, threshold: float = config.HIT_THRESHOLD,
                flank: int = config.HIT_FLANK) -> DataFrame:
    """One closed window ``[pos - flank, pos + flank]`` per distinct hit position.

    Columns: study_id, chrom, pos, window_start, window_end. Starts are not
    clamped and may be zero or negative.
    """
    hits = df.where(is_hit(threshold)).select("study_id", "chrom", "pos").distinct()
    f = F.lit(int(flank)).cast("bigint")
    return hits.select(
        "study_id", "chrom", "pos",
        (F.col("pos") - f).alias("window_start"),
        (F.col("pos") + f).alias("window_end"),
    )


def gene_windows(genes: DataFrame, flank: int = config.GENE_FLANK,
                 keep: Sequence[str] = ("gene_id", "chr")) -> DataFrame:
    """Each gene padded to ``[start - flank, end + flank]`` (not clamped)."""
    f = F.lit(int(flank)).cast("bigint")
    return genes.select(
        *keep,
        (F.col("start") - f).alias("window_start"),
        (F.col("end") + f).alias("window_end"),
    )


def merge_intervals(df: DataFrame, keys: Sequence[str], lo: str = "window_start",
                    hi: str = "window_end", count_name: str = "n_merged") -> DataFrame:
    """Merge overlapping or touching closed intervals per key into disjoint ones.

    Intervals are ordered by ``(lo, hi)``; one starts a new group when its
    ``lo`` exceeds the greatest ``hi`` of all earlier intervals (a running
    maximum, so nested intervals stay inside their host). Returns ``keys``,
    ``lo``, ``hi`` and the number of input rows merged into each interval.

    The window is partitioned by the key columns over the interval table only
    (hits or genes), which is small next to the study rows.
    """
    order = Window.partitionBy(*keys).orderBy(F.col(lo), F.col(hi))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    marked = df.select(*keys, lo, hi).withColumn(
        "_reach", F.max(hi).over(before)
    ).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col(lo) > F.col("_reach")), 1).otherwise(0)
    ).withColumn(
        "_grp", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return marked.groupBy(*keys, "_grp").agg(
        F.min(lo).alias(lo), F.max(hi).alias(hi), F.count(F.lit(1)).alias(count_name)
    ).drop("_grp")


def bin_of(pos: str | Column, bin_size: int = config.BIN_SIZE) -> Column:
    """The position bin of a row: ``floor(pos / bin_size)``."""
    p = F.col(pos) if isinstance(pos, str) else pos
    return F.floor(p / F.lit(int(bin_size))).cast("bigint")


def bin_intervals(df: DataFrame, lo: str = "window_start", hi: str = "window_end",
                  bin_size: int = config.BIN_SIZE) -> DataFrame:
    """Explode each interval over every position bin it touches, as column ``_bin``."""
    return df.withColumn(
        "_bin", F.explode(F.sequence(bin_of(lo, bin_size), bin_of(hi, bin_size)))
    )


def sized_broadcast(df: DataFrame, max_rows: int, max_bytes: int = config.BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows and ``max_bytes`` bytes, else leave it for a shuffle join.

    The table is checkpointed to the shared checkpoint folder first (a
    reliable checkpoint: lineage is cut, so an executor lost later does not
    force a recomputation), then measured: eight bytes for each value and the
    length of each text.
    """
    config.shared_dir(df.sparkSession)
    stable = df.checkpoint(eager=True)
    texts = [F.coalesce(F.sum(F.octet_length(name)), F.lit(0)) for name, kind in stable.dtypes if kind == "string"]
    rows, text = stable.agg(F.count(F.lit(1)), sum(texts, F.lit(0))).first()
    small = rows <= max_rows and 8 * rows * len(stable.columns) + text <= max_bytes
    return F.broadcast(stable) if small else stable


def _prepare(intervals: DataFrame, keys: Sequence[str], bin_size: int,
             broadcast: bool | None, max_rows: int) -> DataFrame:
    binned = bin_intervals(intervals, bin_size=bin_size).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        "_bin", F.col("window_start").alias("_lo"), F.col("window_end").alias("_hi"),
    )
    if broadcast is True:
        return F.broadcast(binned)
    if broadcast is None:
        return sized_broadcast(binned, max_rows)
    return binned


def range_match(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    row_keys: Sequence[str] | None = None,
    pos: str = "pos",
    how: str = "left_semi",
    flag: str | None = None,
    bin_size: int = config.BIN_SIZE,
    merged: bool = False,
    broadcast: bool | None = None,
    max_rows: int = config.BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Match rows of ``df`` to closed intervals with equal keys containing ``pos``.

    ``intervals`` has ``keys`` plus ``window_start`` and ``window_end``;
    ``row_keys`` names the matching columns of ``df`` (default: the same
    names). ``how`` is ``left_semi`` (keep matched rows), ``left_anti`` (keep
    the others) or ``flag`` (add a 0/1 column named ``flag``, keeping every row).
    ``broadcast`` is True (always), False (never) or None (when the binned
    intervals count at most ``max_rows``).
    """
    row_keys = list(row_keys or keys)
    if not merged:
        intervals = merge_intervals(intervals, keys)
    right = _prepare(intervals, keys, bin_size, broadcast, max_rows)
    left = df.withColumn("_rbin", bin_of(pos, bin_size))
    cond = [left[rk] == right[f"_k{i}"] for i, rk in enumerate(row_keys)]
    cond += [left["_rbin"] == right["_bin"], left[pos] >= right["_lo"], left[pos] <= right["_hi"]]
    if how in ("left_semi", "left_anti"):
        return left.join(right, cond, how).drop("_rbin")
    if how != "flag" or not flag:
        raise ValueError("how must be left_semi, left_anti or flag (with a flag name)")
    marked = right.select(*[f"_k{i}" for i in range(len(keys))], "_bin", "_lo", "_hi",
                          F.lit(1).alias("_matched"))
    cond = [left[rk] == marked[f"_k{i}"] for i, rk in enumerate(row_keys)]
    cond += [left["_rbin"] == marked["_bin"], left[pos] >= marked["_lo"], left[pos] <= marked["_hi"]]
    joined = left.join(marked, cond, "left")
    return joined.withColumn(flag, F.coalesce(F.col("_matched"), F.lit(0)).cast("int")).drop(
        "_rbin", "_matched", "_bin", "_lo", "_hi", *[f"_k{i}" for i in range(len(keys))]
    )


def merged_hit_loci(df: DataFrame, threshold: float = config.HIT_THRESHOLD,
                    flank: int = config.HIT_FLANK) -> DataFrame:
    """Disjoint loci per study and chromosome from the hits' windows.

    Every hit row counts, repeats included. Columns: study_id, chrom,
    locus_start, locus_end, n_hits.
    """
    f = F.lit(int(flank)).cast("bigint")
    windows = df.where(is_hit(threshold)).select(
        "study_id", "chrom",
        (F.col("pos") - f).alias("window_start"), (F.col("pos") + f).alias("window_end"),
    )
    return merge_intervals(windows, ["study_id", "chrom"], count_name="n_hits").select(
        "study_id", "chrom",
        F.col("window_start").alias("locus_start"), F.col("window_end").alias("locus_end"),
        "n_hits",
    )


def merged_gene_regions(genes: DataFrame, flank: int = 0) -> DataFrame:
    """Disjoint regions per chromosome from the (padded) gene spans."""
    windows = gene_windows(genes, flank, keep=("chr",))
    return merge_intervals(windows, ["chr"], count_name="n_genes").select(
        "chr", F.col("window_start").alias("region_start"),
        F.col("window_end").alias("region_end"), "n_genes",
    )


def near_hits(df: DataFrame, threshold: float = config.HIT_THRESHOLD,
              flank: int = config.HIT_FLANK, bin_size: int = config.BIN_SIZE,
              broadcast: bool | None = None) -> DataFrame:
    """Keep rows within ``flank`` of a hit of the same study and chromosome, once each.

    Hits keep themselves; an unindexed hit still selects its neighbours; a
    NULL-pval row can be kept by position. Exact repeated rows appear once.
    """
    loci = hit_windows(df, threshold, flank).select("study_id", "chrom", "window_start", "window_end")
    return range_match(df, loci, ["study_id", "chrom"], bin_size=bin_size,
                       broadcast=broadcast).distinct()


def in_genes(df: DataFrame, genes: DataFrame, flank: int = config.GENE_FLANK,
             chrom: str = "chrom", pos: str = "pos", bin_size: int = config.BIN_SIZE,
             distinct: bool = True, broadcast: bool | None = None) -> DataFrame:
    """Keep rows inside a gene span padded by ``flank``; chromosomes compare as text."""
    windows = gene_windows(genes, flank, keep=("chr",))
    out = range_match(df, windows, ["chr"], row_keys=[chrom], pos=pos,
                      bin_size=bin_size, broadcast=broadcast)
    return out.distinct() if distinct else out


def flag_in_gene(df: DataFrame, genes: DataFrame, flank: int = config.PROXIMITY_FLANK,
                 chrom: str = "chr_id", pos: str = "position", name: str = "ingene",
                 bin_size: int = config.BIN_SIZE, broadcast: bool | None = None) -> DataFrame:
    """Add ``name`` = 1 when a padded gene on the same chromosome contains the row, else 0.

    Every input row is kept exactly once, repeated rows repeating.
    """
    windows = gene_windows(genes, flank, keep=("chr",))
    return range_match(df, windows, ["chr"], row_keys=[chrom], pos=pos, how="flag",
                       flag=name, bin_size=bin_size, broadcast=broadcast)
