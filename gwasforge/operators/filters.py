"""Row filters on study and index rows.

All comparisons are on the stored doubles, bounds included; NULL and NaN fail
every threshold. The filters are plain predicates, so Catalyst pushes them into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasforge import config


def is_hit(threshold: float = config.HIT_THRESHOLD, pval: str = "pval"):
    """Predicate of a significant row: ``pval <= threshold``; NaN never qualifies."""
    p = F.col(pval)
    # Spark orders NaN above every double, so NaN <= x is already false; the
    # explicit guard keeps that true for any engine reading this plan.
    return (p <= F.lit(float(threshold))) & ~F.isnan(p)


def significant(df: DataFrame, threshold: float = config.HIT_THRESHOLD) -> DataFrame:
    """Keep rows with ``pval <= threshold``."""
    return df.where(is_hit(threshold))


def frequency_band(df: DataFrame, lo: float = config.EAF_LOW, hi: float = config.EAF_HIGH) -> DataFrame:
    """Keep rows with ``lo <= eaf <= hi``; NULL and NaN fail."""
    e = F.col("eaf")
    return df.where((e >= F.lit(float(lo))) & (e <= F.lit(float(hi))) & ~F.isnan(e))


def in_region(df: DataFrame, chrom: str, start: int, end: int,
              chrom_col: str = "chrom", pos_col: str = "pos") -> DataFrame:
    """Keep one closed region ``[start, end]`` of one chromosome, compared as exact text."""
    return df.where((F.col(chrom_col) == F.lit(chrom)) & F.col(pos_col).between(int(start), int(end)))


def on_chromosome(df: DataFrame, chrom: str, chrom_col: str = "chr_id") -> DataFrame:
    """Keep the rows of one chromosome."""
    return df.where(F.col(chrom_col) == F.lit(chrom))


def drop_missing_id(df: DataFrame, column: str = "rs_id") -> DataFrame:
    """Drop rows without an rsID before export; an empty-string id is kept."""
    return df.where(F.col(column).isNotNull())


def drop_missing_id_lines(lines: DataFrame, sep: str = "\t", column: str = "line") -> DataFrame:
    """On exported text: keep lines whose first field is not empty.

    Blank lines and lines that start with the separator (a NULL first field)
    go; a first field written as ``""`` stays.
    """
    return lines.where(F.substring_index(F.col(column), sep, 1) != "")


def empty_like(df: DataFrame) -> DataFrame:
    """An empty table with the schema of ``df``: the result when no rule selects."""
    return df.limit(0)


def dedupe(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column; NULL equals NULL and NaN equals NaN."""
    return df.distinct()
