"""The allele-order-free variant key that matches studies to the index.

A variant is ``chrom_pos_A_B`` where ``A <= B`` are the two alleles
upper-cased and ordered by code point. The key ignores allele case and order
and nothing else: strands are not complemented, indels are not trimmed and
chromosome names are not normalised (``chr1`` is not ``1``).

Everything here is a native Column expression, so keys are computed inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def allele_pair(a: str | Column, b: str | Column) -> Column:
    """Both alleles upper-cased, lesser first by code point, joined by ``_``.

    ``('t', 'c')`` gives ``C_T``; ``('A', 'AT')`` and ``('AT', 'A')`` both give
    ``A_AT``. A NULL allele fails the job: no key can be formed for it, and a
    silent ``least`` would skip the NULL and produce a wrong key.
    """
    ua, ub = F.upper(_col(a)), F.upper(_col(b))
    pair = F.concat_ws("_", F.least(ua, ub), F.greatest(ua, ub))
    return F.when(
        ua.isNull() | ub.isNull(),
        F.raise_error(F.lit("variant key: an allele is NULL")),
    ).otherwise(pair)


def variant_key(chrom: str | Column, pos: str | Column, a: str | Column, b: str | Column) -> Column:
    """``chrom_pos_A_B`` with the position in plain decimal."""
    return F.concat_ws("_", _col(chrom), _col(pos).cast("string"), allele_pair(a, b))


def with_variant_key(
    df: DataFrame,
    chrom: str = "chrom",
    pos: str = "pos",
    ref: str = "ref",
    alt: str = "alt",
    pair_name: str | None = "lexa1a2",
    key_name: str = "snpid",
) -> DataFrame:
    """Add the allele pair (optional) and the variant key to a study or the index."""
    cols = {}
    if pair_name:
        cols[pair_name] = allele_pair(ref, alt)
    cols[key_name] = variant_key(chrom, pos, ref, alt)
    return df.withColumns(cols)


def with_index_key(df: DataFrame, pair_name: str | None = "lexa1a2", key_name: str = "snpid") -> DataFrame:
    """``with_variant_key`` with the variant index's column names."""
    return with_variant_key(df, "chr_id", "position", "ref_allele", "alt_allele", pair_name, key_name)
