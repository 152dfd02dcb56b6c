"""Bring study rows into the form of the variant index: chromosome names, allele order and effect direction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasforge.functions.keys import variant_key, with_index_key
from gwasforge.schemas import STUDY_COLUMNS


def index_orders(variant_index: DataFrame) -> DataFrame:
    """``snpid, low, high`` per variant key: the least and greatest reference allele that index rows give it."""
    ref = F.upper("ref_allele")
    return with_index_key(variant_index, pair_name=None).groupBy("snpid").agg(F.min(ref).alias("low"), F.max(ref).alias("high"))


def match_to_index(studies: DataFrame, variant_index: DataFrame) -> DataFrame:
    """Study rows with ``chromosome``, their name for it without ``chr`` and with X for 23, and ``turned``.

    ``turned`` says whether the index has the two alleles only the other way
    round; it is NULL for rows without a match. Alleles match regardless of case,
    strands are never complemented.
    """
    plain = F.regexp_replace("chrom", "^(?i)chr", "")
    rows = studies.select(*STUDY_COLUMNS, F.when(plain == "23", F.lit("X")).otherwise(plain).alias("chromosome"))
    keyed = rows.withColumn("snpid", variant_key("chromosome", "pos", "ref", "alt"))
    # A key has two alleles at most, so its reference alleles are the least and the greatest.
    turned = ~F.upper("ref").isin(F.col("low"), F.col("high"))
    return keyed.join(index_orders(variant_index), "snpid", "left").select(*rows.columns, turned.alias("turned"))


def harmonised(matched: DataFrame) -> DataFrame:
    """Matched rows in the form of the index, equal ones once; effects and frequencies follow the alleles."""
    turned = F.col("turned")
    new = {
        "chrom": F.col("chromosome"),
        "ref": F.upper(F.when(turned, F.col("alt")).otherwise(F.col("ref"))),
        "alt": F.upper(F.when(turned, F.col("ref")).otherwise(F.col("alt"))),
        "beta": F.when(turned, -F.col("beta")).otherwise(F.col("beta")),
        "eaf": F.when(turned, 1 - F.col("eaf")).otherwise(F.col("eaf")),
    }
    columns = [new.get(name, F.col(name)).alias(name) for name in STUDY_COLUMNS]
    return matched.where("turned is not null").select(*columns).distinct()
