"""Required columns and types of the inputs and outputs, and projections onto them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Summary statistics: one row per tested variant per study.
STUDY_COLUMNS = [
    "study_id", "chrom", "pos", "ref", "alt", "beta", "se", "pval",
    "n_total", "n_cases", "eaf",
]
STUDY_TYPES: dict[str, T.DataType] = {
    "study_id": T.StringType(),
    "chrom": T.StringType(),
    "pos": T.LongType(),
    "ref": T.StringType(),
    "alt": T.StringType(),
    "beta": T.DoubleType(),
    "se": T.DoubleType(),
    "pval": T.DoubleType(),
    "n_total": T.LongType(),
    "n_cases": T.LongType(),
    "eaf": T.DoubleType(),
}

INDEX_COLUMNS = [
    "chr_id", "position", "ref_allele", "alt_allele", "rs_id", "chr_id_b37", "position_b37",
]
INDEX_TYPES: dict[str, T.DataType] = {
    "chr_id": T.StringType(),
    "position": T.LongType(),
    "ref_allele": T.StringType(),
    "alt_allele": T.StringType(),
    "rs_id": T.StringType(),
    "chr_id_b37": T.StringType(),
    "position_b37": T.LongType(),
}

GENE_TYPES: dict[str, T.DataType] = {
    "chr": T.StringType(),
    "start": T.LongType(),
    "end": T.LongType(),
}

# Annotation fields the index adds to a study row.
ANNOTATION_COLUMNS = ["rs_id", "chr_id_b37", "position_b37"]

# Region export file: 13 fields; study_id names the folder.
REGION_COLUMNS = [
    "rs_id", "chrom", "pos", "ref", "alt", "beta", "se", "pval",
    "n_total", "n_cases", "eaf", "chr_id_b37", "position_b37",
]
# Slim export file: 3 fields, tab-separated, gene-analysis input.
SLIM_COLUMNS = ["rs_id", "pval", "n_total"]
# Wide export file: key, every study column, then the annotation.
WIDE_COLUMNS = ["snpid", *STUDY_COLUMNS, *ANNOTATION_COLUMNS]

LISTING_TYPES: dict[str, T.DataType] = {
    "path": T.StringType(),
    "modification_time": T.TimestampType(),
    "length": T.LongType(),
}

# Lossless widenings accepted when a column arrives with a narrower type.
_WIDENS_TO: dict[type, tuple[type, ...]] = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.IntegerType, T.ShortType, T.ByteType),
    T.StringType: (T.StringType,),
    T.TimestampType: (T.TimestampType,),
    T.BooleanType: (T.BooleanType,),
}


def widens(source: T.DataType, target: T.DataType) -> bool:
    """Whether values of ``source`` fit ``target`` without loss."""
    accepted = _WIDENS_TO.get(type(target), (type(target),))
    return isinstance(source, accepted)


def conform(
    df: DataFrame,
    required: Mapping[str, T.DataType],
    what: str,
    keep_extra: bool = True,
) -> DataFrame:
    """Check required columns and types, widen them, keep or drop the rest.

    Raises ``ValueError`` naming the first column that is missing or whose
    type cannot widen losslessly. Required columns come first, in the given
    order, followed by any extra columns.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, target in required.items():
        if name not in fields:
            raise ValueError(f"{what}: required column '{name}' is missing")
        if not widens(fields[name], target):
            raise ValueError(
                f"{what}: column '{name}' has type {fields[name].simpleString()}, "
                f"which does not widen to {target.simpleString()}"
            )
    cols = [
        F.col(f"`{name}`").cast(target).alias(name)
        if fields[name] != target else F.col(f"`{name}`")
        for name, target in required.items()
    ]
    if keep_extra:
        cols += [F.col(f"`{n}`") for n in fields if n not in required]
    return df.select(*cols)


def project(df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename, then select ``columns`` in order, so unions and writers line up."""
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    return df.select(*columns)


def region_columns(df: DataFrame) -> DataFrame:
    """The region export's row: ``study_id`` for the writer, then its 13 fields."""
    return df.select("study_id", *REGION_COLUMNS)


def slim_columns(df: DataFrame) -> DataFrame:
    """The slim export's row: ``study_id`` for the writer, then rs_id, pval, n_total."""
    return df.select("study_id", *SLIM_COLUMNS)


def ddl(types: Mapping[str, T.DataType], columns: Sequence[str]) -> str:
    """A DDL schema string for the given columns, for typed text reads."""
    return ", ".join(f"`{c}` {types[c].simpleString()}" for c in columns)


REGION_TYPES = {**STUDY_TYPES, **INDEX_TYPES}
