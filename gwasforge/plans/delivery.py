"""Delivery of exports: exact text lines, merged single files, cleaned files, archives.

The part files of an export are read back as raw lines (``spark.read.text``)
so every step sees exactly what was written: NULL as an empty field, the
empty string as ``""``. Merging puts one header line first and every part
line after it, once; cleaning drops lines whose first field is empty;
archiving streams each merged study file into one ZIP member on the
executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasforge.operators.filters import drop_missing_id_lines
from gwasforge.operators.numbering import close_gaps
from gwasforge.sources import sinks
from gwasforge.sources.readers import read_lines


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    """The data lines of an export root: ``study_id, line`` (part files only)."""
    lines = read_lines(spark, root)
    return lines.where(F.col("file").contains("/part-")).select("study_id", "line")


def as_lines(rows: DataFrame, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """Rows rendered as export text lines (``study_id, line``) with Spark's CSV writer rules."""
    return rows.select("study_id", F.to_csv(F.struct(*columns), {"sep": sep}).alias("line"))


def merge_parts(lines: DataFrame, columns: Sequence[str], sep: str,
                studies: DataFrame | None = None) -> DataFrame:
    """Each study's lines as one file body: ``study_id, line_no, line`` with a header at 1."""
    return sinks.merge_lines(lines, sep.join(columns), studies)


def clean_merged(merged: DataFrame, sep: str = "\t") -> DataFrame:
    """Drop lines of merged files whose first field is empty, keeping the header; renumber.

    The header stays line 1 and the other lines keep their order.
    """
    return close_gaps(drop_missing_id_lines(merged, sep), "study_id", "line_no").select("study_id", "line_no", "line")


def deliver_merged(merged: DataFrame, root: str, compression: str | None = None) -> None:
    """Write merged study files, one text file per study folder."""
    sinks.write_merged(merged, root, compression)


def archive(merged: DataFrame, dest: str) -> DataFrame:
    """One ZIP per study (member ``<id>.csv``) under ``dest``: ``study_id, archive, n_lines``."""
    return sinks.publish_zip_archives(merged, dest)
