"""Whole documents carried through a job as one struct, so that their columns may have any name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, ``row``."""
    return F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")


def record_columns(docs: DataFrame, added: Iterable[str] = ()) -> list[Column]:
    """The columns of ``docs`` taken out of ``row`` again.

    One named like a column that the job adds gets underscores at its end until its name is free.
    """
    taken, out = {name.lower() for name in (*docs.columns, *added)}, []
    added = {name.lower() for name in added}
    for name in docs.columns:
        new = name
        while name.lower() in added and new.lower() in taken:
            new += "_"
        taken.add(new.lower())
        out.append(F.col("row").getField(name).alias(new))
    return out
