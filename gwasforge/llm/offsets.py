"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_offsets(
    rows: DataFrame, group: list[str], piece: str, order: list[str], totals: dict[str, Column]
) -> DataFrame:
    """Add, for each name in ``totals``, the sum over all earlier rows of the same group.

    Rows are ordered by ``piece`` and then ``order``. No task sorts a whole
    group: sums per (group, piece) are added up first, then each piece is
    numbered by itself, so ``piece`` should cut a group into parts of a size
    that one task can sort. ``rows`` is read twice and should be a stored table.
    Group and piece columns must not be NULL.
    """
    keys = [*group, piece]
    each = {f"_{name}": value.cast("long") for name, value in totals.items()}
    rows = rows.withColumns(each)
    by_piece = rows.groupBy(*keys).agg(*(F.sum(name).alias(f"{name}_piece") for name in each))
    earlier = Window.partitionBy(*(group or [F.lit(0)])).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    starts = by_piece.select(
        *keys, *(F.coalesce(F.sum(f"{name}_piece").over(earlier), F.lit(0)).alias(f"{name}_start") for name in each)
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, keys)
        .withColumns(
            {name: F.col(f"_{name}_start") + F.coalesce(F.sum(f"_{name}").over(inside), F.lit(0)) for name in totals}
        )
        .drop(*each, *(f"{name}_start" for name in each))
    )
