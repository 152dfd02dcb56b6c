"""Set operations on study selections."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_selections(*selections: DataFrame) -> DataFrame:
    """Union distinct of row selections with equal columns (matched by name).

    The exports do not build this union: they flag each rule on one scan and
    keep rows where any flag is set, which gives the same rows without a scan
    per rule.
    """
    if not selections:
        raise ValueError("union_selections needs at least one selection")
    out = selections[0]
    for df in selections[1:]:
        out = out.unionByName(df)
    return out.distinct()
