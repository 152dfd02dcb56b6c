"""Study ids from object paths and object paths from study ids.

Raw studies are Parquet datasets ``<raw root><id>.parquet/``; exports are
folders ``<export root><id>/`` or, as Spark's partitioned writer names them,
``<export root>study_id=<id>/``. Ids stay text: ``007`` is not ``7``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_slash(root: str) -> str:
    return root if root.endswith("/") else root + "/"


def under_root(path: str | Column, root: str) -> Column:
    """True when the path lies strictly below ``root``."""
    root = with_slash(root)
    p = _col(path)
    return p.startswith(root) & (F.length(p) > len(root))


def first_segment(path: str | Column, root: str) -> Column:
    """The first path segment below ``root`` (NULL outside the root or for the root itself)."""
    root = with_slash(root)
    p = _col(path)
    rest = F.substring(p, len(root) + 1, 1 << 30)
    seg = F.substring_index(rest, "/", 1)
    return F.when(under_root(p, root) & (seg != ""), seg)


def is_folder_member(path: str | Column, root: str) -> Column:
    """True when the object lies inside a folder under ``root``, not beside it."""
    root = with_slash(root)
    p = _col(path)
    rest = F.substring(p, len(root) + 1, 1 << 30)
    return under_root(p, root) & F.contains(rest, F.lit("/"))


def raw_study_id(path: str | Column, root: str) -> Column:
    """Study id of a raw object: its first segment without the ``.parquet`` suffix."""
    seg = first_segment(path, root)
    return F.when(
        seg.endswith(".parquet") & (F.length(seg) > len(".parquet")),
        F.regexp_replace(seg, r"\.parquet$", ""),
    )


def export_study_id(path: str | Column, root: str) -> Column:
    """Study id of an export object: the folder name without a ``study_id=`` prefix."""
    seg = first_segment(path, root)
    return F.when(seg.startswith("study_id="), F.substring(seg, len("study_id=") + 1, 1 << 30)).otherwise(seg)


def export_layout(path: str | Column, root: str) -> Column:
    """``keyed`` for ``study_id=<id>/`` folders, ``plain`` for ``<id>/``."""
    seg = first_segment(path, root)
    return F.when(seg.startswith("study_id="), F.lit("keyed")).otherwise(F.lit("plain"))


def study_path(root: str, study_id: str | Column, suffix: str = ".parquet/") -> Column:
    """A study's folder path from its id, such as ``<root><id>.parquet/``."""
    return F.concat(F.lit(with_slash(root)), _col(study_id), F.lit(suffix))


def study_id_of_file(path: str, root: str, suffix: str = ".parquet") -> str | None:
    """Plain-Python form of ``raw_study_id`` for a single path string."""
    root = with_slash(root)
    if not path.startswith(root):
        return None
    seg = path[len(root):].split("/", 1)[0]
    return re.sub(re.escape(suffix) + "$", "", seg) if seg.endswith(suffix) else None
