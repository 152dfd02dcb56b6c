"""Reading thousands of study datasets whose Parquet schemas drift.

Studies delivered over years differ: ``pos`` stored as 32-bit integers,
``eaf`` as floats, extra annotation columns, columns in another order.
Spark's ``mergeSchema`` fails on such type conflicts, and reading each
dataset on its own would put thousands of scans in one plan. Instead:

1. **footer scan**: every data file's footer is read on the executors
   (``mapInArrow`` over the file list), giving ``path, column, type``;
2. **widen**: per column, the types seen are widened losslessly (integers to
   the widest integer, floats to double, small integers with floats to
   double); a column whose types cannot meet, or a required column missing
   from some dataset, fails the job naming it;
3. **scan once** with the widened schema: Parquet's reader widens each file's
   values as it reads them, and absent extra columns read as NULL.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gwasforge import config
from gwasforge.functions.paths import raw_study_id
from gwasforge.schemas import STUDY_TYPES
from gwasforge.sources.readers import list_objects, qualify, unescaped, validate_studies
from gwasforge.sources.sinks import path_exists

# Spark type names of Arrow's primitive types.
_ARROW_NAMES = {
    "int8": "tinyint", "int16": "smallint", "int32": "int", "int64": "bigint",
    "uint8": "smallint", "uint16": "int", "uint32": "bigint",
    "halffloat": "float", "float": "float", "double": "double",
    "string": "string", "large_string": "string", "bool": "boolean",
    "date32[day]": "date",
}
_INTS = ["tinyint", "smallint", "int", "bigint"]
_SPARK_TYPES = {
    "tinyint": T.ByteType(), "smallint": T.ShortType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "float": T.FloatType(), "double": T.DoubleType(), "string": T.StringType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType(),
}
_FLOATS = ["float", "double"]


def _spark_name(t: pa.DataType) -> str:
    if pa.types.is_timestamp(t):
        return "timestamp"
    return _ARROW_NAMES.get(str(t), str(t))


def widen(names: Sequence[str]) -> str | None:
    """The narrowest type holding every value of all ``names`` losslessly, or None."""
    kinds = set(names)
    if len(kinds) == 1:
        return next(iter(kinds))
    if kinds <= set(_INTS):
        return max(kinds, key=_INTS.index)
    if kinds <= set(_INTS) | set(_FLOATS):
        # Doubles hold every integer up to 32 bits exactly, not 64-bit ones.
        return None if "bigint" in kinds else "double"
    return None


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def scan_footers(files: DataFrame) -> DataFrame:
    """``path, column, type`` of every column of every Parquet file in ``files.path``.

    Footers are read by the executors, spread over the file list.
    """

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs

        for batch in batches:
            paths, cols, types = [], [], []
            for path in batch.column("path").to_pylist():
                local = _local(path)
                filesystem, inner = pafs.FileSystem.from_uri(local if "://" in local else "file://" + local)
                with filesystem.open_input_file(inner) as fh:
                    schema = pq.read_schema(fh)
                for field in schema:
                    paths.append(path)
                    cols.append(field.name)
                    types.append(_spark_name(field.type))
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(cols, pa.string()), pa.array(types, pa.string())],
                names=["path", "column", "type"],
            )

    return files.select("path").mapInArrow(footers, "path STRING, column STRING, type STRING")


# What tells one state of a file from another.
_FILE_STATE = ["path", "modification_time", "length"]


def known_footers(files: DataFrame, cache: str) -> DataFrame:
    """``path, column, type`` as ``scan_footers`` gives it, opening only files that ``cache`` does not know.

    ``cache`` is a folder of this function's own, made by the first call. It
    keeps the columns of each file by path, modification time and length, so a
    file that was replaced is opened again. Calls may share it at the same time:
    what two of them add twice does no harm.
    """
    spark = files.sparkSession
    config.shared_dir(spark)
    files = files.select(*_FILE_STATE).checkpoint()
    schema = files.schema.add("column", "string").add("type", "string")
    if path_exists(spark, f"{cache}/_SUCCESS"):
        # Rows that were there before this call, in one fixed state.
        known = spark.read.schema(schema).parquet(cache).join(files, _FILE_STATE, "left_semi").checkpoint()
    else:
        known = spark.createDataFrame([], schema)
    new = files.join(known, _FILE_STATE, "left_anti").checkpoint()
    if new.isEmpty():
        return known.select("path", "column", "type")
    opened = scan_footers(new).join(new, "path").select(*schema.names).checkpoint()
    opened.write.mode("append").parquet(cache)
    return known.unionByName(opened).select("path", "column", "type")


def widened_schema(footers: DataFrame, required: Mapping[str, T.DataType],
                   not_in_files: Sequence[str] = ("study_id",)) -> T.StructType:
    """The merged read schema: required columns first (checked), then every extra column.

    Only one row per column reaches the driver.
    """
    n_files = footers.select("path").distinct().count()
    per_col = footers.groupBy("column").agg(
        F.collect_set("type").alias("types"), F.count_distinct("path").alias("n_files"), F.min("path").alias("path"),
    ).collect()
    seen = {r.column: r for r in per_col}
    fields = []
    for name, target in required.items():
        if name in not_in_files:
            continue
        r = seen.get(name)
        if r is None or r.n_files < n_files:
            raise ValueError(f"study datasets: required column '{name}' is missing from "
                             f"{n_files - (r.n_files if r else 0)} file(s)")
        wide = widen(r.types)
        if wide is None or widen([wide, target.simpleString()]) != target.simpleString():
            raise ValueError(f"study datasets: column '{name}' has types {sorted(r.types)}, "
                             f"which do not widen to {target.simpleString()}")
        fields.append(T.StructField(name, target))
    for name in sorted(set(seen) - set(required)):
        wide = widen(seen[name].types)
        if wide not in _SPARK_TYPES and len(seen[name].types) == 1:
            # A type that all files agree on stays as it is, arrays and structs included.
            fields.append(footers.sparkSession.read.parquet(seen[name].path).schema[name])
            continue
        if wide not in _SPARK_TYPES:
            raise ValueError(f"study datasets: column '{name}' has types {sorted(seen[name].types)}, "
                             "which do not widen to one type")
        fields.append(T.StructField(name, _SPARK_TYPES[wide]))
    return T.StructType(fields)


def data_files(listing: DataFrame) -> DataFrame:
    """The Parquet data files of a listing (no markers, nothing under ``_temporary``)."""
    name = F.substring_index("path", "/", -1)
    return listing.where(name.startswith("part-") & name.endswith(".parquet")
                         & ~F.col("path").contains("/_temporary/"))


def read_drifting_studies(spark: SparkSession, root: str, schema_cache: str | None = None) -> DataFrame:
    """All study datasets under ``root`` as one table with widened, checked types.

    ``study_id`` comes from each file's dataset folder (``<root><id>.parquet/``).
    With ``schema_cache``, a folder outside ``root`` that later reads name too, only
    new and changed files are opened for their schema.
    """
    files = data_files(list_objects(spark, root))
    footers = known_footers(files, schema_cache) if schema_cache else scan_footers(files).checkpoint(eager=True)
    schema = widened_schema(footers, STUDY_TYPES)
    # Spark lists the data files itself; folders and files that start with "_" are not read.
    files = spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*.parquet")
    df = files.parquet(root)
    df = df.withColumn("study_id", raw_study_id(unescaped(F.col("_metadata.file_path")), qualify(spark, root)))
    return validate_studies(df)
