"""Readers of the study, index, gene, panel and manifest inputs, and of exports.

Schemas are checked on read: required columns must exist with types that
widen losslessly; extra columns are accepted. Headerless lists are read with
an explicit one-column schema so ids stay text (``007`` stays ``007``) and
nothing is trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasforge.functions.paths import raw_study_id, with_slash
from gwasforge.schemas import (
    GENE_TYPES, INDEX_TYPES, LISTING_TYPES, REGION_COLUMNS, REGION_TYPES, STUDY_TYPES,
    conform, ddl,
)
from gwasforge.sources.sinks import commit_records


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def check_alleles(df: DataFrame, ref: str = "ref", alt: str = "alt") -> DataFrame:
    """Fail the job on a NULL allele, since no variant key can be formed for it."""
    ok = F.col(ref).isNotNull() & F.col(alt).isNotNull()
    return df.where(F.assert_true(ok, F.lit("study rows: NULL ref or alt allele")).isNull())


def validate_studies(df: DataFrame) -> DataFrame:
    """Check and widen the study columns, keep extras, and fail on NULL alleles."""
    return check_alleles(conform(df, STUDY_TYPES, "sumstats"))


def read_studies(spark: SparkSession, paths: str | Sequence[str], root: str | None = None,
                 merge_schema: bool = False) -> DataFrame:
    """Scan study Parquet datasets into one table keyed by ``study_id``.

    With ``root``, each row's study is the first folder below the root without
    its ``.parquet`` suffix, taken from the file the row was read from; this
    overrides any ``study_id`` column. Without it, the stored ``study_id``
    column is used. ``merge_schema`` lets datasets with extra columns meet.
    """
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    df = reader.parquet(*_as_list(paths))
    if root is not None:
        sid = raw_study_id(unescaped(F.col("_metadata.file_path")), qualify(spark, root))
        df = df.withColumn("study_id", sid)
    return validate_studies(df)


def read_study_folders(spark: SparkSession, root: str, ids: Sequence[str]) -> DataFrame:
    """Rows of the given studies from their datasets ``<root>/<id>.parquet/``; no other folder is opened.

    Each folder may have a schema of its own: narrower numbers are widened,
    columns that a folder lacks are NULL, and extra ones are left out. The
    study is named by its folder, whatever ``study_id`` the files hold.
    """
    if not ids:
        return spark.createDataFrame([], ddl(STUDY_TYPES, list(STUDY_TYPES)))
    stored = [name for name in STUDY_TYPES if name != "study_id"]
    folders = [f"{with_slash(root)}{study_id}.parquet" for study_id in ids]
    df = spark.read.schema(ddl(STUDY_TYPES, stored)).parquet(*folders)
    sid = raw_study_id(unescaped(F.col("_metadata.file_path")), qualify(spark, root))
    return check_alleles(df.select(sid.alias("study_id"), *stored))


def read_variant_index(spark: SparkSession, path: str) -> DataFrame:
    """Scan the variant index, checking its seven columns."""
    return conform(spark.read.parquet(path), INDEX_TYPES, "variant_index")


def gene_spans(genes: DataFrame) -> DataFrame:
    """``chr, start, end`` of every gene row; other columns are ignored."""
    return conform(genes, GENE_TYPES, "gene_index", keep_extra=False)


def read_gene_index(spark: SparkSession, path: str) -> DataFrame:
    """Scan the gene index down to ``chr, start, end`` (closed spans)."""
    return gene_spans(spark.read.parquet(path))


def read_id_list(spark: SparkSession, path: str | Sequence[str], name: str) -> DataFrame:
    """A headerless list whose first field is an id, as one text column ``name``.

    Lines are taken as stored: only ``\\n`` ends a line, so a trailing carriage
    return stays part of the id; spaces and case are kept; only the text
    before the first comma counts; blank lines are skipped. A Parquet path is
    read as a table whose first column is the id.
    """
    paths = _as_list(path)
    if all(p.rstrip("/").endswith(".parquet") for p in paths):
        df = spark.read.parquet(*paths)
        return df.select(F.col(f"`{df.columns[0]}`").cast("string").alias(name))
    lines = spark.read.option("lineSep", "\n").text(paths)
    return lines.where(F.col("value") != "").select(
        F.substring_index("value", ",", 1).alias(name)
    )


def read_panel(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The HapMap3 panel as ``rs_id``, one row per line, repeats included."""
    return read_id_list(spark, path, "rs_id")


def read_manifest(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Requested studies as ``study_id``, one row per distinct value."""
    return read_id_list(spark, path, "study_id").distinct()


def listing(df: DataFrame) -> DataFrame:
    """Check an object listing: ``path, modification_time, length``."""
    return conform(df, LISTING_TYPES, "listing", keep_extra=False)


def unescaped(path: Column) -> Column:
    """A path with its ``%XX`` escapes undone; a plus sign stays as it is."""
    # Most paths have none, and this is asked for every row read.
    return F.when(path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)


def qualify(spark: SparkSession, path: str) -> str:
    """A path in the fully qualified form Spark reports for files (``file:/...``, ``gs://...``)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return with_slash(fs.makeQualified(p).toString())


def list_objects(spark: SparkSession, root: str, on_executors: bool = True) -> DataFrame:
    """List every object under ``root`` as ``path, modification_time, length``.

    Commit markers (``_SUCCESS``) and ``_temporary`` objects are included,
    unlike in Spark's data-file listing; the root itself is the first row.
    The driver lists only the root's first level (one entry per study
    folder); with ``on_executors`` each folder is then walked by a task using
    Arrow's file systems (local, HDFS, S3, GCS), so a root with millions of
    objects is never walked by the driver. Otherwise the session's Hadoop
    file system walks it on the driver.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    top = with_slash(fs.makeQualified(base).toString())
    schema = "path STRING, ms BIGINT, length BIGINT"
    rows, folders = [(top, None, 0)], []
    if on_executors:
        for st in fs.listStatus(base):
            if st.isDirectory():
                folders.append(st.getPath().toString())
            else:
                rows.append((st.getPath().toString(), st.getModificationTime(), st.getLen()))
    else:
        it = fs.listFiles(base, True)
        while it.hasNext():
            st = it.next()
            rows.append((st.getPath().toString(), st.getModificationTime(), st.getLen()))
    listed = spark.createDataFrame(rows, schema)
    if folders:
        n = max(1, min(len(folders), spark.sparkContext.defaultParallelism * 4))
        walked = spark.createDataFrame([(f,) for f in folders], "folder STRING").repartition(n)
        listed = listed.unionByName(walked.mapInArrow(_walk_folders, schema))
    return listed.select("path", F.timestamp_millis("ms").alias("modification_time"), "length")


def _walk_folders(batches):
    """Every file below each folder, as ``path, ms, length`` in the folder's own URI form."""
    import pyarrow as pa
    from pyarrow import fs as pafs

    for batch in batches:
        paths, times, sizes = [], [], []
        for folder in batch.column("folder").to_pylist():
            if folder.startswith("file:"):
                local = folder[len("file:"):]
                filesystem, inner, prefix = pafs.LocalFileSystem(), local, "file:"
            else:
                filesystem, inner = pafs.FileSystem.from_uri(folder)
                prefix = folder[: folder.index("://") + 3]
            for info in filesystem.get_file_info(pafs.FileSelector(inner, recursive=True)):
                # Hadoop's local file system keeps hidden ".<name>.crc" checksum
                # files beside each file and does not list them; neither do we.
                if prefix == "file:" and info.base_name.startswith(".") and info.base_name.endswith(".crc"):
                    continue
                if info.type == pafs.FileType.File:
                    paths.append(prefix + info.path)
                    times.append(info.mtime_ns // 1_000_000)
                    sizes.append(info.size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(times, pa.int64()), pa.array(sizes, pa.int64())],
            names=["path", "ms", "length"],
        )


def parse_lines(lines: DataFrame, columns: Sequence[str] = REGION_COLUMNS, sep: str = ",",
                line: str = "line") -> DataFrame:
    """Typed rows from export text lines, with the CSV rules the exports write by.

    An unquoted empty field is NULL, a quoted ``""`` is the empty string and
    ``NaN`` is NaN. Lines are parsed one by one, so a line whose fields are all
    NULL (only separators) still gives its row.
    """
    schema = ddl(REGION_TYPES, columns)
    # The null marker is NUL, which never occurs in export text, so only truly
    # empty unquoted fields are NULL.
    opts = {"sep": sep, "nullValue": "\u0000", "emptyValue": "", "nanValue": "NaN", "mode": "FAILFAST"}
    others = [c for c in lines.columns if c != line]
    parsed = lines.select(*others, F.from_csv(F.col(line), schema, opts).alias("_row"))
    return parsed.select(*others, *[F.col(f"_row.{c}").alias(c) for c in columns])


def read_export(spark: SparkSession, root: str, columns: Sequence[str] = REGION_COLUMNS,
                sep: str = ",", header: bool = False) -> DataFrame:
    """Read exported text back into typed rows, with ``study_id`` from the folder.

    An empty field is NULL and a field written as ``""`` is the empty string,
    so text written by the exports round-trips to the same rows. Folders may
    be ``<id>/`` or ``study_id=<id>/``; ids stay text. Only committed output is
    read, and of a study with both folders the one committed last.
    """
    lines = read_lines(spark, root).where(F.col("file").contains("/part-"))
    if header:
        lines = lines.where(F.col("line") != sep.join(columns))
    return parse_lines(lines.select("study_id", "line"), columns, sep)


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """The folder of each study under ``root`` that holds its latest committed export.

    A folder is committed once it has a ``_SUCCESS`` marker. If a study has both
    an ``<id>/`` and a ``study_id=<id>/`` folder, its commit record says which one
    is valid; without a record, the one committed last is. One marker per study
    is listed. A root without such markers but with one of its own was committed
    as a whole.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path, whole = hadoop_path(with_slash(root) + "*/_SUCCESS"), hadoop_path(with_slash(root) + "_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    markers = fs.globStatus(path) or []
    if not len(markers):
        return [with_slash(root)] if fs.exists(whole) else []
    # One row per study.
    recorded = {row["folder"] for row in commit_records(spark, root).collect()}
    latest: dict[str, tuple[bool, int, bool, str]] = {}
    for marker in markers:
        folder = marker.getPath().getParent()
        name = folder.getName()
        if name.startswith("_"):
            # Records of the run, not a study.
            continue
        keyed = name.startswith("study_id=")
        study = unquote(name.removeprefix("study_id=")) if keyed else name
        found = (name in recorded, marker.getModificationTime(), keyed, folder.toString())
        latest[study] = max(found, latest.get(study, found))
    return sorted(folder for *_, folder in latest.values())


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the committed exports under ``root``: ``study_id, file, line``, unchanged.

    Reading text keeps blank lines and distinguishes ``""`` from an empty
    field, which a CSV reader would blur.
    """
    folders = committed_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], "study_id string, file string, line string")
    df = spark.read.option("recursiveFileLookup", "true").text(folders)
    path = F.col("_metadata.file_path")
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    folder = unescaped(folder)
    # Spark escapes special characters of a partition value once more.
    sid = F.when(folder.startswith("study_id="), unescaped(F.substring(folder, 10, 1 << 30))).otherwise(folder)
    return df.select(sid.alias("study_id"), path.alias("file"), F.col("value").alias("line"))

