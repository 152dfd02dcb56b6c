"""Writers of the per-study exports and their delivery forms.

The exports are written by one partitioned write per batch (``partitionBy
('study_id')``), so thousands of studies cost one job, not thousands. On top
of Spark's writer this module adds what per-study delivery needs:

* every requested study gets a folder, also when it has no rows;
* a study commits on its own: ``<folder>/_SUCCESS`` is created after its data;
* "error" mode refuses per study (an existing study folder), not per root;
* "replace" mode uses Spark's dynamic partition overwrite, and studies that
  are now empty are overwritten with an empty result, so no stale files stay.

File-system calls go through the session's Hadoop file system, so the same
code runs against local disks and object stores. Only folder names and
markers are touched on the driver; rows are written by executors.
"""

from __future__ import annotations

import os
import struct
import zipfile
import zlib
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gwasforge import config
from gwasforge.functions.paths import with_slash
from gwasforge.operators.intervals import sized_broadcast
from gwasforge.operators.numbering import number_in_place

# Lines of one piece of a study's file, about 30 kB compressed. Spark hands 10,000 pieces at a time to the task that joins them.
PIECE_LINES = 1_000

# Concurrent file-system metadata calls (existence checks, commit markers).
FS_THREADS = 16


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents); object stores treat this as a no-op prefix."""
    fs, p = hadoop_fs(spark, path)
    fs.mkdirs(p)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty object, such as a ``_SUCCESS`` commit marker."""
    fs, p = hadoop_fs(spark, path)
    fs.create(p, True).close()


def study_folder(root: str, study_id: str) -> str:
    """Spark's partition folder of a study: ``<root>study_id=<id>/``."""
    return f"{with_slash(root)}study_id={_escape(study_id)}/"


def _escape(value: str) -> str:
    # Spark's partition-path escaping of characters that are unsafe in paths.
    unsafe = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(0x20)}
    return "".join(f"%{ord(ch):02X}" if ch in unsafe else ch for ch in value)


def write_studies(
    df: DataFrame,
    root: str,
    studies: Sequence[str] = (),
    sep: str = ",",
    mode: str = "error",
    header: bool = False,
    compression: str | None = None,
    nonempty: Iterable[str] | None = None,
) -> list[str]:
    """Write ``df`` as one text folder per study and commit each study.

    ``df`` carries ``study_id`` plus the columns to write, in order.
    ``studies`` lists every requested study, so that studies without rows
    still get a committed, empty folder. ``mode`` is ``error`` (refuse when a
    requested study folder exists), ``append`` or ``replace`` (also spelled
    ``overwrite``: only the requested studies' folders are replaced). ``nonempty``
    names the studies that have rows in ``df``; every other requested study
    is written as an empty result (in "replace" mode that also clears an
    earlier run's files). Without it, they are looked up in ``df``. A commit
    record names the valid folder of each study, so an earlier ``<id>/`` folder is
    never read again; ``catalog.superseded_folders`` lists such folders for removal.
    Returns the committed study ids.
    """
    spark = df.sparkSession
    root = with_slash(root)
    mode = "replace" if mode == "overwrite" else mode
    requested = list(dict.fromkeys(studies))
    if mode == "error":
        refuse_written(spark, root, requested)
    writer = clustered(df).write.partitionBy("study_id").option("sep", sep).option(
        "header", str(header).lower())
    if compression:
        writer = writer.option("compression", compression)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.csv(root)
    if nonempty is None:
        nonempty = (r.study_id for r in df.select("study_id").distinct().collect())
    written = set(nonempty)
    empty_schema = df.drop("study_id").schema
    def commit(sid: str) -> None:
        folder = study_folder(root, sid)
        if sid not in written:
            if mode == "replace" and path_exists(spark, folder):
                # Empty now but holding an earlier run's files: Spark's own
                # overwrite replaces them with an empty result.
                spark.createDataFrame([], empty_schema).coalesce(1).write.mode("overwrite").option(
                    "sep", sep).option("header", str(header).lower()).csv(folder)
            else:
                make_dirs(spark, folder)
        touch(spark, folder + "_SUCCESS")

    # Commit markers are metadata calls, one per study; issue them concurrently.
    with ThreadPoolExecutor(max_workers=FS_THREADS) as pool:
        list(pool.map(commit, requested))
    record_commits(spark, root, requested)
    return requested


def clustered(df: DataFrame) -> DataFrame:
    """Range-partition rows by study, then by a hash of the row, before a per-study write.

    Rows arriving hash-partitioned on the variant key would make every task
    write a file into every study folder (tasks x studies small files).
    Range partitioning on ``(study_id, hash)`` puts each small study in one
    task and spreads a large study over as many tasks as its size needs; the
    hash is of the row's values, so a retried task sees the same rows.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns if c != "study_id"])
    return df.repartitionByRange(F.col("study_id"), spread)


def written_studies(spark: SparkSession, root: str, studies: Iterable[str]) -> list[str]:
    """Which of ``studies`` have a folder under ``root``, in either layout (checked concurrently)."""
    studies = list(studies)

    def exists(study_id: str) -> bool:
        return path_exists(spark, study_folder(root, study_id)) or path_exists(spark, f"{with_slash(root)}{study_id}")

    with ThreadPoolExecutor(max_workers=FS_THREADS) as pool:
        found = list(pool.map(exists, studies))
    return [s for s, ok in zip(studies, found) if ok]


def refuse_written(spark: SparkSession, root: str, studies: Iterable[str]) -> None:
    """Raise ``FileExistsError`` if one of ``studies`` has a folder under ``root``."""
    taken = written_studies(spark, root, studies)
    if taken:
        raise FileExistsError(f"study folders already exist under {root}: {taken[:10]}")


def record_completion(spark: SparkSession, table: str, counts: DataFrame, run: str) -> None:
    """Append one completion record per study (after its data committed)."""
    counts.select(
        "study_id", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.lit(run).alias("run"), F.current_timestamp().alias("committed_at"),
    ).write.mode("append").parquet(table)


# Table inside an export root that names the one valid folder of each study written by this library.
COMMITS = "_commits"
COMMIT_SCHEMA = "study_id STRING, folder STRING, committed_at TIMESTAMP"


def record_commits(spark: SparkSession, root: str, studies: Sequence[str]) -> None:
    """Append a record for each study whose valid output now lies in its ``study_id=<id>`` folder."""
    if not studies:
        return
    folders = [(study, study_folder("", study).strip("/")) for study in studies]
    records = spark.createDataFrame(folders, "study_id STRING, folder STRING").coalesce(1)
    records.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(with_slash(root) + COMMITS)


def commit_records(spark: SparkSession, root: str) -> DataFrame:
    """``study_id, folder`` of each study that has a commit record under ``root``: the folder recorded last."""
    table = with_slash(root) + COMMITS
    if not path_exists(spark, table + "/_SUCCESS"):
        return spark.createDataFrame([], "study_id STRING, folder STRING")
    records = spark.read.schema(COMMIT_SCHEMA).parquet(table)
    return records.groupBy("study_id").agg(F.max_by("folder", "committed_at").alias("folder"))


def completed_studies(spark: SparkSession, table: str) -> DataFrame:
    """Study ids recorded as finished in a completion table (empty when absent)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], "study_id STRING")
    return spark.read.parquet(table).select("study_id").distinct()


def packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack neighbouring rows with an equal first column to one compressed block: that value, the block."""
    for batch in batches:
        kinds = {field.name: field.type for field in batch.schema}
        decimals = [name for name, kind in kinds.items() if pa.types.is_floating(kind)]
        groups, blocks, start = [], [], 0
        for end in pc.run_end_encode(batch.column(0)).run_ends.to_pylist():
            block = pa.BufferOutputStream()
            pq.write_table(pa.Table.from_batches([batch.slice(start, end - start)]), block, compression="zstd",
                           write_statistics=False, use_byte_stream_split=decimals,
                           use_dictionary=[name for name in kinds if name not in decimals])
            groups.append(start)
            blocks.append(block.getvalue().to_pybytes())
            start = end
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(groups, pa.int64())),
                                          pa.array(blocks, pa.binary())], names=["group", "block"])


def unpacked_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``packed_rows`` again, one block at a time."""
    for batch in batches:
        for block in batch.column("block"):
            yield from pq.ParquetFile(pa.BufferReader(block.as_buffer())).iter_batches()


def gathered(df: DataFrame, group: str) -> DataFrame:
    """The rows of ``df``, with all rows of a ``group`` in one task and the groups spread evenly.

    Rows travel in compressed blocks. Tasks take the groups in turn, largest first, so
    no task gets several large groups while others get none.
    """
    config.shared_dir(df.sparkSession)
    rows = df.select(group, *[name for name in df.columns if name != group])
    kind = df.schema[group].dataType.simpleString()
    # Neighbours alike make small blocks. They are stored, as they are read twice.
    blocks = rows.sortWithinPartitions(group, df.columns[0]).mapInArrow(
        packed_rows, f"group {kind}, block BINARY").checkpoint()
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One row per group.
    sizes = blocks.groupBy("group").agg(F.sum(F.octet_length("block")).alias("size"))
    turn = F.row_number().over(Window.orderBy(F.desc("size"), "group"))
    turns = sized_broadcast(sizes.select(F.col("group").alias("of"), (turn % tasks).alias("task")), config.BROADCAST_MAX_ROWS)
    dealt = blocks.join(turns, F.col("group").eqNullSafe(F.col("of"))).repartitionById(tasks, F.col("task"))
    return dealt.select("block").mapInArrow(unpacked_rows, rows.schema).select(*df.columns)


def write_single_files(df: DataFrame, root: str, sep: str = ",", header: bool = True,
                       compression: str | None = None, partition: str = "study_id") -> None:
    """One file per study, with a header: each study's rows go to one task.

    The ``partition`` column names the folders and is left out of the files;
    partition by a copy of ``study_id`` when the file itself must hold it.
    """
    writer = (gathered(df, partition).write.partitionBy(partition)
              .option("sep", sep).option("header", str(header).lower()).mode("append"))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(with_slash(root))


def write_header_files(studies: DataFrame, header_line: str, root: str) -> None:
    """A file with only a header line for each study; the one column of ``studies`` names the folders."""
    column = studies.columns[0]
    lines = studies.distinct().withColumn("line", F.lit(header_line))
    lines.write.partitionBy(column).mode("append").text(with_slash(root))


def merge_lines(lines: DataFrame, header_line: str, studies: DataFrame | None = None) -> DataFrame:
    """Each study's part lines as one numbered file body under a single header.

    ``lines`` has ``study_id, line``. Line 1 of every study is
    ``header_line``; then every part line once, unchanged, in any order.
    ``studies`` adds header-only files for studies without lines. The lines are
    numbered where they lie, so a large study is numbered by many tasks and no
    text is sorted.
    """
    # The numbered lines are stored, so the studies are found without reading the text again.
    body = number_in_place(lines.select("study_id", "line"), "study_id", "line_no")
    ids = body.select("study_id").distinct()
    if studies is not None:
        ids = ids.unionByName(studies.select("study_id")).distinct()
    head = ids.select("study_id", F.lit(1).cast("bigint").alias("line_no"), F.lit(header_line).alias("line"))
    return head.unionByName(body.withColumn("line_no", F.col("line_no") + 1))


def write_merged(merged: DataFrame, root: str, compression: str | None = None) -> None:
    """Write numbered study files (``study_id, line_no, line``) as one text file per study.

    Many tasks join the lines to blocks, also of one large study; the task that
    writes a file only puts its blocks in order.
    """
    numbered = merged.groupBy("study_id", F.floor((F.col("line_no") - 1) / PIECE_LINES).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    blocks = numbered.select("study_id", "piece", F.array_join("lines.line", "\n").alias("block"))
    out = blocks.repartition("study_id").sortWithinPartitions("study_id", "piece")
    writer = out.select("study_id", "block").write.partitionBy("study_id").mode("append")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(with_slash(root))


def joined_crc(first: int, second: int, second_length: int) -> int:
    """CRC-32 of two stretches of bytes in a row, from the CRC of each and the length of the second.

    Bits are coefficients of a polynomial, highest power last. Appending a byte multiplies by x^8.
    """
    def times(a: int, b: int) -> int:
        product = 0
        for bit in range(31, -1, -1):
            if a >> bit & 1:
                product ^= b
            b = b >> 1 ^ (0xEDB88320 if b & 1 else 0)
        return product

    power, shift = 1 << 31, 1 << 23
    while second_length:
        if second_length & 1:
            power = times(power, shift)
        shift, second_length = times(shift, shift), second_length >> 1
    return times(power, first) ^ second


def compressed_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deflate each piece of a study to a block that others can follow; rows come sorted by study and piece."""
    names = ["study_id", "piece", "n_lines", "length", "crc", "data"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def pack(key: tuple[str, int], lines: list[str]) -> pa.RecordBatch:
        text = "".join(f"{line}\n" for line in lines).encode()
        deflate = zlib.compressobj(wbits=-zlib.MAX_WBITS)
        data = deflate.compress(text) + deflate.flush(zlib.Z_SYNC_FLUSH)
        values = [*key, len(lines), len(text), zlib.crc32(text), data]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)

    key, lines = None, []
    for batch in batches:
        for study, piece, line in zip(*(batch.column(name).to_pylist() for name in ("study_id", "piece", "line"))):
            if key != (study, piece):
                if lines:
                    yield pack(key, lines)
                key, lines = (study, piece), []
            lines.append(line)
    if lines:
        yield pack(key, lines)


class _ZipMember:
    """One archive with one member, joined from compressed pieces in a temporary object, then renamed."""

    def __init__(self, filesystem, final: str, member: str):
        self.filesystem = filesystem
        self.final = final
        self.tmp = f"{final}.tmp-{os.getpid()}-{os.urandom(4).hex()}"
        self.stream = filesystem.open_output_stream(self.tmp)
        self.zf = zipfile.ZipFile(self.stream, "w")
        self.info = zipfile.ZipInfo(member)
        self.info.compress_type = zipfile.ZIP_DEFLATED
        # Length and checksum follow the data.
        self.info.flag_bits |= 0x08
        self.info.header_offset = 0
        self.info.CRC = self.info.compress_size = self.info.file_size = 0
        self.zf.fp.write(self.info.FileHeader(zip64=True))
        self.n = 0

    def add(self, n_lines: int, length: int, crc: int, data: bytes) -> None:
        self.info.CRC = joined_crc(self.info.CRC, crc, length)
        self.info.file_size += length
        self.info.compress_size += len(data)
        self.zf.fp.write(data)
        self.n += n_lines

    def commit(self) -> int:
        self.add(0, 0, 0, zlib.compressobj(wbits=-zlib.MAX_WBITS).flush())
        self.zf.fp.write(struct.pack("<4sLQQ", b"PK\x07\x08", self.info.CRC, self.info.compress_size, self.info.file_size))
        self.zf.filelist.append(self.info)
        self.zf.start_dir = self.zf.fp.tell()
        self.zf.close()
        self.stream.close()
        self.filesystem.move(self.tmp, self.final)
        return self.n


def publish_zip_archives(merged: DataFrame, dest: str) -> DataFrame:
    """Write one ``<id>.zip`` per study, holding one member ``<id>.csv``.

    ``merged`` has ``study_id, line_no, line`` (one file body per study,
    header first). Many tasks compress pieces of ``PIECE_LINES`` lines, also of
    one large study; the task that writes an archive only joins them. The
    archive is written under a temporary name and renamed when complete,
    so a retried or speculative task never leaves a partial archive. Studies may
    exceed 4 GiB. ``dest`` is any location Arrow's file systems
    reach from the executors (a shared mount, HDFS, S3 or GCS). Returns
    ``study_id, archive, n_lines`` per archive.
    """
    dest_uri = dest.rstrip("/")

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(dest_uri)
        filesystem.create_dir(base, recursive=True)
        current, arc = None, None
        ids, paths, counts = [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                sid = row.pop("study_id")
                if sid != current:
                    if arc is not None:
                        counts.append(arc.commit())
                    current = sid
                    arc = _ZipMember(filesystem, f"{base}/{sid}.zip", f"{sid}.csv")
                    ids.append(sid)
                    paths.append(f"{dest_uri}/{sid}.zip")
                arc.add(**row)
        if arc is not None:
            counts.append(arc.commit())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.string()), pa.array(paths, pa.string()), pa.array(counts, pa.int64())],
            names=["study_id", "archive", "n_lines"],
        )

    lines = merged.withColumn("piece", F.floor((F.col("line_no") - 1) / PIECE_LINES))
    spread = lines.repartition("study_id", "piece").sortWithinPartitions("study_id", "piece", "line_no")
    pieces = spread.select("study_id", "piece", "line").mapInArrow(
        compressed_pieces, "study_id STRING, piece BIGINT, n_lines BIGINT, length BIGINT, crc BIGINT, data BINARY"
    )
    ordered = pieces.repartition("study_id").sortWithinPartitions("study_id", "piece")
    return ordered.drop("piece").mapInArrow(join_pieces, "study_id STRING, archive STRING, n_lines BIGINT")
