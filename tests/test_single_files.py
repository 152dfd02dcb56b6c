"""One file per study: every row of a study reaches one task, and large studies reach different ones."""

import os
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from gwasforge.sources import sinks


def written(spark, root):
    """Lines by study folder, and the number of the task that wrote each file."""
    files = spark.read.text(root).select("*", "_metadata.file_path").collect()
    tasks = {(r.study, r.file_path): int(re.search(r"/part-(\d+)", r.file_path)[1]) for r in files}
    return Counter((r.study, r.value) for r in files), tasks


def test_large_studies_have_tasks_of_their_own(spark, scratch_dir):
    """Rows made up for the test: as many large studies as tasks, 30 small ones and one without a name."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    small = F.when(F.col("id") % 100 == 0, None).otherwise(F.concat(F.lit("small"), F.col("id") % 30))
    study = F.when(F.col("id") < 3000 * tasks, F.concat(F.lit("large"), F.col("id") % tasks)).otherwise(small)
    rows = spark.range(3000 * tasks + 900).select(
        F.concat(F.lit("1_"), F.col("id") % 700).alias("snpid"), study.alias("study"), study.alias("study_id"),
        F.when(F.col("id") % 5 > 0, F.sqrt("id")).alias("beta"), F.when(F.col("id") % 7 == 0, F.lit("")).when(F.col("id") % 7 == 1, F.lit('a "b", c')).alias("alt"),
        F.when(F.col("id") % 11 == 0, F.lit(float("nan"))).otherwise(F.rand(1)).alias("eaf"), F.col("id").alias("n_total")).checkpoint()
    sinks.write_single_files(rows, os.path.join(scratch_dir, "files"), partition="study")
    rows.coalesce(1).write.partitionBy("study").option("header", "true").csv(os.path.join(scratch_dir, "plain"))
    lines, writers = written(spark, os.path.join(scratch_dir, "files"))
    assert lines == written(spark, os.path.join(scratch_dir, "plain"))[0]
    assert len(writers) == len({study for study, _ in writers}) == tasks + 31
    assert len({task for (study, _), task in writers.items() if (study or "").startswith("large")}) == tasks


def test_packed_rows_come_back():
    names = pa.array(["a"] * 4000 + [None] * 10 + ["b"] * 4000)
    batch = pa.RecordBatch.from_arrays(
        [names, pa.array([None, *range(8009)], pa.int64()), pa.array([n / 7 for n in range(8010)]), pa.array([f"1_{n}_A_C" for n in range(8010)])],
        names=["study", "pos", "beta", "snpid"])
    packed = list(sinks.packed_rows(iter([batch, batch.slice(0, 0)])))
    assert packed[0].column("group").to_pylist() == ["a", None, "b"] and packed[1].num_rows == 0
    assert sum(map(len, packed[0].column("block").to_pylist())) < batch.nbytes / 2
    assert pa.Table.from_batches(sinks.unpacked_rows(iter(packed))) == pa.Table.from_batches([batch])
