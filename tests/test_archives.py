"""Archives joined from pieces that several tasks compressed, and lines numbered without a sort."""

import os
import random
import zipfile
import zlib
from collections import Counter

from pyspark.sql import functions as F

from gwasforge.operators.numbering import number_in_place
from gwasforge.sources import sinks
from tests.test_plans import plan_text


def test_joined_checksums():
    chance = random.Random(1)
    for sizes in ((0, 0), (0, 5), (5, 0), (1, 1), (300, 70_001)):
        first, second = (chance.randbytes(size) for size in sizes)
        assert sinks.joined_crc(zlib.crc32(first), zlib.crc32(second), len(second)) == zlib.crc32(first + second)


def test_large_study_is_compressed_in_pieces(spark, scratch_dir, monkeypatch):
    """Lines made up for the test: one study of 5,000 lines, an empty one and one with odd text."""
    monkeypatch.setattr(sinks, "PIECE_LINES", 700)
    lines = [("big", f"{n},é {n * n}") for n in range(5000)] + [("odd", ""), ("odd", '"",x'), ("odd", "same"), ("odd", "same")]
    studies = spark.createDataFrame([("none",), ("odd",)], "study_id string")
    merged = sinks.merge_lines(spark.createDataFrame(lines, "study_id string, line string").repartition(6), "head", studies)
    merged = merged.checkpoint()
    archives = sinks.publish_zip_archives(merged, scratch_dir)
    assert {r.study_id: r.n_lines for r in archives.collect()} == {"big": 5001, "odd": 5, "none": 1}
    assert sorted(os.listdir(scratch_dir)) == ["big.zip", "none.zip", "odd.zip"]
    for study in ("big", "odd", "none"):
        with zipfile.ZipFile(f"{scratch_dir}/{study}.zip") as archive:
            assert archive.namelist() == [f"{study}.csv"] and archive.testzip() is None
            found = archive.read(f"{study}.csv").decode().split("\n")
        want = merged.where(F.col("study_id") == study).orderBy("line_no").collect()
        assert found == [r.line for r in want] + [""]
        assert found[0] == "head" and Counter(found[1:-1]) == Counter(line for own, line in lines if own == study)
    assert "hashpartitioning(study_id" in plan_text(archives) and "piece" in plan_text(archives)


def test_numbers_in_place(spark):
    """A third of the rows belong to one group, and half of all rows are equal."""
    rows = spark.range(40_000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 50)).alias("g"),
                                      (F.col("id") * (F.col("id") % 2)).alias("value"))
    numbered = number_in_place(rows, "g", "n")
    groups = numbered.groupBy("g").agg(F.count("*").alias("rows"), F.count_distinct("n").alias("numbers"), F.min("n").alias("low"), F.max("n").alias("high"))
    assert all(r.rows == r.numbers == r.high and r.low == 1 for r in groups.collect())
    assert numbered.drop("n").exceptAll(rows).isEmpty() and numbered.count() == 40_000
