"""Written text, merged files, cleaned files and archives hold exactly the export rows."""

import io
import os
import zipfile
from collections import Counter

from pyspark.sql import functions as F

from gwasforge import jobs
from gwasforge.operators.numbering import close_gaps
from gwasforge.plans import delivery
from gwasforge.schemas import REGION_COLUMNS, SLIM_COLUMNS
from tests.oracle import assert_same, duck, duck_rows
from tests.textform import line_text

TABLES = "sf0.01"


def _expected_lines(con, sql, columns, sep):
    rows, _ = duck_rows(con, sql)
    return Counter((r["study_id"], line_text([r[c] for c in columns], sep)) for r in rows)


def test_region_export_text_lines(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, TABLES)
    got = Counter((r.study_id, r.line) for r in
                  jobs.region_export_text(spark, tables, os.path.join(scratch_dir, "out")).collect())
    assert got == _expected_lines(duck(tables), jobs.REGION_EXPORT_SQL, REGION_COLUMNS, ",")


def test_slim_export_text_lines(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, TABLES)
    got = Counter((r.study_id, r.line) for r in
                  jobs.slim_export_text(spark, tables, os.path.join(scratch_dir, "out")).collect())
    assert got == _expected_lines(duck(tables), jobs.SLIM_EXPORT_SQL, SLIM_COLUMNS, "\t")


def test_read_export_back_round_trips(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "odd")
    df = jobs.read_export_back(spark, tables, os.path.join(scratch_dir, "out"))
    assert_same(df, duck(tables), jobs.REGION_EXPORT_SQL)


def test_merge_and_clean(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, TABLES)
    con = duck(tables)
    merged = jobs.merge_export_parts(spark, tables, os.path.join(scratch_dir, "m")).collect()
    header = "\t".join(SLIM_COLUMNS)
    by_study = {}
    for r in merged:
        by_study.setdefault(r.study_id, []).append((r.line_no, r.line))
    for sid, lines in by_study.items():
        lines.sort()
        assert [n for n, _ in lines] == list(range(1, len(lines) + 1))
        assert lines[0][1] == header
        assert header not in [t for _, t in lines[1:]]
    body = Counter((r.study_id, r.line) for r in merged if r.line_no > 1)
    assert body == _expected_lines(con, jobs.SLIM_EXPORT_SQL, SLIM_COLUMNS, "\t")
    listed = {r[0] for r in con.execute(jobs.DISCOVER_STUDIES_SQL).fetchall()}
    assert set(by_study) == listed
    cleaned = jobs.drop_missing_id_lines(spark, tables, os.path.join(scratch_dir, "c")).collect()
    kept = Counter((r.study_id, r.line) for r in cleaned if r.line_no > 1)
    want = Counter({k: v for k, v in body.items() if k[1].split("\t", 1)[0] != ""})
    assert kept == want
    assert all(r.line == header for r in cleaned if r.line_no == 1)


def test_cleaned_files_keep_their_order(spark, scratch_dir):
    # 2,500 lines fill three pieces; every third line lacks its id.
    lines = spark.range(1, 2501).select(
        F.lit("S").alias("study_id"), F.col("id").alias("line_no"),
        F.when(F.col("id") % 3 == 0, "\t1").otherwise(F.concat(F.lit("rs"), "id", F.lit("\t1"))).alias("line"))
    want = [f"rs{n}\t1" for n in range(1, 2501) if n % 3]
    spark.sparkContext.setJobGroup("cleaning", "")
    cleaned = delivery.clean_merged(lines)
    # The lines are not sampled, sorted or stored before their new numbers are asked for.
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("cleaning")
    assert [tuple(r) for r in cleaned.orderBy("line_no").collect()] == [("S", n, t) for n, t in enumerate(want, 1)]
    small_blocks = close_gaps(lines.where("line_no % 3 > 0"), "study_id", "line_no", block=7)
    assert [r.line for r in small_blocks.orderBy("line_no").collect()] == want
    delivery.deliver_merged(cleaned, os.path.join(scratch_dir, "out"))
    [name] = [n for n in os.listdir(os.path.join(scratch_dir, "out", "study_id=S")) if n.startswith("part-")]
    with open(os.path.join(scratch_dir, "out", "study_id=S", name)) as file:
        assert file.read() == "".join(f"{t}\n" for t in want)


def test_region_export_archives(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, TABLES)
    dest = os.path.join(scratch_dir, "zips")
    rows = jobs.region_export_archives(spark, tables, dest)
    assert_same(rows, duck(tables), jobs.REGION_EXPORT_SQL)
    want = _expected_lines(duck(tables), jobs.REGION_EXPORT_SQL, REGION_COLUMNS, ",")
    got = Counter()
    names = sorted(os.listdir(dest))
    assert all(n.endswith(".zip") for n in names)
    for name in names:
        sid = name[:-4]
        with zipfile.ZipFile(os.path.join(dest, name)) as zf:
            assert zf.namelist() == [f"{sid}.csv"]
            text = io.TextIOWrapper(zf.open(f"{sid}.csv"), encoding="utf-8").read().splitlines()
        assert text[0] == ",".join(REGION_COLUMNS)
        got.update((sid, t) for t in text[1:])
    assert got == want


def test_wide_files_cover_every_study(spark, data_dir, scratch_dir):
    tables, out = os.path.join(data_dir, TABLES), os.path.join(scratch_dir, "wide")
    rows = jobs.wide_export(spark, tables, out)
    files = [line for line in spark.read.text(out).collect()]
    header = ",".join(rows.columns)
    heads = Counter(line.study for line in files if line.value == header)
    assert heads == Counter(r.study_id for r in jobs.every_study(spark, tables).collect())
    assert len(heads) > rows.select("study_id").distinct().count()
    assert len(files) == rows.count() + len(heads)
