"""Batch runs: per-study folders and commit markers, refusal, replacement, resume."""

import os

import pytest
from pyspark.sql import functions as F

from gwasforge import jobs
from gwasforge.plans import batch, exports
from gwasforge.sources import catalog, readers, sinks
from tests import edge_rows as fx

# Object-store roots and listings below are made up for the tests.
RAW = "gs://bucket/raw/"
EXP = "gs://bucket/exports/"


def listing(spark, paths):
    return spark.createDataFrame([(p, None, 0) for p in paths],
                                 "path string, modification_time timestamp, length bigint")


@pytest.fixture(scope="module")
def inputs(spark):
    return fx.frames(spark)


def pipeline(inputs):
    _, index, genes, panel = inputs
    return lambda rows: exports.region_export(rows, index, genes, panel)


def files_under(root):
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            if not n.startswith(".") and not d.split(os.sep)[-1].startswith("_"):
                out.setdefault(os.path.relpath(d, root), []).append(n)
    return out


def raw_catalog(spark, ids):
    paths = [RAW] + [f"{RAW}{i}.parquet/part-0.parquet" for i in ids] + [f"{RAW}{i}.parquet/_SUCCESS" for i in ids]
    return catalog.discover_studies(listing(spark, paths), RAW)


def test_every_study_gets_a_committed_folder(spark, inputs, scratch_dir):
    studies = inputs[0]
    cat = raw_catalog(spark, ["S1", "S2", "S3", "S4", "S5"])
    root = os.path.join(scratch_dir, "out")
    done = batch.run_batch(studies, cat, pipeline(inputs), root)
    counts = {r.study_id: r.n_rows for r in done.counts.collect()}
    assert counts == {"S1": 8, "S2": 2, "S3": 0, "S4": 1, "S5": 0}
    for sid in counts:
        assert os.path.exists(os.path.join(root, f"study_id={sid}", "_SUCCESS"))
    back = readers.read_export(spark, root)
    assert back.count() == 11
    with pytest.raises(FileExistsError):
        batch.run_batch(studies, cat.where(F.col("study_id") == "S1"), pipeline(inputs), root)


def test_replace_leaves_no_stale_files(spark, inputs, scratch_dir):
    studies = inputs[0]
    root = os.path.join(scratch_dir, "out")
    cat = raw_catalog(spark, ["S1", "S2"])
    batch.run_batch(studies, cat, pipeline(inputs), root)
    # S2 now has no rows: its old folder must end holding nothing but an empty result.
    changed = studies.where(F.col("study_id") != "S2")
    batch.run_batch(changed, cat, pipeline(inputs), root, mode="replace")
    back = {r.study_id: r for r in readers.read_export(spark, root).groupBy("study_id").count().collect()}
    assert "S2" not in back and back["S1"]["count"] == 8
    assert os.path.exists(os.path.join(root, "study_id=S2", "_SUCCESS"))


def test_resume_skips_committed_and_second_run_does_nothing(spark, inputs, scratch_dir):
    studies = inputs[0]
    root = os.path.join(scratch_dir, "out")
    table = os.path.join(scratch_dir, "completed")
    cat = raw_catalog(spark, ["S1", "S2", "S3", "S4"])
    # S1 committed earlier, S9 exported but no longer listed, S2 half-written.
    earlier = listing(spark, [EXP, f"{EXP}S1/part-0.csv", f"{EXP}S1/_SUCCESS", f"{EXP}S9/_SUCCESS",
                              f"{EXP}study_id=S2/part-0.csv"])
    first = batch.resume(studies, cat, pipeline(inputs), root, table, earlier, EXP)
    assert sorted(r.study_id for r in first.counts.collect()) == ["S2", "S3", "S4"]
    second = batch.resume(studies, cat, pipeline(inputs), root, table, earlier, EXP)
    assert second.counts.count() == 0
    recorded = spark.read.parquet(table).groupBy("study_id").count().collect()
    assert sorted((r.study_id, r["count"]) for r in recorded) == [("S2", 1), ("S3", 1), ("S4", 1)]


def test_replaced_plain_folders_are_not_read(spark, inputs, scratch_dir):
    """Earlier output in ``<id>/`` folders, half-written and committed; its one line is made up for the test."""
    root = os.path.join(scratch_dir, "out")
    old = "rs0,1,1,A,G,,,,,,,,\n"
    for sid, committed in (("S1", False), ("S2", True), ("S9", True), ("S8", False)):
        os.makedirs(f"{root}/{sid}")
        open(f"{root}/{sid}/part-0.csv", "w").write(old)
        if committed:
            open(f"{root}/{sid}/_SUCCESS", "w").close()
            os.utime(f"{root}/{sid}/_SUCCESS", (1, 1))
    cat = raw_catalog(spark, ["S1", "S2"])
    with pytest.raises(FileExistsError):
        batch.run_batch(inputs[0], cat, pipeline(inputs), root)
    batch.run_batch(inputs[0], cat, pipeline(inputs), root, mode="replace")
    rows = readers.read_export(spark, root).groupBy("study_id").count().collect()
    # S9 is another committed study and stays; S8 never committed.
    assert {r.study_id: r["count"] for r in rows} == {"S1": 8, "S2": 2, "S9": 1}


def test_finished_studies_are_not_opened(spark, inputs, scratch_dir):
    """The folder of a finished study holds a damaged file made up for the test."""
    raw = f"{scratch_dir}/raw"
    for sid in ("S1", "S2"):
        inputs[0].where(F.col("study_id") == sid).drop("study_id").write.parquet(f"{raw}/{sid}.parquet")
    os.makedirs(f"{raw}/S3.parquet")
    open(f"{raw}/S3.parquet/part-0.parquet", "w").write("damaged")
    out = batch.export_until_done(
        lambda ids: readers.read_study_folders(spark, raw, ids), raw_catalog(spark, ["S1", "S2", "S3"]), pipeline(inputs),
        f"{scratch_dir}/out", f"{scratch_dir}/done", listing(spark, [f"{EXP}S3/_SUCCESS"]), EXP, round_size=1)
    assert sorted((r.study_id, r.n_rows, r["round"]) for r in out.collect()) == [("S1", 8, 1), ("S2", 2, 2)]


def test_rounds_until_done(spark, inputs, scratch_dir):
    studies = inputs[0]
    cat = raw_catalog(spark, ["S1", "S2", "S3", "S4"])
    out = batch.export_until_done(studies, cat, pipeline(inputs), os.path.join(scratch_dir, "o"),
                                  os.path.join(scratch_dir, "t"), round_size=3).collect()
    assert sorted(r.study_id for r in out) == ["S1", "S2", "S3", "S4"]
    assert sorted(r["round"] for r in out) == [1, 1, 1, 2]
    assert {r.study_id: r.n_rows for r in out} == {"S1": 8, "S2": 2, "S3": 0, "S4": 1}


def test_manifest_with_unknown_id_fails_before_writing(spark, inputs, scratch_dir):
    cat = raw_catalog(spark, ["S1", "S2"])
    manifest = spark.createDataFrame([("S1",), (" S2",)], "study_id string")
    with pytest.raises(ValueError, match="' S2'"):
        catalog.select_studies(cat, manifest)
    ok = catalog.select_studies(cat, spark.createDataFrame([("S1",), ("S1",)], "study_id string"))
    assert [r.study_id for r in ok.collect()] == ["S1"]


def test_listing_and_slices(spark):
    cat = raw_catalog(spark, ["b", "a", "007", "c"])
    numbered = catalog.study_batches(cat, batch_size=2).collect()
    assert sorted((r.position, r.study_id, r.batch) for r in numbered) == [
        (1, "007", 1), (2, "a", 1), (3, "b", 2), (4, "c", 2)]
    assert [r.study_id for r in catalog.study_slice(cat, 2, 4).orderBy("position").collect()] == ["a", "b"]


def test_list_objects_sees_markers(spark, scratch_dir):
    root = os.path.join(scratch_dir, "raw")
    spark.range(3).write.parquet(os.path.join(root, "S1.parquet"))
    got = readers.list_objects(spark, root)
    cat = catalog.discover_studies(got, readers.qualify(spark, root)).collect()
    assert [(r.study_id, r.has_success) for r in cat] == [("S1", True)]
    assert sinks.path_exists(spark, os.path.join(root, "S1.parquet", "_SUCCESS"))


def test_finished_prefers_plain_layout(spark):
    got = catalog.finished_studies(listing(spark, [
        EXP, f"{EXP}A/_SUCCESS", f"{EXP}study_id=A/_SUCCESS", f"{EXP}study_id=B/_SUCCESS",
        f"{EXP}C/part-0.csv", f"{EXP}D/_temporary/0/x"]), EXP).collect()
    assert sorted((r.study_id, r.layout) for r in got) == [("A", "plain"), ("B", "keyed")]
    half = catalog.half_written_exports(listing(spark, [EXP, f"{EXP}C/part-0.csv", f"{EXP}D/_temporary/0/x",
                                                        f"{EXP}A/_SUCCESS"]), EXP).collect()
    assert sorted((r.study_id, r.n_objects) for r in half) == [("C", 1), ("D", 1)]


def test_listing_on_executors_equals_driver_walk(spark, scratch_dir):
    root = os.path.join(scratch_dir, "raw2")
    for sid in ["S1", "S2", "007"]:
        spark.range(5).repartition(2).write.parquet(os.path.join(root, f"{sid}.parquet"))
    os.makedirs(os.path.join(root, "S3.parquet", "_temporary", "0"))
    with open(os.path.join(root, "S3.parquet", "_temporary", "0", "part-0.parquet"), "w") as fh:
        fh.write("x")
    with open(os.path.join(root, "notes.txt"), "w") as fh:
        fh.write("y")
    spread = sorted(map(tuple, readers.list_objects(spark, root).collect()))
    walked = sorted(map(tuple, readers.list_objects(spark, root, on_executors=False).collect()))
    assert spread == walked
    assert any(p.endswith("S3.parquet/_temporary/0/part-0.parquet") for p, _, _ in spread)


def test_exports_cover_studies_missing_from_the_listing(spark, data_dir, scratch_dir):
    """A study that has rows but no listed object is exported all the same."""
    tables = os.path.join(data_dir, "sf0.001")
    some = spark.read.parquet(f"{tables}/sumstats.parquet").groupBy("study_id").count().orderBy("count").tail(1)[0].study_id
    for name in ("sumstats", "variant_index", "gene_index", "hm3_panel"):
        os.symlink(f"{tables}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    listing = spark.read.parquet(f"{tables}/study_files.parquet")
    listing.where(~listing.path.contains(some)).write.parquet(f"{scratch_dir}/study_files.parquet")
    for job in (jobs.slim_export, jobs.region_export, jobs.region_export_panel_only):
        assert sorted(map(str, job(spark, scratch_dir).collect())) == sorted(map(str, job(spark, tables).collect()))
    assert jobs.slim_export(spark, scratch_dir).where(f"study_id = '{some}'").count() > 0


def test_study_ids_with_special_characters_survive(spark, scratch_dir):
    """Ids made up for the test, in a folder whose name holds a space."""
    ids = ["A:1", "B 2", "C%3", "D+4"]
    rows = spark.createDataFrame([(i, "1", n) for n, i in enumerate(ids)], "study_id string, chrom string, pos long")
    root = f"{scratch_dir}/with space/out"
    sinks.write_studies(rows, root, ids, nonempty=set(ids))
    back = readers.read_lines(spark, root).select("study_id").distinct().collect()
    assert sorted(r.study_id for r in back) == sorted(ids)
