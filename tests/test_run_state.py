"""Restarted and repeated runs: stored lookups, commit records and output in a fixed place."""

import os

import pytest

from gwasforge import config, jobs
from gwasforge.plans import batch, exports
from gwasforge.sources import catalog, lookups, readers, sinks
from tests import edge_rows as fx
from tests.oracle import assert_same, duck
from tests.test_batch import raw_catalog
from tests.test_plans import plan_text


def files_below(root):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(root) for name in names}


@pytest.mark.parametrize("job, sql", [(jobs.region_export_resume, jobs.REGION_EXPORT_RESUME_SQL),
                                      (jobs.slim_export_resume, jobs.SLIM_EXPORT_RESUME_SQL)])
def test_second_resume_writes_nothing(spark, data_dir, job, sql):
    tables = os.path.join(data_dir, "sf0.01")
    assert_same(job(spark, tables), duck(tables), sql)
    root = spark.conf.get("spark.checkpoint.dir")
    state = [os.path.join(root, name) for name in os.listdir(root) if "-resume-" in name]
    before = {folder: files_below(folder) for folder in state}
    assert_same(job(spark, tables), duck(tables), sql)
    assert before == {folder: files_below(folder) for folder in state}


def test_state_follows_the_inputs(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/a.parquet")
    first = config.state_path(spark, "run", [f"{scratch_dir}/a.parquet"])
    assert first == config.state_path(spark, "run", [f"{scratch_dir}/a.parquet"])
    spark.range(3).write.mode("append").parquet(f"{scratch_dir}/a.parquet")
    assert first != config.state_path(spark, "run", [f"{scratch_dir}/a.parquet"])


def test_stored_index_is_not_shuffled(spark, data_dir, scratch_dir):
    """Small tables are not broadcast here, as large ones would not be."""
    tables, folder = os.path.join(data_dir, "sf0.01"), f"{scratch_dir}/look'ups"
    rows, index, panel = jobs.studies(spark, tables), jobs.variant_index(spark, tables), jobs.panel(spark, tables)
    lookups.prepared_lookups(folder, index, panel)
    written = files_below(folder)
    # As in a later session, which knows no table of that name.
    for table in spark.catalog.listTables():
        if table.name.startswith("variant_index_"):
            spark.sql(f"DROP TABLE {table.name}")
    kept = lookups.prepared_lookups(folder, index, panel)
    assert written == files_below(folder)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        slim = exports.slim_export(rows, kept.index)
        text = plan_text(slim)
        assert text.count("hashpartitioning(") == 1 and "Bucketed: true" in text, text
        assert_same(slim, duck(tables), jobs.SLIM_EXPORT_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    region = exports.region_export(rows, kept.index, jobs.genes(spark, tables), kept.panel)
    assert_same(region, duck(tables), jobs.REGION_EXPORT_SQL)


def test_commit_record_names_the_valid_folder(spark, scratch_dir):
    """An older ``<id>/`` folder whose marker was touched later; its line is made up for the test."""
    studies, index, genes, panel = fx.frames(spark)
    root = os.path.join(scratch_dir, "out")
    os.makedirs(f"{root}/S1")
    with open(f"{root}/S1/part-0.csv", "w") as file:
        file.write("rs0,1,1,A,G,,,,,,,,\n")
    batch.run_batch(studies, raw_catalog(spark, ["S1", "S2"]), lambda rows: exports.region_export(rows, index, genes, panel),
                    root, mode="replace", completion_table=f"{root}/_completed")
    open(f"{root}/S1/_SUCCESS", "w").close()
    os.utime(f"{root}/S1/_SUCCESS", (2**32, 2**32))
    assert {r.study_id: r["count"] for r in readers.read_export(spark, root).groupBy("study_id").count().collect()} == {"S1": 8, "S2": 2}
    old = catalog.superseded_folders(readers.list_objects(spark, root), readers.qualify(spark, root), sinks.commit_records(spark, root))
    assert [(r.folder.rsplit("/", 2)[1], r.study_id, r.n_objects) for r in old.collect()] == [("S1", "S1", 2)]


def test_existing_folders_are_refused_before_any_work(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/S1")

    def never(rows):
        raise AssertionError("the export ran")

    with pytest.raises(FileExistsError):
        batch.run_batch(fx.frames(spark)[0], raw_catalog(spark, ["S1"]), never, scratch_dir)


def test_overwrite_from_a_position_inside_the_listing(spark, data_dir, scratch_dir):
    """Studies from position 3 on get new output; that of the first two stays as it was."""
    tables, root = os.path.join(data_dir, "sf0.01"), os.path.join(scratch_dir, "out")
    jobs.region_export_batch(spark, tables, out_root=root)
    before = {path: when for path, when in files_below(root).items() if "/study_id=" in path}
    rows = jobs.region_export_overwrite_from(spark, tables, start=3, out_root=root)
    assert_same(rows, duck(tables), jobs.REGION_EXPORT_OVERWRITE_FROM_SQL.replace("1719", "3"))
    assert rows.count() > 0
    first = {r.study_id for r in jobs.study_batches(spark, tables).where("position < 3").collect()}
    after = {path: when for path, when in files_below(root).items() if "/study_id=" in path}
    kept = {path for path in before if after.get(path) == before[path]}
    assert kept == {path for path in before if path.split("/study_id=")[1].split("/")[0] in first}
    assert_same(readers.read_export(spark, root), duck(tables), jobs.REGION_EXPORT_BATCH_SQL)
