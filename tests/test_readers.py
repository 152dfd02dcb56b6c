"""Readers: checked columns and types, ids as text, lists taken exactly as stored."""

import os

import pytest

from gwasforge.sources import readers


def test_study_id_comes_from_the_dataset_folder(spark, scratch_dir):
    root = os.path.join(scratch_dir, "raw")
    rows = [("X", "1", 5, "A", "G", 0.1, 0.01, 0.5, 10, None, 0.3)]
    schema = ("study_id string, chrom string, pos int, ref string, alt string, beta double, se double, "
              "pval double, n_total int, n_cases int, eaf float")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, "007.parquet"))
    df = readers.read_studies(spark, os.path.join(root, "007.parquet"), root=root)
    got = df.collect()
    assert [r.study_id for r in got] == ["007"]
    assert dict(df.dtypes)["pos"] == "bigint" and dict(df.dtypes)["eaf"] == "double"


def test_missing_or_lossy_columns_fail(spark, scratch_dir):
    path = os.path.join(scratch_dir, "s.parquet")
    spark.createDataFrame([("S", "1", 5.5, "A", "G")], "study_id string, chrom string, pos double, ref string, alt string") \
        .write.parquet(path)
    with pytest.raises(ValueError, match="'pos'"):
        readers.read_studies(spark, path)
    path2 = os.path.join(scratch_dir, "g.parquet")
    spark.createDataFrame([("1", 5)], "chr string, start bigint").write.parquet(path2)
    with pytest.raises(ValueError, match="'end'"):
        readers.read_gene_index(spark, path2)


def test_null_allele_fails_on_read(spark):
    df = spark.createDataFrame(
        [("S", "1", 5, None, "G", 0.1, 0.01, 0.5, 10, None, 0.3)],
        "study_id string, chrom string, pos bigint, ref string, alt string, beta double, se double, "
        "pval double, n_total bigint, n_cases bigint, eaf double")
    with pytest.raises(Exception, match="NULL ref or alt"):
        readers.validate_studies(df).collect()


def test_extra_columns_are_kept(spark):
    df = spark.createDataFrame(
        [("S", "1", 5, "A", "G", 0.1, 0.01, 0.5, 10, None, 0.3, "x")],
        "study_id string, chrom string, pos bigint, ref string, alt string, beta double, se double, "
        "pval double, n_total bigint, n_cases bigint, eaf double, info string")
    assert readers.validate_studies(df).columns[-1] == "info"


def test_lists_are_taken_exactly(spark, scratch_dir):
    path = os.path.join(scratch_dir, "panel.txt")
    # Invented ids: a trailing space, a carriage return, a second field, a repeat and a blank line.
    with open(path, "w", newline="") as fh:
        fh.write("rs1\nrs2 \nrs3\r\nrs4,extra\nrs1\n\n")
    got = [r.rs_id for r in readers.read_panel(spark, path).collect()]
    assert got == ["rs1", "rs2 ", "rs3\r", "rs4", "rs1"]
    manifest = os.path.join(scratch_dir, "manifest.txt")
    with open(manifest, "w") as fh:
        fh.write("007\n 007\n007\n")
    assert sorted(r.study_id for r in readers.read_manifest(spark, manifest).collect()) == [" 007", "007"]


def test_export_read_back_keeps_null_and_empty_apart(spark, scratch_dir):
    root = os.path.join(scratch_dir, "exp")
    df = spark.createDataFrame([("S", "", None, float("nan")), ("S", None, "", 5e-8)],
                               "study_id string, rs_id string, chrom string, pval double")
    df.write.partitionBy("study_id").csv(root)
    back = readers.read_export(spark, root, ["rs_id", "chrom", "pval"]).collect()
    assert sorted((r.rs_id is None, r.rs_id, r.chrom) for r in back) == [
        (False, "", None), (True, None, "")]
