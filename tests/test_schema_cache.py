"""A second read of drifting study datasets opens only the files that changed."""

import pytest

from gwasforge.schemas import STUDY_COLUMNS
from gwasforge.sources import drift


@pytest.fixture()
def opened(monkeypatch):
    """The folders whose files each read opened for their schema."""
    reads, scan = [], drift.scan_footers

    def counted(files):
        reads.append(sorted(row.path.split("/")[-2] for row in files.select("path").collect()))
        return scan(files)

    monkeypatch.setattr(drift, "scan_footers", counted)
    return reads


def test_only_changed_files_are_opened(spark, data_dir, tmp_path, opened):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/sumstats.parquet").select(*STUDY_COLUMNS).drop("study_id").limit(30)
    rows = rows.coalesce(1).checkpoint()
    root, cache = f"{tmp_path}/raw/", f"{tmp_path}/schemas"

    def read():
        return drift.read_drifting_studies(spark, root, cache)

    rows.write.parquet(f"{root}S1.parquet")
    rows.withColumn("pos", rows.pos.cast("int")).write.parquet(f"{root}S2.parquet")
    first = read()
    assert opened == [["S1.parquet", "S2.parquet"]]
    assert read().schema == first.schema and read().count() == 60
    assert len(opened) == 1

    # A new study and a replaced one, which gains a column.
    rows.write.parquet(f"{root}S3.parquet")
    rows.selectExpr("*", "1.5D as info").write.mode("overwrite").parquet(f"{root}S2.parquet")
    merged = read()
    assert opened[1:] == [["S2.parquet", "S3.parquet"]]
    assert merged.where("info = 1.5").select("study_id").distinct().collect() == [("S2",)]

    # A cached schema still counts when a required column is missing elsewhere.
    rows.drop("pval").write.parquet(f"{root}S4.parquet")
    with pytest.raises(ValueError, match="'pval' is missing from 1 file"):
        read()
    with pytest.raises(ValueError, match="'pval' is missing from 1 file"):
        read()
    assert opened[2:] == [["S4.parquet"]]
