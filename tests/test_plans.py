"""The physical plans have the shape the design relies on."""

import contextlib
import io
import os

import pytest

from gwasforge import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


PIPELINES = ["region_export_rows", "slim_export_rows", "wide_export_rows", "gene_proximity",
             "near_hits", "in_genes", "annotate_studies"]


@pytest.mark.parametrize("name", PIPELINES)
def test_no_python_and_no_pair_explosion(spark, tables, name):
    text = plan_text(getattr(jobs, name)(spark, tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan holds {bad}"


def test_hits_filter_reaches_the_scan(spark, tables):
    text = plan_text(jobs.significant_hits(spark, tables))
    assert "PushedFilters: [IsNotNull(pval), LessThanOrEqual(pval,5.0E-8)" in text


def test_band_filter_reaches_the_scan(spark, tables):
    text = plan_text(jobs.slim_export_rows(spark, tables))
    assert "GreaterThanOrEqual(eaf,0.001)" in text and "LessThanOrEqual(eaf,0.999)" in text


def test_range_joins_are_equi_joins_on_bins(spark, tables):
    text = plan_text(jobs.region_export_rows(spark, tables))
    assert text.count("_bin") >= 2
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text


def test_hit_scan_reads_four_columns(spark, tables):
    from gwasforge.plans import exports
    df = exports.region_export(jobs.studies(spark, tables), jobs.variant_index(spark, tables),
                               jobs.genes(spark, tables), jobs.panel(spark, tables), broadcast=True)
    assert "ReadSchema: struct<study_id:string,chrom:string,pos:bigint,pval:double>" in plan_text(df)


def test_annotation_dedupe_reuses_join_partitioning(spark, tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(jobs.annotate_studies(spark, tables))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange per join side, both on snpid; the whole-row dedupe adds none.
    assert "SortMergeJoin" in text
    assert text.count("hashpartitioning(") == 2, text
    assert text.count("hashpartitioning(snpid") == 2, text


def test_hot_variant_key_is_split(spark, tables):
    """Half of the rows share one variant key (made up for the test); the join splits it."""
    from pyspark.sql import functions as F

    from gwasforge.plans import exports

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.shuffle.partitions": "16",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = jobs.studies(spark, tables)
        hot = rows.withColumns({"chrom": F.lit("1"), "pos": F.lit(818500).cast("bigint"),
                                "ref": F.lit("A"), "alt": F.lit("T"), "beta": F.rand(7)})
        df = exports.region_export(rows.unionByName(hot), jobs.variant_index(spark, tables),
                                   jobs.genes(spark, tables), jobs.panel(spark, tables), broadcast=True)
        df.collect()
        text = plan_text(df)
    finally:
        for k in settings:
            spark.conf.unset(k)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert "SortMergeJoin(skew=true)" in text


@pytest.mark.parametrize("name", ["region_export_rows", "region_export_suggestive"])
def test_rows_are_selected_before_annotation(spark, tables, name):
    plan = getattr(jobs, name)(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    before, _, below = plan.partition("Join Inner, (snpid")
    assert below and "Filter" not in before
    assert " OR " in below.split("Join LeftOuter")[0]


def test_long_keys_are_not_broadcast(spark):
    """Two tables of equal row count; the long keys are made up for the test."""
    from pyspark.sql import functions as F

    from gwasforge.operators.intervals import sized_broadcast

    for length, hinted in ((5, True), (400, False)):
        keys = spark.range(1000).select(F.lpad(F.col("id").cast("string"), length, "A").alias("snpid"))
        plan = sized_broadcast(keys, 2000, max_bytes=100_000)._jdf.queryExecution().logical().toString()
        assert ("broadcast" in plan) == hinted
