"""Hand-derived results on rows built to sit on every boundary of the rules."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gwasforge.functions.keys import with_variant_key
from gwasforge.plans import exports
from gwasforge.operators import annotate, filters, intervals
from gwasforge.operators.numbering import number_rows
from gwasforge.sources.drift import read_drifting_studies
from tests import edge_rows as fx


def tags(rows):
    return Counter(f"{fx.tag_of(r)}:{'NULL' if r['rs_id'] is None else r['rs_id']}" for r in rows)


@pytest.fixture(scope="module")
def inputs(spark):
    return fx.frames(spark)


@pytest.mark.parametrize("bin_size", [1_000_000, 1_000, 7, 10**12])
def test_region_export(inputs, bin_size):
    studies, index, genes, panel = inputs
    rows = exports.region_export(studies, index, genes, panel, bin_size=bin_size).collect()
    assert tags(rows) == fx.bag(fx.EXPECTED["region"])


def test_region_export_without_broadcast(inputs):
    studies, index, genes, panel = inputs
    rows = exports.region_export(studies, index, genes, panel, broadcast=False).collect()
    assert tags(rows) == fx.bag(fx.EXPECTED["region"])


def test_slim_export_rows(inputs):
    studies, index, _, _ = inputs
    got = Counter((r.study_id, r.rs_id, r.pval, r.n_total) for r in exports.slim_export(studies, index).collect())
    by_tag = {t: (s, p) for t, s, _, _, _, _, p, _ in fx.STUDY_ROWS}
    want = Counter()
    for item in fx.EXPECTED["slim"].split():
        tag, rs = item.split(":")
        s, p = by_tag[tag]
        want[(s, None if rs == "NULL" else rs, p, 1000)] += 1
    assert got == want
    kept = filters.drop_missing_id(exports.slim_export(studies, index)).count()
    assert kept == sum(fx.bag(fx.EXPECTED["slim_with_ids"]).values())


def test_wide_export(inputs):
    studies, index, genes, _ = inputs
    rows = exports.wide_export(studies, index, genes).collect()
    assert tags(rows) == fx.bag(fx.EXPECTED["wide"])
    assert all(r.snpid.count("_") == 3 for r in rows)


def test_gene_proximity(inputs):
    _, index, genes, _ = inputs
    rows = exports.gene_proximity(index, genes).collect()
    assert len(rows) == 13
    flagged = {(r.chr_id, r.position, r.ref_allele, r.alt_allele) for r in rows if r.ingene == 1}
    assert flagged == {(c, p, a, b) for c, p, a, b, *_ in fx.INDEX_ROWS if c == "2" and p >= 5_000_000}


def test_panel_only_and_resolution(inputs):
    studies, index, _, panel = inputs
    resolved = annotate.resolve_panel(panel, index).collect()
    assert sorted(r.snpid for r in resolved) == ["X_100_A_G", "X_100_A_T"]
    rows = exports.panel_only_export(studies, index, panel).collect()
    assert tags(rows) == Counter(["k:rs11", "l:rs11"])


def test_key_ignores_allele_order_and_case(spark):
    df = spark.createDataFrame([("1", 5, "t", "c"), ("1", 5, "C", "T"), ("2", 7, "A", "AT"), ("2", 7, "at", "a")],
                               "chrom string, pos bigint, ref string, alt string")
    keys = [r.snpid for r in with_variant_key(df).collect()]
    assert keys == ["1_5_C_T", "1_5_C_T", "2_7_A_AT", "2_7_A_AT"]


def test_null_allele_fails(spark):
    df = spark.createDataFrame([("1", 5, None, "C")], "chrom string, pos bigint, ref string, alt string")
    with pytest.raises(Exception, match="NULL"):
        with_variant_key(df).collect()


def test_near_hits_stays_in_study(inputs):
    studies, *_ = inputs
    rows = intervals.near_hits(studies).collect()
    assert Counter(fx.tag_of(r) for r in rows) == Counter("b c d e q r".split())


def test_merge_intervals_touching_and_nested(spark):
    df = spark.createDataFrame([("1", 1, 5), ("1", 5, 9), ("1", 11, 20), ("1", 12, 13), ("1", 21, 21), ("2", 1, 1)],
                               "chr string, window_start bigint, window_end bigint")
    got = sorted(tuple(r) for r in intervals.merge_intervals(df, ["chr"]).collect())
    assert got == [("1", 1, 9, 2), ("1", 11, 20, 2), ("1", 21, 21, 1), ("2", 1, 1, 1)]


def test_float_threshold_is_not_rounded(spark):
    df = spark.createDataFrame([(5e-8,), (float(5e-8) * (1 + 1e-15),), (float("nan"),), (None,), (0.0,)], "pval double")
    assert sorted(r.pval for r in filters.significant(df).collect()) == [0.0, 5e-8]


def test_number_rows_matches_a_sorted_count(spark):
    rows = [(f"S{i % 3}", (i * 7919) % 101, f"x{i}") for i in range(400)] + [("S0", 5, "dup"), ("S0", 5, "dup")]
    df = spark.createDataFrame(rows, "g string, k bigint, v string")
    got = number_rows(df, ["g", "k"], "n", group="g", partitions=7).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.n, r.k))
    for g, items in by_group.items():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1))
        assert [k for _, k in items] == sorted(k for _, k in items)
    flat = number_rows(df, ["k"], "n", partitions=5).collect()
    assert sorted(r.n for r in flat) == list(range(1, len(rows) + 1))


def test_number_rows_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = number_rows(spark.range(600_000).selectExpr("hash(id) AS k", "id"), ["k"], "n")
        assert numbered.selectExpr("count(DISTINCT n)", "min(n)", "max(n)").first() == (600_000, 1, 600_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_datasets_with_and_without_study_id_and_arrays_merge(spark, data_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "sumstats.parquet")).limit(20).cache()
    rows.drop("study_id").withColumn("tags", F.array(F.lit("x"))).write.parquet(f"{tmp_path}/raw/S1.parquet")
    rows.withColumn("study_id", F.lit("wrong")).write.parquet(f"{tmp_path}/raw/S2.parquet")
    merged = read_drifting_studies(spark, f"{tmp_path}/raw/")
    assert {(r.study_id, str(r.tags)) for r in merged.collect()} == {("S1", "['x']"), ("S2", "None")}
