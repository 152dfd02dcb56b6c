"""Properties checked against brute-force statements on small generated inputs."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gwasforge.functions.keys import with_variant_key
from gwasforge.operators import intervals
from gwasforge.operators.annotate import on_panel
from gwasforge.operators.setops import union_selections
from gwasforge.plans import exports
from tests import edge_rows as fx

intervals_st = st.lists(st.tuples(st.sampled_from(["1", "2"]), st.integers(-50, 300), st.integers(0, 120)),
                        min_size=0, max_size=12)
points_st = st.lists(st.tuples(st.sampled_from(["1", "2", "3"]), st.integers(-80, 450)), min_size=1, max_size=25)


@settings(max_examples=25, deadline=None)
@given(ivs=intervals_st, pts=points_st, bin_size=st.sampled_from([1, 7, 50, 1000, 10**9]))
def test_binned_range_join_equals_brute_force(spark, ivs, pts, bin_size):
    windows = spark.createDataFrame([(c, lo, lo + w) for c, lo, w in ivs] or [("0", 0, 0)],
                                    "chr string, window_start bigint, window_end bigint")
    rows = spark.createDataFrame([(i, c, p) for i, (c, p) in enumerate(pts)], "id bigint, chrom string, pos bigint")
    got = intervals.range_match(rows, windows, ["chr"], row_keys=["chrom"], how="flag", flag="f",
                                bin_size=bin_size, broadcast=True).collect()
    want = {i: int(any(c == ic and lo <= p <= lo + w for ic, lo, w in ivs)) for i, (c, p) in enumerate(pts)}
    assert {r.id: r.f for r in got} == want
    semi = {r.id for r in intervals.range_match(rows, windows, ["chr"], row_keys=["chrom"],
                                                  bin_size=bin_size, broadcast=False).collect()}
    assert semi == {i for i, v in want.items() if v}


@settings(max_examples=25, deadline=None)
@given(ivs=intervals_st)
def test_merged_intervals_cover_the_same_positions(spark, ivs):
    if not ivs:
        return
    df = spark.createDataFrame([(c, lo, lo + w) for c, lo, w in ivs], "chr string, window_start bigint, window_end bigint")
    merged = intervals.merge_intervals(df, ["chr"]).collect()
    for chrom in {c for c, _, _ in ivs}:
        mine = sorted((r.window_start, r.window_end) for r in merged if r.chr == chrom)
        assert all(a[1] < b[0] for a, b in zip(mine, mine[1:]))
        for p in range(-60, 440):
            inside = any(c == chrom and lo <= p <= lo + w for c, lo, w in ivs)
            assert inside == any(lo <= p <= hi for lo, hi in mine)
        assert sum(r.n_merged for r in merged if r.chr == chrom) == sum(1 for c, _, _ in ivs if c == chrom)


def test_or_fusion_equals_union_of_selections(spark):
    """Flagging the three rules on one scan keeps the rows the union of the three selections keeps."""
    from gwasforge.operators.annotate import id_lookup

    studies, index, genes, panel = fx.frames(spark)
    cols = studies.columns
    union = union_selections(
        intervals.near_hits(studies), intervals.in_genes(studies, genes), on_panel(studies, index, panel))
    indexed_union = with_variant_key(union, pair_name=None).join(
        id_lookup(index).select("snpid"), "snpid", "left_semi").select(*cols)
    fused = exports.region_rows(studies, index, genes, panel).select(*cols).distinct()
    assert sorted(map(repr, map(tuple, fused.collect()))) == sorted(map(repr, map(tuple, indexed_union.collect())))


def test_multi_study_run_equals_separate_runs(spark):
    studies, index, genes, panel = fx.frames(spark)
    together = sorted(map(repr, map(tuple, exports.region_export(studies, index, genes, panel).collect())))
    apart = []
    for sid in sorted({r.study_id for r in studies.select("study_id").collect()}):
        one = studies.where(F.col("study_id") == sid)
        apart += list(map(repr, map(tuple, exports.region_export(one, index, genes, panel).collect())))
    assert together == sorted(apart)


def test_key_invariance(spark):
    rng = random.Random(3)
    bases = ["A", "C", "G", "T", "AT", "GCA"]
    rows = []
    for i in range(60):
        a, b = rng.choice(bases), rng.choice(bases)
        variants = [(a, b), (b, a), (a.lower(), b), (b, a.lower()), (a.lower(), b.lower())]
        for r, x in variants:
            rows.append((i, "7", 100 + i, r, x))
    df = spark.createDataFrame(rows, "g bigint, chrom string, pos bigint, ref string, alt string")
    keys = with_variant_key(df).groupBy("g").agg(F.count_distinct("snpid").alias("n")).collect()
    assert all(r.n == 1 for r in keys)


def test_study_sizes_are_close_to_exact(spark, data_dir):
    import os

    from gwasforge import jobs
    from tests.oracle import duck

    tables = os.path.join(data_dir, "sf0.01")
    exact = dict(duck(tables).execute(
        "SELECT study_id, count(DISTINCT concat_ws('_', chrom, CAST(pos AS VARCHAR), least(upper(ref), upper(alt)), "
        "greatest(upper(ref), upper(alt)))) FROM sumstats GROUP BY study_id").fetchall())
    rows = dict(duck(tables).execute("SELECT study_id, count(*) FROM sumstats GROUP BY study_id").fetchall())
    got = jobs.study_sizes_approx(spark, tables).collect()
    assert {r.study_id for r in got} == set(exact)
    for r in got:
        assert r.n_rows == rows[r.study_id]
        assert abs(r.n_variants_approx - exact[r.study_id]) <= 0.05 * exact[r.study_id]
