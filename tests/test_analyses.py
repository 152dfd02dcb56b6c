"""The analyses return what their SQL statements say, and write complete files."""

import glob
import math
import os

import pytest

from gwasforge import analyses, jobs
from tests.oracle import assert_same, duck, duck_rows

CASES = {
    "cross_study_lookup": analyses.CROSS_STUDY_LOOKUP_SQL,
    "gene_association": analyses.GENE_ASSOCIATION_SQL,
    "ld_score_input": analyses.LD_SCORE_INPUT_SQL,
    "study_quality_report": analyses.STUDY_QUALITY_REPORT_SQL,
    "apply_redeliveries": analyses.APPLY_REDELIVERIES_SQL,
    "harmonise_studies": analyses.HARMONISE_STUDIES_SQL,
    "redelivery_changes": analyses.REDELIVERY_CHANGES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_analysis_matches_sql(spark, data_dir, name, scale):
    tables = os.path.join(data_dir, scale)
    assert_same(getattr(analyses, name)(spark, tables), duck(tables), CASES[name])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_meta_analysis(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    expected = {r["snpid"]: r for r in duck_rows(duck(tables), analyses.META_ANALYSIS_SQL)[0]}
    found = analyses.meta_analysis(spark, tables).collect()
    assert len(found) == len(expected)
    for row in found:
        own = expected[row["snpid"]]
        assert (row["effect_allele"], row["n_studies"]) == (own["effect_allele"], own["n_studies"])
        assert row["beta"] == pytest.approx(own["beta"], abs=1e-12) and row["se"] == pytest.approx(own["se"])
        assert row["pval"] == pytest.approx(math.erfc(abs(row["beta"] / row["se"]) / math.sqrt(2)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lead_variants(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    con = duck(tables)
    found = {(r.study_id, r.snpid): r.asDict() for r in analyses.lead_variants(spark, tables).collect()}
    for row in duck_rows(con, analyses.UNCONTESTED_LEADS_SQL)[0]:
        own = found[row["study_id"], row["snpid"]]
        assert {name: own[name] for name in row} == row
    # One at a time, as the definition has it.
    hits = duck_rows(con, f"""WITH {jobs._KEYED} SELECT study_id, chrom, pos, snpid, min(pval) AS pval
                              FROM keyed WHERE pval <= 5e-8 GROUP BY ALL""")[0]
    hits.sort(key=lambda r: (r["pval"], r["pos"], r["snpid"]))
    expected = {}
    while hits:
        lead = hits[0]
        near = [r for r in hits if (r["study_id"], r["chrom"]) == (lead["study_id"], lead["chrom"])
                and abs(r["pos"] - lead["pos"]) <= 500_000]
        expected[lead["study_id"], lead["snpid"]] = len(near)
        hits = [r for r in hits if r not in near]
    assert {key: r["n_hits"] for key, r in found.items()} == expected


def test_ld_score_files_have_a_header(spark, data_dir, tmp_path):
    rows = analyses.ld_score_input(spark, os.path.join(data_dir, "sf0.01"), str(tmp_path / "out")).count()
    files = [open(path).read().splitlines() for path in glob.glob(f"{tmp_path}/out/study_id=*/part-*")]
    assert {lines[0] for lines in files} == {"rs_id\ta1\ta2\tz\tn"}
    assert sum(len(lines) - 1 for lines in files) == rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_credible_sets(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    rows = duck_rows(duck(tables), f"""WITH {jobs._KEYED} SELECT * FROM keyed
                                       WHERE isfinite(beta) AND isfinite(se) AND se > 0""")[0]
    variants = {}
    for row in rows:
        r = 0.04 / (0.04 + row["se"] ** 2)
        weight = math.log(1 - r) / 2 + r * (row["beta"] / row["se"]) ** 2 / 2
        pval = row["pval"] if row["pval"] is not None and not math.isnan(row["pval"]) else math.inf
        known = variants.setdefault((row["study_id"], row["chrom"], row["pos"], row["snpid"]), [-math.inf, math.inf])
        known[:] = max(known[0], weight), min(known[1], pval)
    hits, expected = sorted((p, key[2], key[3], key) for key, (_, p) in variants.items() if p <= 5e-8), {}
    while hits:
        study, chrom, pos, lead = hits[0][3]
        near = {key for key in variants if key[:2] == (study, chrom) and abs(key[2] - pos) <= 500_000}
        hits = [hit for hit in hits if hit[3] not in near]
        top = max(variants[key][0] for key in near)
        total, held = sum(math.exp(variants[key][0] - top) for key in near), 0.0
        for key in sorted(near, key=lambda k: (-variants[k][0], k[3])):
            if held >= 0.95:
                break
            posterior = math.exp(variants[key][0] - top) / total
            expected[study, lead, key[3]], held = posterior, held + posterior
    found = {(r.study_id, r.lead_snpid, r.snpid): r.posterior for r in analyses.credible_sets(spark, tables).collect()}
    assert found.keys() == expected.keys() and found
    assert all(found[key] == pytest.approx(value) for key, value in expected.items())


def test_unmatched_rows_are_set_aside(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "odd")
    analyses.harmonise_studies(spark, tables, str(tmp_path / "out"))
    assert_same(spark.read.parquet(str(tmp_path / "out/unmatched")), duck(tables), """SELECT s.* FROM sumstats s ANTI JOIN variant_index v
        ON v.chr_id = replace(regexp_replace(s.chrom, '^(?i)chr', ''), '23', 'X') AND v.position = s.pos
       AND [upper(s.ref), upper(s.alt)] IN ([upper(ref_allele), upper(alt_allele)], [upper(alt_allele), upper(ref_allele)])""")
