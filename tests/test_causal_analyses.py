"""Colocalisation and Mendelian randomisation against plain versions, one pair of studies at a time."""

import math
import os
from collections import defaultdict
from itertools import combinations, permutations

import pytest

from gwasforge import analyses, jobs
from gwasforge.operators.colocalise import colocalisation
from tests.oracle import duck, duck_rows

USABLE = "isfinite(beta) AND isfinite(se) AND se > 0"
STUDY = "study_id string, chrom string, pos long, ref string, alt string, beta double, se double, pval double"


def plain_log_sum(values):
    top = max(values)
    return top + math.log(sum(math.exp(value - top) for value in values))


def plain_colocalisation(rows, hits, requested):
    evidence, places = defaultdict(dict), defaultdict(set)
    for r in rows:
        share = 0.04 / (0.04 + r["se"] ** 2)
        weight = math.log(1 - share) / 2 + share * (r["beta"] / r["se"]) ** 2 / 2
        known, key = evidence[r["study_id"], r["chrom"]], (r["pos"], r["snpid"])
        known[key] = max(known.get(key, -math.inf), weight)
    for r in hits:
        places[r["study_id"], r["chrom"]].add(r["pos"])
    found = {}
    for a, b in combinations(sorted(requested), 2):
        for chrom in {chrom for _, chrom in places}:
            loci = []
            for pos in sorted(places[a, chrom] | places[b, chrom]):
                if loci and pos - loci[-1][1] <= 500_000:
                    loci[-1][1] = pos
                else:
                    loci.append([pos, pos])
            both = evidence[a, chrom].keys() & evidence[b, chrom].keys()
            for start, end in loci:
                keys = [key for key in both if start - 500_000 <= key[0] <= end + 500_000]
                if not keys:
                    continue
                one = [evidence[a, chrom][key] for key in keys]
                two = [evidence[b, chrom][key] for key in keys]
                same = plain_log_sum([x + y for x, y in zip(one, two)])
                apart = [x + y for i, x in enumerate(one) for j, y in enumerate(two) if i != j]
                terms = [0.0, math.log(1e-4) + plain_log_sum(one), math.log(1e-4) + plain_log_sum(two),
                         math.log(1e-5) + same, math.log(1e-8) + plain_log_sum(apart) if apart else -math.inf]
                total = plain_log_sum(terms)
                found[a, b, chrom, start] = (end, len(keys), math.exp(terms[3] - total), math.exp(terms[4] - total))
    return found


def as_found(df):
    return {(r.study_a, r.study_b, r.chrom, r.locus_start): (r.locus_end, r.n_variants, r.p_shared, r.p_distinct)
            for r in df.collect()}


def assert_close(found, expected):
    assert found.keys() == expected.keys() and found
    for key, values in expected.items():
        assert found[key][:2] == values[:2]
        assert found[key][2:] == pytest.approx(values[2:], abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_colocalisation(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    con = duck(tables)
    rows = duck_rows(con, f"""WITH {jobs._KEYED} SELECT study_id, chrom, pos, snpid, beta, se FROM keyed WHERE {USABLE}
                              AND study_id IN (SELECT study_id FROM study_requests)""")[0]
    hits = duck_rows(con, """SELECT study_id, chrom, pos FROM sumstats WHERE pval <= 5e-8 AND NOT isnan(pval)
                             AND study_id IN (SELECT study_id FROM study_requests)""")[0]
    requested = {r["study_id"] for r in duck_rows(con, "SELECT study_id FROM study_requests")[0]}
    assert_close(as_found(analyses.colocalisation(spark, tables)), plain_colocalisation(rows, hits, requested))


def test_very_strong_signals_do_not_overflow(spark):
    # Effects made up for the test: z-scores of 60 to 90, whose weights exceed the range of a double.
    rows = [(study, "1", pos, "A", "C", beta, 0.01, 0.0) for study, effects in
            (("s1", (0.6, 0.9, 0.1)), ("s2", (0.9, 0.6, 0.1)), ("s3", (0.1, 0.9, 0.2)))
            for pos, beta in zip((1000, 501_000, 1_001_001), effects)]
    names = [part.split()[0] for part in STUDY.split(", ")]
    plain = [dict(zip(names, row), snpid=str(row[2])) for row in rows]
    studies = spark.createDataFrame(rows, STUDY)
    requested = spark.createDataFrame([("s1",), ("s2",), ("s3",), ("s3",), ("unknown",)], "study_id string")
    assert_close(as_found(colocalisation(studies, requested)), plain_colocalisation(plain, plain, ["s1", "s2", "s3"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mendelian_randomisation(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    rows = duck_rows(duck(tables), f"""WITH {jobs._KEYED}
        SELECT study_id, chrom, pos, snpid, CASE WHEN upper(alt) >= upper(ref) THEN beta ELSE -beta END + 0.0 AS b, se,
               min(CASE WHEN NOT isnan(pval) THEN pval END) AS pval FROM keyed WHERE {USABLE}
        GROUP BY study_id, chrom, pos, snpid, b, se QUALIFY count(*) OVER (PARTITION BY study_id, snpid) = 1""")[0]
    effects, hits = defaultdict(dict), defaultdict(list)
    for r in rows:
        effects[r["study_id"]][r["snpid"]] = r["b"], r["se"]
        if r["pval"] is not None and r["pval"] <= 5e-8:
            hits[r["study_id"]].append((r["pval"], r["pos"], r["snpid"], r["chrom"]))
    leads = {}
    for study, own in hits.items():
        leads[study] = []
        for _, pos, key, chrom in sorted(own):
            if all(chrom != c or abs(pos - p) > 500_000 for c, p, _ in leads[study]):
                leads[study].append((chrom, pos, key))
    expected = {}
    for exposure, outcome in permutations(effects, 2):
        used = [(effects[exposure][key][0], *effects[outcome][key]) for _, _, key in leads.get(exposure, []) if key in effects[outcome]]
        if used:
            xx = sum(x * x / se**2 for x, _, se in used)
            beta, error = (sum(x * y / se**2 for x, y, se in used) / xx, xx**-0.5) if xx else (None, None)
            pval = math.erfc(abs(beta / error) / math.sqrt(2)) if xx else None
            expected[exposure, outcome] = (len(used), beta, error, pval)
    found = {(r.exposure, r.outcome): (r.n_instruments, r.beta, r.se, r.pval)
             for r in analyses.mendelian_randomisation(spark, tables).collect()}
    assert found.keys() == expected.keys() and found
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-6), key
