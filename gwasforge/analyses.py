"""Ready-made analyses over a folder of input tables, each ``(spark, tables_dir) -> DataFrame``.

Besides the tables of ``gwasforge.jobs`` they read ``study_requests`` (the
studies to pool) and ``study_redeliveries`` (corrected study datasets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gwasforge import config
from gwasforge.jobs import _KEYED, _LISTED, _LOOKUP, every_study, panel, studies, table, variant_index
from gwasforge.operators import association, colocalise, finemap, harmonise, leads, quality, randomisation
from gwasforge.plans import delivery
from gwasforge.schemas import STUDY_COLUMNS, STUDY_TYPES, ddl
from gwasforge.sources import sinks


def cross_study_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Significant variants in all studies that carry them, with effects on one common allele."""
    return association.cross_study_lookup(studies(spark, tables_dir))


def meta_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled effect of each variant over the requested studies."""
    return association.meta_analysis(studies(spark, tables_dir), table(spark, tables_dir, "study_requests"))


def gene_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongest variant and corrected p-value of every gene in every study."""
    genes = table(spark, tables_dir, "gene_index")
    return association.gene_association(studies(spark, tables_dir), variant_index(spark, tables_dir), genes)


def ld_score_input(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Input of LD-score regression, also written as one tab-separated file per study with a header line."""
    found = association.ld_score_input(studies(spark, tables_dir), variant_index(spark, tables_dir), panel(spark, tables_dir))
    config.shared_dir(spark)
    rows = found.checkpoint()
    columns = rows.drop("study_id").columns
    merged = delivery.merge_parts(delivery.as_lines(rows, columns, "\t"), columns, "\t", every_study(spark, tables_dir))
    delivery.deliver_merged(merged, out_root or config.work_path(spark, "ld-score-input"))
    return rows


def apply_redeliveries(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Study data in which each study's newest sound redelivery replaces its rows.

    Writes ``<out_root>/studies``, the replaced studies only, one folder each, and
    ``<out_root>/quarantine``, the study and time of each faulty delivery.
    """
    out_root = out_root or config.work_path(spark, "redeliveries")
    current, deliveries = studies(spark, tables_dir).select(*STUDY_COLUMNS), table(spark, tables_dir, "study_redeliveries")
    newest, faulty = association.split_deliveries(deliveries)
    faulty.write.parquet(f"{out_root}/quarantine")
    replaced = association.redelivered(current.limit(0), deliveries, newest)
    replaced.write.partitionBy("study_id").parquet(f"{out_root}/studies")
    return association.redelivered(current, deliveries, newest)


def lead_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongest variant of each neighbourhood of hits in each study, with the nearest gene."""
    found = leads.independent_leads(studies(spark, tables_dir))
    return leads.with_nearest_gene(found, table(spark, tables_dir, "gene_index"))


def study_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated, unindexed and unusable rows of every study, and the inflation of its test statistics."""
    return quality.study_quality(studies(spark, tables_dir), variant_index(spark, tables_dir), every_study(spark, tables_dir))


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the newest sound redelivery of each study would change in its data."""
    deliveries = table(spark, tables_dir, "study_redeliveries")
    newest, _ = association.split_deliveries(deliveries)
    return association.redelivery_changes(studies(spark, tables_dir).select(*STUDY_COLUMNS), deliveries, newest)


def harmonise_studies(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """All studies with the chromosome names, allele order and effect direction of the variant index.

    Writes ``<out_root>/studies``, one folder per study, and ``<out_root>/unmatched``,
    the rows that the index has no variant for, as stored.
    """
    out_root = out_root or config.work_path(spark, "harmonised")
    config.shared_dir(spark)
    matched = harmonise.match_to_index(studies(spark, tables_dir), variant_index(spark, tables_dir)).checkpoint()
    matched.where("turned is null").select(*STUDY_COLUMNS).write.parquet(f"{out_root}/unmatched")
    sinks.clustered(harmonise.harmonised(matched)).write.partitionBy("study_id").parquet(f"{out_root}/studies")
    stored = [name for name in STUDY_COLUMNS if name != "study_id"]
    written = spark.read.schema(ddl(STUDY_TYPES, ["study_id", *stored])).parquet(f"{out_root}/studies")
    return written.select(*STUDY_COLUMNS)


def credible_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each lead variant of each study, the variants that hold the causal one with 95% probability."""
    return finemap.credible_sets(studies(spark, tables_dir))


def colocalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two requested studies and every locus, the probability that one variant causes both signals."""
    return colocalise.colocalisation(studies(spark, tables_dir), table(spark, tables_dir, "study_requests"))


def mendelian_randomisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Causal effect of every study's trait on every other's, estimated from the first one's lead variants."""
    return randomisation.mendelian_randomisation(studies(spark, tables_dir))


# SQL statements of the results, over views named after the input tables.

# Without n_hits, and only with leads that no stronger hit is near: the others need a loop.
UNCONTESTED_LEADS_SQL = f"""WITH {_KEYED},
hit AS (SELECT study_id, chrom, pos, snpid, min(pval) AS pval FROM keyed WHERE pval <= 5e-8 GROUP BY ALL),
top AS (SELECT * FROM hit h WHERE NOT EXISTS (SELECT 1 FROM hit o
        WHERE o.study_id = h.study_id AND o.chrom = h.chrom AND abs(o.pos - h.pos) <= 500000
          AND (o.pval, o.pos, o.snpid) < (h.pval, h.pos, h.snpid)))
SELECT t.*, g.gene_id, CASE WHEN g.gene_id IS NOT NULL THEN greatest(0, g.start - pos, pos - g."end") END AS gene_distance
FROM top t LEFT JOIN gene_index g ON g.chr = t.chrom
QUALIFY row_number() OVER (PARTITION BY study_id, snpid
                           ORDER BY greatest(0, g.start - pos, pos - g."end"), g.gene_id) = 1"""

STUDY_QUALITY_REPORT_SQL = f"""WITH {_KEYED}, {_LOOKUP}, {_LISTED},
d AS (SELECT DISTINCT * FROM sumstats),
repeats AS (SELECT study_id, count(*) AS n_distinct,
                   median((beta / se) * (beta / se)) FILTER (isfinite(beta) AND isfinite(se) AND se > 0) AS middle
            FROM d GROUP BY study_id),
c AS (SELECT study_id, count(*) AS n_rows, count(*) FILTER (snpid NOT IN (SELECT snpid FROM lookup)) AS n_unindexed,
             count(*) FILTER (pval IS NULL OR isnan(pval) OR pval NOT BETWEEN 0 AND 1) AS n_bad_pval
      FROM keyed GROUP BY study_id)
SELECT s.study_id, coalesce(n_rows, 0) AS n_rows, coalesce(n_rows - n_distinct, 0) AS n_repeats,
       coalesce(n_unindexed, 0) AS n_unindexed, coalesce(n_bad_pval, 0) AS n_bad_pval, middle / 0.4549364 AS lambda_gc
FROM (SELECT study_id FROM listed UNION SELECT study_id FROM sumstats) s
LEFT JOIN c USING (study_id) LEFT JOIN repeats USING (study_id)"""

CROSS_STUDY_LOOKUP_SQL = f"""WITH {_KEYED},
hit AS (SELECT snpid, count(DISTINCT study_id) AS n_hit_studies FROM keyed WHERE pval <= 5e-8 GROUP BY snpid)
SELECT DISTINCT snpid, study_id, greatest(upper(ref), upper(alt)) AS effect_allele,
       CASE WHEN upper(alt) >= upper(ref) THEN beta ELSE -beta END AS beta, se, pval,
       CASE WHEN upper(alt) >= upper(ref) THEN eaf ELSE 1 - eaf END AS eaf, n_hit_studies
FROM keyed JOIN hit USING (snpid)"""

# Without the p-value, which needs the normal distribution.
META_ANALYSIS_SQL = f"""WITH {_KEYED},
e AS (SELECT DISTINCT study_id, snpid, greatest(upper(ref), upper(alt)) AS effect_allele, se,
             CASE WHEN upper(alt) >= upper(ref) THEN beta ELSE -beta END + 0.0 AS b
      FROM keyed WHERE isfinite(beta) AND isfinite(se) AND se > 0 AND study_id IN (SELECT study_id FROM study_requests)),
one AS (SELECT study_id, snpid FROM e GROUP BY ALL HAVING count(*) = 1)
SELECT snpid, effect_allele, count(*) AS n_studies, sum(b / (se * se)) / sum(1 / (se * se)) AS beta,
       1 / sqrt(sum(1 / (se * se))) AS se
FROM e JOIN one USING (study_id, snpid) GROUP BY snpid, effect_allele"""

GENE_ASSOCIATION_SQL = f"""WITH {_KEYED}, {_LOOKUP},
v AS (SELECT study_id, snpid, chrom, pos, min(pval) AS pval FROM keyed
      WHERE eaf BETWEEN 0.001 AND 0.999 AND pval BETWEEN 0 AND 1 AND NOT isnan(eaf) AND NOT isnan(pval)
        AND snpid IN (SELECT snpid FROM lookup WHERE rs_id IS NOT NULL) GROUP BY ALL)
SELECT study_id, gene_id, gene_name, count(*) AS n_variants, min(pval) AS min_pval,
       first(snpid ORDER BY pval, snpid) AS top_snpid, least(1.0, count(*) * min(pval)) AS gene_pval
FROM v JOIN gene_index g ON g.chr = v.chrom AND v.pos BETWEEN g.start AND g."end"
GROUP BY study_id, gene_id, gene_name"""

LD_SCORE_INPUT_SQL = f"""WITH {_KEYED}, {_LOOKUP},
r AS (SELECT DISTINCT study_id, rs_id, upper(alt) AS a1, upper(ref) AS a2, beta / se + 0.0 AS z, n_total AS n
      FROM keyed JOIN lookup USING (snpid)
      WHERE rs_id IN (SELECT rs_id FROM hm3_panel) AND n_total IS NOT NULL
        AND isfinite(beta) AND isfinite(se) AND se > 0
        AND upper(alt) IN ('A', 'C', 'G', 'T') AND upper(ref) IN ('A', 'C', 'G', 'T') AND upper(alt) <> upper(ref)
        AND upper(ref) || upper(alt) NOT IN ('AT', 'TA', 'CG', 'GC')),
one AS (SELECT study_id, rs_id FROM r GROUP BY ALL HAVING count(*) = 1)
SELECT r.* FROM r JOIN one USING (study_id, rs_id)"""

APPLY_REDELIVERIES_SQL = """WITH
d AS (SELECT study_id, delivered_at FROM study_redeliveries GROUP BY ALL
      HAVING count(*) = count(ref) AND count(*) = count(alt)),
newest AS (SELECT study_id, max(delivered_at) AS delivered_at FROM d GROUP BY study_id)
SELECT * FROM sumstats WHERE study_id NOT IN (SELECT study_id FROM newest)
UNION ALL BY NAME
SELECT r.* EXCLUDE (delivered_at) FROM study_redeliveries r JOIN newest USING (study_id, delivered_at)"""

HARMONISE_STUDIES_SQL = """WITH
s AS (SELECT *, CASE WHEN regexp_replace(chrom, '^(?i)chr', '') = '23' THEN 'X' ELSE regexp_replace(chrom, '^(?i)chr', '') END AS c,
             upper(ref) AS r, upper(alt) AS a FROM sumstats),
v AS (SELECT DISTINCT chr_id AS c, position AS pos, upper(ref_allele) AS vr, upper(alt_allele) AS va FROM variant_index),
kept AS (SELECT s.*, true AS own FROM s SEMI JOIN v ON v.c = s.c AND v.pos = s.pos AND vr = r AND va = a),
turned AS (SELECT s.*, false AS own FROM s SEMI JOIN v ON v.c = s.c AND v.pos = s.pos AND vr = a AND va = r
           WHERE NOT EXISTS (SELECT 1 FROM v o WHERE o.c = s.c AND o.pos = s.pos AND o.vr = s.r AND o.va = s.a))
SELECT DISTINCT study_id, c AS chrom, pos, CASE WHEN own THEN r ELSE a END AS ref, CASE WHEN own THEN a ELSE r END AS alt,
       CASE WHEN own THEN beta ELSE -beta END AS beta, se, pval, n_total, n_cases, CASE WHEN own THEN eaf ELSE 1 - eaf END AS eaf
FROM (SELECT * FROM kept UNION ALL SELECT * FROM turned) m"""

REDELIVERY_CHANGES_SQL = f"""WITH {_KEYED},
d AS (SELECT study_id, delivered_at FROM study_redeliveries GROUP BY ALL
      HAVING count(*) = count(ref) AND count(*) = count(alt)),
newest AS (SELECT study_id, max(delivered_at) AS delivered_at FROM d GROUP BY study_id),
new AS (SELECT DISTINCT r.* EXCLUDE (delivered_at), concat_ws('_', chrom, CAST(pos AS VARCHAR), least(upper(ref), upper(alt)),
               greatest(upper(ref), upper(alt))) AS snpid FROM study_redeliveries r JOIN newest USING (study_id, delivered_at)),
old AS (SELECT DISTINCT k.* FROM keyed k SEMI JOIN newest USING (study_id)),
differs AS (SELECT DISTINCT study_id, snpid FROM ((SELECT * FROM new EXCEPT SELECT * FROM old) UNION ALL
                                                  (SELECT * FROM old EXCEPT SELECT * FROM new)) x),
n AS (SELECT study_id, snpid, bool_or(coalesce(pval <= 5e-8, false)) AS hit FROM new GROUP BY ALL),
o AS (SELECT study_id, snpid, bool_or(coalesce(pval <= 5e-8, false)) AS hit FROM old GROUP BY ALL)
SELECT study_id, delivered_at, count(*) FILTER (o.hit IS NULL) AS n_added, count(*) FILTER (n.hit IS NULL) AS n_removed,
       count(*) FILTER (o.hit IS NOT NULL AND n.hit IS NOT NULL AND f.snpid IS NOT NULL) AS n_changed,
       count(*) FILTER (n.hit AND NOT coalesce(o.hit, false)) AS n_hits_gained,
       count(*) FILTER (o.hit AND NOT coalesce(n.hit, false)) AS n_hits_lost
FROM n FULL JOIN o USING (study_id, snpid) LEFT JOIN differs f USING (study_id, snpid) JOIN newest USING (study_id)
GROUP BY study_id, delivered_at"""
