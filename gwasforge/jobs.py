"""Ready-made jobs over a folder of input tables.

Each job takes a session and a folder holding the inputs as Parquet tables
named ``sumstats``, ``variant_index``, ``gene_index``, ``hm3_panel``,
``study_manifest``, ``study_requests`` (the studies to deliver), and the object
listings ``study_files``, ``export_files`` and ``slim_export_files`` of the raw,
region export and slim export roots, and returns the job's result as a DataFrame. Jobs that deliver files write them under a fresh folder of the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gwasforge import config
from gwasforge.functions.keys import with_variant_key
from gwasforge.operators import aggregates, annotate, filters, intervals
from gwasforge.plans import batch, delivery, exports
from gwasforge.schemas import GENE_TYPES, INDEX_COLUMNS, REGION_COLUMNS, SLIM_COLUMNS, STUDY_COLUMNS, conform
from gwasforge.sources import catalog, readers, sinks
from gwasforge.sources.lookups import Lookups, prepared_lookups

# Roots named by the object listings: raw study datasets and region exports.
RAW_ROOT = "gs://lab-sumstats-raw/raw/harmonised/"
EXPORT_ROOT = "gs://lab-sumstats-work/exports/region/"
SLIM_EXPORT_ROOT = "gs://lab-sumstats-work/exports/slim/"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study rows with checked, widened columns. Pipelines that key rows fail on a
    NULL allele through the key itself, so scans that only need hits stay narrow."""
    return conform(table(spark, tables_dir, "sumstats"), readers.STUDY_TYPES, "sumstats")


def variant_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_variant_index(spark, f"{tables_dir.rstrip('/')}/variant_index.parquet")


def genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_gene_index(spark, f"{tables_dir.rstrip('/')}/gene_index.parquet")


def panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_panel(spark, f"{tables_dir.rstrip('/')}/hm3_panel.parquet")


def manifest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_id_list(spark, f"{tables_dir.rstrip('/')}/study_manifest.parquet", "study_id")


def requested_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_id_list(spark, f"{tables_dir.rstrip('/')}/study_requests.parquet", "study_id")


def raw_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.listing(table(spark, tables_dir, "study_files"))


def export_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.listing(table(spark, tables_dir, "export_files"))


def slim_export_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.listing(table(spark, tables_dir, "slim_export_files"))


def study_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.discover_studies(raw_listing(spark, tables_dir), RAW_ROOT)


def every_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``study_id`` of each study that has rows or is listed, so that no export depends on a complete listing."""
    with_rows = studies(spark, tables_dir).select("study_id").where("study_id is not null")
    return study_catalog(spark, tables_dir).select("study_id").unionByName(with_rows).distinct()


# ---- reading -------------------------------------------------------------

def read_studies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All study rows with checked, widened columns, extra ones included; fails on a NULL allele."""
    return readers.validate_studies(table(spark, tables_dir, "sumstats"))


def read_gene_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gene spans ``chr, start, end``."""
    return genes(spark, tables_dir)


def read_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel as ``rs_id``, untrimmed, repeats kept."""
    return panel(spark, tables_dir)


def read_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requested study ids."""
    return manifest_lines(spark, tables_dir).distinct()


# ---- filters and windows -------------------------------------------------

def significant_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.significant(studies(spark, tables_dir).select(*STUDY_COLUMNS))


def frequency_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.frequency_band(studies(spark, tables_dir).select(*STUDY_COLUMNS))


def region_slice(spark: SparkSession, tables_dir: str, chrom: str = "6",
                 start: int = 28_000_000, end: int = 34_000_000) -> DataFrame:
    return filters.in_region(studies(spark, tables_dir).select(*STUDY_COLUMNS), chrom, start, end)


def chromosome_slice(spark: SparkSession, tables_dir: str, chrom: str = "2") -> DataFrame:
    return filters.on_chromosome(variant_index(spark, tables_dir).select(*INDEX_COLUMNS), chrom)


def dedupe_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.dedupe(studies(spark, tables_dir).select(*STUDY_COLUMNS))


def hit_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.hit_windows(studies(spark, tables_dir))


def gene_windows(spark: SparkSession, tables_dir: str, flank: int = config.PROXIMITY_FLANK) -> DataFrame:
    """Every gene padded by ``flank`` on both sides: gene_id, chr, window_start, window_end."""
    g = conform(table(spark, tables_dir, "gene_index"),
                {"gene_id": T.StringType(), **GENE_TYPES}, "gene_index", keep_extra=False)
    return intervals.gene_windows(g, flank)


def merged_hit_loci(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.merged_hit_loci(studies(spark, tables_dir))


def merged_gene_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.merged_gene_regions(genes(spark, tables_dir))


def near_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.near_hits(studies(spark, tables_dir).select(*STUDY_COLUMNS))


def in_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.in_genes(studies(spark, tables_dir).select(*STUDY_COLUMNS), genes(spark, tables_dir))


def in_genes_padded(spark: SparkSession, tables_dir: str, flank: int = config.WIDE_FLANK) -> DataFrame:
    return intervals.in_genes(studies(spark, tables_dir).select(*STUDY_COLUMNS),
                              genes(spark, tables_dir), flank)


# ---- keys and annotation -------------------------------------------------

def variant_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_variant_key(studies(spark, tables_dir).select(*STUDY_COLUMNS))


def index_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotate.id_lookup(variant_index(spark, tables_dir))


def annotate_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotate.annotated_studies(studies(spark, tables_dir), variant_index(spark, tables_dir))


def resolve_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotate.resolve_panel(panel(spark, tables_dir), variant_index(spark, tables_dir))


def panel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotate.on_panel(studies(spark, tables_dir).select(*STUDY_COLUMNS),
                             variant_index(spark, tables_dir), panel(spark, tables_dir))


def unindexed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotate.unindexed(studies(spark, tables_dir).select(*STUDY_COLUMNS),
                              variant_index(spark, tables_dir))


def shared_index_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.shared_index_keys(variant_index(spark, tables_dir))


# ---- summaries -----------------------------------------------------------

def hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.hit_counts(studies(spark, tables_dir))


def gene_chromosomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.gene_chromosomes(genes(spark, tables_dir))


def study_sizes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.study_sizes_approx(studies(spark, tables_dir))


# ---- exports -------------------------------------------------------------

def region_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region export rows of every study (hits, genes, panel; annotated; distinct)."""
    return exports.region_export(studies(spark, tables_dir), variant_index(spark, tables_dir),
                                 genes(spark, tables_dir), panel(spark, tables_dir))


def region_export_panel_only(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Panel variants of every study, written as one headerless CSV folder per study."""
    index, listed = variant_index(spark, tables_dir), panel(spark, tables_dir)
    return batch.run_batch(studies(spark, tables_dir), every_study(spark, tables_dir),
                           lambda rows: exports.panel_only_export(rows, index, listed),
                           out_root or config.work_path(spark, "panel-export"), mode="error").rows


def region_export_suggestive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region export with suggestive rules: pval <= 1e-5, 250 kb windows, genes padded 10 kb."""
    return exports.region_export_rules(
        studies(spark, tables_dir), variant_index(spark, tables_dir), genes(spark, tables_dir),
        panel(spark, tables_dir), threshold=1e-5, hit_flank=250_000, gene_flank=10_000,
    )


def slim_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.slim_export(studies(spark, tables_dir), variant_index(spark, tables_dir))


def wide_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.wide_export(studies(spark, tables_dir), variant_index(spark, tables_dir),
                               genes(spark, tables_dir))


def wide_export_500kb_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.wide_export(studies(spark, tables_dir), variant_index(spark, tables_dir),
                               genes(spark, tables_dir), hit_flank=config.HIT_FLANK,
                               gene_flank=config.GENE_FLANK)


def gene_proximity(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = exports.gene_proximity(variant_index(spark, tables_dir), genes(spark, tables_dir))
    return out.select(*INDEX_COLUMNS, "lexa1a2", "snpid", "ingene")


def near_gene_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = exports.near_gene_variants(variant_index(spark, tables_dir), genes(spark, tables_dir))
    return out.select(*INDEX_COLUMNS, "snpid")


# ---- SQL statements of the results -----------------------------------------
# Plain SQL statements of what the jobs above return, over views named after
# the input tables. They state each result without bins, merges or flags, so
# tests can compare the Spark plans with an independent engine.

_KEYED = """keyed AS (
  SELECT *, concat_ws('_', chrom, CAST(pos AS VARCHAR), least(upper(ref), upper(alt)),
                      greatest(upper(ref), upper(alt))) AS snpid
  FROM sumstats)"""

_LOOKUP = """lookup AS (
  SELECT concat_ws('_', chr_id, CAST(position AS VARCHAR), least(upper(ref_allele), upper(alt_allele)),
                   greatest(upper(ref_allele), upper(alt_allele))) AS snpid,
         chr_id_b37, position_b37, rs_id
  FROM variant_index)"""

_STUDY = "s.study_id, s.chrom, s.pos, s.ref, s.alt, s.beta, s.se, s.pval, s.n_total, s.n_cases, s.eaf"
_REGION_OUT = ("s.study_id, v.rs_id, s.chrom, s.pos, s.ref, s.alt, s.beta, s.se, s.pval, "
               "s.n_total, s.n_cases, s.eaf, v.chr_id_b37, v.position_b37")


def region_export_sql(threshold: str = "5e-8", hit_flank: int | None = 500_000,
                      gene_flank: int | None = 0, panel: bool = True) -> str:
    """SQL of a region export with the given rules (None switches one off)."""
    rules = []
    if hit_flank is not None:
        rules.append(f"""EXISTS (SELECT 1 FROM sumstats h
              WHERE h.study_id = s.study_id AND h.chrom = s.chrom AND h.pval <= {threshold}
                AND s.pos BETWEEN h.pos - {hit_flank} AND h.pos + {hit_flank})""")
    if gene_flank is not None:
        rules.append(f"""EXISTS (SELECT 1 FROM gene_index g
              WHERE g.chr = s.chrom AND s.pos BETWEEN g.start - {gene_flank} AND g."end" + {gene_flank})""")
    if panel:
        rules.append("""s.snpid IN (SELECT x.snpid FROM lookup x JOIN hm3_panel p ON x.rs_id = p.rs_id)""")
    return f"""WITH {_KEYED}, {_LOOKUP}
SELECT DISTINCT {_REGION_OUT}
FROM keyed s JOIN lookup v ON s.snpid = v.snpid
WHERE {' OR '.join(rules)}"""


REGION_EXPORT_SQL = region_export_sql()
REGION_EXPORT_PANEL_ONLY_SQL = region_export_sql(hit_flank=None, gene_flank=None)
REGION_EXPORT_SUGGESTIVE_SQL = region_export_sql("1e-5", 250_000, 10_000)

SLIM_EXPORT_SQL = f"""WITH {_KEYED}, {_LOOKUP}
SELECT study_id, rs_id, pval, n_total
FROM (SELECT DISTINCT s.*, v.chr_id_b37, v.position_b37, v.rs_id
      FROM keyed s JOIN lookup v ON s.snpid = v.snpid) t
WHERE eaf >= 0.001 AND eaf <= 0.999"""


def wide_export_sql(hit_flank: int, gene_flank: int) -> str:
    """SQL of a wide export (no panel rule; key and every study column)."""
    return f"""WITH {_KEYED}, {_LOOKUP}
SELECT DISTINCT s.snpid, {_STUDY}, v.rs_id, v.chr_id_b37, v.position_b37
FROM keyed s JOIN lookup v ON s.snpid = v.snpid
WHERE EXISTS (SELECT 1 FROM sumstats h
              WHERE h.study_id = s.study_id AND h.chrom = s.chrom AND h.pval <= 5e-8
                AND s.pos BETWEEN h.pos - {hit_flank} AND h.pos + {hit_flank})
   OR EXISTS (SELECT 1 FROM gene_index g
              WHERE g.chr = s.chrom AND s.pos BETWEEN g.start - {gene_flank} AND g."end" + {gene_flank})"""


WIDE_EXPORT_SQL = wide_export_sql(1_000_000, 1_000_000)
WIDE_EXPORT_500KB_SQL = wide_export_sql(500_000, 0)

GENE_PROXIMITY_SQL = """SELECT v.*,
       least(upper(ref_allele), upper(alt_allele)) || '_' || greatest(upper(ref_allele), upper(alt_allele)) AS lexa1a2,
       concat_ws('_', chr_id, CAST(position AS VARCHAR), least(upper(ref_allele), upper(alt_allele)),
                 greatest(upper(ref_allele), upper(alt_allele))) AS snpid,
       CASE WHEN EXISTS (SELECT 1 FROM gene_index g WHERE g.chr = v.chr_id
                         AND v.position BETWEEN g.start - 500000 AND g."end" + 500000)
            THEN 1 ELSE 0 END AS ingene
FROM variant_index v"""

NEAR_GENE_VARIANTS_SQL = """SELECT v.*,
       concat_ws('_', chr_id, CAST(position AS VARCHAR), least(upper(ref_allele), upper(alt_allele)),
                 greatest(upper(ref_allele), upper(alt_allele))) AS snpid
FROM variant_index v
WHERE EXISTS (SELECT 1 FROM gene_index g WHERE g.chr = v.chr_id
              AND v.position BETWEEN g.start - 500000 AND g."end" + 500000)"""

READ_STUDIES_SQL = "SELECT * FROM sumstats"
READ_GENE_INDEX_SQL = 'SELECT chr, start, "end" FROM gene_index'
READ_PANEL_SQL = "SELECT rs_id FROM hm3_panel"
READ_MANIFEST_SQL = "SELECT DISTINCT study_id FROM study_manifest"
SIGNIFICANT_HITS_SQL = "SELECT * FROM sumstats WHERE pval <= 5e-8"
FREQUENCY_BAND_SQL = "SELECT * FROM sumstats WHERE eaf >= 0.001 AND eaf <= 0.999"
REGION_SLICE_SQL = "SELECT * FROM sumstats WHERE chrom = '6' AND pos BETWEEN 28000000 AND 34000000"
CHROMOSOME_SLICE_SQL = "SELECT * FROM variant_index WHERE chr_id = '2'"
DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM sumstats"
HIT_WINDOWS_SQL = """SELECT DISTINCT study_id, chrom, pos, pos - 500000 AS window_start, pos + 500000 AS window_end
FROM sumstats WHERE pval <= 5e-8"""
GENE_WINDOWS_SQL = """SELECT gene_id, chr, start - 500000 AS window_start, "end" + 500000 AS window_end
FROM gene_index"""
NEAR_HITS_SQL = f"""SELECT DISTINCT {_STUDY} FROM sumstats s
WHERE EXISTS (SELECT 1 FROM sumstats h WHERE h.study_id = s.study_id AND h.chrom = s.chrom
              AND h.pval <= 5e-8 AND abs(s.pos - h.pos) <= 500000)"""


def in_genes_sql(flank: int) -> str:
    return f"""SELECT DISTINCT {_STUDY} FROM sumstats s
WHERE EXISTS (SELECT 1 FROM gene_index g WHERE g.chr = s.chrom
              AND s.pos BETWEEN g.start - {flank} AND g."end" + {flank})"""


IN_GENES_SQL = in_genes_sql(0)
IN_GENES_PADDED_SQL = in_genes_sql(1_000_000)

VARIANT_KEYS_SQL = """SELECT *,
       least(upper(ref), upper(alt)) || '_' || greatest(upper(ref), upper(alt)) AS lexa1a2,
       concat_ws('_', chrom, CAST(pos AS VARCHAR), least(upper(ref), upper(alt)),
                 greatest(upper(ref), upper(alt))) AS snpid
FROM sumstats"""
INDEX_LOOKUP_SQL = f"WITH {_LOOKUP} SELECT snpid, chr_id_b37, position_b37, rs_id FROM lookup"
ANNOTATE_STUDIES_SQL = f"""WITH {_KEYED}, {_LOOKUP}
SELECT DISTINCT {_REGION_OUT} FROM keyed s JOIN lookup v ON s.snpid = v.snpid"""
RESOLVE_PANEL_SQL = f"""WITH {_LOOKUP}
SELECT DISTINCT x.rs_id, x.snpid, x.chr_id_b37, x.position_b37
FROM lookup x WHERE x.rs_id IN (SELECT rs_id FROM hm3_panel)"""
PANEL_ROWS_SQL = f"""WITH {_KEYED}, {_LOOKUP}
SELECT DISTINCT {_STUDY} FROM keyed s
WHERE s.snpid IN (SELECT x.snpid FROM lookup x JOIN hm3_panel p ON x.rs_id = p.rs_id)"""
UNINDEXED_ROWS_SQL = f"""WITH {_KEYED}, {_LOOKUP}
SELECT {_STUDY}, s.snpid FROM keyed s
WHERE NOT EXISTS (SELECT 1 FROM lookup v WHERE v.snpid = s.snpid)"""
SHARED_INDEX_KEYS_SQL = f"""WITH {_LOOKUP}
SELECT snpid, count(*) AS n_rows, count(DISTINCT rs_id) AS n_rs_ids
FROM lookup GROUP BY snpid HAVING count(*) >= 2"""
HIT_COUNTS_SQL = """SELECT study_id, count(*) AS n_rows, count(*) FILTER (WHERE pval <= 5e-8) AS n_hits
FROM sumstats GROUP BY study_id"""
GENE_CHROMOSOMES_SQL = "SELECT chr, count(*) AS n_genes FROM gene_index GROUP BY chr"


def merged_loci_sql(source: str, keys: str) -> str:
    """SQL of merging closed windows ``w(keys, lo, hi)`` without window functions.

    A locus starts at a window start that no earlier-starting window reaches,
    ends at the first window end at or after it that no window reaches past.
    """
    on = " AND ".join(f"b.{k} = a.{k}" for k in keys.split(", "))
    on_l = " AND ".join(f"x.{k} = l.{k}" for k in keys.split(", "))
    on_e = " AND ".join(f"e.{k} = s.{k}" for k in keys.split(", "))
    return f"""WITH w AS ({source}),
starts AS (SELECT DISTINCT {keys}, lo FROM w a
           WHERE NOT EXISTS (SELECT 1 FROM w b WHERE {on} AND b.lo < a.lo AND b.hi >= a.lo)),
ends AS (SELECT DISTINCT {keys}, hi FROM w a
         WHERE NOT EXISTS (SELECT 1 FROM w b WHERE {on} AND b.lo <= a.hi AND b.hi > a.hi)),
loci AS (SELECT s.*, (SELECT min(e.hi) FROM ends e WHERE {on_e} AND e.hi >= s.lo) AS hi FROM starts s)
SELECT l.*, (SELECT count(*) FROM w x WHERE {on_l} AND x.lo BETWEEN l.lo AND l.hi) AS n
FROM loci l"""


MERGED_HIT_LOCI_SQL = f"""SELECT study_id, chrom, lo AS locus_start, hi AS locus_end, n AS n_hits
FROM ({merged_loci_sql("SELECT study_id, chrom, pos - 500000 AS lo, pos + 500000 AS hi FROM sumstats WHERE pval <= 5e-8", "study_id, chrom")}) t"""

MERGED_GENE_REGIONS_SQL = f"""SELECT chr, lo AS region_start, hi AS region_end, n AS n_genes
FROM ({merged_loci_sql('SELECT chr, start AS lo, "end" AS hi FROM gene_index', "chr")}) t"""


# ---- catalog -------------------------------------------------------------

def discover_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study datasets under the raw root: study_id, path, n_objects, has_success."""
    return study_catalog(spark, tables_dir)


def finished_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies whose export committed, in either folder layout."""
    return catalog.finished_studies(export_listing(spark, tables_dir), EXPORT_ROOT)


def half_written_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export folders with objects but no commit marker."""
    return catalog.half_written_exports(export_listing(spark, tables_dir), EXPORT_ROOT)


def pending_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed studies without a committed export: study_id, path."""
    pending = catalog.pending_studies(study_catalog(spark, tables_dir),
                                      finished_studies(spark, tables_dir))
    return pending.select("study_id", "path")


def study_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed studies numbered in path order and cut into batches of 1,000."""
    return catalog.study_batches(study_catalog(spark, tables_dir)).select("study_id", "position", "batch")


def manifest_unknown_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest values that name no listed study, with their line counts."""
    return catalog.manifest_unknown_ids(manifest_lines(spark, tables_dir), study_catalog(spark, tables_dir))


def study_id_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study of every raw and export object: source, path, study_id."""
    return catalog.object_study_ids(raw_listing(spark, tables_dir), RAW_ROOT,
                                    export_listing(spark, tables_dir), EXPORT_ROOT)


def export_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region and slim export rows per listed study, zeros included."""
    return exports.export_row_counts(study_catalog(spark, tables_dir),
                                     region_export_rows(spark, tables_dir),
                                     slim_export_rows(spark, tables_dir))


_RAW_SEG = f"split_part(substr(path, {len(RAW_ROOT) + 1}), '/', 1)"
_EXP_SEG = f"split_part(substr(path, {len(EXPORT_ROOT) + 1}), '/', 1)"

_LISTED = f"""listed AS (
  SELECT regexp_replace(seg, '\\.parquet$', '') AS study_id, '{RAW_ROOT}' || seg || '/' AS path,
         count(*) AS n_objects, bool_or(p = '{RAW_ROOT}' || seg || '/_SUCCESS') AS has_success
  FROM (SELECT path AS p, {_RAW_SEG} AS seg FROM study_files
        WHERE starts_with(path, '{RAW_ROOT}')) o
  WHERE ends_with(seg, '.parquet') AND length(seg) > 8
  GROUP BY seg)"""


def _finished(name: str, listing: str, root: str) -> str:
    seg = f"split_part(substr(path, {len(root) + 1}), '/', 1)"
    return f"""{name} AS (
  SELECT CASE WHEN starts_with(seg, 'study_id=') THEN substr(seg, 10) ELSE seg END AS study_id,
         CASE WHEN bool_or(NOT starts_with(seg, 'study_id=')) THEN 'plain' ELSE 'keyed' END AS layout
  FROM (SELECT path AS p, {seg} AS seg FROM {listing} WHERE starts_with(path, '{root}')) o
  WHERE seg <> '' AND p = '{root}' || seg || '/_SUCCESS'
  GROUP BY 1)"""


_FINISHED = _finished("finished", "export_files", EXPORT_ROOT)
_FINISHED_SLIM = _finished("finished_slim", "slim_export_files", SLIM_EXPORT_ROOT)

DISCOVER_STUDIES_SQL = f"WITH {_LISTED} SELECT * FROM listed"
FINISHED_STUDIES_SQL = f"WITH {_FINISHED} SELECT * FROM finished"
HALF_WRITTEN_EXPORTS_SQL = f"""SELECT '{EXPORT_ROOT}' || seg || '/' AS folder,
       CASE WHEN starts_with(seg, 'study_id=') THEN substr(seg, 10) ELSE seg END AS study_id,
       count(*) AS n_objects, max(modification_time) AS last_modified
FROM (SELECT path AS p, modification_time, {_EXP_SEG} AS seg FROM export_files
      WHERE starts_with(path, '{EXPORT_ROOT}')
        AND strpos(substr(path, {len(EXPORT_ROOT) + 1}), '/') > 0) o
WHERE seg <> ''
GROUP BY seg
HAVING NOT bool_or(p = '{EXPORT_ROOT}' || seg || '/_SUCCESS')"""
PENDING_STUDIES_SQL = f"""WITH {_LISTED}, {_FINISHED}
SELECT study_id, path FROM listed WHERE study_id NOT IN (SELECT study_id FROM finished)"""
STUDY_BATCHES_SQL = f"""WITH {_LISTED}
SELECT study_id, row_number() OVER (ORDER BY path) AS position,
       CAST((row_number() OVER (ORDER BY path) - 1) // 1000 + 1 AS INTEGER) AS batch
FROM listed"""
MANIFEST_UNKNOWN_IDS_SQL = f"""WITH {_LISTED}
SELECT study_id, count(*) AS n_entries FROM study_manifest
WHERE study_id NOT IN (SELECT study_id FROM listed) GROUP BY study_id"""
STUDY_ID_FROM_PATH_SQL = f"""SELECT 'raw' AS source, path,
       regexp_replace({_RAW_SEG}, '\\.parquet$', '') AS study_id
FROM study_files WHERE starts_with(path, '{RAW_ROOT}') AND length(path) > {len(RAW_ROOT)}
UNION ALL
SELECT 'export' AS source, path,
       CASE WHEN starts_with({_EXP_SEG}, 'study_id=') THEN substr({_EXP_SEG}, 10) ELSE {_EXP_SEG} END
FROM export_files WHERE starts_with(path, '{EXPORT_ROOT}') AND length(path) > {len(EXPORT_ROOT)}"""
EXPORT_ROW_COUNTS_SQL = f"""WITH {_LISTED}
SELECT l.study_id, coalesce(r.n, 0) AS region_rows, coalesce(s.n, 0) AS slim_rows
FROM listed l
LEFT JOIN (SELECT study_id, count(*) AS n FROM ({REGION_EXPORT_SQL}) x GROUP BY study_id) r
  ON r.study_id = l.study_id
LEFT JOIN (SELECT study_id, count(*) AS n FROM ({SLIM_EXPORT_SQL}) y GROUP BY study_id) s
  ON s.study_id = l.study_id"""


# ---- batch runs ------------------------------------------------------------

def _region_pipeline(spark: SparkSession, tables_dir: str, lookups: str | None = None):
    """The region export as a function of study rows; with ``lookups``, its index and panel are kept in that folder."""
    vi, g, p = variant_index(spark, tables_dir), genes(spark, tables_dir), panel(spark, tables_dir)

    def export(rows: DataFrame) -> DataFrame:
        kept = prepared_lookups(lookups, vi, p) if lookups else Lookups(vi, p)
        return exports.region_export(rows, kept.index, g, kept.panel)

    return export


def _slim_pipeline(spark: SparkSession, tables_dir: str, lookups: str | None = None):
    vi = variant_index(spark, tables_dir)
    return lambda rows: exports.slim_export(rows, prepared_lookups(lookups, vi).index if lookups else vi)


def region_export(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Region export of every study, written as one headerless CSV folder per study.

    Refuses to overwrite an existing study folder; studies without selected
    rows still get a committed, empty folder. Returns the rows written.
    """
    out_root = out_root or config.work_path(spark, "region-export")
    return batch.run_batch(studies(spark, tables_dir), every_study(spark, tables_dir),
                           _region_pipeline(spark, tables_dir), out_root, mode="error").rows


def slim_export(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Slim export of every study, written as one headerless TSV folder per study."""
    out_root = out_root or config.work_path(spark, "slim-export")
    return batch.run_batch(studies(spark, tables_dir), every_study(spark, tables_dir),
                           _slim_pipeline(spark, tables_dir), out_root, mode="error", sep="\t").rows


def region_export_batch(spark: SparkSession, tables_dir: str, start: int = 1, stop: int | None = 1001,
                        out_root: str | None = None) -> DataFrame:
    """Region export of the listing slice ``start <= position < stop`` (default: the first 1,000)."""
    out_root = out_root or config.work_path(spark, "region-batch")
    sliced = catalog.study_slice(study_catalog(spark, tables_dir), start, stop)
    done = batch.run_batch(studies(spark, tables_dir), sliced, _region_pipeline(spark, tables_dir),
                           out_root, mode="error", completion_table=f"{out_root}/_completed")
    return done.rows


def region_export_overwrite_from(spark: SparkSession, tables_dir: str, start: int = 1719,
                                 out_root: str | None = None) -> DataFrame:
    """Re-export every study from listing position ``start`` on, replacing their earlier output."""
    out_root = out_root or config.work_path(spark, "region-overwrite")
    sliced = catalog.study_slice(study_catalog(spark, tables_dir), start, None)
    done = batch.run_batch(studies(spark, tables_dir), sliced, _region_pipeline(spark, tables_dir),
                           out_root, mode="replace", completion_table=f"{out_root}/_completed")
    return done.rows


def region_export_manifest(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Region export of the requested studies; fails before writing if one is not listed."""
    chosen = catalog.select_studies(study_catalog(spark, tables_dir), requested_studies(spark, tables_dir))
    out_root = out_root or config.work_path(spark, "region-manifest")
    done = batch.run_batch(studies(spark, tables_dir), chosen, _region_pipeline(spark, tables_dir),
                           out_root, mode="error", completion_table=f"{out_root}/_completed")
    return done.rows


def region_export_from_folders(spark: SparkSession, tables_dir: str, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Region export of the requested studies, read from their own folders ``<raw_root>/<id>.parquet/``.

    Folders of other studies are not opened.
    """
    out_root = out_root or config.work_path(spark, "region-from-folders")
    return batch.run_batch(lambda ids: readers.read_study_folders(spark, raw_root, ids),
                           requested_studies(spark, tables_dir), _region_pipeline(spark, tables_dir), out_root).rows


def _inputs(tables_dir: str, *names: str) -> list[str]:
    return [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in names]


def _delivered(spark: SparkSession, tables_dir: str, out_root: str, columns: list[str], sep: str,
               listed: DataFrame, listed_root: str) -> DataFrame:
    """Rows under ``out_root`` of the studies that the listing of finished exports lacks."""
    pending = catalog.pending_studies(study_catalog(spark, tables_dir), catalog.finished_studies(listed, listed_root))
    return readers.read_export(spark, out_root, columns, sep).join(pending.select("study_id"), "study_id", "left_semi")


def region_export_resume(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Export every listed study without a committed export, replacing half-written output.

    Without ``out_root`` the run keeps its output, records and prepared lookups in
    a fixed place. Started again over the same inputs, it exports only what is
    still missing; once all is done it writes nothing. Returns the rows of all
    those studies as delivered, whichever start wrote them.
    """
    out_root = out_root or config.state_path(spark, "region-resume", _inputs(
        tables_dir, "sumstats", "variant_index", "gene_index", "hm3_panel", "study_files", "export_files"))
    listed = export_listing(spark, tables_dir)
    batch.resume(studies(spark, tables_dir), study_catalog(spark, tables_dir),
                 _region_pipeline(spark, tables_dir, f"{out_root}/_lookups"), out_root, f"{out_root}/_completed", listed, EXPORT_ROOT)
    return _delivered(spark, tables_dir, out_root, REGION_COLUMNS, ",", listed, EXPORT_ROOT)


def slim_export_resume(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Slim export of every listed study whose export has not committed under the slim export root.

    Restarts like ``region_export_resume``.
    """
    out_root = out_root or config.state_path(spark, "slim-resume", _inputs(
        tables_dir, "sumstats", "variant_index", "study_files", "slim_export_files"))
    listed = slim_export_listing(spark, tables_dir)
    batch.resume(studies(spark, tables_dir), study_catalog(spark, tables_dir),
                 _slim_pipeline(spark, tables_dir, f"{out_root}/_lookups"), out_root, f"{out_root}/_completed",
                 listed, SLIM_EXPORT_ROOT, sep="\t")
    return _delivered(spark, tables_dir, out_root, SLIM_COLUMNS, "\t", listed, SLIM_EXPORT_ROOT)


def export_all_until_done(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                          round_size: int = config.BATCH_SIZE) -> DataFrame:
    """Region-export all pending studies in rounds of at most ``round_size``: study_id, n_rows, round."""
    out_root = out_root or config.work_path(spark, "region-all")
    return batch.export_until_done(studies(spark, tables_dir), study_catalog(spark, tables_dir),
                                   _region_pipeline(spark, tables_dir, f"{out_root}/_lookups"), out_root,
                                   f"{out_root}/_completed", export_listing(spark, tables_dir),
                                   EXPORT_ROOT, round_size=round_size)


def _in_listed(sql: str, where: str) -> str:
    return f"""WITH {_LISTED}, {_FINISHED}, {_FINISHED_SLIM},
numbered AS (SELECT study_id, row_number() OVER (ORDER BY path) AS position FROM listed)
SELECT * FROM ({sql}) r WHERE r.study_id IN ({where})"""


REGION_EXPORT_BATCH_SQL = _in_listed(
    REGION_EXPORT_SQL, "SELECT study_id FROM numbered WHERE position >= 1 AND position < 1001")
REGION_EXPORT_OVERWRITE_FROM_SQL = _in_listed(
    REGION_EXPORT_SQL, "SELECT study_id FROM numbered WHERE position >= 1719")
REGION_EXPORT_RESUME_SQL = _in_listed(
    REGION_EXPORT_SQL,
    "SELECT study_id FROM listed WHERE study_id NOT IN (SELECT study_id FROM finished)")
SLIM_EXPORT_RESUME_SQL = _in_listed(
    SLIM_EXPORT_SQL,
    "SELECT study_id FROM listed WHERE study_id NOT IN (SELECT study_id FROM finished_slim)")
REGION_EXPORT_MANIFEST_SQL = _in_listed(REGION_EXPORT_SQL, "SELECT study_id FROM study_requests")
EXPORT_ALL_UNTIL_DONE_SQL = f"""WITH {_LISTED}, {_FINISHED}
SELECT l.study_id, coalesce(r.n, 0) AS n_rows
FROM listed l
LEFT JOIN (SELECT study_id, count(*) AS n FROM ({REGION_EXPORT_SQL}) x GROUP BY study_id) r
  ON r.study_id = l.study_id
WHERE l.study_id NOT IN (SELECT study_id FROM finished)"""


# ---- delivery --------------------------------------------------------------

def region_export_text(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The exact lines the region export writes: ``study_id, line`` (no header)."""
    out_root = out_root or config.work_path(spark, "region-text")
    region_export(spark, tables_dir, out_root)
    return delivery.export_lines(spark, out_root)


def slim_export_text(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The exact lines the slim export writes: ``study_id, line`` (tab-separated, no header)."""
    out_root = out_root or config.work_path(spark, "slim-text")
    slim_export(spark, tables_dir, out_root)
    return delivery.export_lines(spark, out_root)


def read_export_back(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Written region-export text read back into typed rows, study from the folder."""
    out_root = out_root or config.work_path(spark, "region-readback")
    region_export(spark, tables_dir, out_root)
    return readers.read_export(spark, out_root, REGION_COLUMNS)


def _merged_slim(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    slim_export(spark, tables_dir, f"{work}/parts")
    lines = delivery.export_lines(spark, f"{work}/parts")
    merged = delivery.merge_parts(lines, SLIM_COLUMNS, "\t", every_study(spark, tables_dir))
    return merged.checkpoint(eager=True)


def merge_export_parts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Slim export parts compacted into one file per study under one header line."""
    work = work or config.work_path(spark, "slim-merge")
    merged = _merged_slim(spark, tables_dir, work)
    delivery.deliver_merged(merged, f"{work}/merged")
    return merged


def drop_missing_id_lines(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Merged slim files without lines whose rsID field is empty; header kept."""
    work = work or config.work_path(spark, "slim-clean")
    cleaned = delivery.clean_merged(_merged_slim(spark, tables_dir, work), "\t").checkpoint(eager=True)
    delivery.deliver_merged(cleaned, f"{work}/cleaned")
    return cleaned


def slim_export_with_ids(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Slim rows with an rsID, delivered as one TSV file per study with a header."""
    out_root = out_root or config.work_path(spark, "slim-with-ids")
    rows = filters.drop_missing_id(slim_export_rows(spark, tables_dir)).checkpoint(eager=True)
    merged = delivery.merge_parts(delivery.as_lines(rows, SLIM_COLUMNS, "\t"), SLIM_COLUMNS, "\t",
                                  every_study(spark, tables_dir))
    delivery.deliver_merged(merged, out_root)
    return rows


def wide_export(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                hit_flank: int = config.WIDE_FLANK, gene_flank: int = config.WIDE_FLANK) -> DataFrame:
    """Wide export rows, delivered as one CSV file per study with a header; study_id stays a column."""
    out_root = out_root or config.work_path(spark, "wide-export")
    rows = exports.wide_export(studies(spark, tables_dir), variant_index(spark, tables_dir),
                               genes(spark, tables_dir), hit_flank=hit_flank,
                               gene_flank=gene_flank).checkpoint(eager=True)
    sinks.write_single_files(rows.withColumn("study", F.col("study_id")), out_root,
                             partition="study")
    without_rows = every_study(spark, tables_dir).join(rows.select("study_id").distinct(), "study_id", "left_anti")
    sinks.write_header_files(without_rows.withColumnRenamed("study_id", "study"), ",".join(rows.columns), out_root)
    return rows


def wide_export_500kb(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Wide export with 500 kb hit windows and unpadded genes, one CSV file per study."""
    return wide_export(spark, tables_dir, out_root, config.HIT_FLANK, config.GENE_FLANK)


def region_export_archives(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Region export delivered as ``<id>.zip`` per study, one CSV member with a header."""
    dest = dest or config.work_path(spark, "region-archives")
    rows = region_export_rows(spark, tables_dir).checkpoint(eager=True)
    merged = delivery.merge_parts(delivery.as_lines(rows, REGION_COLUMNS, ","), REGION_COLUMNS, ",",
                                  every_study(spark, tables_dir))
    delivery.archive(merged, dest).collect()
    return rows


def publish_zip_archives(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Merged region exports published as one ZIP per study: study_id, archive, n_lines."""
    dest = dest or config.work_path(spark, "delivery")
    rows = region_export_rows(spark, tables_dir).checkpoint(eager=True)
    merged = delivery.merge_parts(delivery.as_lines(rows, REGION_COLUMNS, ","), REGION_COLUMNS, ",",
                                  every_study(spark, tables_dir))
    return delivery.archive(merged, dest).checkpoint(eager=True)

SLIM_EXPORT_WITH_IDS_SQL = f"SELECT * FROM ({SLIM_EXPORT_SQL}) t WHERE rs_id IS NOT NULL"


# ---- audit -----------------------------------------------------------------

def region_selection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every region export row with the rules that selected it: near_hit, in_gene, on_panel."""
    return exports.region_selection_reasons(studies(spark, tables_dir), variant_index(spark, tables_dir),
                                            genes(spark, tables_dir), panel(spark, tables_dir))


_NEAR_HIT = """EXISTS (SELECT 1 FROM sumstats h
              WHERE h.study_id = s.study_id AND h.chrom = s.chrom AND h.pval <= 5e-8
                AND s.pos BETWEEN h.pos - 500000 AND h.pos + 500000)"""
_IN_GENE = """EXISTS (SELECT 1 FROM gene_index g WHERE g.chr = s.chrom AND s.pos BETWEEN g.start AND g."end")"""
_ON_PANEL = """s.snpid IN (SELECT x.snpid FROM lookup x JOIN hm3_panel p ON x.rs_id = p.rs_id)"""
REGION_SELECTION_REASONS_SQL = f"""WITH {_KEYED}, {_LOOKUP}
SELECT * FROM (
  SELECT DISTINCT {_REGION_OUT}, {_NEAR_HIT} AS near_hit, {_IN_GENE} AS in_gene,
         coalesce({_ON_PANEL}, false) AS on_panel
  FROM keyed s JOIN lookup v ON s.snpid = v.snpid) t
WHERE near_hit OR in_gene OR on_panel"""


def panel_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed study: distinct panel variant keys it carries, out of all the panel resolves to."""
    return aggregates.panel_coverage(studies(spark, tables_dir), variant_index(spark, tables_dir),
                                     panel(spark, tables_dir), study_catalog(spark, tables_dir))


PANEL_COVERAGE_SQL = f"""WITH {_KEYED}, {_LOOKUP}, {_LISTED},
pk AS (SELECT DISTINCT x.snpid FROM lookup x JOIN hm3_panel p ON x.rs_id = p.rs_id),
carried AS (SELECT study_id, count(DISTINCT snpid) AS n FROM keyed WHERE snpid IN (SELECT snpid FROM pk)
            GROUP BY study_id)
SELECT l.study_id, coalesce(c.n, 0) AS panel_keys_carried, (SELECT count(*) FROM pk) AS panel_keys
FROM listed l LEFT JOIN carried c ON c.study_id = l.study_id"""
