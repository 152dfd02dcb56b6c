"""Every job with a SQL statement of its result returns the same rows as that SQL in DuckDB."""

import os

import pytest

from gwasforge import jobs
from tests.oracle import assert_same, duck

CASES = {
    "region_export_rows": jobs.REGION_EXPORT_SQL,
    "region_export_panel_only": jobs.REGION_EXPORT_PANEL_ONLY_SQL,
    "region_export_suggestive": jobs.REGION_EXPORT_SUGGESTIVE_SQL,
    "slim_export_rows": jobs.SLIM_EXPORT_SQL,
    "wide_export_rows": jobs.WIDE_EXPORT_SQL,
    "wide_export_500kb_rows": jobs.WIDE_EXPORT_500KB_SQL,
    "gene_proximity": jobs.GENE_PROXIMITY_SQL,
    "near_gene_variants": jobs.NEAR_GENE_VARIANTS_SQL,
    "read_studies_job": jobs.READ_STUDIES_SQL,
    "read_gene_index_job": jobs.READ_GENE_INDEX_SQL,
    "read_panel_job": jobs.READ_PANEL_SQL,
    "read_manifest_job": jobs.READ_MANIFEST_SQL,
    "significant_hits": jobs.SIGNIFICANT_HITS_SQL,
    "frequency_band": jobs.FREQUENCY_BAND_SQL,
    "region_slice": jobs.REGION_SLICE_SQL,
    "chromosome_slice": jobs.CHROMOSOME_SLICE_SQL,
    "dedupe_rows": jobs.DEDUPE_ROWS_SQL,
    "hit_windows": jobs.HIT_WINDOWS_SQL,
    "gene_windows": jobs.GENE_WINDOWS_SQL,
    "merged_hit_loci": jobs.MERGED_HIT_LOCI_SQL,
    "merged_gene_regions": jobs.MERGED_GENE_REGIONS_SQL,
    "near_hits": jobs.NEAR_HITS_SQL,
    "in_genes": jobs.IN_GENES_SQL,
    "in_genes_padded": jobs.IN_GENES_PADDED_SQL,
    "variant_keys": jobs.VARIANT_KEYS_SQL,
    "index_lookup": jobs.INDEX_LOOKUP_SQL,
    "annotate_studies": jobs.ANNOTATE_STUDIES_SQL,
    "resolve_panel": jobs.RESOLVE_PANEL_SQL,
    "panel_rows": jobs.PANEL_ROWS_SQL,
    "unindexed_rows": jobs.UNINDEXED_ROWS_SQL,
    "shared_index_keys": jobs.SHARED_INDEX_KEYS_SQL,
    "hit_counts": jobs.HIT_COUNTS_SQL,
    "gene_chromosomes": jobs.GENE_CHROMOSOMES_SQL,
    "discover_studies": jobs.DISCOVER_STUDIES_SQL,
    "finished_studies": jobs.FINISHED_STUDIES_SQL,
    "half_written_exports": jobs.HALF_WRITTEN_EXPORTS_SQL,
    "pending_studies": jobs.PENDING_STUDIES_SQL,
    "study_batches": jobs.STUDY_BATCHES_SQL,
    "manifest_unknown_ids": jobs.MANIFEST_UNKNOWN_IDS_SQL,
    "study_id_from_path": jobs.STUDY_ID_FROM_PATH_SQL,
    "export_row_counts": jobs.EXPORT_ROW_COUNTS_SQL,
    "region_export": jobs.REGION_EXPORT_SQL,
    "slim_export": jobs.SLIM_EXPORT_SQL,
    "region_export_batch": jobs.REGION_EXPORT_BATCH_SQL,
    "region_export_manifest": jobs.REGION_EXPORT_MANIFEST_SQL,
    "region_export_resume": jobs.REGION_EXPORT_RESUME_SQL,
    "region_export_overwrite_from": jobs.REGION_EXPORT_OVERWRITE_FROM_SQL,
    "slim_export_resume": jobs.SLIM_EXPORT_RESUME_SQL,
    "region_selection_reasons": jobs.REGION_SELECTION_REASONS_SQL,
    "panel_coverage": jobs.PANEL_COVERAGE_SQL,
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, scale):
    tables = os.path.join(data_dir, scale)
    df = getattr(jobs, name)(spark, tables)
    assert_same(df, duck(tables), CASES[name])


@pytest.mark.parametrize("scale", SCALES)
def test_export_all_until_done_counts(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    df = jobs.export_all_until_done(spark, tables)
    assert_same(df.drop("round"), duck(tables), jobs.EXPORT_ALL_UNTIL_DONE_SQL)
    assert {r["round"] for r in df.collect()} <= {1}
