"""gwasforge: Spark jobs that select, annotate and export GWAS summary statistics.

Study rows are matched to a variant index regardless of allele order and
case, annotated with rsIDs and build-37 coordinates, selected by
significance, distance from a hit or a gene, panel membership or allele
frequency, and exported per study in resumable batches.

Subpackages:
    functions  -- Column expressions (variant keys, study ids from paths)
    operators  -- DataFrame-to-DataFrame filters, range joins, annotation
    sources    -- readers, the study catalog, per-study writers
    plans      -- the export pipelines and batch runs
    streaming  -- Structured Streaming forms of the exports
    jobs       -- ready-made jobs over a folder of input tables
"""
