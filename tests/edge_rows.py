"""Hand-made edge-case rows for the exports (all values invented for the tests).

Each study row carries a tag; expected results are bags of ``tag:rs_id``.
"""

NULL = None

# tag, study_id, chrom, pos, ref, alt, pval, eaf
STUDY_ROWS = [
    ("a", "S1", "1", 499999, "A", "G", 0.5, 0.001),      # one base below the hit window; eaf on the lower bound
    ("b", "S1", "1", 500000, "t", "c", 0.2, 0.999),      # window start; lower-case swapped alleles; eaf upper bound
    ("c", "S1", "1", 1000000, "A", "C", 5e-8, 0.3),      # hit exactly on the threshold
    ("c", "S1", "1", 1000000, "A", "C", 5e-8, 0.3),      # exact duplicate
    ("d", "S1", "1", 1200000, "A", "G", 0.3, 0.3),       # inside the window but not indexed
    ("e", "S1", "1", 1500000, "G", "T", 0.4, 0.0009),    # window end; eaf too low
    ("f", "S1", "1", 1500001, "A", "T", 5.1e-8, NULL),   # one past the window; not quite a hit; NULL eaf
    ("g", "S1", "2", 1000000, "A", "G", 0.6, 0.9991),    # the hit's position on another chromosome
    ("h", "S1", "2", 5000000, "C", "G", 0.7, 0.5),       # start of two genes; NULL rs_id
    ("i", "S1", "2", 5001000, "A", "AT", 0.8, 0.5),      # gene end; key matches two index rows
    ("j", "S1", "2", 5001001, "A", "G", 0.9, 0.5),       # one past the gene
    ("k", "S1", "X", 100, "A", "G", 0.1, 0.2),           # panel only
    ("l", "S1", "X", 100, "A", "T", 0.1, 0.4),           # second allele of that rs_id
    ("m", "S1", "X", 9000000, "C", "T", 0.05, 0.5),      # empty-string rs_id
    ("n", "S2", "1", 1000000, "A", "C", 0.5, 0.3),       # S1's hit must not select this row
    ("o", "S2", "2", 5001000, "AT", "A", NULL, 0.5),     # study without hits; NULL pval inside a gene
    ("p", "S3", "1", 499999, "A", "G", 0.5, 0.0),        # study whose exports are empty
    ("q", "S4", "1", 1200000, "A", "G", 1e-300, 0.3),    # unindexed hit still opens a window
    ("r", "S4", "1", 1500001, "A", "T", 0.5, 0.3),       # selected only through q
]

INDEX_ROWS = [
    ("1", 499999, "A", "G", "rs1", "1", 499899),
    ("1", 500000, "C", "T", "rs2", "1", 499900),
    ("1", 1000000, "A", "C", "rs3", "1", 999900),
    ("1", 1500000, "G", "T", "rs4", NULL, NULL),
    ("1", 1500001, "A", "T", "rs5", "1", 1499901),
    ("2", 1000000, "A", "G", "rs6", "2", 999900),
    ("2", 5000000, "C", "G", NULL, "2", 4999900),
    ("2", 5001000, "A", "AT", "rs8", "2", 5000900),
    ("2", 5001000, "AT", "A", "rs9", "2", 5000900),
    ("2", 5001001, "A", "G", "rs10", "2", 5000901),
    ("X", 100, "A", "G", "rs11", "X", 90),
    ("X", 100, "A", "T", "rs11", "X", 90),
    ("X", 9000000, "C", "T", "", "X", 8999900),
]

GENE_ROWS = [("G1", "2", 5000000, 5001000), ("G2", "2", 5000000, 5000500), ("G3", "2", 5000600, 5000700)]

PANEL_ROWS = ["rs11", "rs11", "rs404"]

EXPECTED = {
    "region": "b:rs2 c:rs3 e:rs4 h:NULL i:rs8 i:rs9 k:rs11 l:rs11 o:rs8 o:rs9 r:rs5",
    "slim": "a:rs1 b:rs2 c:rs3 h:NULL i:rs8 i:rs9 j:rs10 k:rs11 l:rs11 m: n:rs3 o:rs8 o:rs9 r:rs5",
    "slim_with_ids": "a:rs1 b:rs2 c:rs3 i:rs8 i:rs9 j:rs10 k:rs11 l:rs11 m: n:rs3 o:rs8 o:rs9 r:rs5",
    "wide": "a:rs1 b:rs2 c:rs3 e:rs4 f:rs5 h:NULL i:rs8 i:rs9 j:rs10 o:rs8 o:rs9 r:rs5",
}


def frames(spark):
    studies = spark.createDataFrame(
        [(s, c, p, r, a, 0.1, 0.01, pv, 1000, None, e) for _, s, c, p, r, a, pv, e in STUDY_ROWS],
        "study_id string, chrom string, pos bigint, ref string, alt string, beta double, se double, "
        "pval double, n_total bigint, n_cases bigint, eaf double",
    )
    index = spark.createDataFrame(INDEX_ROWS, "chr_id string, position bigint, ref_allele string, "
                                  "alt_allele string, rs_id string, chr_id_b37 string, position_b37 bigint")
    genes = spark.createDataFrame(GENE_ROWS, "gene_id string, chr string, start bigint, end bigint")
    panel = spark.createDataFrame([(r,) for r in PANEL_ROWS], "rs_id string")
    return studies, index, genes, panel


def tag_of(row) -> str:
    for tag, s, c, p, r, a, _, _ in STUDY_ROWS:
        if (s, c, p, r, a) == (row["study_id"], row["chrom"], row["pos"], row["ref"], row["alt"]):
            return tag
    raise KeyError(row)


def bag(text: str):
    from collections import Counter
    return Counter(text.split())
