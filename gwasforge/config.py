"""Default parameters of the exports and the shared working folder of a job.

The numeric defaults are the study-selection rules of the region and slim
exports: genome-wide significance, the hit window half-width, gene padding and
the allele-frequency band. Every operator takes them as keyword arguments.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Genome-wide significance: a row is a hit when pval <= this value.
HIT_THRESHOLD = 5e-8
# Half-width of the window a hit opens, in bases, ends included.
HIT_FLANK = 500_000
# Padding added to both ends of a gene span for the region export.
GENE_FLANK = 0
# Padding the gene-proximity table uses.
PROXIMITY_FLANK = 500_000
# Padding used for both hits and genes by the wide export.
WIDE_FLANK = 1_000_000
# Closed allele-frequency band of the slim export.
EAF_LOW = 0.001
EAF_HIGH = 0.999

# Width of the position bins that turn range joins into equi-joins.
BIN_SIZE = 1_000_000

# Studies per batch run.
BATCH_SIZE = 1000

# Row bounds under which a derived interval or key table is broadcast. The
# tables are counted after they are written to the shared working folder, so
# the decision rests on their real size, not on an estimate.
BROADCAST_MAX_ROWS = 2_000_000
# The same in bytes, which decides for tables with long text, such as the keys of long indels.
BROADCAST_MAX_BYTES = 200_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Every executor must see it, so it is read from the session
    (``spark.checkpoint.dir``, or the context's checkpoint folder). Only a
    local-mode session without one (a single machine, as in tests) gets a
    fresh temporary folder; on a cluster an unset folder is an error.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if conf and not sc.getCheckpointDir():
        sc.setCheckpointDir(conf)
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gwasforge-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
    )


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def state_path(spark: SparkSession, name: str, inputs: list[str]) -> str:
    """The folder of a restartable run: the same one for as long as its input files stay the same.

    It lies in the folder that ``spark.checkpoint.dir`` names, so a later session finds it too.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(inputs)
    version = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/{name}-{version[0]}-{version[1] & (2**64 - 1):016x}"
