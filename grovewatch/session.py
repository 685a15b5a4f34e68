"""Session helpers: shared output folders and reliable checkpoints.

Jobs that write intermediate tables or cut lineage use the folder the
cluster names in ``spark.checkpoint.dir``. It is read from the session; only
a local-mode session without that setting gets a private scratch folder, so
the library never writes to a machine-local folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting for deleting a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        sc = spark.sparkContext
        current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
        if current:
            base = current
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for "
                "checkpoints and intermediate tables"
            )
        base = tempfile.mkdtemp(prefix="grovewatch-")
        spark.conf.set("spark.checkpoint.dir", base)
    sc = spark.sparkContext
    if hasattr(sc, "getCheckpointDir") and not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/grovewatch/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (survives executor loss), never a local one.

    Once the rows are in the shared folder, nothing needs the shuffle files
    behind them, so these are deleted at once and a job of many steps holds the
    files of one step only.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # The setting counts for data frames made while it holds.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
