"""Where jobs put what they write.

Jobs that store tables, reports or streaming progress write below one shared
root, taken from the session: ``spark.checkpoint.dir`` (or the directory given to
``SparkContext.setCheckpointDir``).  On a cluster that setting names shared
storage that survives the loss of any executor.  Only a local session without
the setting gets a fresh private directory, as in tests.

Every run writes into a new, uniquely named folder, so runs never overwrite
each other and nothing needs to be cleaned up between them.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

ROOT_FOLDER = "tillroll"
#: Rows that one task should hold in memory at most, on average.
ROWS_PER_TASK = 1_000_000


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    found = sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = sc.getCheckpointDir()
    return found or None


def work_root(spark: SparkSession) -> str:
    """Shared root for the session's outputs.

    Raises on a cluster session that names no checkpoint directory: a folder on
    the driver's local disk would not be visible to executors.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs store tables and "
            "streaming progress there"
        )
    local = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/{ROOT_FOLDER}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    Used where a plan would otherwise be evaluated several times (sampling,
    counting, then the final query): the read-back has no lineage to recompute
    if an executor is lost, and it carries exact size statistics.  With
    ``replace`` an earlier copy at ``path`` is overwritten; ``df`` must not
    read that path.
    """
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def dealt_out(stored: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt out by ``columns``, in parts that stay equally small however large ``stored`` is.

    ``stored`` is the table that ``rows`` are selected from; counting it reads no columns.
    A grouping whose keys include ``columns`` then happens within each part.  Without this
    a task first groups all rows it reads, which for groups of one or two rows only fills memory.
    """
    parts = max(stored.sparkSession.sparkContext.defaultParallelism, -(-stored.count() // ROWS_PER_TASK))
    return rows.repartition(parts, *columns)
