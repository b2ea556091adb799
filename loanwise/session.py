"""Session settings and the shared working folder.

Jobs that write (artifacts, streaming checkpoints, lineage cuts) write under
the folder named by ``spark.checkpoint.dir``, which on a cluster must be
shared storage that every executor can reach.  It is read from the session;
``local_session`` sets one only where it is unset, for local runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When the session names none, a local master gets a fresh temporary folder,
    recorded in the session.  On a cluster only its owner knows which storage
    is shared, so there it is an error.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder on storage that all executors share")
        path = tempfile.mkdtemp(prefix="loanwise-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the configured shared folder, or ``default`` when the session has none."""
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = default
        spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    path = os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def bound_python_batches(spark: SparkSession) -> None:
    """Have the session hand rows to Python workers in batches of about ``BATCH_BYTES``.

    Every running task holds such a batch in the executor, in a buffer that
    doubles as it fills, and again in its Python worker.  Spark's own limit is
    64 MB.  The setting stays in the session, as plans read it when they run;
    a limit that the session has already is kept.
    """
    spark.conf.set(BATCH_KEY, spark.conf.get(BATCH_KEY, str(BATCH_BYTES)))


def stored(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back.

    This cuts the lineage: later passes, and tasks repeated after an executor
    is lost, read the files instead of computing the rows again, and read
    only the columns they use.  A file holds at most ``file_rows`` rows, if
    given, so that rows that compress well are still read by several tasks.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with AQE on and the web UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("loanwise")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="loanwise-ckpt-"))
    return spark
