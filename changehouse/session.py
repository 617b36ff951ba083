"""Session settings and shared working folders.

Every job pins the session time zone to UTC, because landing days, commit days and
epoch conversions are all defined in UTC.  Jobs that need scratch space (lineage
cuts, intermediate tables, run folders of the query entry points) take it from the
folder the cluster names in ``spark.checkpoint.dir``; only a local-mode session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC session zone and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session, or the checkpoint directory
    already registered with the context.  When neither is set and the session runs
    in local mode, a fresh folder is created and registered.  On a cluster an unset
    value is an error, because a machine-local folder is not visible to other
    executors.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(
        _CHECKPOINT_KEY, None
    )
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    registered = sc.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="changehouse-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def pin(df):
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    Used for frames that several later steps read, so the input is parsed once and
    a lost executor recomputes from the checkpoint instead of from the source.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Like ``pin``, but a tenth of the size for narrow rows; the order and partitioning of
    the rows are not kept.  Spark deletes shuffle files once the driver has collected the
    plans they belong to; asking for that here frees the disk that a finished step used.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "stored")
    df.write.parquet(folder)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(folder)
