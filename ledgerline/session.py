"""Spark session helpers: UTC everywhere and a shared work folder for stored tables.

All jobs read and write instants in UTC. Stored tables, streaming checkpoints and
lineage cuts live under the folder that the cluster names in ``spark.checkpoint.dir``.
Without that setting they go to a new folder on Hadoop's default file system, which
every machine of a cluster shares.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: A task holds several copies of an Arrow batch, in the JVM and in its Python worker.
BATCH_SIZE = "8m"


def build_session(master: str = "local[*]", app: str = "ledgerline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ansi.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC; every timestamp in the data model is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_small_batches(spark: SparkSession) -> SparkSession:
    """Limit Arrow batches to ``BATCH_SIZE``, so that long texts don't fill the executors, unless the session has a limit of its own."""
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, BATCH_SIZE)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir``. When the session has none, a fresh folder on
    Hadoop's default file system is named once and recorded in the session, so later
    calls agree. A cluster whose default file system is each machine's own disk has no
    shared place to fall back on and must name one.
    """
    context = spark.sparkContext
    root = spark.conf.get(WORK_DIR_CONF, None) or context.getCheckpointDir()
    if not root:
        path = context._jvm.org.apache.hadoop.fs.Path(f"/tmp/ledgerline-{uuid.uuid4().hex[:12]}")
        root = path.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(path).toString()
        if root.startswith("file:") and re.fullmatch(r"local(\[.*\])?", context.master) is None:
            raise ValueError(f"set {WORK_DIR_CONF} to a folder that all executors share")
        spark.conf.set(WORK_DIR_CONF, root)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root for one run of one job."""
    path = os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably (survives executor loss) and drop its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, label: str) -> DataFrame:
    """The same rows read back from a Parquet table in the work folder.

    Cuts lineage like a checkpoint, but compressed and read by column. The table stays
    in the work folder, as checkpoints do, until whoever owns that folder clears it.
    """
    path = fresh_dir(use_small_batches(df.sparkSession), label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
