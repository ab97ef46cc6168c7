"""Spark session and shared-folder helpers.

Every job in this package runs on an ordinary SparkSession. The helpers here
only pin the settings the operators rely on (UTC session time zone, ANSI
semantics, adaptive execution) and find the shared folder where jobs that
write intermediate tables put them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "fathom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    On a cluster pass the cluster master and a shuffle partition count sized
    to the data (roughly input bytes / 128 MB); adaptive execution then
    coalesces small partitions and splits skewed join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or the
    context's checkpoint folder when that was set at run time).

    Jobs that materialise tables (landing zones, logs, checkpoints) write
    below it, so that every executor sees the same files and a lost
    executor's work can be recomputed from them.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df, path: str, **options: str):
    """``df`` written to the new folder ``path`` as Parquet, with Spark's write ``options``, and read back."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded plan.

    Used by iterative fits so that each round starts from stored rows instead
    of re-running every earlier round; the checkpoint survives executor loss.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession, folder: str) -> str:
    """Zip the ``fathom`` package into ``folder`` and add it to every executor's
    Python path, for sessions whose executors do not have it installed."""
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(folder, "fathom.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("fathom", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(target)
    return target
