"""Session helpers: recommended settings and the shared work folder.

Every job that cuts lineage or stores an intermediate table writes under one
shared folder.  On a cluster that folder is the one named by
``spark.checkpoint.dir`` (a distributed file system path visible to every
executor); the library only creates a local folder when no checkpoint folder is
configured and Spark runs in local mode, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are written for.  AQE re-plans joins and splits skewed
#: partitions at run time; UTC keeps timestamps stable across machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "netloom") -> SparkSession:
    """A local session with the recommended settings (tests, laptops)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared folder for checkpoints and stored tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a fresh local folder is created and registered as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="netloom-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder's ``netloom`` area.

    ``spark.netloom.workDir`` overrides the location of stored results.
    """
    base = spark.conf.get("spark.netloom.workDir", None) or f"{shared_dir(spark)}/netloom"
    return "/".join([base.rstrip("/"), *parts])


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name for one run's intermediate tables."""
    return work_path(spark, "scratch", f"{label}-{uuid.uuid4().hex[:12]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as stored in the shared folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
