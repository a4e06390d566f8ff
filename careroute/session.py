"""Session helpers: a local session for tests and a shared working folder for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app_name: str = "careroute", driver_memory: str = "8g"
) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).  Only a
    local-mode session without one gets a fresh temporary folder; a cluster session without
    one is an error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="careroute-")
    sc.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/careroute/{job}/{uuid.uuid4().hex}"


def materialized(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Unlike a checkpointed frame, the result has its true size, so estimates of later joins
    don't build on those of earlier ones.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable in executor Python workers (once per context).

    Code that runs Python inside tasks (pandas UDFs, ``mapInPandas``, Python data sources)
    calls this; the package is zipped and sent with ``addPyFile``, as ``--py-files`` would.
    """
    import os
    import zipfile

    pkg = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (spark.sparkContext.applicationId, pkg)
    if key in _SHIPPED:
        return
    parent, name = os.path.split(pkg)
    fd, zpath = tempfile.mkstemp(prefix=f"{name}-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for d, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(d, f)
                    z.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(zpath)
    _SHIPPED.add(key)
