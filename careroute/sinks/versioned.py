"""Versioned tables on any Hadoop-compatible file system.

A table is a folder of versions ``v=00000001``, ``v=00000002``, ...; each is written
whole by one Spark job, and Spark's ``_SUCCESS`` marker appears only when that job has
committed.  Readers take the newest version with the marker, so they see a whole old
table or a whole new one, never a mix.  One writer per table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def versions(spark: SparkSession, root: str, committed: bool = True) -> list[int]:
    """Version numbers under ``root``, ascending; with ``committed`` only those written whole."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:08d}"


def write_version(df: DataFrame, root: str, after: int = 0) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its path.

    A version that a crash left half-written keeps its number; the next one goes after it, and
    after the number ``after``.
    """
    taken = versions(df.sparkSession, root, committed=False)
    path = version_path(root, max([after, *taken]) + 1)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version, or None when the table has none."""
    done = versions(spark, root)
    if not done:
        return None
    return spark.read.parquet(version_path(root, done[-1]))
