"""Read the project's Parquet tables from a folder that holds one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careroute.schemas import ACCOUNT

TABLES = (
    "accounts",
    "account_records",
    "patients",
    "councillors",
    "pair_requests",
    "route_responses",
    "kv_log",
    "hash_state",
    "location_lookups",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table lazily; column pruning and filters reach the Parquet scan.

    Accounts are read with their declared nested schema."""
    reader = spark.read.schema(ACCOUNT) if name == "accounts" else spark.read
    return reader.parquet(table_path(base, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream.

    A table stored as a folder of Parquet files is streamed file by file, so files added
    later are picked up; a single-file table is streamed from its parent folder through a
    file-name filter.
    """
    path = table_path(base, name)
    schema = read_table(spark, base, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))
