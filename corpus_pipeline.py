"""From raw documents to training shards.

Low-quality documents go first, then near copies and documents that hold benchmark text.  The
rest is mixed by source and dealt into shards.  Each stage's result is written as Parquet
and read again, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroute.llm.common import landed, prepare, rows_among, rows_outside
from careroute.llm.decontamination import find_leaks
from careroute.llm.minhash import near_duplicates
from careroute.llm.mixing import mix_sources
from careroute.llm.quality import score_quality
from careroute.llm.sharding import shard_documents
from careroute.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality model accepts; rows without an id stay."""
    scores = score_quality(docs, read_table(spark, folder, "labels"))
    return rows_outside(docs, "doc_id", scores.where("predicted = 0 and doc_id is not null").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each id."""
    groups = landed(near_duplicates(docs), "pipeline-copies")
    single = rows_outside(docs, "doc_id", groups.where("not kept").select("doc_id"))
    again = landed(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "pipeline-repeated")
    if again.isEmpty():
        return single
    return rows_outside(single, "doc_id", again).unionByName(rows_among(single, "doc_id", again).dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no text of a benchmark item."""
    return rows_outside(docs, "doc_id", find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every document as often as the mix of sources says, a row each time."""
    taken = mix_sources(docs).where("repeats > 0")
    return taken.withColumn("repeats", F.explode(F.sequence(F.lit(1), "repeats"))).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every row its shard and its place there."""
    return shard_documents(docs, shards=24)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents table in ``folder``."""
    prepare(spark)
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = landed(stage(spark, docs, folder), "pipeline")
    return docs
