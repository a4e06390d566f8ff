"""The operators applied to whole tables: functions of (spark, folder of <table>.parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroute.llm.decontamination import find_leaks
from careroute.llm.html_text import extract_text
from careroute.llm.licenses import find_licences
from careroute.llm.minhash import near_duplicates
from careroute.llm.mixing import mix_sources
from careroute.llm.quality import score_quality
from careroute.llm.sharding import shard_documents
from careroute.llm.substrings import remove_repeats
from careroute.llm.topk import top_k
from careroute.llm.url_rules import SiteRule, judge_urls
from careroute.sources.tables import read_table

SITE_RULES = (
    SiteRule("net", "/", "block"),
    SiteRule("example.net", "/en/", "allow"),
    SiteRule("example.com", "/de/", "block"),
    SiteRule("org", "/fr/", "allow"),
)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families stated in every document, with the paragraphs that state them."""
    return find_licences(read_table(spark, folder, "documents")).select("doc_id", "licences", "notices")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of 24, and the place in it, of every document."""
    docs = read_table(spark, folder, "documents")
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")))
    return shard_documents(docs, shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def finite_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """Rows whose components are all finite numbers, with ``vector``: each times ``scale``, rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    integers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return embeddings.where(F.coalesce(finite, F.lit(False))).withColumn("vector", integers)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    vectors = finite_vectors(read_table(spark, folder, "embeddings"), scale=1024)
    return top_k(vectors, F.col("vec_id") % 100 == 0, k=10)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold text of a benchmark item, edited copies included."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, by two-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
