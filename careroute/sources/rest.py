"""REST endpoints as Spark sources.

* ``RestCollectionSource`` (format ``careroute_rest``): GETs whole collections, one row per
  element of the returned JSON array.  URLs are spread over input partitions (option
  ``partitions``, by default one per URL) and fetched by a small thread pool in each.  A failed or
  malformed response fails the scan, as a source must not silently drop data.
* ``keyed_fetch``: GETs one record per distinct key from an entity endpoint, inside tasks
  (a bounded thread pool per task), and joins body or error back to the keys.  One bad
  key never fails the job.  Responses are checkpointed once, so a recomputation never
  calls the endpoint again.

An optional request header (for example an API key) is read inside the task from an
environment variable whose *name* is configured, so the secret never appears in a column,
a plan or an error message.
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RETRY_STATUS = (429, 500, 502, 503, 504)


def http_get(url: str, timeout: float = 30.0, header_name: str | None = None, header_env: str | None = None,
             retries: int = 3, backoff: float = 0.5) -> tuple[int, str]:
    """GET ``url``: (status, body).  ``file://`` URLs read local files (status 200, or 404
    when missing).  Retries 429/5xx and connection errors with exponential backoff."""
    headers = {"Accept": "application/json"}
    if header_name and header_env and os.environ.get(header_env):
        headers[header_name] = os.environ[header_env]
    attempt = 0
    while True:
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout) as r:
                status = getattr(r, "status", None) or 200
                return status, r.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace") if e.fp else ""
            if e.code in RETRY_STATUS and attempt < retries:
                attempt += 1
                time.sleep(backoff * 2**attempt)
                continue
            return e.code, body
        except urllib.error.URLError as e:
            if isinstance(e.reason, FileNotFoundError) or "No such file" in str(e.reason):
                return 404, ""
            if attempt < retries:
                attempt += 1
                time.sleep(backoff * 2**attempt)
                continue
            raise


class _UrlPartition(InputPartition):
    def __init__(self, urls: list[str]):
        self.urls = urls


class _CollectionReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = json.loads(options["urls"])
        self.parts = max(1, min(len(self.urls), int(options.get("partitions", len(self.urls) or 1))))
        self.workers = int(options.get("fetch_threads", "4"))
        self.timeout = float(options.get("timeout", "30"))
        self.header_name = options.get("header_name")
        self.header_env = options.get("header_env")

    def partitions(self):
        return [_UrlPartition(self.urls[i :: self.parts]) for i in range(self.parts)]

    def _fetch(self, url: str) -> list:
        status, body = http_get(url, self.timeout, self.header_name, self.header_env)
        if status != 200:
            raise RuntimeError(f"GET {url} returned status {status}")
        try:
            items = json.loads(body)
        except ValueError as e:
            raise RuntimeError(f"GET {url} did not return JSON") from e
        if not isinstance(items, list):
            raise RuntimeError(f"GET {url} did not return a JSON array")
        return items

    def read(self, partition):
        with ThreadPoolExecutor(max_workers=self.workers) as pool:
            for url, items in zip(partition.urls, pool.map(self._fetch, partition.urls)):
                for pos, item in enumerate(items):
                    yield (url, pos, json.dumps(item, separators=(",", ":"), ensure_ascii=False))


class RestCollectionSource(DataSource):
    """``spark.read.format("careroute_rest").option("urls", json.dumps([...])).load()``
    gives ``url, position, record`` (one compact JSON text per element)."""

    @classmethod
    def name(cls):
        return "careroute_rest"

    def schema(self):
        return "url string, position int, record string"

    def reader(self, schema):
        return _CollectionReader(self.options)


def collection_scan(spark: SparkSession, urls: list[str], partitions: int | None = None, **options: str) -> DataFrame:
    """Read whole collections from ``urls`` in parallel, one row per element.

    ``partitions`` defaults to twice the default parallelism (at most one per URL)."""
    from careroute.session import ship_package

    ship_package(spark)
    spark.dataSource.register(RestCollectionSource)
    n = partitions or max(1, min(len(urls), 2 * spark.sparkContext.defaultParallelism))
    reader = spark.read.format("careroute_rest").option("urls", json.dumps(list(urls))).option("partitions", str(n))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def _fetcher(url_template: str, timeout: float, header_name, header_env) -> Callable[[str], tuple[int, str]]:
    def fetch(key: str) -> tuple[int, str]:
        return http_get(url_template.format(key=quote(key, safe=",:")), timeout, header_name, header_env)

    return fetch


def fetch_keys(keys: DataFrame, fetch: Callable[[str], tuple[int, str]], max_workers: int = 8) -> DataFrame:
    """``keys`` (one ``key`` string column, distinct) with ``status, body, error`` from
    ``fetch(key)``; errors are captured per key, never raised."""
    from careroute.session import ship_package

    ship_package(keys.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def one(k):
            try:
                status, body = fetch(k)
                if status == 200:
                    return status, body, None
                return status, None, f"status {status}"
            except Exception as e:
                return None, None, type(e).__name__
        with ThreadPoolExecutor(max_workers=max_workers) as pool:
            for pdf in batches:
                res = list(pool.map(one, pdf["key"].tolist()))
                yield pd.DataFrame(
                    {
                        "key": pdf["key"],
                        "status": pd.array([r[0] for r in res], dtype="Int32"),
                        "body": [r[1] for r in res],
                        "error": [r[2] for r in res],
                    }
                )

    return keys.mapInPandas(run, "key string, status int, body string, error string")


def keyed_fetch(
    keys: DataFrame,
    key_col: str,
    url_template: str | None = None,
    fetch: Callable[[str], tuple[int, str]] | None = None,
    timeout: float = 30.0,
    header_name: str | None = None,
    header_env: str | None = None,
    max_workers: int = 8,
) -> DataFrame:
    """Fetch ``url_template.format(key=...)`` (or call ``fetch``) once per distinct key
    and left-join ``status, body, error`` back to every row of ``keys``."""
    if fetch is None:
        if url_template is None:
            raise ValueError("give url_template or fetch")
        fetch = _fetcher(url_template, timeout, header_name, header_env)
    distinct = keys.select(F.col(key_col).cast("string").alias("key")).where(F.col("key").isNotNull()).distinct()
    tasks = 2 * keys.sparkSession.sparkContext.defaultParallelism
    fetched = fetch_keys(distinct.repartition(tasks), fetch, max_workers).checkpoint()
    return keys.join(fetched, keys[key_col].cast("string") == fetched["key"], "left").drop("key")
