"""Read paged REST collections as a stream that goes on where it stopped."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroute.functions import json_fields as J
from careroute.session import ship_package
from careroute.sources.rest import http_get
from careroute.streaming.common import run_until_caught_up, use_rocksdb_state

ELEMENTS = "page_url string, pos int, record string"


def read_pages(
    pages: DataFrame, output: str, checkpoint: str, fetch: Callable[[str], tuple[int, str]] = http_get, threads: int = 4
) -> DataFrame:
    """Fetch every page that ``pages`` names once, and return all elements read so far.

    ``pages`` is a stream of page_url, the page's name, and url, where ``fetch`` gets its JSON array
    (status, text).  The result has page_url, pos (from 0) and record, the element as JSON text; an
    empty page has none.  Names seen before, also before a restart, are passed over.  A page
    that can't be had or is no JSON array fails the batch; the next run tries the batch again."""
    spark = pages.sparkSession
    ship_package(spark)
    use_rocksdb_state(spark)

    def one(url: str) -> str:
        status, body = fetch(url)
        if status != 200:
            raise RuntimeError(f"GET {url} returned status {status}")
        return body

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                for low in range(0, len(batch), threads):
                    part = batch[low : low + threads]
                    yield pd.DataFrame({"page_url": part["page_url"], "body": list(pool.map(one, part["url"]))})

    new = pages.select("page_url", "url").dropDuplicates(["page_url"])
    bodies = new.mapInPandas(run, "page_url string, body string")
    elements = J.get(J.parse(F.col("body")), "$", "array<variant>")
    no_array = F.raise_error(F.concat(F.lit("no JSON array: "), "page_url")).cast("array<variant>")
    rows = bodies.select("page_url", F.posexplode(F.coalesce(elements, no_array)).alias("pos", "v")).select("page_url", "pos", F.to_json("v").alias("record"))
    run_until_caught_up(rows.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.schema(ELEMENTS).parquet(output)
