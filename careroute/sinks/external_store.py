"""Keep an external keyed store up to date, through a client that the caller supplies.

Tasks talk to the store themselves, in batches, so documents never pass through the driver.  What
is due is settled and written down before anything is sent.  A task that runs again therefore
sends the same documents, which leaves the store as it was, and the receipt stays whole.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame

from careroute.session import materialized, ship_package

DOCUMENT = "namespace string, field string, value string"

#: Tasks that share the documents, for each core: enough that a slow one holds up little.
TASKS_A_CORE = 3


class StoreClient(Protocol):
    """What a store must offer.  Calls may fail with OSError (lost connections and timeouts are)."""

    def get_many(self, namespace: str, fields: list[str]) -> dict[str, str]:
        """The stored values of those ``fields`` that the store holds."""

    def put_many(self, namespace: str, values: dict[str, str]) -> None:
        """Set all ``values`` by field; setting one twice is the same as setting it once."""


def parsed(text: str | None):
    """JSON text as an object that equals another exactly if the two texts mean the same.

    Numbers are compared by their exact value and never equal true or false.  Text that isn't JSON
    equals nothing."""

    def number(digits: str) -> tuple:
        return "number", Decimal(digits)

    def refuse(word: str):
        raise ValueError(word)

    try:
        return json.loads(text, parse_int=number, parse_float=number, parse_constant=refuse)
    except (TypeError, ValueError):
        return object()


def insist(call: Callable, tries: int, wait: float):
    """The result of ``call``, tried again after failures, with twice the wait each time."""
    for k in range(tries):
        try:
            return call()
        except OSError:
            if k == tries - 1:
                raise
            time.sleep(wait * 2**k)


def in_batches(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[str, dict[str, str]]]:
    """The documents as (namespace, values by field), at most ``size`` at a time."""
    for batch in batches:
        for namespace, rows in batch.groupby("namespace"):
            for low in range(0, len(rows), size):
                part = rows[low : low + size]
                yield namespace, dict(zip(part["field"], part["value"]))


def sync_documents(
    docs: DataFrame, connect: Callable[[], StoreClient], batch: int = 500, tries: int = 5, wait: float = 0.5, connections: int | None = None,
    together: Column | None = None,
) -> DataFrame:
    """Put those of ``docs`` (namespace, field, value) into the store that it lacks or has otherwise.

    ``connect`` is called once per task and must be picklable.  Values are compared as parsed JSON:
    spacing, escaping and the order of members don't matter.  A call that fails is repeated, up to
    ``tries`` times; after that the job fails, and the next run sends what is still due.
    Documents are dealt evenly to tasks, however few files or tasks they come from; ``connections``
    limits how many tasks talk to the store at once.  Documents that agree in ``together``, such as
    the store's own partition of their field, go to one task, one after another.  ``docs`` should have one row
    per namespace and field; rows with a null in any column are left out.  Nothing is deleted.

    Returns the documents that were sent, one row each; none if the store was up to date.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tasks = connections or TASKS_A_CORE * spark.sparkContext.defaultParallelism

    def dealt(df: DataFrame) -> DataFrame:
        if together is None:
            return df.repartition(tasks, "namespace", "field")
        return df.repartition(tasks, together).sortWithinPartitions(together)

    def due(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = connect()
        for namespace, values in in_batches(batches, batch):
            held = insist(lambda: store.get_many(namespace, list(values)), tries, wait)
            rows = [(namespace, f, v) for f, v in values.items() if f not in held or parsed(held[f]) != parsed(v)]
            yield pd.DataFrame(rows, columns=["namespace", "field", "value"], dtype=object)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = connect()
        for namespace, values in in_batches(batches, batch):
            insist(lambda: store.put_many(namespace, values), tries, wait)
            yield pd.DataFrame({"namespace": [namespace], "sent": [len(values)]})

    missing = materialized(dealt(docs.select("namespace", "field", "value").dropna()).mapInPandas(due, DOCUMENT), "store_due")
    materialized(dealt(missing).mapInPandas(send, "namespace string, sent long"), "store_sent")
    return missing
