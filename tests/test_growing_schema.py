"""Schemas that grow with landings, against plain Python, and tables read under the latest one."""

import json

import pytest

from careroute.plans import jobs
from careroute.sources.growing_schema import history, land, read_landed
from careroute.sources.tables import read_table
from tests.conftest import data_dir

ROWS = "landing_id long, collection string, fetched_at timestamp, record string"


def members(record, path=()):
    for name, value in record.items():
        yield (*path, name), value
        if isinstance(value, dict):
            yield from members(value, (*path, name))


def kind(value):
    if isinstance(value, bool):
        return "BOOLEAN"
    if isinstance(value, int) and -(2**63) <= value < 2**63:
        return "BIGINT"
    return {dict: "STRUCT", list: "ARRAY", str: "STRING"}.get(type(value), "DOUBLE")


def changes(rows):
    """(collection, field, landing_id, type, previous type) of records in order."""
    seen, types = {}, {}
    for landing, collection, _, text in sorted(rows, key=lambda r: (r[2], r[0])):
        try:
            record = json.loads(text)
        except ValueError:
            continue
        for path, value in members(record) if isinstance(record, dict) else ():
            if value is None:
                continue
            kinds = seen.setdefault((collection, path), set())
            kinds.add(kind(value))
            now = next(iter(kinds)) if len(kinds) == 1 else "DOUBLE" if kinds == {"BIGINT", "DOUBLE"} else "STRING"
            if (before := types.get((collection, path))) != now:
                types[collection, path] = now
                yield collection, ".".join(path), landing, now, before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_of_landed_records(spark, folder, scratch):
    rows = read_table(spark, data_dir(folder), "account_records").select("landing_id", "collection", "fetched_at", "record").collect()
    got = jobs.ingest_growing_schema(spark, data_dir(folder), scratch)
    assert got.columns == ["collection", "field", "landing_id", "spark_type", "previous_type"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(changes(rows), key=str)


def test_landings_with_new_and_wider_fields_read_as_one_table(spark, scratch):
    import datetime

    def at(landing, **record):
        return landing, "thing", datetime.datetime(2024, 1, landing), json.dumps(record)

    first = [at(1, n=1, o={"a": 1}, none=None), at(2, n=2, tags=[1])]
    second = [at(3, n=2.5, o={"a": "x", "b": True}, N="other case"), at(4, **{"dotted.name": 5}), (5, "thing", datetime.datetime(2024, 1, 5), "<html>")]
    for landing in (first, second, second):
        land(spark.createDataFrame(landing, ROWS), scratch)
    table = read_landed(spark, scratch, "thing").orderBy("landing_id")
    assert dict(table.dtypes) == {
        "landing_id": "bigint", "N": "string", "dotted.name": "bigint", "n_2": "double", "o": "struct<a:string,b:boolean>", "tags": "array<variant>",
    }
    got = [(r["landing_id"], r["N"], r["n_2"], r["o"] and tuple(r["o"]), r["dotted.name"]) for r in table.collect()]
    assert got == [(1, None, 1.0, ("1", None), None), (2, None, 2.0, None, None), (3, "other case", 2.5, ("x", True), None), (4, None, None, None, 5)]
    assert sorted(tuple(r) for r in history(spark, scratch).where("path[0] = 'n'").select("landing_id", "spark_type").collect()) == [(1, "BIGINT"), (3, "DOUBLE")]
