"""Load landed accounts only if every one of them meets the strict schema.

All records are judged before anything is written: a table that other jobs trust is either
complete or absent.  What is wrong is counted by field, and neither the counts nor the error hold
any text of a record, which may carry a password or a national identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroute.functions import json_fields as J
from careroute.schemas import ACCOUNT_TEXT_FIELDS
from careroute.session import materialized
from careroute.sinks.versioned import write_version
from careroute.sources.records import STRICT_COLUMNS, land_strict_accounts

OBJECTS = ("address", "address.location")
NUMBERS = ("address.location.lat", "address.location.lng")
TEXTS = (*ACCOUNT_TEXT_FIELDS, "address.address", "address.placeId", "address.region")


class SchemaMismatch(ValueError):
    """Some records break the schema; ``counts`` lists path, problem, records and first_landing_id."""

    def __init__(self, counts: list):
        self.counts = counts
        lines = [f"{r['path']} {r['problem']}: {r['records']} records, first landing_id {r['first_landing_id']}" for r in counts]
        super().__init__("no account was loaded; " + "; ".join(lines))


def record_problems(v: Column) -> Column:
    """Every (path, problem) of one parsed account record, as an array; empty if it may be loaded.

    Members of an object are judged only where that object exists."""

    def judged(path: str, right: Column) -> Column:
        problem = F.when(J.is_null_or_absent(v, f"$.{path}"), "missing").when(~right, "wrong_type")
        parent = path.rpartition(".")[0]
        if parent:
            problem = F.when(J.is_object(J.get(v, f"$.{parent}", "variant")), problem)
        return F.when(problem.isNotNull(), F.struct(F.lit(path).alias("path"), problem.alias("problem")))

    checks = [judged("id", J.is_integer(v, "$.id") | J.is_string(v, "$.id")), judged("is_active", J.is_boolean(v, "$.is_active"))]
    checks += [judged(p, J.is_object(J.get(v, f"$.{p}", "variant"))) for p in OBJECTS]
    checks += [judged(p, J.is_number(v, f"$.{p}")) for p in NUMBERS] + [judged(p, J.is_string(v, f"$.{p}")) for p in TEXTS]
    whole = F.array(F.struct(F.lit("$").alias("path"), F.lit("not_object").alias("problem")))
    return F.when(J.is_object(v), F.array_compact(F.array(*checks))).otherwise(whole)


def schema_problems(records: DataFrame) -> DataFrame:
    """How many landed account records break which requirement, and the first that does.

    ``records`` has landing_id, collection and record.  Returns path, problem ('missing',
    'wrong_type' or, for the whole record, 'not_object'), records and first_landing_id; no rows if
    all records may be loaded.  Each record is parsed once, and only its problems are shuffled."""
    parsed = records.where(F.col("collection") == "account").select("landing_id", F.array(J.parse(F.col("record"))).alias("v"))
    found = parsed.select("landing_id", F.explode(F.flatten(F.transform("v", record_problems))).alias("p"))
    return found.groupBy("p.path", "p.problem").agg(F.count(F.lit(1)).alias("records"), F.min("landing_id").alias("first_landing_id"))


def load_all_or_nothing(records: DataFrame, root: str) -> DataFrame:
    """Write the typed accounts as a new version of the table at ``root`` if all records are right.

    Otherwise nothing is written and ``SchemaMismatch`` is raised with the counts of
    ``schema_problems``.  A record that turns bad between the check and the write stops the write."""
    problems = materialized(schema_problems(records), "schema_problems").orderBy("path", "problem").collect()
    if problems:
        raise SchemaMismatch(problems)
    typed = land_strict_accounts(records)
    still_right = F.when(F.col("outcome") == "valid", F.col("landing_id")).otherwise(F.raise_error(F.lit("an account record changed while it was loaded")))
    accounts = typed.select(still_right.cast("bigint").alias("landing_id"), *[c for c in STRICT_COLUMNS if c != "landing_id"])
    return records.sparkSession.read.parquet(write_version(accounts, root))
