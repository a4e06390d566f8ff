"""Land JSON records of any shape under a schema that grows and widens with them.

For every field of a collection, the table of kinds knows which kinds of value it has had and which
record brought each first.  A field's type follows from the kinds seen so far, so the whole
history of a schema can be read from that small table, and merging a landing into it takes a
grouped minimum.  Records themselves are kept as they came, as VARIANT, and get the latest schema
when they are read: no earlier landing is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careroute.functions import json_fields as J
from careroute.session import materialized
from careroute.sinks.keyed_table import read_keyed, write_changes

KEY = ("collection", "path", "kind")


def kind_of_value(v: Column) -> Column:
    """BIGINT, DOUBLE, BOOLEAN, STRUCT, ARRAY or STRING; null for a JSON null."""
    shape = J.kind_of(v)
    return (
        F.when(shape == "VOID", None)
        .when(shape.isin("BIGINT", "BOOLEAN", "STRING"), shape)
        .when(shape.startswith("OBJECT"), "STRUCT")
        .when(shape.startswith("ARRAY"), "ARRAY")
        .otherwise("DOUBLE")
    )


def field_kinds(records: DataFrame) -> DataFrame:
    """The first record with each kind of value of each field: KEY, fetched_at, landing_id.

    ``records`` has collection, fetched_at, landing_id and ``v``, a parsed JSON object.  ``path`` lists
    the names that lead to a field through nested objects; nothing inside arrays counts.  Records of
    one shape count once, by the first of them, so few records are taken apart."""
    spark = records.sparkSession
    order = F.struct("fetched_at", "landing_id")
    shapes = records.groupBy("collection", J.kind_of(F.col("v")).alias("shape")).agg(F.min(order).alias("first"))
    shapes = materialized(shapes, "record_shapes")
    depth = shapes.agg(F.max(F.regexp_count("shape", F.lit("OBJECT<")))).first()[0] or 0
    firsts = shapes.select("collection", "first.*").dropDuplicates()
    level = records.join(firsts, ["collection", "fetched_at", "landing_id"], "left_semi").select("collection", "fetched_at", "landing_id", F.array().cast("array<string>").alias("path"), "v")
    found = None
    for _ in range(depth):
        members = spark.sql(
            "SELECT t.collection, t.fetched_at, t.landing_id, array_append(t.path, e.key) AS path, e.value AS v "
            "FROM {level} AS t, LATERAL variant_explode(t.v) AS e", level=level,
        ).withColumn("kind", kind_of_value(F.col("v")))
        part = members.where("kind is not null").select(*KEY, "fetched_at", "landing_id")
        found = part if found is None else found.unionByName(part)
        level = members.where("kind = 'STRUCT'").drop("kind")
    if found is None:
        return spark.createDataFrame([], "collection string, path array<string>, kind string, fetched_at timestamp, landing_id long")
    return found.groupBy(*KEY).agg(F.min(order).alias("first")).select(*KEY, "first.*")


def schema_history(kinds: DataFrame) -> DataFrame:
    """Every type that a field took: collection, path, landing_id, spark_type and previous_type.

    A field is BIGINT, BOOLEAN, STRUCT or ARRAY while all its values are, DOUBLE while all are
    numbers, and otherwise STRING.  A field has at most six rows in ``kinds``, so sorting them per
    field is cheap."""
    order = Window.partitionBy("collection", "path").orderBy("fetched_at", "landing_id")
    seen = F.array_sort(F.collect_set("kind").over(order))
    numbers = F.array(F.lit("BIGINT"), F.lit("DOUBLE"))
    spark_type = F.when(F.size(seen) == 1, seen[0]).when(seen == numbers, "DOUBLE").otherwise("STRING")
    types = kinds.withColumn("spark_type", spark_type)
    types = types.withColumn("previous_type", F.lag("spark_type").over(order)).where("previous_type is null or previous_type != spark_type")
    return types.select("collection", "path", "landing_id", "spark_type", "previous_type")


def land(records: DataFrame, root: str) -> None:
    """Add a landing to the tables under ``root`` and grow their schemas.

    ``records`` has landing_id, collection, fetched_at and record (JSON text).  Records that are not
    JSON objects are left out, and so is a landing_id that was landed before."""
    spark = records.sparkSession
    parsed = records.select("landing_id", "collection", "fetched_at", J.parse(F.col("record")).alias("v")).where(J.is_object(F.col("v")))
    landed = read_keyed(spark, f"{root}/records", ["landing_id"])
    if landed is not None:
        parsed = parsed.join(landed.select("landing_id"), "landing_id", "left_anti")
    new = materialized(parsed, "landing")
    kinds, known = field_kinds(new), read_keyed(spark, f"{root}/kinds", KEY)
    if known is not None:
        before = known.select(*KEY, F.struct("fetched_at", "landing_id").alias("_known"))
        kinds = kinds.join(before, list(KEY), "left").where("_known is null or struct(fetched_at, landing_id) < _known").drop("_known")
    write_changes(kinds, f"{root}/kinds", KEY)
    write_changes(new, f"{root}/records", ["landing_id"])


def history(spark: SparkSession, root: str) -> DataFrame:
    """``schema_history`` of everything landed under ``root``."""
    return schema_history(read_keyed(spark, f"{root}/kinds", KEY))


def type_of(fields: dict[tuple, str], path: tuple) -> str:
    """The type to read the field at ``path`` with, its members included.

    Objects whose members are unknown or differ only in case stay VARIANT, as do array elements."""
    if fields[path] == "ARRAY":
        return "ARRAY<VARIANT>"
    if fields[path] != "STRUCT":
        return fields[path]
    members = sorted(p for p in fields if p[:-1] == path)
    if not members or len({p[-1].lower() for p in members}) < len(members):
        return "VARIANT"
    return "STRUCT<" + ", ".join(f"`{p[-1].replace('`', '``')}`: {type_of(fields, p)}" for p in members) + ">"


def read_landed(spark: SparkSession, root: str, collection: str) -> DataFrame:
    """All landings of ``collection`` as one table under its latest schema, with landing_id.

    Of columns that differ only in case, the second gets the suffix ``_2``, and so on."""
    latest = history(spark, root).where(F.col("collection") == collection).groupBy("path").agg(F.collect_set("spark_type").alias("t"), F.collect_set("previous_type").alias("p"))
    fields = {tuple(r["path"]): r["type"] for r in latest.select("path", F.array_except("t", "p")[0].alias("type")).collect()}
    columns, seen = ["landing_id"], {"landing_id": 1}
    for (name,) in sorted(p for p in fields if len(p) == 1):
        seen[name.lower()] = n = seen.get(name.lower(), 0) + 1
        quoted = name.replace("\\\\", "\\\\\\\\").replace('"', '\\\\"')
        columns.append(J.get(F.col("v"), f'$["{quoted}"]', type_of(fields, (name,))).alias(name if n == 1 else f"{name}_{n}"))
    return read_keyed(spark, f"{root}/records", ["landing_id"]).where(F.col("collection") == collection).select(*columns)
