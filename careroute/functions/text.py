"""Text keys: trimmed, NFC-normalized, lower-cased region names and role words."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def folded(c: Column) -> Column:
    """Trim white space and lower-case (for role words and e-mail addresses)."""
    return F.lower(F.btrim(c, F.lit(" \t\n\r\x0b\x0c")))


@F.pandas_udf(StringType())
def _nfc_lower(s: pd.Series) -> pd.Series:
    return s.map(lambda t: None if t is None else unicodedata.normalize("NFC", t.strip()).lower())


def with_region_key(df: DataFrame, source: str, out: str = "region_key") -> DataFrame:
    """Add ``out``: ``source`` trimmed, Unicode NFC-normalized and lower-cased.

    Spark has no Unicode normalization built in, so the Python step runs once per distinct
    region text (a handful of spellings), not once per row, and the keys join back.
    """
    from careroute.session import ship_package

    ship_package(df.sparkSession)
    spellings = df.select(F.col(source).alias("_region_text")).where(F.col("_region_text").isNotNull()).distinct()
    keys = spellings.withColumn(out, _nfc_lower(F.col("_region_text")))
    return df.join(keys, df[source].eqNullSafe(keys["_region_text"]), "left").drop("_region_text")
