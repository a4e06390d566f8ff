"""Declared shapes of the records the engine reads and writes."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LOCATION = StructType([StructField("lat", DoubleType()), StructField("lng", DoubleType())])

ADDRESS = StructType(
    [
        StructField("address", StringType()),
        StructField("location", LOCATION),
        StructField("placeId", StringType()),
        StructField("region", StringType()),
    ]
)

# The declared account record: integer id, boolean is_active, nullable address.
ACCOUNT = StructType(
    [
        StructField("id", LongType()),
        StructField("created", StringType()),
        StructField("updated", StringType()),
        StructField("email", StringType()),
        StructField("password", StringType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("gender", StringType()),
        StructField("phone_number", StringType()),
        StructField("address", ADDRESS),
        StructField("national_identity", StringType()),
        StructField("role", StringType()),
        StructField("is_active", BooleanType()),
    ]
)

# Text fields every account record must carry as non-null strings.
ACCOUNT_TEXT_FIELDS = (
    "created", "updated", "email", "password", "first_name", "last_name", "gender",
    "phone_number", "national_identity", "role",
)

# The strict variant: id kept as text, required address and location.
STRICT_ACCOUNT = StructType(
    [StructField("id", StringType(), False)]
    + [f for f in ACCOUNT.fields if f.name not in ("id",)]
)
