"""Readers for the warehouse's input tables, always with a declared schema.

Declaring the schema avoids a schema-inference pass over the files and pins
bronze columns to text, as the loader wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stratus.feeds import FEEDS, LOCATION_COLUMNS, Feed


def text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


BRONZE_SCHEMAS = {f.bronze: text_schema(f.bronze_columns) for f in FEEDS}
LOCATIONS_SCHEMA = text_schema(LOCATION_COLUMNS)
LANDED_SCHEMA = StructType(
    [
        StructField("payload_id", LongType(), False),
        StructField("feed", StringType(), True),
        StructField("location_id", StringType(), True),
        StructField("ingested_at", StringType(), True),
        StructField("payload", StringType(), True),
    ]
)
SERVED_SCHEMA = (
    "response_id long, endpoint string, batch_at string, latitude string, longitude string, "
    "served_at string, status int, body string"
)
INPUT_SCHEMAS = {
    **BRONZE_SCHEMAS,
    "locations": LOCATIONS_SCHEMA,
    "landed_payloads": LANDED_SCHEMA,
    "served_responses": SERVED_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table (``<tables_dir>/<name>.parquet``)."""
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_bronze(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    return read_input(spark, tables_dir, feed.bronze)


def read_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "locations")


def read_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "landed_payloads")
