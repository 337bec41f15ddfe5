"""The landed tables of the call and event workload.

Every reader takes the folder that holds the tables; tables are parquet files
named after the table. Column selection and filters applied later are pushed
into the parquet scan by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

STATION_CALLS = StructType([
    StructField("call_id", LongType()),
    StructField("sid", StringType()),
    StructField("call_out", StringType()),
    StructField("call_in", StringType()),
    StructField("call_type", StringType()),
    StructField("call_time", LongType()),
    StructField("duration", LongType()),
    StructField("received_at", TimestampType()),
])

PERSON_EVENTS = StructType([
    StructField("event_id", LongType()),
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("sex", StringType()),
    StructField("received_at", TimestampType()),
])

LOGIN_EVENTS = StructType([
    StructField("login_id", LongType()),
    StructField("id", IntegerType()),
    StructField("state", StringType()),
    StructField("name", StringType()),
    StructField("received_at", TimestampType()),
])

ADDRESSES = StructType([
    StructField("id", LongType()),
    StructField("address", StringType()),
])

RAW_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("feed", StringType()),
    StructField("received_at", TimestampType()),
    StructField("line", StringType()),
])

DOCUMENTS = StructType([
    StructField("doc_id", LongType()),
    StructField("text", StringType()),
])

SCHEMAS = {
    "station_calls": STATION_CALLS,
    "person_events": PERSON_EVENTS,
    "login_events": LOGIN_EVENTS,
    "addresses": ADDRESSES,
    "raw_lines": RAW_LINES,
    "documents": DOCUMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of a landed table."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a landed table with its fixed schema.

    The table is one parquet file or a folder of them inside ``data_dir``; a
    pattern names it, which stands for either.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_calls")


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_events")


def read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events")


def read_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "addresses")


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
