"""The message stream: Kafka, or files holding the same columns.

Messages have the columns ``event_partition, event_offset, event_key, event_value,
event_time``. A Kafka topic is read from the earliest offset; files (Parquet with
those columns) stand in for a broker and are read in file order, optionally a few
files per trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.session import configure, hadoop_fs
from grantscope.sources.tables import GRANT_EVENTS, table_path

EVENT_SCHEMA = "event_offset long, event_partition int, event_key string, event_value string, event_time timestamp"
EVENT_COLUMNS = ["event_partition", "event_offset", "event_key", "event_value", "event_time"]


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset, decoding key and value as UTF-8."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        F.col("partition").alias("event_partition"),
        F.col("offset").alias("event_offset"),
        F.col("key").cast("string").alias("event_key"),
        F.col("value").cast("string").alias("event_value"),
        F.col("timestamp").alias("event_time"),
    )


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message files from a folder, or a single Parquet file of messages."""
    configure(spark)
    fs, jpath = hadoop_fs(spark, path)
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return reader.parquet(path).select(*EVENT_COLUMNS)


def warehouse_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored message table of a warehouse root, read as a stream."""
    return file_stream(spark, table_path(root, GRANT_EVENTS), max_files_per_trigger)
