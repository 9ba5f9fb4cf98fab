"""Stored tables of the grant warehouse.

A warehouse root is a folder holding one Parquet table per name
(``<root>/<name>.parquet``, a file or a folder of files). Jobs receive the root as an
argument and read what they need; Catalyst prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.session import configure, min_parallelism

KEYWORD_TAXONOMY = "keyword_taxonomy"
GRANT_PAGES = "grant_pages"
GRANT_EVENTS = "grant_events"
PROJECT_LOADS = "project_loads"
ALL_TAG_LOADS = "all_tag_loads"
FUNDER_TAG_LOADS = "funder_tag_loads"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the named table of a warehouse root."""
    configure(spark)
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a scan enough partitions to use the cluster.

    Large tables already arrive in many splits and are left alone (no shuffle). A table
    stored as a few big row groups would otherwise leave one task doing all the parsing
    and tagging, so it is spread round-robin over the default parallelism.
    """
    spark = df.sparkSession
    wanted = min_partitions or min_parallelism(spark)
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)
