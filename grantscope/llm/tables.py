"""Reading and writing the tables that the corpus operators work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.session import run_dir

BROADCAST_ROWS = 200_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared storage and read it back.

    Later steps then start from files that every executor can read, not from a long
    chain of shuffles that a lost executor would have to repeat.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a stored table of at most ``rows`` rows; a larger one is shuffled."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
