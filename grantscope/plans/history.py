"""Jobs over the load history of the raw project table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.operators import history as H
from grantscope.sources.tables import PROJECT_LOADS, read_table


def merge_latest_projects(spark: SparkSession, root: str) -> DataFrame:
    """The current-projects table after merging every stored load run."""
    return H.current_projects(read_table(spark, root, PROJECT_LOADS))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return H.status_transitions(read_table(spark, root, PROJECT_LOADS))


def load_diff(spark: SparkSession, root: str) -> DataFrame:
    return H.load_diff(read_table(spark, root, PROJECT_LOADS))
