"""Jobs that compare the taxonomy with the texts of the landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.operators import vocabulary as V
from grantscope.operators.tagging import keyword_matcher
from grantscope.plans.ingest import landed_pages, prepared_records, taxonomy


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return V.searched_texts(prepared_records(landed_pages(spark, root)), keyword_matcher(taxonomy(spark, root)))


def keyword_candidates(spark: SparkSession, root: str, min_projects: int = 10) -> DataFrame:
    """Terms of the projects of each category that the taxonomy lacks."""
    return V.keyword_candidates(_texts(spark, root), min_projects)


def embedded_keyword_hits(spark: SparkSession, root: str) -> DataFrame:
    """Longer words that set off each keyword."""
    return V.embedded_hits(_texts(spark, root), taxonomy(spark, root))


def missed_projects(spark: SparkSession, root: str) -> DataFrame:
    """Untagged projects, scored by their likeness to tagged ones."""
    return V.missed_projects(_texts(spark, root))
