"""Coverage jobs: keyword hits over the landed pages, funder mix and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.config import DEFAULT_FUNDER
from grantscope.operators import coverage as Cv
from grantscope.plans import marts, records
from grantscope.plans.ingest import taxonomy


def keyword_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    return Cv.keyword_hit_counts(taxonomy(spark, root), records.tag_projects(spark, root))


def funder_category_share(spark: SparkSession, root: str) -> DataFrame:
    return Cv.funder_category_share(marts.all_keyword_tags(spark, root))


def tech_signal_share(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER) -> DataFrame:
    return Cv.tech_signal_share(marts.keyword_tags(spark, root, funder))


def approx_distinct_projects(spark: SparkSession, root: str) -> DataFrame:
    return Cv.approx_distinct_projects(marts.all_keyword_tags(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return Cv.approx_duration_quantiles(marts.funding_landscape(spark, root, as_of))
