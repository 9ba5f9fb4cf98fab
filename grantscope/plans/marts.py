"""Staging views and mart builds over a warehouse root.

``as_of`` defaults to today (UTC); ``funder`` to the signal branch's funder. Builders
named ``build_*`` replace their mart table in full under ``mart_dir`` (a fresh run
folder by default) and return it as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.config import DEFAULT_FUNDER
from grantscope.operators import marts as M
from grantscope.operators import staging as S
from grantscope.session import run_dir
from grantscope.sinks.tables import replace_mart
from grantscope.sources.tables import ALL_TAG_LOADS, FUNDER_TAG_LOADS, PROJECT_LOADS, read_table


def latest_funder_tags(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER) -> DataFrame:
    return S.latest_funder_tags(read_table(spark, root, FUNDER_TAG_LOADS), funder)


def latest_all_tags(spark: SparkSession, root: str) -> DataFrame:
    return S.latest_all_tags(read_table(spark, root, ALL_TAG_LOADS))


def latest_projects(spark: SparkSession, root: str) -> DataFrame:
    return S.latest_projects(read_table(spark, root, PROJECT_LOADS))


def keyword_tags(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER) -> DataFrame:
    return M.keyword_tags(latest_funder_tags(spark, root, funder))


def all_keyword_tags(spark: SparkSession, root: str) -> DataFrame:
    return M.keyword_tags(latest_all_tags(spark, root))


def project_signal(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None) -> DataFrame:
    return M.project_signal(keyword_tags(spark, root, funder), as_of)


def funding_landscape(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return M.funding_landscape(latest_projects(spark, root), as_of)


def growth_trends(spark: SparkSession, root: str) -> DataFrame:
    return M.growth_trends(all_keyword_tags(spark, root))


def funder_growth_trends(spark: SparkSession, root: str) -> DataFrame:
    return M.funder_growth_trends(all_keyword_tags(spark, root))


def keyword_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return M.tag_lifetimes(read_table(spark, root, ALL_TAG_LOADS))


def sorted_tags(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER) -> DataFrame:
    return M.sorted_tags(keyword_tags(spark, root, funder))


def build_project_signal(
    spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None, mart_dir: str | None = None
) -> DataFrame:
    """Rebuild the signal mart, stored in report order (score, then newest start)."""
    folder = mart_dir or run_dir(spark, "marts")
    return replace_mart(project_signal(spark, root, funder, as_of), f"{folder}/project_signal", M.signal_order())


def build_funding_landscape(spark: SparkSession, root: str, as_of=None, mart_dir: str | None = None) -> DataFrame:
    folder = mart_dir or run_dir(spark, "marts")
    return replace_mart(funding_landscape(spark, root, as_of), f"{folder}/funding_landscape", M.landscape_order())


def build_growth_trends(spark: SparkSession, root: str, mart_dir: str | None = None) -> DataFrame:
    folder = mart_dir or run_dir(spark, "marts")
    return replace_mart(growth_trends(spark, root), f"{folder}/growth_trends", ["category", "quarter"])


def build_keyword_tags(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, mart_dir: str | None = None) -> DataFrame:
    folder = mart_dir or run_dir(spark, "marts")
    return replace_mart(keyword_tags(spark, root, funder), f"{folder}/keyword_tags", M.sorted_tag_order())


def build_all_keyword_tags(spark: SparkSession, root: str, mart_dir: str | None = None) -> DataFrame:
    folder = mart_dir or run_dir(spark, "marts")
    return replace_mart(all_keyword_tags(spark, root), f"{folder}/all_keyword_tags", M.sorted_tag_order())
