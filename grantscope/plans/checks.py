"""The declared data-quality tests over raw, staging and mart tables.

``tables`` maps the tested table names to DataFrames; by default they are built from
a warehouse root, but a refresh passes the tables it has just written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.config import DEFAULT_FUNDER, PRIORITY_TIERS, TECH_CATEGORIES, UNTIERED
from grantscope.operators import marts as M
from grantscope.operators import quality as Q
from grantscope.operators import staging as S
from grantscope.sources.tables import ALL_TAG_LOADS, FUNDER_TAG_LOADS, PROJECT_LOADS, read_table

NOT_NULL_TESTS = [
    ("funder_tag_loads", ["project_id", "keyword", "ingested_at"]),
    ("all_tag_loads", ["project_id", "keyword", "ingested_at"]),
    ("project_loads", ["project_id", "lead_funder", "ingested_at"]),
    ("latest_funder_tags", ["project_id", "keyword", "category"]),
    ("latest_all_tags", ["project_id", "keyword", "category"]),
    ("latest_projects", ["project_id", "lead_funder"]),
    ("funding_landscape", ["project_id", "lead_funder"]),
    ("keyword_tags", ["project_id", "keyword"]),
    ("all_keyword_tags", ["project_id", "keyword"]),
    ("project_signal", ["project_id", "compute_score"]),
    ("growth_trends", ["category", "quarter"]),
]
UNIQUE_TESTS = [("latest_projects", "project_id"), ("project_signal", "project_id"), ("funding_landscape", "project_id")]
ACCEPTED_TESTS = [
    ("latest_funder_tags", "category", TECH_CATEGORIES),
    ("latest_all_tags", "category", TECH_CATEGORIES),
    ("keyword_tags", "category", TECH_CATEGORIES),
    ("all_keyword_tags", "category", TECH_CATEGORIES),
    ("growth_trends", "category", TECH_CATEGORIES),
    ("project_signal", "priority", PRIORITY_TIERS + [UNTIERED]),
]


def tested_tables(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None) -> dict[str, DataFrame]:
    funder_loads = read_table(spark, root, FUNDER_TAG_LOADS)
    all_loads = read_table(spark, root, ALL_TAG_LOADS)
    project_loads = read_table(spark, root, PROJECT_LOADS)
    latest_funder = S.latest_funder_tags(funder_loads, funder)
    latest_all = S.latest_all_tags(all_loads)
    latest_proj = S.latest_projects(project_loads)
    keyword_tags = M.keyword_tags(latest_funder)
    all_keyword_tags = M.keyword_tags(latest_all)
    return {
        "funder_tag_loads": funder_loads,
        "all_tag_loads": all_loads,
        "project_loads": project_loads,
        "latest_funder_tags": latest_funder,
        "latest_all_tags": latest_all,
        "latest_projects": latest_proj,
        "keyword_tags": keyword_tags,
        "all_keyword_tags": all_keyword_tags,
        "project_signal": M.project_signal(keyword_tags, as_of),
        "funding_landscape": M.funding_landscape(latest_proj, as_of),
        "growth_trends": M.growth_trends(all_keyword_tags),
    }


def not_null_results(tables: dict[str, DataFrame]) -> DataFrame:
    return Q.union_all([Q.not_null_violations(tables[t], t, cols) for t, cols in NOT_NULL_TESTS])


def unique_results(tables: dict[str, DataFrame]) -> DataFrame:
    return Q.union_all([Q.duplicated_values(tables[t], t, c) for t, c in UNIQUE_TESTS])


def accepted_results(tables: dict[str, DataFrame]) -> DataFrame:
    return Q.union_all([Q.unaccepted_values(tables[t], t, c, ok) for t, c, ok in ACCEPTED_TESTS])


def check_not_null(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None) -> DataFrame:
    return not_null_results(tested_tables(spark, root, funder, as_of))


def check_unique(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None) -> DataFrame:
    return unique_results(tested_tables(spark, root, funder, as_of))


def check_accepted_values(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None) -> DataFrame:
    return accepted_results(tested_tables(spark, root, funder, as_of))
