"""Taxonomy coverage and funder mix: how keywords and categories spread over projects.

Distinct counts per funder are skew-safe: Spark first aggregates by
(group, project_id), which spreads a dominant funder over many tasks, and only then
adds up small partial counts per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyword_hit_counts(taxonomy_pairs: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Per taxonomy keyword: distinct projects and tag rows, zero when never found."""
    hits = tag_rows.groupBy("keyword").agg(
        F.count_distinct("project_id").alias("projects"), F.count(F.lit(1)).alias("tag_rows")
    )
    return taxonomy_pairs.join(hits, "keyword", "left").select(
        "keyword", "category",
        F.coalesce(F.col("projects"), F.lit(0)).cast("long").alias("projects"),
        F.coalesce(F.col("tag_rows"), F.lit(0)).cast("long").alias("tag_rows"),
    )


def funder_category_share(tags: DataFrame) -> DataFrame:
    named = tags.where(F.col("lead_funder").isNotNull())
    pair = named.groupBy("lead_funder", "category").agg(F.count_distinct("project_id").cast("long").alias("projects"))
    funder = named.groupBy("lead_funder").agg(F.count_distinct("project_id").cast("long").alias("funder_projects"))
    return pair.join(funder, "lead_funder").select(
        "lead_funder", "category", "projects", "funder_projects",
        (F.col("projects") / F.col("funder_projects")).alias("share"),
    )


def tech_signal_share(tags: DataFrame) -> DataFrame:
    per = tags.groupBy("category").agg(
        F.count(F.lit(1)).alias("tag_rows"), F.count_if(F.col("is_tech_abstract_signal")).alias("tech_rows")
    )
    return per.select(
        "category", F.col("tag_rows").cast("long"), F.col("tech_rows").cast("long"),
        (F.col("tech_rows") / F.col("tag_rows")).alias("share"),
    )


def approx_distinct_projects(tags: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct projects per category and start year."""
    dated = tags.where(F.col("start_date").isNotNull())
    return dated.groupBy("category", F.year("start_date").alias("start_year")).agg(
        F.approx_count_distinct("project_id", rsd).cast("double").alias("approx_projects")
    )


def approx_duration_quantiles(landscape: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of duration in months per funder."""
    known = landscape.where(F.col("lead_funder").isNotNull() & F.col("duration_months").isNotNull())
    q = F.percentile_approx("duration_months", [0.5, 0.9], accuracy)
    return known.groupBy("lead_funder").agg(F.count(F.lit(1)).alias("projects"), q.alias("_q")).select(
        "lead_funder", F.col("projects").cast("long"),
        F.col("_q")[0].cast("long").alias("median_months"), F.col("_q")[1].cast("long").alias("p90_months"),
    )
