"""Report queries over the marts: selections, ordered lists, KPIs and chart series.

A selection left as None means "everything", which - as in the report - still drops
rows whose column is NULL; an empty selection selects nothing. Ordered lists get a
1-based ``rank``; lists of projects are ranked without a single-partition window.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope import config as C
from grantscope.functions.dates import date_lit, utc_midnight
from grantscope.operators.marts import landscape_order, signal_order
from grantscope.operators.ranking import top_k, with_rank
from grantscope.operators.records import project_url


@dataclasses.dataclass(frozen=True)
class SignalSelection:
    """The analyst's choices in the signal report (None: everything)."""

    priorities: Sequence[str] | None = None
    statuses: Sequence[str] | None = None
    grant_categories: Sequence[str] | None = None
    categories: Sequence[str] | None = None
    date_from: dt.date | str | None = None
    date_to: dt.date | str | None = None
    alerts_only: bool = False


@dataclasses.dataclass(frozen=True)
class LandscapeSelection:
    """The analyst's choices in the landscape report (None: everything)."""

    funders: Sequence[str] | None = None
    grant_categories: Sequence[str] | None = None
    year_from: int | None = None
    year_to: int | None = None


def chosen(column: Column, values: Sequence | None) -> Column:
    """``column`` is in the selection; None selects every non-NULL value."""
    if values is None:
        return column.isNotNull()
    if len(values) == 0:
        return F.lit(False)
    return F.coalesce(column.isin(list(values)), F.lit(False))


def in_range(column: Column, low, high) -> Column:
    cond = column.isNotNull()
    if low is not None:
        cond = cond & (column >= (date_lit(low) if not isinstance(low, int) else F.lit(low)))
    if high is not None:
        cond = cond & (column <= (date_lit(high) if not isinstance(high, int) else F.lit(high)))
    return cond


def projects_in_categories(signal: DataFrame, tags: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Signal rows with at least one keyword tag in the chosen categories (semi join)."""
    tagged = tags.where(chosen(F.col("category"), categories)).select("project_id")
    return signal.join(tagged, "project_id", "left_semi")


def selected_signal(
    signal: DataFrame, tags: DataFrame, sel: SignalSelection = SignalSelection(), url_prefix: str = C.DEFAULT_URL_PREFIX
) -> DataFrame:
    """Signal rows the selection keeps, with ``project_url`` recomputed."""
    priorities = C.PRIORITY_TIERS if sel.priorities is None else sel.priorities
    cond = (
        chosen(F.col("priority"), priorities)
        & chosen(F.col("status"), sel.statuses)
        & chosen(F.col("grant_category"), sel.grant_categories)
        & in_range(F.col("start_date"), sel.date_from, sel.date_to)
    )
    if sel.alerts_only:
        cond = cond & F.col("starting_soon")
    kept = projects_in_categories(signal.where(cond), tags, sel.categories)
    return kept.withColumn("project_url", project_url(F.col("project_id"), url_prefix))


SIGNAL_REPORT_COLUMNS = [
    "project_id", "priority", "compute_score", "title", "status", "grant_category", "start_date", "end_date",
    "categories_flagged", "keywords_matched", "project_url",
]


def signal_report(selected: DataFrame) -> DataFrame:
    """The ordered signal list: score, newest start, then id."""
    return with_rank(selected.select(*SIGNAL_REPORT_COLUMNS), signal_order())


def signal_kpis(selected: DataFrame, signal: DataFrame, as_of=None) -> DataFrame:
    since = utc_midnight(F.date_sub(date_lit(as_of), C.KPI_RECENT_INGEST_DAYS))
    total = signal.select(F.count(F.lit(1))).scalar()
    return selected.agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(F.col("starting_soon")).alias("alerts"),
        F.count_if(F.col("priority").isin("High", "Critical")).alias("high_or_critical"),
        F.count_if(F.col("ingested_at") >= since).alias("ingested_recent"),
    ).select("*", total.alias("total"))


def tags_of_projects(selected: DataFrame, tags: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Keyword tags of the selected projects, limited to the chosen categories."""
    mine = tags.where(chosen(F.col("category"), categories))
    return mine.join(selected.select("project_id"), "project_id", "left_semi").select(
        "project_id", "keyword", "category", "found_in", "is_tech_abstract_signal"
    )


def projects_by_category(project_tags: DataFrame) -> DataFrame:
    counts = project_tags.groupBy("category").agg(F.count_distinct("project_id").cast("long").alias("projects"))
    order = Window.orderBy(F.col("projects").asc(), F.col("category").asc())
    return counts.withColumn("rank", F.row_number().over(order).cast("long"))


def tier_table(spark) -> DataFrame:
    """The four priority tiers with their display order."""
    tiers = F.array(*[F.struct(F.lit(t).alias("priority"), F.lit(i + 1).alias("tier_order")) for i, t in enumerate(C.PRIORITY_TIERS)])
    return spark.range(1).select(F.inline(tiers))


def priority_distribution(selected: DataFrame) -> DataFrame:
    counts = selected.groupBy("priority").agg(F.count(F.lit(1)).alias("count"))
    tiers = tier_table(selected.sparkSession)
    return tiers.join(F.broadcast(counts), "priority", "left").select(
        "priority", "tier_order", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def monthly_timeline(selected: DataFrame) -> DataFrame:
    month = F.date_format("start_date", "yyyy-MM").alias("start_month")
    return selected.where(F.col("start_date").isNotNull()).groupBy(month).agg(F.count(F.lit(1)).alias("projects"))


def category_axes(tags: DataFrame) -> list[str]:
    """The distinct categories of the unfiltered tags (bounded by the taxonomy)."""
    rows = tags.select("category").where(F.col("category").isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def category_cooccurrence(selected: DataFrame, tags: DataFrame) -> DataFrame:
    """Selected projects flagged for each ordered pair of axis categories, zero-filled."""
    axes = category_axes(tags)
    spark = selected.sparkSession
    axis_array = F.array(*[F.lit(a) for a in axes]) if axes else F.array().cast("array<string>")
    parts = F.transform(F.split(F.col("categories_flagged"), ","), lambda p: F.trim(p))
    flagged = F.array_distinct(F.filter(parts, lambda p: F.array_contains(axis_array, p)))
    sets = selected.select("project_id", flagged.alias("_set"))
    pairs = (
        sets.select("project_id", F.explode("_set").alias("category_a"), "_set")
        .select("project_id", "category_a", F.explode("_set").alias("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("projects"))
    )
    grid = spark.range(1).select(F.explode(axis_array).alias("category_a")).select(
        "category_a", F.explode(axis_array).alias("category_b")
    )
    return grid.join(F.broadcast(pairs), ["category_a", "category_b"], "left").select(
        "category_a", "category_b", F.coalesce(F.col("projects"), F.lit(0)).cast("long").alias("projects")
    )


def top_keywords(project_tags: DataFrame, k: int = 30) -> DataFrame:
    counts = project_tags.groupBy("category", "keyword").agg(F.count_distinct("project_id").cast("long").alias("projects"))
    order = [F.col("projects").desc(), F.col("category").asc(), F.col("keyword").asc()]
    return top_k(counts, order, k).select("rank", "category", "keyword", "projects")


def signal_facets(signal: DataFrame, tags: DataFrame, today=None) -> DataFrame:
    cats = tags.select(F.array_sort(F.collect_set("category"))).scalar()
    facts = signal.agg(
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.array_sort(F.collect_set("grant_category")).alias("grant_categories"),
        F.min("start_date").alias("_min"),
        F.max("start_date").alias("_max"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return facts.select(
        F.array(*[F.lit(t) for t in C.PRIORITY_TIERS]).alias("priorities"),
        F.coalesce(cats, F.array().cast("array<string>")).alias("categories"),
        "statuses",
        "grant_categories",
        F.coalesce(F.col("_min"), date_lit(C.FACET_FALLBACK_MIN_START)).alias("min_start"),
        F.coalesce(F.col("_max"), date_lit(today)).alias("max_start"),
        "last_ingested",
    )


# --- landscape -------------------------------------------------------------------

def selected_landscape(landscape: DataFrame, sel: LandscapeSelection = LandscapeSelection()) -> DataFrame:
    cond = (
        chosen(F.col("lead_funder"), sel.funders)
        & chosen(F.col("grant_category"), sel.grant_categories)
        & in_range(F.col("start_year"), sel.year_from, sel.year_to)
    )
    return landscape.where(cond)


LANDSCAPE_REPORT_COLUMNS = [
    "project_id", "lead_funder", "grant_category", "title", "status", "start_date", "end_date", "project_url",
]


def landscape_report(selected: DataFrame) -> DataFrame:
    return with_rank(selected.select(*LANDSCAPE_REPORT_COLUMNS), landscape_order())


def landscape_kpis(selected: DataFrame, landscape: DataFrame) -> DataFrame:
    everything = landscape.select(F.count(F.lit(1))).scalar()
    return selected.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("currently_active")).alias("currently_active"),
        F.count_distinct("lead_funder").alias("funders"),
        F.count_if(F.col("started_last_2_years")).alias("started_last_2_years"),
    ).select("*", everything.alias("all_projects"))


def projects_by_funder(selected: DataFrame) -> DataFrame:
    counts = selected.groupBy("lead_funder").agg(F.count(F.lit(1)).alias("projects"))
    order = Window.orderBy(F.col("projects").asc(), F.col("lead_funder").asc())
    return counts.withColumn("rank", F.row_number().over(order).cast("long"))


def funder_year_trend(selected: DataFrame) -> DataFrame:
    return (
        selected.where(F.col("start_year").isNotNull())
        .groupBy("start_year", "lead_funder")
        .agg(F.count(F.lit(1)).alias("projects"))
    )


def top_grant_categories(selected: DataFrame, k: int = 12) -> DataFrame:
    counts = selected.groupBy("grant_category").agg(F.count(F.lit(1)).alias("projects"))
    return top_k(counts, [F.col("projects").desc(), F.col("grant_category").asc()], k).select(
        "rank", "grant_category", "projects"
    )


def landscape_facets(landscape: DataFrame) -> DataFrame:
    return landscape.agg(
        F.array_sort(F.collect_set("lead_funder")).alias("funders"),
        F.array_sort(F.collect_set("grant_category")).alias("grant_categories"),
        F.array_sort(F.collect_set("start_year")).alias("start_years"),
    )
