"""Report jobs over a warehouse root: the signal and landscape reports.

Each job takes the report's selection (``SignalSelection`` / ``LandscapeSelection``,
default everything) and rebuilds what it needs from the staged tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.config import DEFAULT_FUNDER, DEFAULT_URL_PREFIX
from grantscope.operators import reports as Rp
from grantscope.operators.reports import LandscapeSelection, SignalSelection
from grantscope.plans import marts


def _signal_inputs(spark, root, funder, as_of):
    tags = marts.keyword_tags(spark, root, funder)
    from grantscope.operators.marts import project_signal

    return project_signal(tags, as_of), tags


def _selected(spark, root, funder, as_of, selection, url_prefix):
    signal, tags = _signal_inputs(spark, root, funder, as_of)
    return Rp.selected_signal(signal, tags, selection or SignalSelection(), url_prefix), signal, tags


def signal_report(
    spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None,
    selection: SignalSelection | None = None, url_prefix: str = DEFAULT_URL_PREFIX,
) -> DataFrame:
    selected, _, _ = _selected(spark, root, funder, as_of, selection, url_prefix)
    return Rp.signal_report(selected)


def signal_kpis(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None,
                selection: SignalSelection | None = None) -> DataFrame:
    selected, signal, _ = _selected(spark, root, funder, as_of, selection, DEFAULT_URL_PREFIX)
    return Rp.signal_kpis(selected, signal, as_of)


def signal_facets(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None, today=None) -> DataFrame:
    signal, tags = _signal_inputs(spark, root, funder, as_of)
    return Rp.signal_facets(signal, tags, today)


def projects_in_categories(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None,
                           categories=None) -> DataFrame:
    signal, tags = _signal_inputs(spark, root, funder, as_of)
    return Rp.projects_in_categories(signal, tags, categories).select("project_id", "compute_score", "priority")


def tags_of_projects(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None,
                     selection: SignalSelection | None = None) -> DataFrame:
    selection = selection or SignalSelection()
    selected, _, tags = _selected(spark, root, funder, as_of, selection, DEFAULT_URL_PREFIX)
    return Rp.tags_of_projects(selected, tags, selection.categories)


def projects_by_category(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None,
                         selection: SignalSelection | None = None) -> DataFrame:
    return Rp.projects_by_category(tags_of_projects(spark, root, funder, as_of, selection))


def top_keywords(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None,
                 selection: SignalSelection | None = None, k: int = 30) -> DataFrame:
    return Rp.top_keywords(tags_of_projects(spark, root, funder, as_of, selection), k)


def priority_distribution(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None,
                          selection: SignalSelection | None = None) -> DataFrame:
    selected, _, _ = _selected(spark, root, funder, as_of, selection, DEFAULT_URL_PREFIX)
    return Rp.priority_distribution(selected)


def monthly_timeline(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None,
                     selection: SignalSelection | None = None) -> DataFrame:
    selected, _, _ = _selected(spark, root, funder, as_of, selection, DEFAULT_URL_PREFIX)
    return Rp.monthly_timeline(selected)


def category_cooccurrence(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None,
                          selection: SignalSelection | None = None) -> DataFrame:
    selected, _, tags = _selected(spark, root, funder, as_of, selection, DEFAULT_URL_PREFIX)
    return Rp.category_cooccurrence(selected, tags)


def _landscape(spark, root, as_of, selection):
    landscape = marts.funding_landscape(spark, root, as_of)
    return Rp.selected_landscape(landscape, selection or LandscapeSelection()), landscape


def landscape_report(spark: SparkSession, root: str, as_of=None, selection: LandscapeSelection | None = None) -> DataFrame:
    selected, _ = _landscape(spark, root, as_of, selection)
    return Rp.landscape_report(selected)


def landscape_kpis(spark: SparkSession, root: str, as_of=None, selection: LandscapeSelection | None = None) -> DataFrame:
    selected, landscape = _landscape(spark, root, as_of, selection)
    return Rp.landscape_kpis(selected, landscape)


def landscape_facets(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return Rp.landscape_facets(marts.funding_landscape(spark, root, as_of))


def projects_by_funder(spark: SparkSession, root: str, as_of=None, selection: LandscapeSelection | None = None) -> DataFrame:
    selected, _ = _landscape(spark, root, as_of, selection)
    return Rp.projects_by_funder(selected)


def funder_year_trend(spark: SparkSession, root: str, as_of=None, selection: LandscapeSelection | None = None) -> DataFrame:
    selected, _ = _landscape(spark, root, as_of, selection)
    return Rp.funder_year_trend(selected)


def top_grant_categories(spark: SparkSession, root: str, as_of=None, selection: LandscapeSelection | None = None,
                         k: int = 12) -> DataFrame:
    selected, _ = _landscape(spark, root, as_of, selection)
    return Rp.top_grant_categories(selected, k)
