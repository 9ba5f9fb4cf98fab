"""Report selections, KPIs, co-occurrence and ordered lists over a real warehouse."""

from __future__ import annotations

import pytest

from grantscope.operators import reports as Rp
from grantscope.operators.marts import keyword_tags, project_signal
from grantscope.operators.staging import latest_funder_tags
from grantscope.sources.tables import read_table

AS_OF = "2026-12-01"


@pytest.fixture(scope="module")
def signal_and_tags(spark, data_dir):
    tags = keyword_tags(latest_funder_tags(read_table(spark, f"{data_dir}/sf0.01", "funder_tag_loads")))
    return project_signal(tags, AS_OF), tags


def test_default_selection_drops_nulls(spark, signal_and_tags):
    signal, tags = signal_and_tags
    selected = Rp.selected_signal(signal, tags)
    assert selected.where("status IS NULL OR grant_category IS NULL OR start_date IS NULL").count() == 0
    assert selected.count() <= signal.count()


def test_empty_selection_selects_nothing(spark, signal_and_tags):
    signal, tags = signal_and_tags
    assert Rp.selected_signal(signal, tags, Rp.SignalSelection(statuses=[])).count() == 0
    kpis = Rp.signal_kpis(Rp.selected_signal(signal, tags, Rp.SignalSelection(categories=[])), signal, AS_OF).first()
    assert kpis["matched"] == 0 and kpis["alerts"] == 0 and kpis["total"] == signal.count()


def test_rank_is_the_report_order(spark, signal_and_tags):
    signal, tags = signal_and_tags
    report = Rp.signal_report(Rp.selected_signal(signal, tags)).orderBy("rank").collect()
    assert [r["rank"] for r in report] == list(range(1, len(report) + 1))
    keys = [(-r["compute_score"], -(r["start_date"].toordinal() if r["start_date"] else -10**9), r["project_id"]) for r in report]
    assert keys == sorted(keys)


def test_cooccurrence_is_symmetric_and_zero_filled(spark, signal_and_tags):
    signal, tags = signal_and_tags
    grid = {(r["category_a"], r["category_b"]): r["projects"] for r in Rp.category_cooccurrence(Rp.selected_signal(signal, tags), tags).collect()}
    cats = {a for a, _ in grid}
    assert len(grid) == len(cats) ** 2
    assert all(grid[(a, b)] == grid[(b, a)] for a, b in grid)


def test_priority_distribution_has_four_tiers(spark, signal_and_tags):
    signal, tags = signal_and_tags
    rows = Rp.priority_distribution(Rp.selected_signal(signal, tags, Rp.SignalSelection(priorities=["High"]))).orderBy("tier_order").collect()
    assert [r["priority"] for r in rows] == ["Critical", "High", "Medium", "Low"]
    assert [r["count"] for r in rows][0] == 0 and rows[1]["count"] > 0


def test_alerts_only(spark, signal_and_tags):
    signal, tags = signal_and_tags
    chosen = Rp.selected_signal(signal, tags, Rp.SignalSelection(alerts_only=True))
    assert chosen.where("NOT starting_soon").count() == 0
