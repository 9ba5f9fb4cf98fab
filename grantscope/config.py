"""Default parameters of the grant jobs.

Every job takes these as keyword arguments; the values here are only defaults.
"""

from __future__ import annotations

# Lead funder of the signal branch.
DEFAULT_FUNDER = "Applied Innovation Fund"

# Public project pages are addressed as prefix + project id.
DEFAULT_URL_PREFIX = "https://grants.example.org/project/"

# Recent-mode ingest reads pages until one reaches back before this date.
DEFAULT_RECENT_SINCE = "2025-01-01"

# Priority tiers by compute score (number of technology categories hit), best first.
PRIORITY_TIERS = ["Critical", "High", "Medium", "Low"]
SCORE_TO_TIER = {4: "Critical", 3: "High", 2: "Medium", 1: "Low"}
UNTIERED = "None"

# The four technology categories of the taxonomy.
TECH_CATEGORIES = ["ML_AI", "HPC_Simulation", "Data_Intensive", "Cloud_Infrastructure"]

# Day windows of the alert flags.
SIGNAL_SOON_DAYS_BACK = 365
SIGNAL_SOON_DAYS_AHEAD = 90
LANDSCAPE_RECENT_DAYS = 730
LANDSCAPE_SOON_DAYS = 180
KPI_RECENT_INGEST_DAYS = 30

# Growth trends: baseline rows and the acceleration threshold on the growth ratio.
GROWTH_BASELINE_ROWS = 4
GROWTH_MIN_BASELINE_ROWS = 2
ACCELERATION_RATIO = 0.25

# Fallback start-date range of the signal report when no project has a start.
FACET_FALLBACK_MIN_START = "2020-01-01"

# Commit size of the chunked backfill, in pages.
BACKFILL_PAGES_PER_COMMIT = 1000

# Fields searched for keywords, in found_in order: (source field, column).
SEARCHED_FIELDS = [
    ("abstractText", "abstract_text"),
    ("techAbstractText", "tech_abstract_text"),
    ("potentialImpact", "potential_impact"),
]
