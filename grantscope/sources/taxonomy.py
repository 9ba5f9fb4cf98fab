"""The keyword taxonomy: (keyword, category, position) rows.

Keywords are matched as lower-case substrings, so they are trimmed and lower-cased on
load; a keyword listed twice keeps its first (lowest-position) entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TAXONOMY_SCHEMA = "keyword string, category string, position int"


def taxonomy_load(taxonomy: DataFrame) -> DataFrame:
    """Normalise raw taxonomy rows into unique (keyword, category, position)."""
    cleaned = taxonomy.select(
        F.lower(F.regexp_replace("keyword", r"(?U)^\s+|\s+$", "")).alias("keyword"),
        "category",
        F.col("position").cast("int").alias("position"),
    ).where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
    first = F.min_by(F.struct("category", "position"), F.struct("position", "category"))
    return cleaned.groupBy("keyword").agg(first.alias("f")).select("keyword", "f.category", "f.position")


def taxonomy_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``category,keyword`` CSV seed (header line), numbering rows in file order."""
    raw = spark.read.csv(path, header=True, schema="category string, keyword string")
    numbered = raw.withColumn("position", F.monotonically_increasing_id())
    return taxonomy_load(numbered)
