"""Append-only raw tables and fully rebuilt marts, stored as Parquet folders.

Raw tables carry ``row_seq``, the append position used to break ties between rows of
the same load time. Appended rows get positions after every existing row, in the
order of the run's source (page, then position), assigned in parallel from
``monotonically_increasing_id`` on top of the table's current maximum.

Loads and rebuilds count once they are committed (:mod:`grantscope.sinks.manifest`), so a
failed one leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.sinks import manifest
from grantscope.sources.tables import read_table, table_path

TAG_COLUMNS = [
    "project_id", "title", "status", "lead_funder", "grant_category", "start_date", "end_date",
    "category", "keyword", "found_in", "project_url", "ingested_at",
]
TAG_TYPES = {
    "start_date": "date", "end_date": "date", "ingested_at": "timestamp",
}
PROJECT_COLUMNS = [
    "project_id", "title", "status", "lead_funder", "grant_category", "department", "start_date",
    "end_date", "project_url", "ingested_at",
]


class EmptyLoadError(ValueError):
    """A load run produced no rows and empty input was not allowed."""


def typed(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` with their stored types (dates, timestamps, strings)."""
    return rows.select(*[F.col(c).cast(TAG_TYPES.get(c, "string")).alias(c) for c in columns])


def _stored_state(spark: SparkSession, table: str) -> manifest.Commit | None:
    """The table's newest commit; a plain Parquet folder gets one that names its files."""
    state = manifest.newest_commit(spark, table)
    if state is None and manifest.has_rows(spark, table):
        top = spark.read.parquet(table).agg(F.max("row_seq")).first()[0]
        state = manifest.start_from(spark, table, table, top or 0)
    return state


def continue_table(spark: SparkSession, root: str, name: str, table: str) -> None:
    """Let the new ``table`` begin with the rows of a stored raw table, without copying them."""
    top = read_table(spark, root, name).agg(F.max("row_seq")).first()[0]
    manifest.start_from(spark, table, table_path(root, name), top or 0)


def load_rows(
    rows: DataFrame,
    table: str,
    columns: list[str],
    order_by: list[str] | None = None,
    overwrite: bool = False,
    allow_empty: bool = False,
    batch: tuple[str, int] | None = None,
) -> int:
    """Append (or, with ``overwrite``, replace) ``rows`` into the table.

    Returns the number of rows written. An empty run is refused unless ``allow_empty``; an
    allowed empty overwrite still empties the table. ``batch`` names a stream and the number of
    its batch: a batch that the table already holds is not loaded again.
    """
    spark = rows.sparkSession
    before = _stored_state(spark, table)
    held = before or manifest.Commit()
    if batch and batch[1] <= held.batches.get(batch[0], -1):
        return 0
    base = 0 if overwrite else held.row_seq
    ordered = rows.orderBy(*order_by) if order_by else rows
    out = typed(ordered, columns).withColumn(
        "row_seq", F.lit(base + 1) + F.monotonically_increasing_id()
    ).select("row_seq", *columns)
    load = manifest.write_load(out, table)
    written = spark.read.schema(out.schema).parquet(f"{table}/{load}").agg(F.count(F.lit(1)), F.max("row_seq")).first()
    if written[0] == 0 and not allow_empty:
        raise EmptyLoadError(f"no rows to load into {table}")
    loads = (load,) if overwrite or not held.loads else (*held.loads, *([load] if written[0] else []))
    batches = held.batches | (dict([batch]) if batch else {})
    manifest.commit(spark, table, before, manifest.Commit(loads=loads, row_seq=written[1] or base, batches=batches))
    return written[0]


def read_stored(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """A stored raw table without ``row_seq``, in the stored column order."""
    return manifest.read_loads(spark, table).select(*columns)


def replace_mart(df: DataFrame, path: str, sort_by: list | None = None) -> DataFrame:
    """Rebuild a mart table in full and return it as read back.

    ``sort_by`` orders the stored files (a range-partitioned sort, no single task).
    """
    out = df.orderBy(*sort_by) if sort_by else df
    return manifest.replace_rows(out, path)
