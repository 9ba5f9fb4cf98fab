"""CSV exports that read back to the same rows.

Quotes are doubled inside quoted fields (RFC 4180) rather than backslash-escaped,
NULL is an empty field, dates are ``yyyy-MM-dd`` and timestamps carry their UTC
offset. An export is one file named by the run time, ``<stem>_YYYYMMDD_HHMM.csv``, or, for
results of any size, a folder of that name with sorted parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.session import hadoop_fs

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_FORMAT,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_name(stem: str, run_time: dt.datetime) -> str:
    return f"{stem}_{run_time.astimezone(dt.timezone.utc).strftime('%Y%m%d_%H%M')}.csv"


def _write(rows: DataFrame, folder: str) -> None:
    writer = rows.write.mode("overwrite")
    for key, value in CSV_OPTIONS.items():
        if key != "multiLine":
            writer = writer.option(key, value)
    writer.csv(folder)


def write_csv_parts(rows: DataFrame, folder: str, stem: str, run_time: dt.datetime, sort_by: list) -> str:
    """Write ``rows`` as a folder of CSV files, each with a header, and return its path.

    The files are written in parallel; in name order, they hold the rows as ``sort_by`` has them.
    """
    target = f"{folder.rstrip('/')}/{export_name(stem, run_time)}"
    _write(rows.orderBy(*sort_by), target)
    return target


def write_csv(rows: DataFrame, folder: str, stem: str, run_time: dt.datetime, sort_by: list | None = None) -> str:
    """Write ``rows`` (sorted by ``sort_by``) as one CSV file in ``folder``.

    The single file is written by one task, which takes the sorted partitions in order, as a
    one-file export requires. Returns the file path.
    """
    spark = rows.sparkSession
    name = export_name(stem, run_time)
    parts = f"{folder.rstrip('/')}/.{name}.parts"
    out = rows.orderBy(*sort_by) if sort_by else rows
    _write(out.coalesce(1), parts)
    fs, jparts = hadoop_fs(spark, parts)
    part = [s.getPath() for s in fs.listStatus(jparts) if s.getPath().getName().startswith("part-")][0]
    target = f"{folder.rstrip('/')}/{name}"
    _, jtarget = hadoop_fs(spark, target)
    fs.rename(part, jtarget)
    fs.delete(jparts, True)
    return target


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export back with its schema; ``rank`` is the 1-based data line."""
    reader = spark.read.schema(schema)
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    # A multi-line CSV file is not split, so it is read by one partition in file order.
    return df.select(
        (F.monotonically_increasing_id() + 1).alias("rank"),
        *[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
          for f in df.schema.fields],
    )
