"""Tables that show whole loads only.

A table is a folder of loads, each a folder of Parquet files, and of commits, each a small
JSON file that names the loads which make up the table. A load first writes its files, which
nobody reads yet, and then its commit. If it fails before that, readers still see the table
as it was; an overwrite is a commit that leaves the older loads out. Readers take the newest
commit, so they never meet half a load.

A commit also names the last batch of every stream that feeds the table, so a batch that a
restarted stream delivers again is not added twice. The first commit may name a Parquet table
stored elsewhere, which then counts as the first load without being copied.

One writer at a time may load a table; a second one is stopped at its commit. Files that no
commit names any more stay until the owner of the storage clears them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from grantscope.session import hadoop_fs, path_exists

COMMITS, LOADS = "_commits", "_loads"  # hidden from readers of plain Parquet folders


class ConcurrentLoadError(RuntimeError):
    """Another load committed to the table in the meantime."""


@dataclass(frozen=True)
class Commit:
    """What a table holds: its loads, the last ``row_seq`` and each stream's last batch."""

    number: int = 0
    loads: tuple[str, ...] = ()
    row_seq: int = 0
    batches: dict[str, int] = field(default_factory=dict)


def newest_commit(spark: SparkSession, table: str) -> Commit | None:
    """The commit that readers of ``table`` see; None if it has none."""
    fs, folder = hadoop_fs(spark, f"{table}/{COMMITS}")
    if not fs.exists(folder):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    names = sorted(n for n in names if n.endswith(".json") and not n.startswith((".", "_")))
    if not names:
        return None
    text = spark.read.text(f"{table}/{COMMITS}/{names[-1]}", wholetext=True).first()[0]
    values = json.loads(text)
    return Commit(**{**values, "loads": tuple(values["loads"])})


def commit(spark: SparkSession, table: str, after: Commit | None, state: Commit) -> Commit:
    """Make ``state`` the table's content, provided that ``after`` is still its newest commit."""
    state = replace(state, number=(after.number if after else 0) + 1)
    fs, path = hadoop_fs(spark, f"{table}/{COMMITS}/{state.number:012d}.json")
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.getParent(), f"_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(asdict(state)).encode()))
    out.close()
    if fs.exists(path) or not fs.rename(draft, path):
        fs.delete(draft, False)
        raise ConcurrentLoadError(f"another load has changed {table}")
    return state


def write_load(rows: DataFrame, table: str) -> str:
    """Write the files of a load and return its name; no reader sees it before a commit."""
    name = f"{LOADS}/{uuid.uuid4().hex}"
    rows.write.parquet(f"{table}/{name}")
    return name


def start_from(spark: SparkSession, table: str, stored: str, row_seq: int = 0) -> Commit:
    """Let a new table begin with the rows of the Parquet table ``stored``, left where it is."""
    return commit(spark, table, None, Commit(loads=(stored,), row_seq=row_seq))


def read_loads(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table: those of its newest commit, or of plain Parquet files without one."""
    state = newest_commit(spark, table)
    if state is None:
        return spark.read.parquet(table)
    return spark.read.parquet(*[f"{table}/{name}" if name.startswith(f"{LOADS}/") else name for name in state.loads])


def has_rows(spark: SparkSession, table: str) -> bool:
    """Whether ``table`` can be read: it has a commit or plain files."""
    return newest_commit(spark, table) is not None or path_exists(spark, table)


def replace_rows(rows: DataFrame, table: str) -> DataFrame:
    """Make ``rows`` the whole content of ``table`` and return it as it reads back."""
    spark = rows.sparkSession
    before = newest_commit(spark, table)
    commit(spark, table, before, Commit(loads=(write_load(rows, table),)))
    return read_loads(spark, table)


def append_rows(rows: DataFrame, table: str) -> None:
    """Add ``rows`` to ``table`` as they are; it is created if missing."""
    spark = rows.sparkSession
    before = newest_commit(spark, table)
    if before is None and path_exists(spark, table):
        before = start_from(spark, table, table)
    held = before or Commit()
    commit(spark, table, before, replace(held, loads=(*held.loads, write_load(rows, table))))
