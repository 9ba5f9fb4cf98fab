"""Token counts by source, language and tokenizer version, kept up to date by deltas.

A change is a signed row: an insert adds a document and its tokens, a delete takes them
away, and a revised count is both. A batch of changes is summed by group and committed as
one small table of deltas; totals are the sum over all committed batches. A batch counts
once, however often it is sent: every attempt writes to a folder of its own, and readers
take one completed attempt of each batch. A failed attempt is never read.

A null text has no tokens. Null sources and languages are groups of their own. Repeated
rows are counted as often as they occur.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.session import hadoop_fs

GROUP = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def count_tokens(docs: DataFrame, ranks_file: str, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` of every document.

    ``ranks_file`` holds a byte-pair vocabulary, one base64 token and its rank a line. It is read
    once here and sent along with the tasks.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    name = tokenizer or os.path.basename(ranks_file).removesuffix(".tiktoken")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            tokens = [len(encoding.encode_ordinary(x.as_py() or "")) for x in batch.column("text")]
            columns = [batch.column("doc_id"), batch.column("source"), batch.column("lang"), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "source", "lang", "tokens"])

    counted = docs.select("doc_id", "source", "lang", "text").mapInArrow(
        count, "doc_id long, source string, lang string, tokens long"
    )
    return counted.select("doc_id", "source", "lang", F.lit(name).alias("tokenizer"), "tokens")


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add every counted document."""
    return counts.select(*GROUP, F.lit(1).alias("documents"), "tokens")


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take every counted document away."""
    return counts.select(*GROUP, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes from the old counts of some documents to their new ones."""
    return deletes(before).unionByName(inserts(after))


def _committed(spark: SparkSession, folder: str) -> dict[str, str]:
    """For each batch, the completed attempt that counts."""
    fs, pattern = hadoop_fs(spark, f"{folder}/batch-*/attempt-*/_SUCCESS")
    found: dict[str, str] = {}
    for status in sorted(str(s.getPath().getParent()) for s in fs.globStatus(pattern) or []):
        found.setdefault(status.rsplit("/", 2)[1].removeprefix("batch-"), status)
    return found


def commit_batch(changes: DataFrame, folder: str, batch: str) -> bool:
    """Commit the summed changes of ``batch``; False if it was committed before."""
    if not re.fullmatch(r"[\w.-]+", batch):
        raise ValueError(f"a batch name has letters, digits, '_', '.' and '-' only: {batch!r}")
    if batch in _committed(changes.sparkSession, folder):
        return False
    deltas = changes.groupBy(*GROUP).agg(
        F.sum("documents").cast("long").alias("documents"), F.sum("tokens").cast("long").alias("tokens")
    )
    deltas.coalesce(1).write.parquet(f"{folder}/batch-{batch}/attempt-{uuid.uuid4().hex}")
    return True


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of every group that still has any, over all committed batches."""
    paths = list(_committed(spark, folder).values())
    deltas = spark.read.schema(TOTALS).parquet(*paths) if paths else spark.createDataFrame([], TOTALS)
    totals = deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents <> 0 or tokens <> 0")
