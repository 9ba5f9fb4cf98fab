"""From raw documents to shards of training data.

Each stage takes the documents that the one before kept and returns those it keeps, with
their columns unchanged; the last adds ``shard``, in place of a column of that name. Between stages, documents are written to
shared storage.

1. language: texts in no known language go.
2. near_duplicates: one document of each class of near duplicates stays.
3. decontamination: documents that hold a benchmark item go.
4. mixing: documents are repeated or thinned toward their source's target.
5. sharding: documents are dealt into shards of near equal bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.balanced_shards import assign_shards
from grantscope.llm.decontamination import drop_leaks
from grantscope.llm.language_centroids import fit_languages, identify_languages
from grantscope.llm.parity_join import keep_one_per_class
from grantscope.llm.source_mix import mix_sources, repeat_documents
from grantscope.llm.tables import read_table, stored

COLUMNS = {"doc_id", "text", "lang", "source"}  # what the stages read


def _apart(docs: DataFrame, use: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``use(docs)`` with the columns of ``docs``, however those are called."""
    names = [c if c in COLUMNS else f"_column_{i}" for i, c in enumerate(docs.columns)]
    return use(docs.toDF(*names)).select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns, strict=True)])


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = fit_languages(docs)
    return _apart(docs, lambda rows: identify_languages(rows, model).where("not rejected"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _apart(docs, keep_one_per_class)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    items = read_table(spark, sf_dir, "benchmark")
    return _apart(docs, lambda rows: drop_leaks(rows, items))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _apart(docs, lambda rows: repeat_documents(mix_sources(rows)))


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return assign_shards(docs)


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
