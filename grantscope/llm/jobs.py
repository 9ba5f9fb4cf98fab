"""Runnable corpus jobs of ``(spark, root)``, where ``root`` holds the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm import (
    balanced_shards,
    decontamination,
    language_centroids,
    license_scan,
    merkle_manifest,
    parity_join,
    phrase_mining,
    pu_quality,
    robust_outliers,
    simhash_search,
    source_mix,
    text_likelihood,
    token_rollup,
)
from grantscope.llm.expressions import LOWER, UPPER
from grantscope.llm.sampling import fold
from grantscope.llm.tables import read_table
from grantscope.session import run_dir

HELD_OUT_FOLDS = 5
GOOD_SCORE = 0.3
LIKELIHOOD_FOLDS, LIKELIHOOD_HELD_OUT = 7, 2
TAMPERED = 3


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements in every document."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every text under a model of the corpus without its held-out fold."""
    docs = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), LIKELIHOOD_FOLDS) == LIKELIHOOD_HELD_OUT
    return text_likelihood.score_texts(docs, ~held_out).withColumn("held_out", held_out)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return parity_join.near_duplicate_classes(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every text, learned without the held-out fold."""
    docs = read_table(spark, root, "documents")
    learn = docs.where(fold(F.col("doc_id"), HELD_OUT_FOLDS) != 0).select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(fold(F.col("doc_id"), HELD_OUT_FOLDS) != 0)
    good = labels.where("quality = 1").select("doc_id").distinct()
    model = pu_quality.fit_quality(learn.join(good, "doc_id", "left_semi"), learn, pu_quality.estimate_prior(labels))
    return pu_quality.score_quality(docs, model).select(
        "doc_id",
        (fold(F.col("doc_id"), HELD_OUT_FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document, with shards of near equal bytes."""
    rows = balanced_shards.number_shards(read_table(spark, root, "documents"))
    return rows.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mixed = source_mix.mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the quality rules keep."""
    return robust_outliers.judge_quality(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned without the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = language_centroids.fit_languages(docs.where(fold(F.col("doc_id"), HELD_OUT_FOLDS) != 0))
    return language_centroids.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold(F.col("doc_id"), HELD_OUT_FOLDS) == 0).alias("held_out"),
        "lang_pred",
        F.col("similarity").alias("score"),
        "rejected",
    )


def token_counts(
    spark: SparkSession, root: str, tokenizers: str | None = None, vocabulary: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Token totals of the corpus after its documents are committed as one batch.

    ``tokenizers`` is the folder of vocabulary files, by default that of ``TOKENIZER_DIR``.
    """
    counts = token_rollup.count_tokens(
        read_table(spark, root, "documents"), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], vocabulary)
    )
    folder = run_dir(spark, "token-rollup")
    token_rollup.commit_batch(token_rollup.inserts(counts), folder, "documents")
    return token_rollup.token_totals(spark, folder)


def dataset_proofs(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle proof for every document, and whether a copy with changed texts still passes.

    The copy writes A-Z in lower case in the third of the documents whose id's CRC-32 is divisible by 3.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.translate("text", UPPER, LOWER)
    docs = read_table(spark, root, "documents").select(*fields)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % TAMPERED == 0, changed).otherwise(F.col("text"))
    docs = docs.withColumn("copied", merkle_manifest.row_digest(*[F.col(f) for f in fields[:-1]], changed))
    proofs = merkle_manifest.dataset_manifest(docs, "doc_id", "lang", fields, ["copied"])
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle_manifest.path_digest(F.col("path")).alias("proof_sha256"),
        merkle_manifest.folded(F.col("copied"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def fingerprint_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of documents with close SimHash fingerprints that every document is in."""
    found = simhash_search.fingerprint_classes(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language that belong together most."""
    return phrase_mining.collocations(read_table(spark, root, "documents"))
