"""Keyword tagging: substring matches, overlaps and field provenance."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from grantscope.operators import records as R
from grantscope.operators.tagging import keyword_matcher, tag_records
from grantscope.session import configure
from grantscope.sources import pages as P
from grantscope.sources.taxonomy import taxonomy_load
from pages import TEST_TAXONOMY, page_body, pages_df, record, taxonomy_df


def tags_of(spark, recs, taxonomy=TEST_TAXONOMY):
    pages = pages_df(spark, [page_body(recs)])
    valid = R.decode_text(R.valid_records(R.check_records(P.explode_records(P.parse_pages(pages)))))
    kw = keyword_matcher(taxonomy_load(taxonomy_df(spark, taxonomy)))
    return tag_records(valid, kw, ["project_id"])


def pairs(df):
    return sorted((r["keyword"], r["category"], r["found_in"]) for r in df.collect())


def test_base_record_gets_five_tags(spark):
    got = {k for k, _, _ in pairs(tags_of(spark, [record()]))}
    assert got == {"cuda", "deep learning", "machine learning", "neural network", "pytorch"}


def test_no_keyword_no_rows(spark):
    rec = record(abstractText="nothing here", techAbstractText=None, potentialImpact=None)
    assert tags_of(spark, [rec]).count() == 0


def test_provenance_fields(spark):
    rec = record(abstractText="deep learning only", techAbstractText="plain", potentialImpact=None)
    assert pairs(tags_of(spark, [rec])) == [("deep learning", "ML_AI", "abstractText")]
    rec = record(abstractText="plain", techAbstractText="uses CUDA", potentialImpact="")
    assert pairs(tags_of(spark, [rec])) == [("cuda", "HPC_Simulation", "techAbstractText")]


def test_several_categories_and_right_category(spark):
    rec = record(abstractText="machine learning on kubernetes", techAbstractText=None, potentialImpact="slurm jobs")
    cats = {(k, c) for k, c, _ in pairs(tags_of(spark, [rec]))}
    assert cats == {("machine learning", "ML_AI"), ("kubernetes", "Cloud_Infrastructure"), ("slurm", "HPC_Simulation")}


def test_substrings_without_word_boundaries(spark):
    rec = record(abstractText="Robert compiles laws", techAbstractText=None, potentialImpact=None)
    assert {k for k, _, _ in pairs(tags_of(spark, [rec]))} == {"bert", "mpi", "aws"}


def test_overlapping_keywords_each_match(spark):
    rec = record(abstractText="a stable diffusion model on hybrid cloud", techAbstractText=None, potentialImpact=None)
    got = {k for k, _, _ in pairs(tags_of(spark, [rec]))}
    assert got == {"stable diffusion", "diffusion model", "hybrid cloud", "cloud"}


def test_title_never_matches_and_match_across_fields_has_empty_provenance(spark):
    rec = record(title="machine learning", abstractText="machine", techAbstractText="", potentialImpact="learning")
    assert pairs(tags_of(spark, [rec])) == [("machine learning", "ML_AI", "")]


def test_keywords_are_normalised_on_load(spark):
    rows = taxonomy_load(taxonomy_df(spark, [("ML_AI", "  Machine Learning "), ("HPC_Simulation", "machine learning"), ("ML_AI", "  ")]))
    assert [(r["keyword"], r["category"], r["position"]) for r in rows.collect()] == [("machine learning", "ML_AI", 0)]


def test_entities_decoded_before_tagging(spark):
    rec = record(abstractText="machine&#32;learning", techAbstractText=None, potentialImpact=None)
    assert {k for k, _, _ in pairs(tags_of(spark, [rec]))} == {"machine learning"}


def test_large_taxonomy(spark):
    recs = [record(abstractText="a stable diffusion model on hybrid cloud, Robert compiles laws", potentialImpact="slurm"),
            record(id="b", abstractText="machine", techAbstractText="", potentialImpact="learning")]
    absent = [("ML_AI", f"absent keyword {i}") for i in range(25_000)]
    assert pairs(tags_of(spark, recs, TEST_TAXONOMY + absent)) == pairs(tags_of(spark, recs))


def test_python_gets_long_texts_in_small_batches(spark):
    @F.pandas_udf("long")
    def batch_size(values: pd.Series) -> pd.Series:
        return pd.Series([len(values)] * len(values))

    sizes = configure(spark).range(0, 3_000, 1, 1).select(batch_size("id").alias("n"))
    assert sizes.agg(F.max("n")).first()[0] <= 500


def test_each_text_is_searched_once(spark):
    searched = spark.sparkContext.accumulator(0)

    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        searched.add(len(texts))
        return texts.map(lambda text: ["mpi"] if "mpi" in text else [])

    records = spark.createDataFrame(
        [(f"p{i}", "mpi runs" if i % 2 else "garden birds", None, None) for i in range(10)],
        "project_id string, abstract_text string, tech_abstract_text string, potential_impact string",
    )
    tags = tag_records(records, lambda text: F.transform(found(text), lambda k: F.struct(k.alias("keyword"), F.lit("HPC").alias("category"))), ["project_id"])
    assert sorted(tags.collect()) == [(f"p{i}", "HPC", "mpi", "abstractText") for i in range(1, 10, 2)]
    assert searched.value == 10
