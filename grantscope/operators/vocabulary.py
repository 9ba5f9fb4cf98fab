"""What the texts say about the taxonomy: words it lacks, words that trip it, projects it misses.

All operators start from searched texts: one row per record with ``project_id``, ``title``,
``combined_text`` and ``hits``, the taxonomy entries that the text contains. Records of one
project are put together first, so repeated records count once and no later step depends on
how often a project was landed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.words import BETWEEN, free_terms, keyword_words
from grantscope.operators.tagging import with_search_text
from grantscope.session import run_dir, shared_dir

TERM_FEATURES = 1 << 18


def searched_texts(records: DataFrame, keywords) -> DataFrame:
    """Decoded records as texts with their taxonomy ``hits`` (see :func:`grantscope.operators.tagging.keyword_matcher`)."""
    texts = with_search_text(records).select("project_id", "title", "combined_text")
    return texts.withColumn("hits", keywords(F.col("combined_text")))


def project_terms(texts: DataFrame) -> DataFrame:
    """``project_id, title, terms, categories`` of every project; terms touch no keyword."""
    shared_dir(texts.sparkSession)
    terms = texts.withColumn("terms", free_terms("combined_text", F.col("hits.keyword")))
    united = terms.groupBy("project_id").agg(
        F.max("title").alias("title"),
        F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"),
        F.array_distinct(F.flatten(F.collect_list("hits.category"))).alias("categories"),
    )
    return united.checkpoint()


def keyword_candidates(texts: DataFrame, min_projects: int = 10) -> DataFrame:
    """Terms that mark the projects of a category: ``category, term, projects, term_projects, lift``.

    Counts per term and category are added up before the shuffle, so a term that stands in
    most projects is no heavier than others.
    """
    projects = project_terms(texts)
    total = projects.count()
    sizes = projects.select(F.explode("categories").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("size"))
    sizes = {r["category"]: r["size"] for r in sizes.collect()}  # one entry per taxonomy category
    if not sizes:
        return texts.sparkSession.createDataFrame([], "category string, term string, projects long, term_projects long, lift double")
    counted = projects.select("categories", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("term_projects"),
        F.array(
            *[
                F.struct(F.lit(c).alias("category"), F.lit(n).alias("size"), F.count_if(F.array_contains("categories", c)).alias("projects"))
                for c, n in sorted(sizes.items())
            ]
        ).alias("found"),
    )
    rows = counted.where(F.col("term_projects") >= min_projects).select("term", "term_projects", F.explode("found").alias("f"))
    share, overall = F.col("f.projects") / F.col("f.size"), F.col("term_projects") / F.lit(total)
    return rows.where(F.col("f.projects") >= min_projects).select("f.category", "term", "f.projects", "term_projects", (share / overall).alias("lift"))


def embedded_hits(texts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Longer words that set off a keyword: ``keyword, word, category, projects, only_embedded``.

    ``only_embedded`` counts the projects in which the keyword never stands alone.
    """
    found = texts.where(F.size("hits") > 0).select("project_id", F.explode(keyword_words("combined_text", F.col("hits.keyword"))).alias("pair"))
    keyword, word = (F.substring_index("pair", BETWEEN, side) for side in (1, -1))
    pairs = found.select("project_id", keyword.alias("keyword"), word.alias("word"))
    by_project = pairs.groupBy("keyword", "project_id").agg(
        F.collect_set("word").alias("words"), F.bool_or(F.col("word") == F.col("keyword")).alias("alone")
    )
    longer = by_project.select("keyword", "alone", F.explode("words").alias("word")).where("word <> keyword")
    counts = longer.groupBy("keyword", "word").agg(F.count(F.lit(1)).alias("projects"), F.count_if(~F.col("alone")).alias("only_embedded"))
    return counts.join(F.broadcast(taxonomy), "keyword").select("keyword", "word", "category", "projects", "only_embedded")


def missed_projects(texts: DataFrame) -> DataFrame:
    """Untagged projects by how much their words resemble those of tagged ones: ``project_id, title, score``.

    A logistic regression learns tagged against untagged projects from the terms around the
    keywords, never from the keywords themselves, so a project that only lacks a keyword scores
    like the tagged ones. Terms are hashed to ``TERM_FEATURES`` weights, whatever the vocabulary.
    """
    projects = project_terms(texts).withColumn("label", (F.size("categories") > 0).cast("double"))
    untagged = projects.where("label = 0")
    if untagged.isEmpty() or projects.where("label = 1").isEmpty():
        return untagged.select("project_id", "title", F.lit(0.0).alias("score"))
    steps = [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=TERM_FEATURES, binary=True),
        IDF(inputCol="counts", outputCol="features", minDocFreq=2),
        LogisticRegression(regParam=0.1, maxIter=30),
    ]
    # A fitted model keeps a training summary that holds the session, which can't always be sent to
    # tasks. One that was stored and read again has none.
    stored = f"{run_dir(texts.sparkSession, 'missed_projects')}/model"
    Pipeline(stages=steps).fit(projects).save(stored)
    scored = PipelineModel.load(stored).transform(untagged)
    return scored.select("project_id", "title", vector_to_array("probability")[1].alias("score"))
