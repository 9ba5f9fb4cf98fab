"""Keyword tagging: a theta join of records and taxonomy on substring containment.

The taxonomy is a configuration table, so every task gets all of it, as an Aho-Corasick
automaton that finds all keywords in one pass over a text. The cost hardly depends on the
number of keywords, no shuffle is needed, and overlapping matches such as ``hybrid cloud``
and ``cloud`` are kept. ``found_in`` names the searched fields that hold the keyword on their
own; a phrase spanning two fields leaves it empty.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.config import SEARCHED_FIELDS
from grantscope.functions.text import combined_text

_LOWER = {col: f"_lc_{col}" for _, col in SEARCHED_FIELDS}


def keyword_matcher(taxonomy_pairs: DataFrame) -> Callable[[Column], Column]:
    """A function of a text column that gives the taxonomy entries each text contains.

    They come in keyword order as ``array<struct<keyword, category>>``, empty for a NULL text.
    Keywords are taken as they are, so texts should be lower-cased like them.
    """
    rows = sorted(taxonomy_pairs.select("keyword", "category").collect(), key=lambda r: r["keyword"])
    keywords = [r["keyword"] for r in rows]
    entries = F.from_json(F.lit(json.dumps([r.asDict() for r in rows])), "array<struct<keyword:string,category:string>>")

    @F.pandas_udf("array<int>")
    def places(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for place, keyword in enumerate(keywords):
            automaton.add_word(keyword, place)
        automaton.make_automaton()
        for texts in batches:
            yield texts.map(lambda text: sorted({place for _, place in automaton.iter(text)}) if text else [])

    if not keywords:
        return lambda text: entries
    return lambda text: F.transform(places(text), lambda place: F.get(entries, place))


def with_search_text(records: DataFrame) -> DataFrame:
    """Add the lower-cased searched fields and their ``combined_text``."""
    lowered = records.withColumns({_LOWER[c]: F.lower(F.col(c)) for _, c in SEARCHED_FIELDS})
    return lowered.withColumn("combined_text", combined_text(*[F.col(_LOWER[c]) for _, c in SEARCHED_FIELDS]))


def _found_in(keyword: Column) -> Column:
    return F.concat_ws(
        ", ",
        *[F.when(F.col(_LOWER[c]).contains(keyword), F.lit(name)) for name, c in SEARCHED_FIELDS],
    )


def with_tags(records: DataFrame, keywords: Callable[[Column], Column]) -> DataFrame:
    """Add ``tags``, an ``array<struct<category, keyword, found_in>>`` of the contained keywords.

    ``keywords`` comes from :func:`keyword_matcher`. ``records`` must carry the decoded
    ``abstract_text``, ``tech_abstract_text`` and ``potential_impact``; records without any text
    get no tags.
    """
    found = with_search_text(records).withColumn("tags", keywords(F.col("combined_text")))
    tags = F.transform("tags", lambda t: F.struct(t["category"], t["keyword"], _found_in(t["keyword"]).alias("found_in")))
    return found.withColumn("tags", tags).select(*records.columns, "tags")


def tag_records(records: DataFrame, keywords: Callable[[Column], Column], keep: list[str]) -> DataFrame:
    """One row per record and contained keyword: the ``keep`` columns, ``category``, ``keyword``
    and ``found_in`` (see :func:`with_tags`). No later shuffle moves the texts."""
    # A plain inline makes Spark filter out records without tags first, for which it would decode
    # and search every text twice.
    return with_tags(records, keywords).select(*keep, F.inline_outer("tags")).where(F.col("keyword").isNotNull())
