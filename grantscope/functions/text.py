"""Text cleaning: HTML character references and the searchable text of a record."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _unescape_series(values: pd.Series) -> pd.Series:
    return values.map(lambda s: html.unescape(s) if isinstance(s, str) and "&" in s else s)


@F.pandas_udf(StringType())
def decode_entities(values: pd.Series) -> pd.Series:
    """One pass of HTML5 character-reference decoding (named, legacy and numeric).

    Spark has no HTML5 decoder, so this is the one Python step of ingest. It runs on
    Arrow batches, and text without an ``&`` is passed through untouched.
    """
    return _unescape_series(values)


def combined_text(*lowered_fields: Column) -> Column:
    """Non-empty fields joined with one space; the empty string when none is left.

    The fields are expected lower-cased already; lower-casing each field and then
    joining equals lower-casing the joined text.
    """
    return F.concat_ws(" ", *[F.nullif(f, F.lit("")) for f in lowered_fields])
