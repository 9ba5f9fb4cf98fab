"""Column expressions on whole texts: words, their counts and local names for values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]"  # ASCII white space
BREAK = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]"  # ASCII other than digits and lower-case letters
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column, separator: str = SPACE) -> Column:
    """The words of a text between runs of ``separator``; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{separator}+"), lambda w: w != "")


def count_words(text: Column, separator: str = SPACE) -> Column:
    """``size(split_words(text))`` without building the filtered list."""
    text = F.coalesce(text, F.lit(""))
    opens = text.rlike(f"^(?:{separator}|\\z)").cast("int")
    closes = F.substring(text, -1, 1).rlike(separator).cast("int")
    return (F.size(F.split(text, f"{separator}+")) - opens - closes).cast("long")
