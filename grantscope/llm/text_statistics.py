"""Counts on whole texts that quality rules build on, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantscope.llm.expressions import let, split_words

SYMBOLS = "#*$%&|<>"


def _positions_of_repeats(words: Column, window: int) -> Column:
    """Sorted starts of the ``window``-word runs that occur twice or more.

    A run is packed into one number, its hash in the high bits and its start in the low
    ones (as many as the text's length needs), so equal runs are neighbours once sorted.
    """

    def find(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes)))

        def shift(value: Column) -> Column:
            return F.call_function("shiftrightunsigned", value, bits)

        def pack(start: Column) -> Column:
            run = F.xxhash64(*[F.get(hashes, start + j) for j in range(window)])
            return F.call_function("shiftleft", run, bits).bitwiseOR(start.cast("long"))

        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        packed = F.sort_array(F.transform(starts, pack))
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

        def twins(runs: Column) -> Column:
            def has_twin(run: Column, i: Column) -> Column:
                before = F.coalesce(shift(F.get(runs, i - 1)) == shift(run), F.lit(False))
                return before | F.coalesce(shift(F.get(runs, i + 1)) == shift(run), F.lit(False))

            return F.sort_array(F.transform(F.filter(runs, has_twin), lambda run: run.bitwiseAND(low)))

        return let(packed, twins)

    found = let(F.transform(words, lambda w: F.xxhash64(w)), find)
    return F.when(F.size(words) > window, found).otherwise(F.array().cast("array<bigint>"))


def repeated_words(words: Column, window: int = 3) -> Column:
    """Number of words inside ``window``-word runs found twice or more, the first included."""

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda s, i: F.least(F.lit(window).cast("long"), F.coalesce(F.get(starts, i + 1) - s, F.lit(window)))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return let(_positions_of_repeats(words, window), covered)


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def text_statistics(text: Column) -> Column:
    """A struct of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_loud``.

    ``n_loud`` counts capitals and exclamation marks. Everything is 0 for a null text.
    """
    whole = F.coalesce(text, F.lit(""))

    def of(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.length(F.regexp_replace(whole, "[^A-Z!]+", "")).cast("long").alias("n_loud"),
        )

    return let(split_words(text), of)
