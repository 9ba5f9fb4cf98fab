"""Score whole texts with a language model learned from the corpus.

A text is a sequence of words and one end. Each of the most frequent words is a symbol of its
own, if it is frequent enough to be counted in a run; the others share symbols by their first two bytes. A probabilistic suffix tree over the
symbols says how likely each one is after those before it. Words that share a symbol share its
chance by how often they occur, with one part for all unknown words. Beside the model's score
stands the add-one unigram score of the same tokens.

Word counts and the tree cover the whole training part of the corpus and grow with it. Of each
table, the entries above a fixed share of all tokens, whose number is therefore bounded, are sent
to the tasks and cover most of each text; the rest meet the texts' other words and runs in packed
groups, so neither a huge vocabulary nor a very common word is a burden. Words are told apart by 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z lower-cased. A null or
empty text is one end. Repeated rows are scored and learned as often as they occur. Without
training texts, all symbols are equally likely. Texts of any length are scored whole; one text is
held by one task. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.hashing import chunks, hash_words, word_starts
from grantscope.llm.packed_lookup import PACK, PACK_TYPE, Places, find, group_bits, sum_values, with_packs
from grantscope.llm.suffix_tree import DEPTH, END, LEAST, SYMBOLS, Marks, grow_tree, runs_of
from grantscope.llm.tables import stored

FREQUENT = 1 << 17
FREQUENT_RUNS = 1 << 22
OTHER = SYMBOLS - 1  # symbol of words with a rare beginning
OWN_SYMBOLS = 30_000  # most frequent words
BEGINNINGS = OTHER - 1 - OWN_SYMBOLS

TEXTS = pa.schema(
    {
        "row": pa.int64(),
        "doc_id": pa.int64(),
        "learn": pa.bool_(),
        "symbols": pa.binary(),
        "n_words": pa.int64(),
        "known": pa.int64(),
        "weight": pa.float64(),
        "pack": PACK_TYPE,
    }
)
SCORES = pa.schema({"row": pa.int64(), "model": pa.float64(), "pack": PACK_TYPE})


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and beginning (its first two bytes as a number) of every word, and where texts start."""
    words = hash_words(data, offsets)
    at, _ = word_starts(data, offsets)
    lower = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    after = np.append(lower[1:], 32)[at]
    single = (after == 32) | ((after >= 9) & (after <= 13)) | np.isin(at + 1, offsets)
    return words.hashes.view(np.int64), lower[at].astype(np.int64) << 8 | np.where(single, 0, after), words.starts


@dataclass(frozen=True)
class WordSymbols:
    words: np.ndarray  # sorted hashes of words with a symbol of their own
    word_symbol: np.ndarray
    beginning_symbol: np.ndarray  # of every possible beginning

    def sequences(self, hashes: np.ndarray, beginnings: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of each text's words with an end after them, and where texts start."""
        place, own = find(self.words, hashes)
        symbols = self.beginning_symbol[beginnings]
        symbols[own] = self.word_symbol[place[own]]
        return np.insert(symbols, starts[1:], END), starts + np.arange(len(starts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of every run of texts with their number in training texts."""
    for batch in batches:
        for first, end, data, offsets in chunks(batch.column("text")):
            learn = batch.column("learn").slice(first, end - first).to_numpy(zero_copy_only=False)
            hashes, beginnings, starts = read_words(data, offsets)
            found, where, place = np.unique(hashes, return_index=True, return_inverse=True)
            n = np.bincount(place, weights=np.repeat(learn, np.diff(starts)), minlength=len(found))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(beginnings[where]), pa.array(n.astype(np.int64))], names=["word", "beginning", "n"])


def _assign_symbols(vocabulary: DataFrame, frequent: pa.Table, least: int) -> tuple[WordSymbols, np.ndarray, np.ndarray]:
    """Symbols of words, with their tokens and with what a word's count is divided by (as log10)."""
    word, beginning, n_word = (frequent.column(c).to_numpy() for c in ("word", "beginning", "n"))
    own = np.lexsort((word, -n_word))[:OWN_SYMBOLS]
    own = np.sort(own[n_word[own] >= least])
    starts = vocabulary.where("n > 0").groupBy("beginning").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).toArrow()
    tokens, distinct = np.zeros(1 << 16), np.zeros(1 << 16)
    tokens[starts.column("beginning").to_numpy()] = starts.column("n").to_numpy()
    distinct[starts.column("beginning").to_numpy()] = starts.column("distinct").to_numpy()
    np.subtract.at(tokens, beginning[own], n_word[own])
    np.subtract.at(distinct, beginning[own], 1)

    of_beginning = np.full(1 << 16, OTHER)
    common = np.lexsort((np.arange(1 << 16), -tokens))[:BEGINNINGS]
    of_beginning[common] = np.arange(BEGINNINGS) + 1 + OWN_SYMBOLS
    of_word = np.arange(len(own)) + 1
    n = np.bincount(of_beginning, weights=tokens, minlength=SYMBOLS)
    shared = np.log10(n + np.bincount(of_beginning, weights=distinct, minlength=SYMBOLS) + 1)
    n[of_word], shared[of_word] = n_word[own], np.log10(n_word[own] + 1)
    shared[END] = 0
    return WordSymbols(word[own], of_word, of_beginning), n, shared


def _read_texts(frequent: np.ndarray, counts: np.ndarray, symbols: WordSymbols, bits: int):
    """Each text's symbols and sums over its frequent words; and packs of the other words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others = Places(bits)
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text")):
                hashes, beginnings, cuts = read_words(data, offsets)
                texts = end - first
                sequence, starts = symbols.sequences(hashes, beginnings, cuts)
                sequence = pa.py_buffer(sequence.astype(np.uint16))
                owner = np.repeat(np.arange(texts), np.diff(cuts))
                place, known = find(frequent, hashes)
                found = counts[place[known]] if len(counts) else np.zeros(0)
                row, doc_id, learn = (batch.column(c).slice(first, texts) for c in ("row", "doc_id", "learn"))
                columns = [
                    row,
                    doc_id,
                    learn,
                    pa.Array.from_buffers(pa.binary(), texts, [None, pa.py_buffer((2 * starts).astype(np.int32)), sequence]),
                    pa.array(np.diff(cuts)),
                    pa.array(np.bincount(owner[known][found > 0], minlength=texts), pa.int64()),
                    pa.array(np.bincount(owner[known], weights=np.log10(found + 1), minlength=texts), pa.float64()),
                ]
                yield with_packs(pa.RecordBatch.from_arrays(columns, names=TEXTS.names[:-1]), TEXTS)
                for packs in others.add(row.to_numpy(), owner[~known], hashes[~known]):
                    yield with_packs(packs, TEXTS)
        for packs in others.packed():
            yield with_packs(packs, TEXTS)

    return read


def _score_sequences(single: np.ndarray, frequent: pa.Table, marks: Marks | None, bits: int):
    """Sum up the weights of each text's symbols and frequent runs; pack its other runs that are marked."""
    table, weights = frequent.column("run").to_numpy(), frequent.column("weight").to_numpy()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others = Places(bits)
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("symbols")):
                symbols, texts = data.view(np.uint16).astype(np.int64), end - first
                row = batch.column("row").slice(first, texts)
                owner = np.repeat(np.arange(texts), np.diff(offsets) // 2)
                model = np.bincount(owner, weights=single[symbols], minlength=texts)
                rest = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
                for length in range(2, DEPTH + 2) if marks else ():
                    at, runs = runs_of(symbols, length)
                    marked = marks(runs)
                    at, runs = owner[at[marked]], runs[marked]
                    place, known = find(table, runs)
                    model += np.bincount(at[known], weights=weights[place[known]], minlength=texts)
                    rest.append((at[~known], runs[~known]))
                yield with_packs(pa.RecordBatch.from_arrays([row, pa.array(model)], names=SCORES.names[:-1]), SCORES)
                for packs in others.add(row.to_numpy(), *map(np.concatenate, zip(*rest, strict=True))):
                    yield with_packs(packs, SCORES)
        for packs in others.packed():
            yield with_packs(packs, SCORES)

    return score


def score_texts(docs: DataFrame, learn: Column, least: int = LEAST, frequent_runs: int = FREQUENT_RUNS) -> DataFrame:
    """Scores of every document; the model learns from rows where ``learn`` is true.

    Runs of symbols count from ``least`` occurrences on. Those above ``1 / frequent_runs`` of all
    tokens are sent to the tasks. Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    """
    texts = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    words = texts.select("text", "learn").mapInArrow(_count_words, "word long, beginning long, n long")
    vocabulary = stored(words.groupBy("word", "beginning").agg(F.sum("n").alias("n")), "vocabulary")
    size = texts.agg(F.count_if("learn").alias("ends"), F.sum(F.octet_length("text")).alias("bytes")).first()
    ends, bits = size["ends"], group_bits(size["bytes"] or 0)
    facts = vocabulary.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    total = (facts["n"] or 0) + ends
    weight = float(np.log10(total + facts["distinct"] + (ends > 0) + 1))

    is_frequent = F.col("n") * FREQUENT >= max(total, 1)
    frequent = vocabulary.where(is_frequent).orderBy("word").toArrow()
    symbols, n, shared = _assign_symbols(vocabulary, frequent, least)
    n[END] = ends
    read = _read_texts(frequent.column("word").to_numpy(), frequent.column("n").to_numpy(), symbols, bits)
    schema = f"row long, doc_id long, learn boolean, symbols binary, n_words long, known long, weight double, {PACK}"
    found = stored(texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(read, schema), "text-symbols")
    rows = found.where("row is not null")

    single, tree = grow_tree(rows.where("learn"), n, least)
    is_sent = F.col("n") * frequent_runs >= total
    sent = tree.where(is_sent).orderBy("run").select("run", F.col("weight") / np.log(10)).toDF("run", "weight").toArrow()
    score = _score_sequences(single / np.log(10) - shared, sent, None if tree.isEmpty() else Marks(tree), bits)
    scored = stored(rows.select("row", "symbols").mapInArrow(score, f"row long, model double, {PACK}"), "text-scores")

    rare = vocabulary.where((F.col("n") > 0) & ~is_frequent).select(F.col("word").alias("key"), F.log10(F.col("n") + 1).alias("value"))
    rare = sum_values(found, rare, bits).select("row", F.col("found").alias("times"), F.col("value").alias("rare"), F.lit(0.0).alias("model"))
    runs = sum_values(scored, tree.where(~is_sent).select(F.col("run").alias("key"), (F.col("weight") / np.log(10)).alias("value")), bits)
    runs = runs.select("row", F.lit(0), F.lit(0.0), "value")
    parts = rare.union(runs).union(scored.where("row is not null").select("row", F.lit(0), F.lit(0.0), "model"))
    parts = parts.groupBy("row").agg(F.sum("times").alias("rare_known"), F.sum("rare").alias("rare"), F.sum("model").alias("model"))

    base = F.col("weight") + F.col("rare")
    tokens = F.col("n_words") + 1
    return rows.drop("symbols", "pack").join(parts, "row").select(
        "doc_id",
        tokens.alias("n_tokens"),
        (F.col("known") + F.col("rare_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (base + float(np.log10(ends + 1)) - tokens * weight).alias("base_score"),
        (base + F.col("model")).alias("score"),
    )
