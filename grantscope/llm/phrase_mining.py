"""Collocations: phrases that occur far more often than their parts would by themselves.

Frequent phrases are found by dynamic itemset counting. The corpus is dealt into ``SHARDS``
shards that are scanned in turn, over and over. Words are counted from the start. A longer
phrase is counted from the first scan after both phrases that it holds but for one word have
reached the threshold, and for one full cycle, so that every shard counts once. Phrases of
several lengths are thus counted in the same scans, and phrases with a rare part never are.

Scans don't wait for totals: a phrase reaches the threshold with its even share of it in one
shard. Whoever reaches it over all shards does so in one of them. What has reached it is sent
to the tasks as a table of ``2 ** SLOT_BITS`` bytes, whatever the corpus; phrases that collide there
only cause some needless counts, since each shard's count of a phrase is used once.

Phrases are told apart by 64-bit hashes while they are counted. They run within pieces, texts
cut at punctuation and line ends, and are counted apart for every language; a null language is
``und``. Null and empty texts have no words. Long texts are counted whole. Repeated rows
count each time. Columns other than ``doc_id``, ``text`` and ``lang`` are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.llm.hashing import chunks, hash_words, lower_bytes, mix, roll, word_starts
from grantscope.llm.tables import broadcast_if_small, stored
from grantscope.session import run_dir

SHARDS = 4
LONGEST = 4
LEAST = 30
SLOT_BITS = 24
COVERED = (80, 100)  # a phrase goes if a longer one that holds it has this share of its occurrences
TOP = 2_000
HELD_KEYS = 1 << 22  # phrases that a task gathers before it adds them up
NO_LANGUAGE = "und"
UNSPELLED = 2  # marks frequent phrases whose words are not known yet
COUNTS = "phrase long, size byte, n long"
SPELLED = "phrase long, lang string, words string, n long"

_PIECES = lower_bytes(np.arange(256, dtype=np.uint8))
_PIECES[list(b".,;:!?\x0a\x0b\x0c\x0d")] = 10


def _languages(column: pa.Array) -> tuple[np.ndarray, list[str]]:
    """A hash for each row's language, and the languages."""
    names = [NO_LANGUAGE if v is None else v for v in column.to_pylist()]
    hashes = {v: xxhash.xxh64_intdigest(v.encode()) for v in set(names)}
    return np.array([hashes[v] for v in names], np.uint64), names


class _Text:
    """The words of consecutive texts and the phrases that they form."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.data = _PIECES[data]
        self.words = hash_words(self.data, offsets)
        self.at, starts = word_starts(self.data, offsets)
        self.language = np.repeat(languages, np.diff(starts))
        line = np.cumsum(self.data == 10, dtype=np.int32)[self.at]
        self.goes_on = np.append(line[1:] == line[:-1], False) if len(line) else np.zeros(0, bool)
        ends = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(line))]
        self.goes_on[ends - 1] = False

    def phrases(self, stamps: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """``(size, places, keys, newest)``: phrases whose parts are in ``stamps``, and the later of the parts' stamps."""
        places = np.arange(len(self.at))
        rolled = self.words.hashes
        newest = np.zeros(len(places), np.uint8)
        for size in range(1, longest + 1):
            keys = mix(rolled[places] ^ self.language[places], size)
            yield size, places, keys, newest
            stamp = np.zeros(len(self.at) + 1, np.uint8)
            stamp[places] = stamps[keys >> np.uint64(64 - SLOT_BITS)]
            places = np.flatnonzero(self.goes_on & (stamp[:-1] > 0) & (stamp[1:] > 0))
            newest = np.maximum(stamp[places], stamp[places + 1])
            rolled = roll(rolled, self.words.hashes[size:])

    def spell(self, size: int, places: np.ndarray) -> list[str]:
        """The phrases of ``size`` words at ``places``, with one space between words."""
        data, ends = self.data.tobytes(), np.append(self.at, len(self.data))[places + size]
        return [b" ".join(data[a:b].split()).decode() for a, b in zip(self.at[places].tolist(), ends.tolist(), strict=True)]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Text, list[str], np.ndarray]]:
    """Runs of texts with each text's language and number of words."""
    for batch in batches:
        hashes, names = _languages(batch.column("lang"))
        for first, end, data, offsets in chunks(batch.column("text")):
            text = _Text(data, offsets, hashes[first:end])
            yield text, names[first:end], np.diff(text.words.starts)


def _send(spark: SparkSession, stamps: np.ndarray) -> Broadcast:
    """The table for all tasks, packed: most of it is zeros."""
    return spark.sparkContext.broadcast(zlib.compress(stamps.tobytes(), 1))


def _received(table: Broadcast) -> np.ndarray:
    return np.frombuffer(zlib.decompress(table.value), np.uint8)


def _count(table: Broadcast, step: int, shards: int, longest: int):
    """Counts of all phrases that are due in scan number ``step``."""

    def added(held: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for size, keys in held.items():
            phrases, n = np.unique(np.concatenate(keys), return_counts=True)
            sizes = np.full(len(n), size, np.int8)
            yield pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(sizes), pa.array(n)], names=["phrase", "size", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stamps, held, total = _received(table), {}, 0
        for text, _, _ in _texts(batches):
            for size, _, keys, newest in text.phrases(stamps, longest):
                due = keys[newest > step - shards] if size > 1 else keys[: len(keys) if step < shards else 0]
                held.setdefault(size, []).append(due)
                total += len(due)
            if total > HELD_KEYS:
                yield from added(held)
                held, total = {}, 0
        yield from added(held)

    return count


def _spell(table: Broadcast, longest: int):
    """The words and language of every phrase marked ``UNSPELLED``, once a task, and how many words each language has."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stamps, known = _received(table), set()
        for text, names, n_words in _texts(batches):
            owner = np.repeat(np.arange(len(names)), n_words)
            phrases, langs, words = [], [], []
            for size, places, keys, _ in text.phrases(stamps, longest):
                found = stamps[keys >> np.uint64(64 - SLOT_BITS)] == UNSPELLED
                keys, first = np.unique(keys[found], return_index=True)
                new = np.array([k not in known for k in keys.tolist()], bool)
                known.update(keys[new].tolist())
                at = places[found][first[new]]
                phrases.append(keys[new].view(np.int64))
                langs += [names[i] for i in owner[at].tolist()]
                words += text.spell(size, at)
            totals = Counter()
            for name, n in zip(names, n_words.tolist(), strict=True):
                totals[name] += n
            columns = [
                pa.array(np.concatenate([*phrases, np.zeros(len(totals), np.int64)])),
                pa.array(langs + list(totals), pa.string()),
                pa.array(words + [None] * len(totals), pa.string()),
                pa.array([0] * len(words) + list(totals.values()), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["phrase", "lang", "words", "n"])

    return spell


def _stamp(stamps: np.ndarray, phrases: DataFrame, value: int) -> int:
    """Mark the slots of ``phrases``; returns how many there are."""
    slots = phrases.select(F.shiftrightunsigned("phrase", 64 - SLOT_BITS).cast("int").alias("slot")).distinct()
    slots = slots.toArrow().column("slot").to_numpy()
    stamps[slots] = value
    return len(slots)


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times (``lang, words, f``), and ``lang, n`` with all words."""
    spark = docs.sparkSession
    path = run_dir(spark, "phrase-shards")
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard")
    docs.select("text", F.col("lang").cast("string"), shard).write.partitionBy("shard").parquet(path)
    corpus = spark.read.schema("text string, lang string, shard int").parquet(path)

    stamps = np.zeros(1 << SLOT_BITS, np.uint8)
    counted, reached, quiet, step = [], [], 0, 0
    while step < shards or quiet < shards:
        table = _send(spark, stamps)
        rows = corpus.where(F.col("shard") == step % shards).select("text", "lang").mapInArrow(_count(table, step, shards, longest), COUNTS)
        rows = stored(rows.groupBy("phrase", "size").agg(F.sum("n").alias("n")), "phrase-counts")
        counted.append(rows.select("phrase", "n", F.lit(step % shards).alias("shard")))
        fresh = rows.where((F.col("size") < longest) & (F.col("n") * shards >= least)).select("phrase")
        if reached:
            fresh = fresh.join(reduce(DataFrame.union, reached), "phrase", "left_anti")
        reached.append(stored(fresh, "phrase-reached"))
        step += 1
        quiet = 0 if _stamp(stamps, reached[-1], step) else quiet + 1
        table.destroy()

    once = [F.coalesce(F.max(F.when(F.col("shard") == s, F.col("n"))), F.lit(0)) for s in range(shards)]
    total = reduce(DataFrame.union, counted).groupBy("phrase").agg(reduce(Column.__add__, once).alias("f"))
    frequent = stored(total.where(F.col("f") >= least), "phrase-totals")
    stamps[:] = 0
    _stamp(stamps, frequent, UNSPELLED)
    spelled = []
    for shard in range(shards):  # most phrases are spelled in the first one
        table = _send(spark, stamps)
        rows = corpus.where(F.col("shard") == shard).select("text", "lang").mapInArrow(_spell(table, longest), SPELLED)
        spelled.append(stored(rows.groupBy("phrase", "lang", "words").agg(F.sum("n").alias("n")), "phrase-words"))
        np.minimum(stamps, 1, out=stamps)
        _stamp(stamps, frequent.join(reduce(DataFrame.union, spelled), "phrase", "left_anti"), UNSPELLED)
        table.destroy()
    spelled = reduce(DataFrame.union, spelled)
    phrases = spelled.where("words is not null").select("phrase", "lang", "words").distinct().join(frequent, "phrase")
    totals = spelled.where("words is null").groupBy("lang").agg(F.sum("n").alias("n")).where("n > 0")
    return stored(phrases.select("lang", "words", "f"), "phrase-frequent"), totals


def _part(words: Column, first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut where its parts, of ``l`` and ``r`` occurrences, go
    together least; ``score`` is the share of ``a`` in both, in two millionths. ``n`` counts all words.
    """
    frequent, totals = frequent_phrases(docs, least, longest, shards)
    words = F.split("words", " ")
    phrases = frequent.select("lang", "words", F.col("f").alias("a"), words.alias("w"), F.size(words).alias("size")).where("size > 1")

    cuts = F.transform(
        F.sequence(F.lit(1), F.col("size") - 1),
        lambda k: F.struct(k.alias("k"), _part(F.col("w"), 1, k).alias("head"), _part(F.col("w"), k + 1, F.col("size")).alias("rest")),
    )
    parts = phrases.select("lang", "words", "a", F.explode(cuts).alias("c")).select("lang", "words", "a", "c.*")
    for part, name in (("head", "l"), ("rest", "r")):
        parts = parts.join(frequent.select("lang", F.col("words").alias(part), F.col("f").alias(name)), ["lang", part])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    weakest = parts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda m: F.transform(F.sequence(F.lit(1), F.col("size") - m + 1), lambda i: _part(F.col("w"), i, m)),
        )
    )
    held = phrases.where("size > 2").select("lang", F.explode(inner).alias("words"), "a").groupBy("lang", "words").agg(F.max("a").alias("longer"))
    share, whole = COVERED
    alone = F.expr(f"longer is null or cast(longer as decimal(20, 0)) * {whole} < cast(a as decimal(20, 0)) * {share}")
    kept = weakest.join(held, ["lang", "words"], "left").where(alone).select("lang", F.col("words").alias("phrase"), "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(broadcast_if_small(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
