"""A probabilistic suffix tree over sequences of symbols, kept in tables.

Every state is a context, the last one to three symbols before the next one. Whatever occurs at
least ``LEAST`` times is counted, and a divergence test alone decides which contexts become
states: what follows one must differ from what its own longest kept suffix foretells. A state's
distribution is smoothed with that of this suffix, so no symbol is impossible anywhere, and the
next symbol is scored by the longest suffix of its history that is a state.

The logarithm of such a probability is a sum over the runs of symbols that end in it: each run
adds what it changes against the shorter one. So the tree is a table of runs with weights, which
grows with the corpus, and a text's score is the sum of the weights of its runs.

A sequence is a binary value of 16-bit symbols that ends with ``END``. A run is one number: its
length above its symbols, the latest lowest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.hashing import chunks
from grantscope.llm.packed_lookup import from_planes, planes, spread
from grantscope.llm.tables import stored

END = 0
BITS = 15
SYMBOLS = 1 << BITS
DEPTH = 3
LENGTH_AT = BITS * (DEPTH + 1)  # the bit where a run's length starts
LEAST = 16
DISCOUNT = 0.5
HELD_RUNS = 1 << 22  # runs that a task gathers before it sums them up
MARK_BITS = 27

_GATHER = pow(int(spread(np.array([1]))[0]), -1, 1 << 64)


def runs_of(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``length`` symbols within one sequence end, and those runs."""
    n = max(0, len(symbols) - length + 1)
    run = np.full(n, length, np.int64)
    whole = np.ones(n, bool)
    for i in range(length):
        run = run << BITS | symbols[i : i + n]
        if i < length - 1:
            whole &= symbols[i : i + n] != END
    run += (length << LENGTH_AT) - (length << BITS * length)
    return np.flatnonzero(whole) + length - 1, run[whole]


class Marks:
    """A fixed number of bits that tell most runs outside a table from those in it, which all pass."""

    def __init__(self, runs: DataFrame):
        def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = spread(batch.column("run").to_numpy()) >> np.uint64(64 - MARK_BITS)
                bit = (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bit)], names=["at", "bit"])

        found = runs.select("run").mapInArrow(bits, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bit")).toArrow()
        self.words = np.zeros(1 << (MARK_BITS - 6), np.int64)
        self.words[found.column("at").to_numpy()] = found.column("bit").to_numpy()

    def __call__(self, runs: np.ndarray) -> np.ndarray:
        at = spread(runs) >> np.uint64(64 - MARK_BITS)
        return (self.words.view(np.uint8)[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_runs(sequences: DataFrame, length: int, marks: Marks | None, groups: int, least: int) -> DataFrame:
    """``run, n`` of all runs of ``length`` that occur ``least`` times or more.

    A run is counted only where both runs one shorter in it are marked. Tasks sum up what they
    gather and send it packed, dealt into ``2 ** groups`` groups of even size.
    """

    unused = np.uint64(64 - BITS * length)  # low bits, zero in every packed run

    def packed(runs: np.ndarray) -> pa.RecordBatch:
        runs.sort()
        first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
        runs, n = runs[first], np.diff(first, append=len(runs))
        group = (runs >> np.uint64(64 - groups)).astype(np.int64)
        cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
        spans = list(zip(cuts[:-1], cuts[1:], strict=True))
        columns = [
            pa.array(group[cuts[:-1]]),
            pa.array([planes(runs[a:b]) for a, b in spans], pa.binary()),
            pa.array([planes(n[a:b].astype(np.uint32)) for a, b in spans], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["group", "runs", "n"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = np.empty(HELD_RUNS, np.uint64), 0
        for batch in batches:
            for _, _, data, _ in chunks(batch.column("symbols")):
                symbols = data.view(np.uint16).astype(np.int64)
                at, runs = runs_of(symbols, length)
                if marks:
                    ends, shorter = runs_of(symbols, length - 1)
                    marked = np.zeros(len(symbols), bool)
                    marked[ends] = marks(shorter)
                    runs = runs[marked[at] & marked[at - 1]]
                runs = spread(runs.astype(np.uint64) << unused)
                while len(runs):
                    some = runs[: HELD_RUNS - size]
                    held[size : size + len(some)] = some
                    runs, size = runs[len(some) :], size + len(some)
                    if size == HELD_RUNS:
                        yield packed(held)
                        size = 0
        if size:
            yield packed(held[:size])

    def total(group: pa.Table) -> pa.Table:
        runs = np.concatenate([from_planes(v.as_buffer(), np.uint64) for v in group.column("runs")])
        n = np.concatenate([from_planes(v.as_buffer(), np.uint32) for v in group.column("n")])
        order = np.argsort(runs)
        runs, n = runs[order], n[order].astype(np.int64)
        first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
        n = np.add.reduceat(n, first)
        with np.errstate(over="ignore"):
            runs = (runs[first] * np.uint64(_GATHER) >> unused).view(np.int64) | length << LENGTH_AT
        return pa.table({"run": runs[n >= least], "n": n[n >= least]})

    sent = sequences.select("symbols").mapInArrow(gather, "group long, runs binary, n binary")
    return sent.groupBy("group").applyInArrow(total, "run long, n long")


def _context(run: Column, length: int) -> Column:
    """A run without its last symbol."""
    body = F.shiftright(run.bitwiseAND(F.lit((1 << BITS * length) - 1)), BITS)
    return body.bitwiseOR(F.lit(length - 1 << LENGTH_AT))


def _suffix(run: Column, length: int) -> Column:
    """A run without its first symbol."""
    return run.bitwiseAND(F.lit((1 << BITS * (length - 1)) - 1)).bitwiseOR(F.lit(length - 1 << LENGTH_AT))


def judge_contexts(runs: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """Runs with their chance (as a logarithm) under the tree that their contexts were added to.

    ``runs`` has ``run, n`` and ``shorter`` the ``run, n, chance`` of all runs one shorter. Adds
    ``context``, ``spare``, the logarithm of the share that a state leaves to its suffix (null if
    the context is no state), and ``change`` of the chance against that share of the suffix's.
    """
    runs = runs.withColumns({"context": _context(F.col("run"), length), "_suffix": _suffix(F.col("run"), length)})
    runs = runs.join(shorter.select(F.col("run").alias("_suffix"), F.col("chance").alias("before")), "_suffix")
    runs = runs.join(shorter.select(F.col("run").alias("context"), F.col("n").alias("total")), "context")
    states = runs.groupBy("context", "total").agg(
        F.count(F.lit(1)).alias("followers"),
        (F.col("total") - F.sum("n")).alias("others"),
        F.greatest(1 - F.sum(F.exp("before")), F.lit(1e-12)).alias("others_before"),
        F.sum(F.col("n") * (F.log(F.col("n") / F.col("total")) - F.col("before"))).alias("gain"),
    )
    others = F.col("others") * F.log(F.col("others") / F.col("total") / F.col("others_before"))
    gain = F.col("gain") + F.when(F.col("others") > 0, others).otherwise(0.0)
    states = states.where(gain > 0.5 * F.col("followers") * F.log("total")).select(
        "context", F.log((F.col("others") + DISCOUNT * F.col("followers")) / F.col("total")).alias("spare")
    )
    smoothed = F.log((F.col("n") - DISCOUNT) / F.col("total") + F.exp(F.col("spare") + F.col("before")))
    return runs.join(states, "context", "left").select(
        "run",
        "n",
        "context",
        "spare",
        F.coalesce(smoothed, "before").alias("chance"),
        F.coalesce(smoothed - F.col("before") - F.col("spare"), F.lit(0.0)).alias("change"),
    )


def grow_tree(sequences: DataFrame, counts: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, DataFrame]:
    """The weight of every single symbol, and ``run, n, weight`` of all longer runs that have one.

    ``counts`` holds the number of each symbol in ``sequences``. Weights are natural logarithms.
    """
    spark = sequences.sparkSession
    root = np.log((counts + 1 / SYMBOLS) / (counts.sum() + 1))
    often = np.flatnonzero(counts >= least)
    level = pa.table({"run": often | 1 << LENGTH_AT, "n": counts[often].astype(np.int64), "chance": root[often]})
    level = spark.createDataFrame(level)
    groups = max(4, int(counts.sum()).bit_length() - 21)
    weights, marks = [], None
    for length in range(2, DEPTH + 2):
        runs = stored(count_runs(sequences, length, marks, groups, least), f"runs-{length}")
        longer = stored(judge_contexts(runs, level, length), f"contexts-{length}")
        states = longer.where("spare is not null").select(F.col("context").alias("run"), "spare").distinct()
        weights += [longer.select("run", "n", F.col("change").alias("weight")), states.select("run", F.lit(0).alias("n"), "spare")]
        level = longer.select("run", "n", "chance")
        marks = Marks(runs) if length <= DEPTH else None
    found = reduce(DataFrame.union, weights).groupBy("run").agg(F.max("n").alias("n"), F.sum("weight").alias("weight"))
    found = stored(found.where("weight != 0"), "suffix-tree")
    single = found.where(F.col("run") < 2 << LENGTH_AT).toArrow()
    root[single.column("run").to_numpy() & SYMBOLS - 1] += single.column("weight").to_numpy()
    return root, found.where(F.col("run") >= 2 << LENGTH_AT)
