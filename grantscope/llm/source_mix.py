"""Mix sources to target weights, repeating or thinning their documents.

Every source gets a share of the corpus by its weight, but no more than ``max_epochs``
times what it holds; what a full source cannot take is shared again among the others by
weight. Capped water-filling has a closed form over the sources sorted by how soon they
fill up, so one window over the table of sources finds the level.

A source that should give 2.4 times its size gives each document twice and about 40% of
them once more. Documents fall into cells by size class and by a seeded hash; cells are
chosen from the largest documents to the smallest, each time toward the running target,
so small documents make up for what large ones miss. The choice depends on the row and
the seed alone, and a rerun repeats it.

A null source is a source of its own, a null text has size 0, and a source without any
word keeps each of its documents once. Equal rows share one fate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.llm.expressions import count_words
from grantscope.llm.tables import broadcast_if_small, stored

CELLS = 256  # hash cells of a size class
WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0


def water_levels(sources: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    Weights repeat over the sources in code point order, null last.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(w)) for w in weights])
    numbered = sources.withColumn("_n", F.row_number().over(order) - 1).withColumn(
        "_weight", F.get(weight, F.col("_n") % len(weights))
    )
    cap = F.col("source_size") * F.lit(float(max_epochs))
    filling = Window.orderBy(cap / F.col("_weight"), "_n")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum(
        "_weight"
    ).over(after)
    return (
        numbered.withColumn("_level", level)
        .withColumn("target", F.least(cap, F.col("_weight") * F.max("_level").over(everything)))
        .drop("_n", "_weight", "_level")
    )


def _cell(size: Column, seed: int, columns: Sequence[str]) -> Column:
    """Cell of a row: size class (powers of two), then a seeded hash of its values."""
    size_class = F.length(F.bin(size))
    return (size_class * CELLS + F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(CELLS))).cast("int")


def _choose(cells: Column, share: Column) -> Column:
    """The cells to take once more, so that their sizes come to ``share`` of all."""
    start = F.struct(
        F.lit(0.0).alias("due"), F.lit(0.0).alias("taken"), F.array().cast("array<int>").alias("cells")
    )

    def step(state: Column, cell: Column) -> Column:
        size = cell["size"].cast("double")
        due = state["due"] + share * size
        take = state["taken"] + size / 2 < due
        return F.struct(
            due.alias("due"),
            (state["taken"] + F.when(take, size).otherwise(0.0)).alias("taken"),
            F.when(take, F.array_append(state["cells"], cell["cell"])).otherwise(state["cells"]).alias("cells"),
        )

    return F.aggregate(F.sort_array(cells, asc=False), start, step, lambda state: state["cells"])


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = 17
) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to every document."""
    if not weights or min(weights) <= 0 or max_epochs <= 0:
        raise ValueError("weights and max_epochs must be positive")
    size = count_words(F.col("text"))
    cell = _cell(size, seed, ["doc_id", "text"])
    cells = docs.groupBy("source", cell.alias("cell")).agg(F.sum(size).alias("size"))
    sources = cells.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.collect_list(F.struct("cell", "size")).alias("_cells")
    )
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    plan = (
        water_levels(sources, weights, max_epochs)
        .withColumn("_epochs", epochs)
        .withColumn("_more", _choose(F.col("_cells"), F.col("_epochs") - F.floor("_epochs")))
        .select(F.col("source").alias("_source"), "source_size", "target", "_epochs", "_more")
    )
    plan = broadcast_if_small(stored(plan, "source-mix"), rows=2_000)
    kept = docs.drop("size", "source_size", "target", "copies")
    copies = F.floor("_epochs").cast("int") + F.array_contains("_more", F.col("_cell")).cast("int")
    return (
        kept.withColumn("size", size)
        .withColumn("_cell", _cell(F.col("size"), seed, ["doc_id", "text"]))
        .join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", copies)
        .drop("_cell", "_source", "_epochs", "_more")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("_copy")
