"""Quality rules by robust multivariate outliers.

Two fixed rules reject short and repetitive texts. The others are judged against their
peers, the documents of the same language and source: a vector of transformed text
statistics is compared with the minimum-covariance-determinant estimate of the group's
centre and spread, and a document too far away by Mahalanobis distance is rejected.

The estimate is refined by concentration steps: keep the ``CORE`` share of documents
closest to the centre, take their mean and covariance, and measure again. A core of half the
group stays clean while fewer than half of its documents are bad. The steps start from the
medians and from some documents of the group; after two steps the ``FINALISTS`` of least
determinant go on until they settle, and the least determinant wins. Each step is two
aggregations with partial sums, so a group of any size is spread over all tasks. Groups with fewer than
``min_group`` documents are too small for a covariance of their own and share that of all
small groups of their language. If these too are fewer, they are judged among all documents.

A null text has no words and fails the first rule; null languages and sources are groups
of their own; equal rows get equal verdicts.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.llm.tables import broadcast_if_small, stored
from grantscope.llm.text_statistics import text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CORE = 0.5
STARTS = 6  # the medians and so many documents less one
FINALISTS = 2
SETTLED = 0.01  # a step that lowers the log determinant by no more is the last
TAIL = 1e-6  # share of well-behaved documents that the cut-off would reject
MIN_GROUP = 200
EVERYTHING = "all documents"  # judges what is left of languages with few documents
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Statistics of a document and the least spread that a group is given in each: where nearly
# all texts have no symbol at all, one symbol is not yet an outlier.
FLOORS = {"_length": 0.08, "_symbols": 0.35, "_lines": 0.10, "_repeats": 0.08, "_loud": 0.25}
AXES = tuple(FLOORS)


def chi_square_quantile(p: float, freedom: int) -> float:
    """The chi-square quantile by the Wilson-Hilferty cube."""
    scale = 2 / (9 * freedom)
    return freedom * (1 - scale + NormalDist().inv_cdf(p) * math.sqrt(scale)) ** 3


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _axes() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    chars = F.greatest(F.col("word_chars"), F.lit(1)).cast("double")
    return {
        "_length": F.log(chars / words),
        "_symbols": F.log(F.col("n_symbols") / words + 0.02),
        "_lines": F.sqrt(F.col("n_dup_lines") / words),
        "_repeats": F.sqrt(F.col("n_repeat_words") / words),
        "_loud": F.log(F.col("_n_loud") / chars + 0.02),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance through the inverse Cholesky factor ``_w_i_j``."""
    total = F.lit(0.0)
    for i in range(len(AXES)):
        z = F.lit(0.0)
        for j in range(i + 1):
            z = z + F.col(f"_w_{i}_{j}") * (F.col(AXES[j]) - F.col(f"_m_{j}"))
        total = total + z * z
    return total


def _whiten(groups: DataFrame) -> DataFrame:
    """From means ``_m_i`` and covariances ``_s_i_j`` to the inverse Cholesky factor ``_w_i_j``."""
    size = len(AXES)
    for j in range(size):
        rest = F.col(f"_s_{j}_{j}")
        for k in range(j):
            rest = rest - F.col(f"_l_{j}_{k}") * F.col(f"_l_{j}_{k}")
        groups = groups.withColumn(f"_l_{j}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))))
        for i in range(j + 1, size):
            rest = F.col(f"_s_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"_l_{i}_{k}") * F.col(f"_l_{j}_{k}")
            groups = groups.withColumn(f"_l_{i}_{j}", rest / F.col(f"_l_{j}_{j}"))
    for i in range(size):
        groups = groups.withColumn(f"_w_{i}_{i}", 1 / F.col(f"_l_{i}_{i}"))
        for j in range(i - 1, -1, -1):
            part = F.lit(0.0)
            for k in range(j, i):
                part = part - F.col(f"_l_{i}_{k}") * F.col(f"_w_{k}_{j}")
            groups = groups.withColumn(f"_w_{i}_{j}", part / F.col(f"_l_{i}_{i}"))
    keep = [c for c in groups.columns if not c.startswith(("_s_", "_l_"))]
    volume = sum((F.log(F.col(f"_l_{i}_{i}")) for i in range(size)), F.lit(0.0))
    return groups.select(*keep, (2 * volume).alias("_log_det"))


def _starts(stats: DataFrame) -> DataFrame:
    """Centres at the medians and at documents of each group, with spreads from the median absolute deviations."""
    documents = [F.min_by(F.array(*AXES), F.xxhash64(F.lit(i), "doc_id", *AXES)) for i in range(STARTS - 1)]
    medians = stats.groupBy("_group").agg(
        *[F.percentile_approx(a, 0.5, 1000).alias(f"_m_{i}") for i, a in enumerate(AXES)],
        F.array(*documents).alias("_documents"),
    )
    medians = broadcast_if_small(stored(medians, "outlier-medians"))
    centre = F.array(*[F.col(f"_m_{i}") for i in range(len(AXES))])
    deviations = stats.join(medians, "_group").groupBy("_group").agg(
        F.first(F.concat(F.array(centre), "_documents")).alias("_centres"),
        *[
            F.percentile_approx(F.abs(F.col(a) - F.col(f"_m_{i}")), 0.5, 1000).alias(f"_d_{i}")
            for i, a in enumerate(AXES)
        ],
    )
    spreads = [F.greatest(1.4826 * F.col(f"_d_{i}"), F.lit(FLOORS[a])) for i, a in enumerate(AXES)]
    return deviations.select("*", F.posexplode("_centres").alias("_start", "_centre")).select(
        "_group",
        "_start",
        *[F.col("_centre")[i].alias(f"_m_{i}") for i in range(len(AXES))],
        *[(1 / spreads[i] if i == j else F.lit(0.0)).alias(f"_w_{i}_{j}") for i in range(len(AXES)) for j in range(i + 1)],
    )


def _concentrate(stats: DataFrame, groups: DataFrame) -> DataFrame:
    """One step: mean and covariance of the core of every group, from each of its starts."""
    groups = broadcast_if_small(groups)
    placed = stats.join(groups, "_group").withColumn("_d2", _distance())
    limits = placed.groupBy("_group", "_start").agg(F.percentile_approx("_d2", CORE, 1000).alias("_limit"))
    limits = broadcast_if_small(stored(limits, "outlier-limits"))
    core = placed.join(limits, ["_group", "_start"]).where("_d2 <= _limit")
    pairs = [(i, j) for j, i in combinations_with_replacement(range(len(AXES)), 2)]
    moments = core.groupBy("_group", "_start").agg(
        *[F.avg(a).alias(f"_m_{i}") for i, a in enumerate(AXES)],
        *[F.covar_pop(AXES[i], AXES[j]).alias(f"_s_{i}_{j}") for i, j in pairs],
    )
    for i, axis in enumerate(AXES):
        moments = moments.withColumn(f"_s_{i}_{i}", F.col(f"_s_{i}_{i}") + F.lit(FLOORS[axis] ** 2))
    return stored(_whiten(moments), "outlier-step")


def _least(groups: DataFrame, most: int) -> DataFrame:
    """The ``most`` estimates of least determinant of every group."""
    order = Window.partitionBy("_group").orderBy("_log_det", "_start")
    return groups.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).drop("_rank")


def _estimate(stats: DataFrame) -> DataFrame:
    """Centre ``_m_i`` and inverse Cholesky factor ``_w_i_j`` of every group."""
    groups = _concentrate(stats, _concentrate(stats, stored(_starts(stats), "outlier-starts")))
    moving = stored(_least(groups, FINALISTS), "outlier-finalists")
    settled = moving.limit(0)
    while not moving.isEmpty():
        # No step raises the determinant and the floors bound it from below, so this ends.
        before = moving.select("_group", "_start", F.col("_log_det").alias("_before"))
        after = _concentrate(stats, moving).join(before, ["_group", "_start"])
        falls = F.col("_before") - F.col("_log_det") > SETTLED
        settled = settled.unionByName(after.where(~falls).drop("_before"))
        moving = stored(after.where(falls).drop("_before"), "outlier-moving")
    return stored(_least(settled, 1).drop("_start", "_log_det"), "outlier-estimates")


def _group_names(judged: DataFrame, min_group: int) -> DataFrame:
    """The group that judges each language and source: their own, small ones their language's, the rest all documents."""
    sizes = judged.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("_n"))
    small = sizes.where(F.col("_n") < min_group).groupBy(F.col("lang").alias("_lang")).agg(F.sum("_n").alias("_pooled"))
    sizes = sizes.join(small, F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang")
    own = F.to_json(F.struct("lang", F.coalesce("source", F.lit("")).alias("source"), F.col("source").isNull().alias("none")))
    pool = F.when(F.col("_pooled") >= min_group, F.to_json(F.struct("lang"))).otherwise(EVERYTHING)
    return sizes.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.when(F.col("_n") >= min_group, own).otherwise(pool).alias("_group")
    )


def judge_quality(docs: DataFrame, min_group: int = MIN_GROUP, tail: float = TAIL) -> DataFrame:
    """``doc_id``, the text counts, ``base_failed``, ``kept`` and the ``distance`` of every document."""
    counted = docs.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("_t"))
    counted = counted.select("doc_id", "lang", "source", *[f"_t.{c}" for c in COUNTS], F.col("_t.n_loud").alias("_n_loud"))
    stats = stored(counted.withColumns(_axes()).withColumn("base_failed", base_failed()), "text-statistics")

    names = stored(_group_names(stats.where("not base_failed"), min_group), "outlier-groups")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    stats = stats.join(broadcast_if_small(names), same, "left").drop("_lang", "_source")

    judged = stats.where("not base_failed")
    if not names.where(F.col("_group") == EVERYTHING).isEmpty():
        judged = judged.where(F.col("_group") != EVERYTHING).unionByName(judged.withColumn("_group", F.lit(EVERYTHING)))
    groups = broadcast_if_small(_estimate(judged))

    placed = stats.join(groups, "_group", "left").withColumn("_d2", F.when(~F.col("base_failed"), _distance()))
    middle = judged.join(groups, "_group").withColumn("_d2", _distance()).groupBy("_group").agg(F.percentile_approx("_d2", 0.5, 1000).alias("_mid"))
    # The core of a group is narrower than the group; its median distance sets the scale.
    scale = F.greatest(F.col("_mid") / F.lit(chi_square_quantile(0.5, len(AXES))), F.lit(1.0))
    middle = broadcast_if_small(stored(middle.select("_group", scale.alias("_scale")), "outlier-scale"))
    distance = F.sqrt(F.col("_d2") / F.col("_scale"))
    limit = math.sqrt(chi_square_quantile(1 - tail, len(AXES)))
    return (
        placed.join(middle, "_group", "left")
        .withColumn("distance", distance)
        .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept"), "distance")
    )
