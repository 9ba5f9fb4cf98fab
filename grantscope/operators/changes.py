"""What changed between two states: of the signal, of the tags, of the two ingest branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions.dates import utc_date

COMPARED = ["title", "status", "grant_category", "start_date", "end_date"]


def signal_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Projects of the signal ``now`` that are new since ``before`` or changed priority or alert."""
    old = before.select(
        "project_id",
        F.lit(True).alias("known"),
        F.col("compute_score").alias("previous_score"),
        F.col("priority").alias("previous_priority"),
        F.col("starting_soon").alias("previous_starting_soon"),
    )
    same = (F.col("priority") == F.col("previous_priority")) & (F.col("starting_soon") == F.col("previous_starting_soon"))
    changed = now.join(old, "project_id", "left").where(F.col("known").isNull() | ~same)
    return changed.select(
        "project_id", "title", "start_date", "compute_score", "priority", "starting_soon", "days_to_start",
        "previous_score", "previous_priority", "previous_starting_soon",
    )


def active_timeline(signal: DataFrame, tags: DataFrame) -> DataFrame:
    """Projects that run, start and end in each month, per category of their tags.

    A project adds one where it starts and takes one away after it ends. The running sum of
    these changes is the number of running projects, so a long project is two rows, not one
    a month; months without a change are filled in from the sums.
    """
    dated = signal.where(F.col("start_date") <= F.col("end_date")).select(
        "project_id", F.trunc("start_date", "month").alias("first"), F.trunc("end_date", "month").alias("last")
    )
    running = tags.select("project_id", "category").distinct().join(dated, "project_id")
    changes = F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("starts"), F.lit(0).alias("ends"), F.lit(1).alias("change")),
        F.struct(F.col("last").alias("month"), F.lit(0).alias("starts"), F.lit(1).alias("ends"), F.lit(0).alias("change")),
        F.struct(F.add_months("last", 1).alias("month"), F.lit(0).alias("starts"), F.lit(0).alias("ends"), F.lit(-1).alias("change")),
    )
    moved = running.select("category", F.explode(changes).alias("c")).select("category", "c.*").groupBy("category", "month")
    moved = moved.agg(*[F.sum(c).alias(c) for c in ("starts", "ends", "change")])
    order = Window.partitionBy("category").orderBy("month")
    sums = moved.withColumn("active", F.sum("change").over(order)).withColumn("next", F.lead("month").over(order)).where("active > 0")
    months = F.sequence("month", F.add_months("next", -1), F.expr("interval 1 month"))
    filled = sums.select("category", "month", "starts", "ends", "active", F.explode(months).alias("each"))
    changed = F.col("each") == F.col("month")
    return filled.select(
        "category",
        F.col("each").alias("month"),
        F.col("active").alias("active_projects"),
        F.when(changed, F.col("starts")).otherwise(0).cast("long").alias("starting_projects"),
        F.when(changed, F.col("ends")).otherwise(0).cast("long").alias("ending_projects"),
    )


def tag_drift(tag_loads: DataFrame, project_loads: DataFrame) -> DataFrame:
    """Tags that a load has and the load before it lacks, or the other way round.

    Loads are numbered days. A tag appears where its previous load isn't the one just before,
    and disappears where its next load isn't the one just after, so one ordered pass over each
    tag's own loads finds both.
    """
    day = utc_date(F.col("ingested_at"))
    days = tag_loads.select(day.alias("day")).distinct()
    order = Window.orderBy("day")  # one row per load
    calendar = days.select(
        "day", F.row_number().over(order).alias("load"), F.lag("day").over(order).alias("before"), F.lead("day").over(order).alias("after")
    )
    newest = F.max_by(F.struct("lead_funder", "category"), F.struct("ingested_at", "row_seq")).alias("tag")
    held = tag_loads.repartition("project_id").groupBy("project_id", "keyword", day.alias("day")).agg(newest).join(F.broadcast(calendar), "day")
    own = Window.partitionBy("project_id", "keyword").orderBy("load")
    held = held.withColumn("last", F.lag("load").over(own)).withColumn("next", F.lead("load").over(own))
    appeared = F.col("before").isNotNull() & ~F.col("last").eqNullSafe(F.col("load") - 1)
    disappeared = F.col("after").isNotNull() & ~F.col("next").eqNullSafe(F.col("load") + 1)
    changes = F.array_compact(
        F.array(
            F.when(appeared, F.struct(F.lit("appeared").alias("change"), F.col("day").alias("load_date"), F.col("before").alias("other"))),
            F.when(disappeared, F.struct(F.lit("disappeared").alias("change"), F.col("after").alias("load_date"), F.col("day").alias("other"))),
        )
    )
    drift = held.select("project_id", "keyword", "tag", F.explode(changes).alias("c"))
    seen = project_loads.groupBy("project_id").agg(F.collect_set(utc_date(F.col("ingested_at"))).alias("days"))
    both = F.array_contains("days", F.col("c.load_date")) & F.array_contains("days", F.col("c.other"))
    return drift.join(seen, "project_id", "left").select(
        "c.load_date", "tag.lead_funder", "project_id", "keyword", "tag.category", "c.change", F.coalesce(both, F.lit(False)).alias("project_in_both")
    )


def branch_differences(landed: DataFrame, streamed: DataFrame) -> DataFrame:
    """Projects that only one of two tables has, or whose ``COMPARED`` columns differ: ``project_id, issue, differing_columns``."""
    page = landed.select("project_id", F.struct(*COMPARED).alias("page"))
    message = streamed.select("project_id", F.struct(*COMPARED).alias("message"))
    both = page.join(message, "project_id", "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"page.{c}").eqNullSafe(F.col(f"message.{c}")), F.lit(c)) for c in COMPARED]))
    issue = (
        F.when(F.col("message").isNull(), "not streamed").when(F.col("page").isNull(), "not landed").when(F.size(differing) > 0, "differs")
    )
    columns = F.when(issue == "differs", differing).otherwise(F.array().cast("array<string>"))
    return both.select("project_id", issue.alias("issue"), columns.alias("differing_columns")).where(F.col("issue").isNotNull())


def right_tags(projects: DataFrame, stored: DataFrame, taxonomy_pairs: DataFrame) -> DataFrame:
    """``project_id, keyword, category`` as the texts and the taxonomy have them now.

    ``projects`` has the ``tags`` of each project's newest record. Projects of the ``stored`` tags
    that are not among them have no text to read, so they keep what the taxonomy still knows.
    """
    tagged = projects.select("project_id", F.inline("tags")).select("project_id", "keyword", "category")
    unread = stored.select("project_id", "keyword").join(projects.select("project_id"), "project_id", "left_anti")
    return tagged.unionByName(unread.join(taxonomy_pairs.select("keyword", "category"), "keyword"))


def tag_corrections(stored: DataFrame, right: DataFrame) -> DataFrame:
    """Tags that are missing (no ``old_category``), stale (no ``new_category``) or in the wrong category."""
    old = stored.select("project_id", "keyword", F.col("category").alias("old_category"))
    new = right.select("project_id", "keyword", F.col("category").alias("new_category"))
    both = old.join(new, ["project_id", "keyword"], "full_outer")
    return both.where(~F.col("old_category").eqNullSafe(F.col("new_category")))
