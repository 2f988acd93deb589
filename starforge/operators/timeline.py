"""Rows in the order of time: the next event of a group, and running counts.

Time is cut into slots or ranges of fixed width.  Each is worked on by itself, so neither
a busy group nor the whole timeline meets in one task; what lies beyond its edge
comes from a table of one row per slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import written_once

SLOT_SECONDS = 3600
# Points of a timeline worked on together, such as minutes.
RANGE_POINTS = 4096


def next_event(rows: DataFrame, group: Sequence[str], slot_width: int = SLOT_SECONDS) -> DataFrame:
    """For each question, the group's earliest event at or after it.

    ``rows`` holds both: ``group`` columns and a whole number ``at``, never null,
    ``event`` (the id of an event, null for a question), ``least`` (for a question: the smallest
    id that counts at that very time) and any other columns.  Events of the same time
    follow each other by id.  Returns the questions with next_at and next_event,
    null where none follows.  No question is paired with more than one event.
    """
    slotted = written_once(rows.withColumn("slot", F.floor(F.col("at") / slot_width)), "timed-events")
    event = F.when(F.col("event").isNotNull(), F.struct("at", F.col("event").alias("id")))
    backward = Window.partitionBy(*group, "slot").orderBy(
        F.desc("at"), F.desc(F.coalesce("event", "least")), F.col("event").isNull()
    )
    seen = slotted.withColumn("next", F.last(event, ignorenulls=True).over(backward.rowsBetween(Window.unboundedPreceding, 0)))
    slots = slotted.groupBy(*group, "slot").agg(F.min(event).alias("first"))
    after = Window.partitionBy(*group).orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    later = slots.select(*group, "slot", F.last("first", ignorenulls=True).over(after).alias("later"))
    found = seen.where("event is null").join(later, [*group, "slot"]).withColumn("next", F.coalesce("next", "later"))
    return found.select(*(c for c in rows.columns if c != "event"), F.col("next.at").alias("next_at"), F.col("next.id").alias("next_event"))


def counts_over_time(spans: DataFrame, range_points: int = RANGE_POINTS) -> DataFrame:
    """(point, under_way): how many spans cover each point of time.

    ``spans`` has whole numbers ``start`` (included) and ``end`` (excluded).  Points
    that no span covers have no row.  A span costs two rows however long it is.
    """
    ends = F.inline(F.array(F.struct(F.col("start").alias("point"), F.lit(1).alias("change")), F.struct(F.col("end").alias("point"), F.lit(-1).alias("change"))))
    changes = spans.where("start < end").select(ends).groupBy("point").agg(F.sum("change").alias("change"))
    changes = written_once(changes.withColumn("range", F.floor(F.col("point") / range_points)), "timeline-changes")
    ranges = changes.groupBy("range").agg(F.sum("change").alias("total"), F.min("point").alias("first"))
    in_order = Window.orderBy("range")
    around = ranges.select(
        "range",
        F.coalesce(F.sum("total").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(in_order).alias("next_range"),
    )
    within = Window.partitionBy("range").orderBy("point")
    steps = changes.select(
        "range", "point", F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("running"), F.lead("point").over(within).alias("next")
    ).join(around, "range")
    until = steps.select("point", (F.col("running") + F.col("before")).alias("under_way"), F.coalesce("next", "next_range").alias("until")).where("under_way > 0")
    # A long quiet stretch is first cut into pieces, so that no row grows into all its points at once.
    pieces = until.withColumn("piece", F.explode(F.sequence("point", F.col("until") - 1, F.lit(range_points))))
    return pieces.select(F.explode(F.sequence("piece", F.least(F.col("piece") + range_points, "until") - 1)).alias("point"), "under_way")
