"""Validity intervals and the backward as-of join of events to snapshots.

Spark has no public as-of join. A snapshot is valid from its own time to the
next snapshot of the same site, so each event matches at most one interval.
Intervals are cut into plant days and joined to events on ``(site, day)``: an
equi-join that Spark can hash-partition or broadcast, whose keys spread one
busy site over all of its days instead of sending it to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(snapshots: DataFrame, key: str | list[str], ts: str, tiebreak: str) -> DataFrame:
    """Add ``valid_to``: the next snapshot's ``ts`` within ``key`` ordered by
    ``(ts, tiebreak)``, NULL for the last. Equal times give the earlier
    snapshot an empty interval, so the later one wins."""
    w = Window.partitionBy(key).orderBy(F.col(ts), F.col(tiebreak))
    return snapshots.withColumn("valid_to", F.lead(ts).over(w))


def intervals_by_day(intervals: DataFrame, key: str, ts: str, horizon: DataFrame) -> DataFrame:
    """One row per (interval, plant day) it applies to.

    A snapshot applies to its own day and, as the carried-in configuration,
    to every later day it is still valid at midnight. ``horizon`` holds
    ``(key, last_day)`` and bounds the open last interval.
    """
    start = F.to_date(ts)
    end = F.coalesce(F.to_date("valid_to"), F.col("last_day"))
    return (intervals.join(horizon, key, "left")
            .withColumn("day", F.explode(F.sequence(start, F.greatest(start, F.coalesce(end, start)))))
            .filter((F.col("day") == start) |
                    (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("day").cast("timestamp_ntz"))))
            .drop("last_day"))


def asof_join(events: DataFrame, event_ts: str, by_day: DataFrame, key: str, ts: str,
              keep: list[str], event_day: str | None = None, within: str | None = None) -> DataFrame:
    """Backward, inclusive left as-of join without tolerance.

    Each event takes the columns ``keep`` of the interval containing its
    time; events before the first interval or without a time get NULLs.
    ``event_day`` names a column with the event's plant day, so that events
    already partitioned by ``key`` and day stay where they are. ``within``
    names a second key, such as a material of a site. It is compared among the
    intervals of a day, not used to partition, so events need not move for it.
    """
    on_day = F.to_date(F.col(event_ts)) if event_day is None else F.col(event_day)
    right = by_day.select(F.col(key).alias("__k"), F.col("day").alias("__day"),
                          F.col(ts).alias("__from"), F.col("valid_to").alias("__to"), *keep,
                          *([] if within is None else [F.col(within).alias("__within")]))
    cond = ((F.col(key) == F.col("__k")) & (on_day == F.col("__day")) &
            (F.col("__from") <= F.col(event_ts)) &
            (F.col("__to").isNull() | (F.col(event_ts) < F.col("__to"))))
    if within is not None:  # an equality would become a key of the join
        cond = cond & (F.col(within) <= F.col("__within")) & (F.col(within) >= F.col("__within"))
    return events.join(right, cond, "left").drop("__k", "__day", "__from", "__to", "__within")
