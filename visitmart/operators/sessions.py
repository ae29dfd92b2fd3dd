"""Sessionization of user events by inactivity gap.

Time is bucketed into slots as long as the maximum gap, so a user's events in one slot always share a session.
Each *partial session* is a plain aggregate: it combines map-side, is independent of arrival order and can be
kept as streaming state. Only partial sessions are sorted, and even the most active user has just one per slot.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, try_subtract, when

from visitmart.functions.times import MINUTE_MS, time_bucket
from visitmart.operators.events import all_not_null

SESSION_GAP_MS = 30 * MINUTE_MS


def aggregate_partial_sessions(
    events: DataFrame, metrics: Mapping[str, Column], gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return one row per ``uid`` and ``slot`` with ``start_ms``, ``end_ms`` and the aggregates in ``metrics``."""
    slots = events.filter(all_not_null("uid", "timestamp")).groupBy(
        "uid", time_bucket("timestamp", gap_ms).alias("slot")
    )
    aggregates = {
        "start_ms": F.min("timestamp"),
        "end_ms": F.max("timestamp"),
        **metrics,
    }
    return slots.agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])


def number_sessions(
    partial_sessions: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Add ``session_no``, which numbers each uid's sessions chronologically from 1."""
    user_window = Window.partitionBy("uid").orderBy("slot")
    is_same_session = (
        try_subtract("start_ms", lag("end_ms").over(user_window)) <= gap_ms
    )
    flagged = partial_sessions.withColumn(
        "opens", when(is_same_session, 0).otherwise(1)
    )
    return flagged.withColumn(
        "session_no", F.sum("opens").over(user_window).cast("int")
    ).drop("opens")


def session_span() -> list[Column]:
    """Return the ``start_ms`` and ``end_ms`` aggregates for merging partial sessions."""
    return [F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")]
