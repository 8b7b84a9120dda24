"""Sessionization of an event log into baskets, based on each user's inactivity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import save
from cobasket.mining.baskets import Baskets


def session_baskets(
    events: DataFrame, user_col: str, time_col: str, item_col: str, gap: timedelta
) -> Baskets:
    """Build one basket per session, ending a session after inactivity longer than ``gap``.

    Events are pre-aggregated into tumbling windows of length ``gap``, which cannot contain a
    session boundary. The window function then sorts only one row per time slot, regardless of
    how many events a user has.
    """
    slot = F.window("time", f"{gap // timedelta(microseconds=1)} microseconds")
    slot_items = save(
        events.select(user_col, time_col, item_col)
        .toDF("user", "time", "item")
        .dropna()
        .groupBy("user", slot.start.alias("slot"), "item")
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    )
    user_window = Window.partitionBy("user").orderBy("slot")
    idle_time = F.col("first_time") - F.lag("last_time").over(user_window)
    sessions = (
        slot_items.frame.groupBy("user", "slot")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .withColumn("is_new", idle_time > F.lit(gap))
        .select("user", "slot", F.count_if("is_new").over(user_window).alias("session"))
    )
    sessionized = lookup(
        slot_items.frame, slot_items.reduced_to(sessions), ["user", "slot"]
    )
    return Baskets.of(sessionized, F.struct("user", "session"), "item").saved()
