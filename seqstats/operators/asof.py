"""Joining each row with the latest earlier state of its key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_earlier(rows: DataFrame, states: DataFrame, key: str, row_time: str, state_time: str,
                   slot: str = "hour") -> DataFrame:
    """Add to every row of ``rows`` the struct ``state``: the latest row of ``states`` with the same
    ``key`` whose ``state_time`` is not after the row's ``row_time``, or null.

    Rows are never sorted or compared with each other. Time is cut into slots. For each key and
    slot, one small row holds the states of the slot and the last state before it; rows find it
    by an equality join, which adaptive execution splits where one key and slot has very many
    rows. Choose ``slot`` (a unit that ``date_trunc`` knows) so that a key has few states in it.
    """
    slot_of = lambda time: F.date_trunc(slot, time).cast("timestamp_ntz").alias("_slot")
    others = [c for c in states.columns if c != key]
    state = F.struct(F.col(state_time).alias("_time"), *others)
    in_slot = states.groupBy(key, slot_of(state_time)).agg(F.sort_array(F.collect_list(state)).alias("_states"))
    asked = rows.select(key, slot_of(row_time)).distinct()
    before = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.try_element_at("_states", F.lit(-1)), ignorenulls=True).over(before)
    known = asked.join(in_slot, [key, "_slot"], "full").withColumn("_last", last).filter(
        F.col("_states").isNotNull() | F.col("_last").isNotNull())
    joined = rows.withColumn("_slot", slot_of(row_time)).join(known, [key, "_slot"], "left")
    reached: Column = F.filter("_states", lambda s: s["_time"] <= F.col(row_time))
    found = F.coalesce(F.try_element_at(reached, F.lit(-1)), "_last")
    return joined.withColumn("state", found).drop("_slot", "_states", "_last")
