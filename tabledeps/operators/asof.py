"""As-of join: the state in force when an event happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    events: DataFrame, states: DataFrame, on: Sequence[str], event_time: str, state_time: str, slice_hours: int = 1
) -> DataFrame:
    """Add ``in_force`` to every event: the latest state of its key that began at or before it.

    ``in_force`` is a struct of the columns of ``states`` other than its key,
    ``state_time`` included, and NULL without such a state.  Events with a NULL
    key or time get none.  Of states that begin together, the greatest counts.

    Events and the starts of states are merged in time order.  The time of a
    key is cut into slices of ``slice_hours`` (a divisor of 24), and each slice
    begins with the state that it inherits, so a key with most of the
    events is spread over as many tasks as it has slices.
    """
    on = list(on)
    state = F.struct(*[c for c in states.columns if c not in on])
    starts = states.where(F.col(state_time).isNotNull()).select(*on, F.col(state_time).alias("_t"), state.alias("in_force"))
    starts = starts.groupBy(*on, "_t").agg(F.max("in_force").alias("in_force"))
    hours = F.make_dt_interval(F.lit(0), (F.hour("_t") - F.hour("_t") % slice_hours).cast("int"))
    sliced = lambda df: df.withColumn("_slice", F.to_date("_t").cast("timestamp_ntz") + hours)
    empty = F.lit(None).cast(starts.schema["in_force"].dataType)

    happened = sliced(events.select(*on, F.col(event_time).cast("timestamp_ntz").alias("_t"), F.struct("*").alias("_event")))
    starts = sliced(starts.withColumn("_t", F.col("_t").cast("timestamp_ntz")))
    in_order = lambda *by: Window.partitionBy(*by).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)

    # One row a slice, so this window holds no more rows of a key than it has slices and states.
    slices = happened.where("_slice is not null").select(*on, F.col("_slice").alias("_t")).distinct()
    marks = starts.drop("_slice").withColumn("_kind", F.lit(0)).unionByName(slices.select("*", empty.alias("in_force"), F.lit(1).alias("_kind")))
    marks = marks.withColumn("in_force", F.last("in_force", ignorenulls=True).over(in_order(*on))).where("_kind = 1 and in_force is not null")
    inherited = marks.select(*on, "_t", "in_force", F.col("_t").alias("_slice"), F.lit(0).alias("_kind"))

    nothing = F.lit(None).cast(happened.schema["_event"].dataType).alias("_event")
    merged = inherited.select("*", nothing).unionByName(starts.select("*", F.lit(1).alias("_kind"), nothing))
    merged = merged.unionByName(happened.select("*", empty.alias("in_force"), F.lit(2).alias("_kind")))
    known = F.last("in_force", ignorenulls=True).over(in_order(*on, "_slice"))
    keyed = F.lit(True)
    for c in on:
        keyed = keyed & F.col(c).isNotNull()
    found = merged.withColumn("in_force", F.when(keyed & F.col("_t").isNotNull(), known))
    return found.where("_kind = 2").select("_event.*", "in_force")
