"""Steps that follow the order of time within a key, with busy keys dealt over tasks.

A window over all rows of a key sends them to one task, and one customer may place a tenth
of all orders. Here rows are ordered within a key and day only. What earlier days leave
behind is one small row per key and day, so the window that runs across days stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import utc_date


def last_known(rows: DataFrame, key: str, time: str, value: Column, name: str, tie: str | None = None,
               before: bool = False, backwards: bool = False) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` of the key up to each row, in order of ``time`` and then ``tie``.

    ``before`` leaves out the row itself; ``backwards`` runs from the end, so it gives the
    next value instead of the last. Rows that are equal in key, time and tie stand in no
    order. Null keys are one key; rows without a time come before all others.
    """
    order = [time, tie] if tie else [time]
    day = rows.withColumns({"_day": utc_date(F.col(time)), "_value": value})
    known = F.when(F.col("_value").isNotNull(), F.struct(*order))
    ends = day.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_date")).agg((F.min_by if backwards else F.max_by)("_value", known).alias("_end"))

    def along(columns: list[str]) -> list[Column]:
        return [F.col(c).desc() if backwards else F.col(c).asc() for c in columns]

    days = Window.partitionBy("_key").orderBy(*along(["_date"])).rowsBetween(Window.unboundedPreceding, -1)
    left = ends.select("_key", "_date", F.last("_end", ignorenulls=True).over(days).alias("_left"))
    within = Window.partitionBy(key, "_day").orderBy(*along(order)).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    near = day.withColumn("_near", F.last("_value", ignorenulls=True).over(within))
    joined = near.join(left, F.col(key).eqNullSafe(F.col("_key")) & F.col("_day").eqNullSafe(F.col("_date")))
    return joined.select(*rows.columns, F.coalesce("_near", "_left").alias(name))


def validity_intervals(points: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Runs of equal values as ``key``, ``value``, ``valid_from`` and ``valid_to``.

    ``points`` has one row per key and time. A run ends where the next begins; the last
    one's end is null. So intervals have neither gaps nor overlaps.
    """
    follows = last_known(points, key, time, F.struct(value), "_before", before=True)
    starts = follows.where(F.col("_before").isNull() | ~F.col(f"_before.{value}").eqNullSafe(F.col(value))).drop("_before")
    return last_known(starts, key, time, F.col(time), "valid_to", before=True, backwards=True).select(
        key, value, F.col(time).alias("valid_from"), "valid_to")


def as_of_join(rows: DataFrame, history: DataFrame, key: str, time: str, since: str, values: list[str]) -> DataFrame:
    """``rows`` with the ``values`` that the history has for their key at their time.

    That is the history's latest row whose ``since`` isn't after ``time``; there is at most
    one per key and ``since``. Every row comes back once; where nothing is known yet, or the
    time is null, the values are null. Both sides go through one ordered union instead of a
    join on a range of times, which would pair each row with all earlier ones.
    """
    known = history.select(F.col(key), F.col(since).alias("_at"), F.lit(0).alias("_asks"), F.struct(*values).alias("_known"))
    asked = rows.select(F.col(key), F.col(time).alias("_at"), F.lit(1).alias("_asks"), F.struct("*").alias("_row"))
    union = asked.unionByName(known, allowMissingColumns=True)
    found = last_known(union, key, "_at", F.col("_known"), "_valid", tie="_asks").where("_asks = 1")
    valid = F.when(F.col("_at").isNotNull(), F.col("_valid"))
    return found.select("_row.*", *(valid.getField(v).alias(v) for v in values))
