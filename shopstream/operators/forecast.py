"""Daily demand per category for the coming week, tried out on the week before."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.joins import broadcast_if_small
from shopstream.functions.time import event_time, utc_date

WEEK = 7
#: Days that a forecast looks back on.
DAYS_BACK = 28
LEAST_DAYS = 14
FORECAST_SCHEMA = "category string, day date, units bigint, forecast double"


def demand_forecast(clean: DataFrame, catalog: DataFrame, messages: DataFrame) -> DataFrame:
    """Units per catalog category and day, sold and forecast, for the last full week and the next.

    ``clean`` has the orders with the time their record arrived, ``messages`` the topic, whose
    first and last day are only partly there and so left out. A forecast uses what had
    arrived before its week. It is one of three: the mean of up to 28 days, the mean of
    the same weekday in them, or the day a week earlier, whichever came closest in the
    week before, over all categories. Sales without a season are best met by the first,
    steady weekly ones by the others. With fewer than 14 full days there are no rows.
    """
    spark = clean.sparkSession
    ends = messages.agg(utc_date(F.min("broker_ts")).alias("first"), utc_date(F.max("broker_ts")).alias("last")).first()
    days = (ends["last"] - ends["first"]).days - 1 if ends["last"] else 0
    if days < LEAST_DAYS:
        return spark.createDataFrame([], FORECAST_SCHEMA)

    coming = ends["last"]  # the first day after the full ones
    current, trial = coming - timedelta(WEEK), coming - timedelta(2 * WEEK)
    # each week with the number of days to look back on, and when its sales are counted
    weeks = F.array(*[
        F.struct(F.lit(start).alias("start"), F.lit(min(DAYS_BACK, days - (coming - start).days)).alias("back"), F.lit(until).cast("date").alias("until"))
        for start, until in ((trial, current), (current, None), (coming, None))])
    timed = clean.select("product_id", "quantity", utc_date(event_time(F.col("order_timestamp"))).alias("day"), utc_date(F.col("broker_ts")).alias("arrived"))
    daily = (
        timed.where("day is not null").join(broadcast_if_small(catalog.select("product_id", "category")), "product_id", "left")
        .groupBy("category", "day", "arrived").agg(F.sum(F.col("quantity").cast("long")).alias("units")))

    ahead = F.datediff("day", "start")
    past = (F.col("arrived") < F.col("start")) & ahead.between(-F.col("back"), F.lit(-1))
    counted = ahead.between(0, WEEK - 1) & (F.col("until").isNull() | (F.col("arrived") < F.col("until")))
    seen = daily.select("*", F.inline(weeks)).select(
        "category", "start", "back", F.pmod(ahead, F.lit(WEEK)).alias("weekday"), F.when(past, F.col("units")).alias("before"),
        F.when(past & (ahead >= -WEEK), F.col("units")).alias("week_ago"), F.when(counted, F.col("units")).alias("units"))
    none = F.lit(0).cast("long")
    empty = daily.select("category").distinct().select("category", F.inline(weeks)).select(
        "category", "start", "back", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("weekday"), none.alias("before"), none.alias("week_ago"), none.alias("units"))
    sums = seen.unionByName(empty).groupBy("category", "start", "back", "weekday").agg(*[F.sum(c).alias(c) for c in ("before", "week_ago", "units")])

    all_days = F.sum("before").over(Window.partitionBy("category", "start"))
    guesses = F.array(
        F.try_divide(all_days, F.col("back")), F.try_divide(F.col("before"), F.floor((F.col("back") + F.col("weekday")) / WEEK)),
        F.when(F.col("back") > 0, F.col("week_ago").cast("double")))
    tried = sums.withColumn("guesses", guesses)
    misses = F.array(*[F.sum(F.abs(F.col("guesses")[k] - F.col("units"))) for k in range(3)])
    best = tried.where(F.col("start") == F.lit(trial)).agg(misses.alias("misses")).select(
        F.coalesce(F.nullif(F.array_position("misses", F.array_min("misses")), F.lit(0)), F.lit(1)).cast("int")).scalar()
    return tried.where(F.col("start") > F.lit(trial)).select(
        "category", F.date_add("start", F.col("weekday")).alias("day"), F.when(F.col("start") < F.lit(coming), F.col("units")).alias("units"),
        F.greatest(F.element_at("guesses", best), F.lit(0.0)).alias("forecast"))
