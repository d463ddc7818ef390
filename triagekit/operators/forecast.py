"""Forecast of hourly arrivals from the archive's own rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagekit.operators.visits import visits
from triagekit.timeutil import MICROS_PER_HOUR, epoch_micros, hour_start, ts_lit

HOURS = 168


def hourly_visits(archive: DataFrame) -> DataFrame:
    """Visits per UTC hour, replays counted once, in the hour of the first copy."""
    return visits(archive).groupBy(hour_start(F.col("stored_at")).alias("window_start")).agg(F.count(F.lit(1)).alias("arrivals"))


def arrival_forecast(archive: DataFrame, start, half_life_weeks: float = 4.0, shared_weeks: float = 6.0) -> DataFrame:
    """Arrivals expected in each of the 168 hours from ``start`` on, learned from what was stored before it.

    An hour of the week is expected to bring the mean of its past counts, where a week weighs half as much
    as one ``half_life_weeks`` later. A few weeks say little about a single hour, so its mean is drawn
    toward that of the same hour on all days, as if ``shared_weeks`` more weeks had shown that one. Hours
    since the first arrival without any count as zero; without a past, all 168 are expected to be empty.
    """
    begin = epoch_micros(start)
    past = hourly_visits(archive.where(F.col("stored_at") < ts_lit(start)))
    # Hours back from start: 1 is the last hour before it. Slot 0 is the hour of the week that start begins.
    back = F.round((F.lit(begin) - F.unix_micros("window_start")) / F.lit(MICROS_PER_HOUR)).cast("bigint")
    counted = past.select(back.alias("back"), "arrivals").select(
        "back", F.pmod(-F.col("back"), F.lit(HOURS)).alias("slot"),
        (F.col("arrivals") * F.pow(F.lit(0.5), F.floor((F.col("back") - 1) / HOURS) / half_life_weeks)).alias("n"))
    every = archive.sparkSession.range(HOURS).select(F.lit(0).cast("bigint").alias("back"), F.col("id").alias("slot"), F.lit(0.0).alias("n"))
    slots = counted.unionByName(every).groupBy("slot").agg(F.sum("n").alias("n"), F.max("back").alias("back"))
    # From here on there are 168 rows.
    whole = Window.partitionBy(F.lit(0))
    weeks = F.floor((F.max("back").over(whole) + F.col("slot")) / HOURS)
    fade = 0.5 ** (1 / half_life_weeks)
    weighed = slots.withColumn("weeks", (F.lit(1.0) - F.pow(F.lit(fade), weeks)) / F.lit(1 - fade))
    same_hour = Window.partitionBy(F.pmod("slot", F.lit(24)))
    usual = F.coalesce(F.try_divide(F.sum("n").over(same_hour), F.sum("weeks").over(same_hour)), F.lit(0.0))
    return weighed.select(
        F.timestamp_micros(F.lit(begin) + F.col("slot") * F.lit(MICROS_PER_HOUR)).alias("window_start"),
        ((F.col("n") + shared_weeks * usual) / (F.col("weeks") + shared_weeks)).alias("expected_arrivals"))


def forecast_check(archive: DataFrame, start, **settings) -> DataFrame:
    """The forecast from ``start`` beside what came and what came a week before, hour by hour."""
    expected = arrival_forecast(archive, start, **settings)
    begin, week = epoch_micros(start), HOURS * MICROS_PER_HOUR
    at = F.unix_micros("window_start")
    seen = hourly_visits(archive).where((at >= begin - week) & (at < begin + week))
    later = F.timestamp_micros(at + F.when(at < begin, week).otherwise(0))
    zero = F.lit(0).cast("bigint")
    rows = seen.select(later.alias("window_start"), F.when(at >= begin, F.col("arrivals")).otherwise(zero).alias("arrivals"),
                       F.when(at < begin, F.col("arrivals")).otherwise(zero).alias("week_before"))
    return expected.unionByName(rows, allowMissingColumns=True).groupBy("window_start").agg(
        F.max("expected_arrivals").alias("expected_arrivals"), F.coalesce(F.sum("arrivals"), zero).alias("arrivals"),
        F.coalesce(F.sum("week_before"), zero).alias("week_before"))


__all__ = ["hourly_visits", "arrival_forecast", "forecast_check"]
