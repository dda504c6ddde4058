"""Occupied beds expected in the coming weeks, for staffing and bed planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import AS_OF
from wardline.operators.storage import materialize, scratch_dir, write_once
from wardline.sources.tables import Tables

#: Days ahead that are forecast.
AHEAD = 28
#: Weeks whose same weekdays are averaged.
WEEKS = 26
#: First days of earlier forecasts, which show how well forecasts do.
ORIGINS = ("2024-01-01", "2024-04-01", "2024-07-01", "2024-10-01")


def beds_by_day(t: Tables, first_day: str, last_day: str) -> DataFrame:
    """Occupied beds per hospital and day: ``recent`` patients, in their first ``AHEAD`` nights, and ``settled`` ones.

    Beds are counted as in ``bed_occupancy_by_day``; days without an occupied bed have no row.
    """
    low, high = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    settles = F.date_add("admission_date", AHEAD)

    def event(day, recent: int, settled: int):
        return F.struct(F.greatest(day, low).alias("day"), F.lit(recent).alias("recent"), F.lit(settled).alias("settled"))

    stays = t.stays_where((F.col("admission_date") <= high) & (F.col("discharge_date").isNull() | (
        (F.col("discharge_date") > F.col("admission_date")) & (F.col("discharge_date") > low))))
    stays_on = F.col("discharge_date").isNull() | (F.col("discharge_date") > settles)
    changes = F.when(stays_on, F.array(event(F.col("admission_date"), 1, 0), event(settles, -1, 1),
                                       event(F.col("discharge_date"), 0, -1))).otherwise(
        F.array(event(F.col("admission_date"), 1, 0), event(F.col("discharge_date"), -1, 0)))
    # greatest() skips nulls, so the discharge of an open stay is taken out here
    changes = F.when(F.col("discharge_date").isNull(), F.slice(changes, 1, 2)).otherwise(changes)
    daily = (stays.select("hospital_id", F.explode(changes).alias("e")).filter(F.col("e.day") <= high)
             .groupBy("hospital_id", "e.day").agg(F.sum("e.recent").alias("recent"), F.sum("e.settled").alias("settled")))
    # a hospital has at most one row per calendar day here
    by_day = Window.partitionBy("hospital_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    runs = daily.select("hospital_id", "day", F.sum("recent").over(so_far).alias("recent"), F.sum("settled").over(so_far).alias("settled"),
                        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), high).alias("until"))
    return runs.filter("recent + settled > 0").select(
        "hospital_id", F.explode(F.sequence("day", "until")).alias("day"), "recent", "settled")


def forecast_bed_demand(t: Tables, origins: tuple[str, ...] = ORIGINS) -> DataFrame:
    """Occupied beds and their forecast per origin and hospital, for ``AHEAD`` days from the origin on.

    Patients who have been in for ``AHEAD`` nights mostly stay, so those of the last week before the origin are expected
    to remain; to them comes the mean number of more recent patients on the same weekday, over ``WEEKS`` weeks or
    since the hospital's first stay. Only days before the origin count, so a forecast never knows what came later.
    """
    starts = F.array(*[F.lit(o).cast("date") for o in sorted(origins)])
    first, last = F.date_sub(F.lit(min(origins)).cast("date"), 7 * WEEKS), F.date_add(F.lit(max(origins)).cast("date"), AHEAD - 1)
    first, last = map(str, t.spark.range(1).select(first, last).first())
    beds = materialize(beds_by_day(t, first, last))
    weekday = F.pmod(F.datediff("day", "origin"), F.lit(7)).alias("weekday")
    before = (beds.withColumn("origin", F.explode(F.filter(starts, lambda o: (F.col("day") < o) & (F.col("day") >= F.date_sub(o, 7 * WEEKS)))))
              .groupBy("hospital_id", "origin", weekday)
              .agg(F.sum("recent").alias("recent"), F.sum(F.when(F.col("day") >= F.date_sub("origin", 7), F.col("settled"))).alias("settled")))
    opened = (t.admissions.groupBy("hospital_id").agg(F.min("admission_date").alias("opened"))
              .join(t.dim("hospitals").select("hospital_id"), "hospital_id", "left_semi"))
    days = (opened.withColumn("origin", F.explode(F.filter(starts, lambda o: F.col("opened") < o)))
            .withColumn("day", F.explode(F.sequence("origin", F.date_add("origin", AHEAD - 1))))
            .withColumn("weekday", weekday))
    weeks = F.least(F.lit(WEEKS), F.greatest(F.lit(1), F.floor((F.datediff("origin", "opened") + F.col("weekday")) / 7)))
    none = F.lit(0)
    return (days.join(before, ["hospital_id", "origin", "weekday"], "left")
            .withColumn("forecast", F.coalesce("settled", none) + F.coalesce("recent", none) / weeks)
            .select("origin", "hospital_id", "day", "forecast")
            .join(beds.select("hospital_id", "day", (F.col("recent") + F.col("settled")).alias("occupied")), ["hospital_id", "day"], "left")
            .select("origin", "hospital_id", "day", F.coalesce("occupied", none).cast("long").alias("occupied"), "forecast"))


def write_bed_forecast(t: Tables, out: str, start: str = AS_OF) -> DataFrame:
    """Write the forecast from ``start`` on to ``bed_forecast`` under ``out``; return how well earlier forecasts did."""
    write_once(forecast_bed_demand(t, (start,)).drop("occupied"), f"{out}/bed_forecast", run=f"forecast.{start}")
    return forecast_bed_demand(t)


def forecast_bed_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return write_bed_forecast(Tables(spark, root), scratch_dir(spark, "bed-forecast"))
