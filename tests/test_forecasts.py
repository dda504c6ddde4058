"""Forecasts of occupied beds: the counts beneath, what a forecast may know, and how good it is."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from wardline.operators.storage import read_output
from wardline.plans.forecasts import ORIGINS, forecast_bed_demand, write_bed_forecast
from wardline.plans.operations import bed_occupancy_by_day
from wardline.sources.schema import SCHEMAS
from wardline.sources.tables import Tables


def test_occupied_beds_equal_the_daily_census(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        t = Tables(spark, os.path.join(data_dir, folder))
        census = {(r.hospital_id, r.day): r.occupied for r in bed_occupancy_by_day(t).collect()}
        rows = forecast_bed_demand(t).collect()
        assert rows and all(r.occupied == census.get((r.hospital_id, r.day), 0) and r.forecast >= 0 for r in rows)
        first = dict(t.admissions.groupBy("hospital_id").agg(F.min("admission_date")).collect())
        known = {r.hospital_id for r in t.hospitals.collect()} & set(first)
        assert len(rows) == 28 * sum(str(first[h]) < o for h in known for o in ORIGINS)


def test_forecast_knows_nothing_later(spark, data_dir):
    t, origin = Tables(spark, os.path.join(data_dir, "sf0.01")), "2024-04-01"
    later = F.col("discharge_date") >= origin
    unknown = t.admissions.filter(F.col("admission_date") < origin).withColumn("discharge_date", F.when(~later, F.col("discharge_date")))
    before = Tables(spark, t.root, {"admissions": unknown})
    rows, same = (sorted(x.collect()) for x in (forecast_bed_demand(a, (origin,)).drop("occupied") for a in (t, before)))
    assert rows == same


def test_better_than_repeating_the_last_day(spark, data_dir, tmp_path):
    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    rows = write_bed_forecast(t, str(tmp_path)).collect()
    census = {(r.hospital_id, r.day): r.occupied for r in bed_occupancy_by_day(t).collect()}
    error = sum((r.forecast - r.occupied) ** 2 for r in rows)
    repeated = sum((census.get((r.hospital_id, r.origin - dt.timedelta(1)), 0) - r.occupied) ** 2 for r in rows)
    assert error < 0.8 * repeated
    coming = read_output(spark, f"{tmp_path}/bed_forecast")
    assert {r.day for r in coming.select("day").distinct().collect()} == {dt.date(2025, 1, 1) + dt.timedelta(i) for i in range(28)}


def test_weekly_pattern_is_met(spark, tmp_path):
    """Made-up stays from Monday to Thursday, every week, and one patient who never leaves."""
    monday = dt.date(2023, 1, 2)
    stays = [(i, i, 1, 1, 1, monday + dt.timedelta(7 * (i // 5)), monday + dt.timedelta(7 * (i // 5) + 3), "Urgent", 1, *[None] * 4)
             for i in range(5 * 104)] + [(9999, 1, 1, 1, 1, monday, None, "Urgent", 1, *[None] * 4)]
    t = Tables(spark, str(tmp_path), {
        "admissions": spark.createDataFrame(stays, SCHEMAS["admissions"]),
        "hospitals": spark.createDataFrame([(1,)], "hospital_id long")})
    rows = forecast_bed_demand(t).collect()
    assert {r.occupied for r in rows} == {1, 6} and all(abs(r.forecast - r.occupied) < 1e-9 for r in rows)
