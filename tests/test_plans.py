"""Plan shape: filters reach the scan, growing rows never funnel into one task, no Python in reports."""

from __future__ import annotations

import os

import pytest

from wardline.operators import integrity
from wardline.plans import lookups, operations, procedures, reports
from wardline.sources.tables import Tables


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_year_filter_is_pushed_to_the_scan(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(lookups.admissions_in_year(t, 2023))
    assert "PushedFilters: [IsNotNull(admission_date), GreaterThanOrEqual(admission_date,2023-01-01)" in plan


def test_projection_is_pruned_at_the_scan(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(operations.revenue_by_hospital_month(t))
    billing_scan = [line for line in plan.splitlines() if "billing.parquet" in line or "ReadSchema: struct<admission_id" in line]
    assert billing_scan and all("payment_date" not in line for line in billing_scan)


@pytest.mark.parametrize("job", [reports.spend_quartiles, reports.doctor_leaderboard, reports.readmissions,
                                 operations.stale_status_versions,
                                 procedures.donor_counts_by_patient_hospital])
def test_no_single_partition_exchange_on_growing_rows(spark, data_dir, job):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(job(t))
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [reports.hospital_scorecard, reports.cost_reconciliation, reports.condition_severity,
                                 operations.bed_occupancy_by_day])
def test_reports_run_without_python(spark, data_dir, job):
    plan = plan_of(job(Tables(spark, os.path.join(data_dir, "sf0.001"))))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_name_searches_cut_stays_before_removing_repeats(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    for job in (lookups.bills_by_name, procedures.patient_history):
        plan = job(t)._jdf.queryExecution().optimizedPlan().toString()
        # plans print parents first: repeats are removed above the innermost join, not below it
        assert "Aggregate [" in plan and "Aggregate [" not in plan[plan.rindex("Join Inner"):]


def test_bills_are_not_dealt_out_by_condition(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    for job in (reports.above_average_bills, lookups.bills_vs_condition_average):
        dealt = [line for line in plan_of(job(t)).splitlines() if "hashpartitioning(medical_condition" in line]
        assert len(dealt) <= 2  # the sums themselves, in the initial and the final plan


def test_uniqueness_shuffles_digests_not_rows(spark, data_dir):
    plan = plan_of(integrity.chk_unique(Tables(spark, os.path.join(data_dir, "sf0.001")), ["admissions"]))
    dealt = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert dealt and not any("room_number" in line for line in dealt)


def test_seniority_chains_are_neither_shuffled_nor_sorted(spark, tmp_path, capsys):
    from wardline.plans.reports import seniority_ladder
    from wardline.sources.schema import SCHEMAS
    from wardline.sources.tables import Tables

    # made-up doctors: two of 3 years, one of 10, one without a name of 17, one of 24, one of 9 above nobody
    staff = [("A", 3), ("B", 3), ("C", 10), (None, 17), ("E", 24), ("F", 9), ("G", 0), ("H", 31)]
    fields = SCHEMAS["doctors"].fieldNames()
    doctors = spark.createDataFrame([tuple({"doctor_id": i, "full_name": n, "years_exp": y}.get(f) for f in fields)
                                     for i, (n, y) in enumerate(staff)], SCHEMAS["doctors"])
    ladder = seniority_ladder(Tables(spark, str(tmp_path), {"doctors": doctors}))
    rows = [(r.band_level, r.full_name, r.seniority_path) for r in ladder.collect()]
    assert sorted(rows, key=repr) == sorted([(1, "A", "A"), (1, "B", "B"), (2, "C", "A → C"), (2, "C", "B → C"), (3, None, None),
                                             (3, None, None), (4, "E", None), (4, "E", None)], key=repr)
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)
    capsys.readouterr()
    ladder.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "rangepartitioning" not in plan and "Sort " not in plan


def test_daily_census_joins_stays_spread_over_any_number_of_partitions(spark, data_dir):
    from wardline.plans.operations import hospital_census_by_day_and_status
    from wardline.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.01")
    want = sorted(map(repr, hospital_census_by_day_and_status(t).collect()))
    # as with large tables: nothing is small enough to broadcast, and partitions are merged to a size
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "30k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
             "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {k: spark.conf.get(k, None) for k in large}
    try:
        for k, v in large.items():
            spark.conf.set(k, v)
        assert sorted(map(repr, hospital_census_by_day_and_status(t).collect())) == want
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_keys_are_dealt_before_they_are_counted(spark, data_dir, capsys):
    from wardline.operators.integrity import unique_violations
    from wardline.sources.tables import Tables

    unique_violations(Tables(spark, f"{data_dir}/sf0.01").treatments, "treatments", "treatment_id").explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")
