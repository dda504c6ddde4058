"""Write jobs: accounting, reruns, layouts, and approximate estimates within their stated error."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wardline.operators.mutations import RekeyConflict, rekey_hospitals
from wardline.operators.storage import committed_attempts, read_output
from wardline.plans.loading import load_hospital_network
from wardline.plans.operations import approx_bill_quantiles_by_condition, approx_unique_patients_by_hospital
from wardline.plans.writes import write_clustered_tables
from wardline.sources.schema import CORE_TABLES, SCHEMAS
from wardline.sources.tables import Tables


def test_load_accounts_for_every_row_and_reruns_identically(spark, data_dir, tmp_path):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    out = str(tmp_path / "load")
    first = {r.table_name: r for r in load_hospital_network(t, out).collect()}
    for r in first.values():
        assert r.rows_read == r.rows_repeated + r.rows_rejected + r.rows_accepted
    assert first["admissions"].rows_repeated > 0 and first["admissions"].rows_rejected > 0
    again = {r.table_name: r for r in load_hospital_network(Tables(spark, t.root), out).collect()}
    assert again == first
    # every accepted child points at an accepted parent
    stays = read_output(spark, f"{out}/admissions")
    pats = read_output(spark, f"{out}/patients")
    assert stays.join(pats, "patient_id", "left_anti").count() == 0
    # accepted enums are stored in their listed spelling
    types = {r[0] for r in stays.select("admission_type").distinct().collect()}
    assert types <= {"Emergency", "Elective", "Urgent"}


def test_clustered_tables_keep_rows_and_values(spark, data_dir, tmp_path):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    out = str(tmp_path / "clustered")
    counts = dict(write_clustered_tables(t, out).collect())
    for name in ("admissions", "billing", "treatments", "patients"):
        written = read_output(spark, f"{out}/{name}").select(*SCHEMAS[name].fieldNames())
        assert counts[name] == t[name].count()
        assert written.exceptAll(t[name]).count() == 0 and t[name].exceptAll(written).count() == 0
    folder = committed_attempts(spark, f"{out}/admissions/attempt-*")[0]
    years = [p for p in os.listdir(folder.replace("file:", "")) if p.startswith("admission_year=")]
    assert len(years) >= 5


def test_rekey_refuses_an_existing_id(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    with pytest.raises(RekeyConflict):
        rekey_hospitals(t, {7: 12})


def test_approx_unique_patients_within_five_percent(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    est = approx_unique_patients_by_hospital(t)
    exact = t.admissions.groupBy("hospital_id", F.date_format("admission_date", "yyyy-MM").alias("month")) \
        .agg(F.count_distinct("patient_id").alias("n"))
    joined = exact.join(est, ["hospital_id", "month"], "full")
    assert joined.filter(F.col("n").isNull() | F.col("est_patients").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("est_patients") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_approx_quantiles_within_one_percent_rank(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    got = {r.medical_condition: r for r in approx_bill_quantiles_by_condition(t).collect()}
    bills = t.billing.join(t.stays.select("admission_id", "medical_condition"), "admission_id")
    groups: dict = {}
    for r in bills.select("medical_condition", "total_amount").collect():
        groups.setdefault(r[0], []).append(r[1])

    def v(values, p):
        k = max(1, -(-len(values) * p // 1))
        return sorted(values)[int(k) - 1]

    for cond, values in groups.items():
        g = got[cond]
        assert g.bills == len(values)
        for q, est in ((0.5, g.p50), (0.9, g.p90)):
            assert v(values, q - 0.01) <= est <= v(values, min(q + 0.01, 1.0))


def test_admitted_stays_take_defaults(spark, data_dir, tmp_path):
    from wardline.plans.writes import admit_stays

    t = Tables(spark, os.path.join(data_dir, "odd"))
    out = str(tmp_path / "admit")
    decisions = admit_stays(t, out=out, run_at="2025-01-01 00:00:00")
    accepted = decisions.filter("status = 'accepted'").select("admission_id")
    new = read_output(spark, f"{out}/admissions").join(accepted, "admission_id", "left_semi")
    assert new.count() == accepted.count() > 0
    row_values = {(r.status, r.discharge_date) for r in new.select("status", "discharge_date").distinct().collect()}
    assert row_values == {("Admitted", None)}
    assert {r[0] for r in new.select("admission_type").distinct().collect()} <= {"Emergency", "Elective", "Urgent"}
    audit = read_output(spark, f"{out}/audit_log_appends").join(accepted.withColumnRenamed("admission_id", "record_id"),
                                                        "record_id", "left_semi")
    assert audit.count() == accepted.count() and audit.select("log_id").distinct().count() == accepted.count()


def test_update_and_delete_leave_null_predicates_alone(spark, tmp_path):
    from pyspark.sql import functions as F

    from wardline.operators.mutations import delete_rows, update_rows
    from wardline.sources.tables import create_tables, read_table

    # made-up rows: a NULL status makes the predicate unknown
    df = spark.createDataFrame([(1, "Admitted"), (2, None), (3, "Critical")], "admission_id long, status string")
    new, changes = update_rows(df, F.col("status") == "Admitted", {"status": F.lit("Discharged")})
    assert sorted(new.collect()) == [(1, "Discharged"), (2, None), (3, "Critical")]
    assert [tuple(r) for r in changes.collect()] == [(1, "Admitted", "Discharged")]
    assert sorted(r[0] for r in delete_rows(df, F.col("status") != "Critical").collect()) == [2, 3]
    create_tables(spark, str(tmp_path), ["billing"])
    assert read_table(spark, str(tmp_path), "billing").count() == 0


def test_write_once_keeps_and_ignores_a_stopped_attempt(spark, tmp_path):
    from wardline.operators.storage import write_once

    path = str(tmp_path / "table")
    stopped = f"{path}/attempt-0000000000000-stopped"
    spark.range(5).write.parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))  # a write that never finished
    first = write_once(spark.range(3), path)
    again = write_once(spark.range(100), path)  # a rerun finds the completed write
    assert first.rsplit("/", 1)[1] == again.rsplit("/", 1)[1] and read_output(spark, path).count() == 3
    assert os.path.exists(stopped) and len(os.listdir(path)) == 2


def test_purge_keeps_every_other_row(spark, data_dir, tmp_path):
    from wardline.operators.mutations import purge_admissions

    t = Tables(spark, os.path.join(data_dir, "odd"))
    out = str(tmp_path / "purge")
    result = purge_admissions(t, out=out)
    deleted = result.filter("outcome = 'deleted'").select("admission_id")
    kept = read_output(spark, f"{out}/admissions")
    assert kept.join(deleted, "admission_id", "left_semi").count() == 0
    assert kept.count() == t.admissions.join(deleted, "admission_id", "left_anti").count()


def test_jobs_sharing_a_folder_build_on_each_other(spark, data_dir, tmp_path):
    from wardline.operators.mutations import purge_admissions
    from wardline.plans.operations import latest_audit_entries
    from wardline.plans.writes import admit_stays, apply_status_feed, feed_status

    t, out = Tables(spark, os.path.join(data_dir, "odd")), str(tmp_path / "shared")

    def state():
        now = t.continued(out)
        return now, now.admissions.count(), now.audit_log.count(), now.audit_log.agg(F.max("log_id")).first()[0]

    def run_all():
        admitted = admit_stays(t, out=out, run_at="2030-01-01 00:00:00").filter("status = 'accepted'").select("admission_id")
        apply_status_feed(t, out=out)
        return admitted, purge_admissions(t, out=out).filter("outcome = 'deleted'").select("admission_id")

    admitted, deleted = run_all()
    now, *first = state()
    assert admitted.count() > 0 and deleted.count() > 0
    assert now.admissions.join(admitted, "admission_id", "left_semi").count() == admitted.count()
    assert now.admissions.join(deleted, "admission_id", "left_semi").count() == 0
    assert now.admissions.join(feed_status(t), "admission_id").filter("NOT status <=> feed_status").count() == 0
    appended = now.audit_log.filter(F.col("log_id") > t.audit_log.agg(F.max("log_id")).first()[0])
    assert appended.count() == appended.select("log_id").distinct().count() > admitted.count()
    assert {r.changed_at.year for r in latest_audit_entries(now).collect()} == {2030}
    run_all()
    assert state()[1:] == tuple(first)
