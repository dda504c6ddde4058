"""A day's changes: what is listed, stops after each step, and two days in one folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import rows_of
from wardline.plans import daily
from wardline.plans.daily import run_daily_changes
from wardline.plans.operations import latest_audit_entries
from wardline.plans.writes import feed_status
from wardline.sources.tables import Tables

STEPS = ["admit_stays", "apply_status_feed", "post_bill_submissions", "purge_admissions"]


class Stopped(Exception):
    pass


def state(t, out):
    now = t.continued(out)
    return [rows_of(now[name].drop("created_at", "changed_at").collect()) for name in ("admissions", "billing", "audit_log")]


def test_changes_match_the_tables_and_survive_stops(spark, data_dir, tmp_path, monkeypatch):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    changes = run_daily_changes(t, whole)
    listed = {k: [r for r in changes.collect() if (r.table_name, r.operation) == k]
              for k in (("admissions", "INSERT"), ("admissions", "UPDATE"), ("admissions", "DELETE"), ("billing", "INSERT"))}
    assert all(listed.values()) and changes.count() == sum(map(len, listed.values()))
    now = t.continued(whole)

    def ids(table, key, other):
        return {r[0] for r in table.select(key).join(other.select(key), key, "left_anti").collect()}

    assert {r.record_id for r in listed["admissions", "INSERT"]} == ids(now.admissions, "admission_id", t.admissions)
    assert {r.record_id for r in listed["admissions", "DELETE"]} == ids(t.admissions, "admission_id", now.admissions)
    assert {r.record_id for r in listed["billing", "INSERT"]} == ids(now.billing, "bill_id", t.billing)
    old = {r[0]: r[1] for r in t.stays.join(feed_status(t), "admission_id").filter("NOT status <=> feed_status").select("admission_id", "status").collect()}
    new = {r.record_id for r in listed["admissions", "INSERT"]}
    assert {r.record_id for r in listed["admissions", "UPDATE"]} - new == old.keys()
    # every insert and every change from a known status has its row in the log, the others have none
    top = t.audit_log.agg(F.max("log_id")).first()[0]
    logged = {r.log_id: r for r in now.audit_log.filter(F.col("log_id") > top).collect()}
    with_row = [r for r in changes.collect() if r.log_id is not None]
    assert len(with_row) == len(logged) and all(logged[r.log_id].notes == r.notes and logged[r.log_id].record_id == r.record_id for r in with_row)
    assert {r.record_id for r in with_row} == new | {k for k, status in old.items() if status is not None}
    user = spark.sql("SELECT session_user()").first()[0]
    assert {r.changed_by for r in logged.values() if r.operation == "INSERT"} == {user}
    assert latest_audit_entries(now).count() == 10

    for step in STEPS:
        def stop(*args, step=step, **kwargs):
            raise Stopped(step)
        with monkeypatch.context() as patch:
            patch.setattr(daily, step, stop)
            try:
                run_daily_changes(t, stopped)
                raise AssertionError("the step was not run")
            except Stopped:
                pass
    assert rows_of(run_daily_changes(t, stopped).collect()) == rows_of(changes.collect())
    assert rows_of(run_daily_changes(t, stopped).collect()) == rows_of(changes.collect())
    assert state(t, stopped) == state(t, whole)


def test_two_days_are_both_kept(spark, data_dir, tmp_path):
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "out")
    t = Tables(spark, root)
    split = {name: t[name].withColumn("half", F.pmod(F.xxhash64(key), F.lit(2))) for name, key in
             (("admission_requests", "request_id"), ("bill_submissions", "submission_id"), ("status_feed", "admission_id"))}
    days = [Tables(spark, root, {name: df.filter(F.col("half") == half).drop("half") for name, df in split.items()}) for half in (0, 1)]
    lists = [run_daily_changes(day, out) for day in days]
    inserted = [{r.record_id for r in rows.filter("table_name = 'admissions' AND operation = 'INSERT'").collect()} for rows in lists]
    assert all(inserted) and not inserted[0] & inserted[1]
    now = t.continued(out)
    assert inserted[0] | inserted[1] <= {r[0] for r in now.admissions.select("admission_id").collect()}
    bills = [r.record_id for rows in lists for r in rows.filter("table_name = 'billing'").collect()]
    assert len(bills) == len(set(bills)) == now.billing.count() - t.billing.count() > 0
