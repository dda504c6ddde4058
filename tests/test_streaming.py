"""Streams equal their batch twins, also when stopped and restarted from the checkpoint."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from wardline.plans.writes import audit_admission_insert, post_bill_submissions
from wardline.plans.reports import admission_trends
from wardline.sources.tables import Tables, read_table
from wardline.streaming.jobs import stream_audit_insert, stream_billing_guard, stream_monthly_admissions

STATIC = ["hospitals", "departments", "insurance_providers", "doctors", "patients", "treatments", "billing", "audit_log"]


def split_root(spark, src: str, dst: str, stream_table: str, order: str, parts: int = 3) -> list:
    """Copy the static tables and write the streamed table as ordered parts, returned unwritten."""
    for name in STATIC + ["admissions", "status_feed", "bill_submissions", "admission_requests"]:
        if name != stream_table:
            shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    df = read_table(spark, src, stream_table)
    ranked = df.withColumn("_b", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order)))
    return [ranked.filter(F.col("_b") == i + 1).drop("_b") for i in range(parts)]


def add_part(df, root: str, table: str, i: int) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{root}/_stage{i}")
    part = [f for f in os.listdir(f"{root}/_stage{i}") if f.endswith(".parquet")][0]
    os.makedirs(f"{root}/{table}.parquet", exist_ok=True)
    shutil.move(f"{root}/_stage{i}/{part}", f"{root}/{table}.parquet/part-{i:03d}.parquet")


@pytest.fixture
def root(tmp_path):
    d = tmp_path / "tables"
    d.mkdir()
    return str(d)


def test_audit_insert_stream_restart(spark, data_dir, root, tmp_path):
    src = os.path.join(data_dir, "odd")
    parts = split_root(spark, src, root, "admissions", "admission_id")
    out = str(tmp_path / "out")
    add_part(parts[0], root, "admissions", 0)
    stream_audit_insert(spark, root, out)
    for i, p in enumerate(parts[1:], 1):
        add_part(p, root, "admissions", i)
    add_part(parts[0], root, "admissions", 9)  # the first rows arrive again: no new audit rows
    got = stream_audit_insert(spark, root, out)
    want = audit_admission_insert(Tables(spark, src))
    assert got.count() == got.select("record_id").distinct().count() == want.count()
    pick = ["record_id", "notes"]
    assert sorted(got.select(pick).collect()) == sorted(want.select(pick).collect())


def test_monthly_admissions_stream_restart(spark, data_dir, root, tmp_path):
    src = os.path.join(data_dir, "odd")
    parts = split_root(spark, src, root, "admissions", "created_at")
    out = str(tmp_path / "out")
    add_part(parts[0], root, "admissions", 0)
    stream_monthly_admissions(spark, root, out)
    for i, p in enumerate(parts[1:], 1):
        add_part(p, root, "admissions", i)
    got = stream_monthly_admissions(spark, root, out)
    want = admission_trends(Tables(spark, src)).select("adm_month", "total_admissions", "emergency_count")
    assert sorted(got.collect()) == sorted(want.collect())


def test_billing_guard_stream_matches_batch(spark, data_dir, root, tmp_path):
    src = os.path.join(data_dir, "odd")
    parts = split_root(spark, src, root, "bill_submissions", "submitted_at")
    out = str(tmp_path / "out")
    add_part(parts[0], root, "bill_submissions", 0)
    stream_billing_guard(spark, root, out)
    for i, p in enumerate(parts[1:], 1):
        add_part(p, root, "bill_submissions", i)
    got = stream_billing_guard(spark, root, out)
    want = post_bill_submissions(Tables(spark, src))
    pick = ["submission_id", "status", "reason"]
    assert sorted(got.select(pick).collect()) == sorted(want.select(pick).collect())
    ids = [r[0] for r in got.filter("status = 'accepted'").select("bill_id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > Tables(spark, src).billing.agg(F.max("bill_id")).first()[0]


def test_discharges_follow_bills_in_a_running_stream(spark, data_dir, root, tmp_path):
    import threading
    import time

    import duckdb

    from conftest import rows_of
    from wardline.streaming.jobs import STREAM_DISCHARGE_TO_BILL_SQL, stream_discharge_to_bill, waiting_for_bill

    src, out = os.path.join(data_dir, "odd"), str(tmp_path / "out")
    feed = split_root(spark, src, root, "status_feed", "received_at")
    for part, df in zip((2, 0), (feed[2], feed[0]), strict=True):  # newest versions first
        add_part(df, root, "status_feed", part)
    bills = read_table(spark, src, "bill_submissions")
    os.remove(f"{root}/bill_submissions.parquet")
    os.mkdir(f"{root}/bill_submissions.parquet")
    os.mkdir(f"{root}/billing")
    shutil.move(f"{root}/billing.parquet", f"{root}/billing/part-0.parquet")
    os.rename(f"{root}/billing", f"{root}/billing.parquet")

    def expected():
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name in ("status_feed", "billing"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet/*.parquet')")
        new = os.listdir(f"{root}/bill_submissions.parquet")
        source = f"{root}/bill_submissions.parquet/*.parquet" if new else f"{src}/bill_submissions.parquet"
        con.execute(f"CREATE VIEW bill_submissions AS SELECT * FROM read_parquet('{source}') WHERE {bool(new)}")
        return rows_of(con.sql(STREAM_DISCHARGE_TO_BILL_SQL).fetchall())

    def settles(want):
        end = time.time() + 120
        while time.time() < end:
            try:
                if rows_of(waiting_for_bill(spark, root, out).collect()) == want:
                    return True
            except Exception:  # nothing written yet
                pass
            time.sleep(1)
        return False

    job = threading.Thread(target=stream_discharge_to_bill, args=(spark, root, out), kwargs={"every": "1 second"})
    job.start()
    waiting = expected()
    assert waiting and all(r[2] is None for r in waiting) and settles(waiting)
    add_part(bills, root, "bill_submissions", 5)
    billed = expected()
    assert billed != waiting and settles(billed)
    # a bill that enters billing while the stream runs takes its stay off the list
    one = read_table(spark, src, "billing").limit(1).withColumns(
        {"admission_id": F.lit(billed[0][0]), "bill_id": F.lit(10**9).cast("long")})
    add_part(one, root, "billing", 7)
    assert settles(billed[1:])
    for query in spark.streams.active:
        query.stop()
    job.join()
    add_part(feed[1], root, "status_feed", 1)
    assert rows_of(stream_discharge_to_bill(spark, root, out).collect()) == expected()


def test_streamed_audit_rows_reach_the_log(spark, data_dir, root, tmp_path):
    from wardline.plans.writes import audit_status_change
    from wardline.streaming.jobs import stream_audit_status

    src, out = os.path.join(data_dir, "odd"), str(tmp_path / "out")
    first, second = split_root(spark, src, root, "status_feed", "received_at", parts=2)
    add_part(first, root, "status_feed", 0)
    streamed = stream_audit_status(spark, root, out).count()
    t = Tables(spark, root)
    assert t.continued(out).audit_log.count() == t.audit_log.count() + streamed > t.audit_log.count()
    appended = audit_status_change(t, out=out).count()
    add_part(second, root, "status_feed", 1)
    streamed = stream_audit_status(spark, root, out).count()
    log = Tables(spark, root).continued(out).audit_log
    assert log.count() == log.select("log_id").distinct().count() == t.audit_log.count() + streamed + appended


SQL_STREAMS = [("stream_audit_status", "status_feed", "received_at"),
               ("stream_hospital_census", "status_feed", "received_at"),
               ("stream_monthly_admissions", "admissions", "created_at")]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,table,order", SQL_STREAMS, ids=[s[0] for s in SQL_STREAMS])
def test_stream_matches_reference_sql_across_restarts(spark, data_dir, root, tmp_path, folder, name, table, order):
    import duckdb

    from conftest import rows_of
    from wardline.streaming import jobs

    src = os.path.join(data_dir, folder)
    parts = split_root(spark, src, root, table, order, parts=4)
    out = str(tmp_path / "out")
    job = getattr(jobs, name)
    for i, p in enumerate(parts):
        add_part(p, root, table, i)
        got = job(spark, root, out)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{src}/{f}')")
    want = con.sql(jobs.REFERENCE_SQL[name])
    assert rows_of(got.collect()) == rows_of(want.fetchall())


def test_admit_stays_stream_matches_batch(spark, data_dir, root, tmp_path):
    from wardline.plans.writes import admit_stays
    from wardline.streaming.jobs import stream_admit_stays

    src = os.path.join(data_dir, "odd")
    parts = split_root(spark, src, root, "admission_requests", "requested_at")
    out = str(tmp_path / "out")
    for i, p in enumerate(parts):
        add_part(p, root, "admission_requests", i)
        got = stream_admit_stays(spark, root, out)
    want = admit_stays(Tables(spark, src))
    pick = ["request_id", "status", "reason"]
    assert sorted(got.select(pick).collect()) == sorted(want.select(pick).collect())
    accepted = got.filter("status = 'accepted'").orderBy("admission_id").collect()
    ids = [r.admission_id for r in accepted]
    assert len(ids) == len(set(ids)) and min(ids) > Tables(spark, src).admissions.agg(F.max("admission_id")).first()[0]
    from wardline.operators.storage import read_epochs

    appended = read_epochs(spark, f"{out}/admissions_appends")
    assert appended.count() == len(ids) and {r[0] for r in appended.select("status").distinct().collect()} == {"Admitted"}


def test_census_ignores_arrival_order(spark, data_dir, root, tmp_path):
    import duckdb

    from conftest import rows_of
    from wardline.streaming import jobs

    src = os.path.join(data_dir, "odd")
    parts = split_root(spark, src, root, "status_feed", "received_at", parts=3)
    out = str(tmp_path / "out")
    for i, p in enumerate(reversed(parts)):  # newest versions first
        add_part(p, root, "status_feed", i)
        got = jobs.stream_hospital_census(spark, root, out)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("status_feed", "admissions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{src}/{name}.parquet')")
    assert rows_of(got.collect()) == rows_of(con.sql(jobs.REFERENCE_SQL["stream_hospital_census"]).fetchall())


class Remembered:
    """A state store of one block, as the state functions see it."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def versions(*rows):
    """One batch of made-up versions: stay, seq, arrival, event, status."""
    import pandas as pd

    frame = pd.DataFrame(rows, columns=["admission_id", "seq", "received_at", "event_id", "status"])
    return iter([frame.assign(changed_by="ward", changed_at=pd.Timestamp("2024-01-01"))])


ARRIVALS = [
    [(1, 1, 10, 1, "Admitted"), (2, 1, 11, 2, "Admitted"), (2, 3, 12, 3, "Critical"), (2, 2, 13, 4, "Stable")],
    [(1, 2, 20, 2**60 + 1, "Discharged"), (2, 3, 21, 3, "Critical"), (3, 1, 22, 7, "Admitted"), (2, 4, 23, 8, "Critical")]]


def test_one_call_counts_all_stays_of_a_block():
    from wardline.streaming.state import current_status_deltas

    state = Remembered()
    deltas = [sorted(row for f in current_status_deltas((0,), versions(*v), state) for row in f.values.tolist()) for v in ARRIVALS]
    assert deltas == [[[1, "Admitted", 1], [2, "Critical", 1]],
                      [[1, "Admitted", -1], [1, "Discharged", 1], [3, "Admitted", 1]]]


def test_one_call_follows_changes_of_all_stays_of_a_block():
    from wardline.streaming.state import status_changes

    state, pick = Remembered(), ["admission_id", "seq", "event_id", "old_status", "new_status"]
    changes = [[row for f in status_changes((0,), versions(*v), state) for row in f[pick].values.tolist()] for v in ARRIVALS]
    assert changes == [[[2, 3, 3, "Admitted", "Critical"]], [[1, 2, 2**60 + 1, "Admitted", "Discharged"]]]
