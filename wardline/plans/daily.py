"""One day's changes as one job: requested stays, the status feed, submitted bills and the purge of old stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.mutations import purge_admissions
from wardline.operators.storage import completed_runs, named_run, read_run, scratch_dir, write_once
from wardline.plans.writes import admit_stays, apply_status_feed, feed_status, now_utc, post_bill_submissions
from wardline.sources.tables import Tables

FEEDS = ["admission_requests", "status_feed", "bill_submissions"]


def run_daily_changes(t: Tables, out: str, day: str | None = None, cutoff: str = "2019-04-01") -> DataFrame:
    """Run the day's four jobs on the tables under ``out`` and list every change with its audit row.

    Each job works on what the one before it left. The list is written last and marks the day as done. A day that was
    stopped is taken up where it stood: jobs that had finished aren't run again, and all rows keep the first run's time. Days are told
    apart by their feeds, or by ``day``. Finish a stopped day before you begin the next.
    """
    spark = t.spark
    marks = [named_run(spark, out, name, f"{day}-{name}" if day else None, t[name]).rsplit(".", 2)[1:] for name in FEEDS]
    run = f"daily_changes.{day or ''}.{'.'.join(f'{int(rows):x}.{mark}' for rows, mark in marks)}"
    if any(by == run for _, _, by, _ in completed_runs(spark, f"{out}/daily_changes/attempt-*")):
        return read_run(spark, f"{out}/daily_changes", run)
    write_once(spark.createDataFrame([(now_utc(),)], "run_at string"), f"{out}/daily_starts", run=run)
    run_at = read_run(spark, f"{out}/daily_starts", run).first()["run_at"]

    def of(job: str) -> str:
        return f"{run}-{job}"

    admit_stays(t, out=out, run_at=run_at, run_user=None, run=of("admit"))
    apply_status_feed(t, out=out, run=of("status"))
    bills = post_bill_submissions(t, out=out, run=of("bills"))
    purged = purge_admissions(t, cutoff, out=out, run=of("purge"))

    def audited(job: str) -> DataFrame:
        return read_run(spark, f"{out}/audit_log_appends", of(job)).select("record_id", "log_id", "notes")

    before = read_run(spark, f"{out}/admissions", of("admit")).dropDuplicates(["admission_id"]).select("admission_id", "status")
    updated = (before.join(feed_status(t), "admission_id").filter(~F.col("status").eqNullSafe(F.col("feed_status")))
               .select(F.col("admission_id").alias("record_id")).join(audited("status"), "record_id", "left"))
    changes = [("admissions", "INSERT", audited("admit")), ("admissions", "UPDATE", updated),
               ("admissions", "DELETE", purged.filter("outcome = 'deleted'").select(F.col("admission_id").alias("record_id"))),
               ("billing", "INSERT", bills.filter("status = 'accepted'").select(F.col("bill_id").alias("record_id")))]
    listed = spark.createDataFrame([], "table_name string, operation string, record_id long, log_id long, notes string")
    for table, operation, rows in changes:
        listed = listed.unionByName(rows.withColumns({"table_name": F.lit(table), "operation": F.lit(operation)}), allowMissingColumns=True)
    write_once(listed, f"{out}/daily_changes", run=run)
    return read_run(spark, f"{out}/daily_changes", run)


def run_daily_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return run_daily_changes(Tables(spark, root), scratch_dir(spark, "daily-changes"))
