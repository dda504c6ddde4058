"""Streaming jobs over tables that grow by new files.

Every job reads its source with ``readStream`` (new part files are new rows), keeps its progress in a checkpoint
folder and writes each epoch once, into a folder of its own: an epoch that is replayed after a stop finds its
completed write and leaves it, so no output is lost or repeated. With ``every`` (such as "1 minute") a job
runs at that interval until its query is stopped (``spark.streams.active``); without it, over
the available input. Static tables are opened anew in each epoch. Rows for ``admissions``, ``billing`` and
``audit_log`` are appended where later jobs in the same folder read them (``Tables.continued``).
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from wardline.functions.expressions import is_enum, month_key, timestamp_literal, utc_date
from wardline.operators.audit import audit_rows, insert_note, max_id, status_note
from wardline.operators.mutations import apply_defaults
from wardline.operators.sequence import global_row_numbers
from wardline.operators.storage import read_epochs, read_output, scratch_dir, write_once
from wardline.plans.writes import GUARD_MESSAGE, decide_bills, decide_stays, now_utc, stay_rows
from wardline.sources.schema import BILLING_DEFAULTS
from wardline.sources.tables import Tables, read_stream
from wardline.streaming import state
from wardline.streaming.state import current_status_deltas, status_changes

# the state functions run on executors; ship them by value
cloudpickle.register_pickle_by_value(state)


def run(writer, checkpoint: str, every: str | None = None) -> None:
    """Run a stream writer at the interval ``every`` until it is stopped, or once over everything available."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.option("checkpointLocation", checkpoint).trigger(**trigger).start().awaitTermination()


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """One epoch's rows, written once: a replayed epoch finds its completed write and skips it."""
    write_once(df.withColumn("epoch", F.lit(epoch)), f"{path}/epoch={epoch}")


def _last_epoch(spark: SparkSession, path: str, epoch: int) -> DataFrame | None:
    """The rows of the epoch before ``epoch`` (None before the first); no other folder is listed."""
    return read_output(spark, f"{path}/epoch={epoch - 1}") if epoch else None


def _high_water(spark: SparkSession, path: str, epoch: int, start: int) -> int:
    """The largest id given out before ``epoch``: ``start`` when the stream was started, or later ones."""
    last = _last_epoch(spark, path, epoch)
    return start if last is None else max(start, int(last.first()["high_water"]))


def _write_high_water(accepted: DataFrame, column: str, base: int, path: str, epoch: int) -> None:
    """One row per epoch: the largest id given out so far."""
    top = accepted.agg(F.coalesce(F.max(column), F.lit(base)).cast("long").alias("high_water"))
    _write_epoch(top, path, epoch)


def _latest_epoch(spark: SparkSession, path: str) -> DataFrame:
    rows = read_epochs(spark, path)
    last = rows.agg(F.max("epoch")).first()[0]
    return rows.filter(F.col("epoch") == last).drop("epoch")


# INSERT audit rows of arriving stays --------------------------------------------------

def _audit_base(spark: SparkSession, root: str, out: str) -> int:
    """What a stream adds to its rows' own ids to get audit ids that nobody else has.

    It is the highest audit id when the stream first started, and is kept with its output. If others have written above
    the stream's own rows since, a new base is taken; so don't let other jobs append to the folder's log while it runs.
    """
    own, top = read_epochs(spark, f"{out}/audit_log_appends"), max_id(Tables(spark, root).continued(out).audit_log, "log_id")
    if own is None or max_id(own, "log_id") < top:
        write_once(spark.createDataFrame([(top,)], "base long"), f"{out}/audit_id_base", run=str(top))
    return read_output(spark, f"{out}/audit_id_base").first()["base"]


def stream_audit_insert(spark: SparkSession, root: str, out: str, run_user: str = "audit_job",
                        max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """INSERT audit rows for stays as they arrive; each admission id once, ever.

    The de-duplication state holds every admission id seen.
    """
    base = _audit_base(spark, root, out)
    stays = read_stream(spark, root, "admissions", max_files_per_trigger).dropDuplicates(["admission_id"])
    rows = audit_rows(stays.withColumn("log_id", F.lit(base) + F.col("admission_id")), "INSERT", insert_note(),
                      F.lit(run_user), F.current_timestamp())

    def append(batch: DataFrame, epoch: int) -> None:
        _write_epoch(batch, f"{out}/audit_log_appends", epoch)

    run(rows.writeStream.foreachBatch(append), f"{out}/_checkpoint", every)
    return read_epochs(spark, f"{out}/audit_log_appends").drop("epoch")


# UPDATE audit rows from the status feed -------------------------------------------------

CHANGE_SCHEMA = StructType([
    StructField("admission_id", LongType()), StructField("seq", IntegerType()), StructField("event_id", LongType()),
    StructField("old_status", StringType()), StructField("new_status", StringType()),
    StructField("changed_by", StringType()), StructField("changed_at", TimestampType())])
LAST_STATUS_STATE = StructType([
    StructField("admission_id", ArrayType(LongType())), StructField("seq", ArrayType(IntegerType())),
    StructField("status", ArrayType(StringType()))])


def _by_block(feed: DataFrame) -> GroupedData:
    """Versions grouped by blocks of up to a thousand stays, so that state functions run once per block, not per stay."""
    return (feed.filter(F.col("admission_id").isNotNull()).withColumn("received_at", F.unix_micros("received_at"))
            .withColumn("block", F.expr("admission_id div 1000")).groupBy("block"))


def stream_audit_status(spark: SparkSession, root: str, out: str,
                        max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """UPDATE audit rows from the status feed; stays unknown to admissions emit nothing."""
    base = _audit_base(spark, root, out)
    feed = (read_stream(spark, root, "status_feed", max_files_per_trigger)
            .filter(F.col("status").isNotNull())
            .select("admission_id", "seq", "event_id", "status", "changed_by", "changed_at", "received_at"))
    changes = _by_block(feed).applyInPandasWithState(
        status_changes, CHANGE_SCHEMA, LAST_STATUS_STATE, "append", GroupStateTimeout.NoTimeout)

    def append(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        # the stays of this batch, their repeats removed after the semi-join
        stays = (Tables(spark, root)["admissions"].join(batch.select("admission_id"), "admission_id", "left_semi")
                 .dropDuplicates(["admission_id"]).select("admission_id", "patient_id", "medical_condition"))
        rows = batch.join(stays, "admission_id").select(
            (F.lit(base) + F.col("event_id")).alias("log_id"), F.lit("Admissions").alias("table_name"),
            F.lit("UPDATE").alias("operation"), F.col("admission_id").alias("record_id"),
            "changed_by", "changed_at", status_note().alias("notes"), "seq")
        _write_epoch(rows, f"{out}/audit_log_appends", epoch)
        batch.unpersist()

    run(changes.writeStream.foreachBatch(append), f"{out}/_checkpoint", every)
    return read_epochs(spark, f"{out}/audit_log_appends").drop("epoch")


# Live monthly admissions ------------------------------------------------------------------

def stream_monthly_admissions(spark: SparkSession, root: str, out: str,
                              max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Monthly admission counts kept live; late rows update their month, repeats count once.

    Months are few, so each epoch writes the whole (complete-mode) table; the
    latest epoch is the current answer.
    """
    stays = read_stream(spark, root, "admissions", max_files_per_trigger).dropDuplicates(["admission_id"])
    months = stays.groupBy(month_key("admission_date").alias("adm_month")).agg(
        F.count(F.lit(1)).alias("total_admissions"),
        F.count_if(is_enum("admission_type", "Emergency")).alias("emergency_count"))

    def publish(batch: DataFrame, epoch: int) -> None:
        _write_epoch(batch, f"{out}/months", epoch)

    run(months.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/_checkpoint", every)
    return _latest_epoch(spark, f"{out}/months")


# Live census per hospital and status ------------------------------------------------------

CENSUS_DELTA = StructType([StructField("admission_id", LongType()), StructField("status", StringType()),
                           StructField("delta", LongType())])
CURRENT_STATE = StructType([
    StructField("admission_id", ArrayType(LongType())), StructField("seq", ArrayType(IntegerType())),
    StructField("received_at", ArrayType(LongType())), StructField("event_id", ArrayType(LongType())),
    StructField("status", ArrayType(StringType()))])


def stream_hospital_census(spark: SparkSession, root: str, out: str,
                           max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Stays per hospital and current status, updated as feed versions arrive."""
    feed = (read_stream(spark, root, "status_feed", max_files_per_trigger).filter(F.col("status").isNotNull())
            .select("admission_id", "seq", "received_at", "event_id", "status"))
    deltas = _by_block(feed).applyInPandasWithState(
        current_status_deltas, CENSUS_DELTA, CURRENT_STATE, "append", GroupStateTimeout.NoTimeout)
    path = f"{out}/census"

    def publish(batch: DataFrame, epoch: int) -> None:
        stays = Tables(spark, root).stays.select("admission_id", "hospital_id")
        change = batch.join(stays, "admission_id").groupBy("hospital_id", "status").agg(F.sum("delta").alias("stays"))
        last = _last_epoch(spark, path, epoch)
        if last is not None:
            change = change.unionByName(last.select(change.columns))
        counts = change.groupBy("hospital_id", "status").agg(F.sum("stays").alias("stays"))
        _write_epoch(counts.filter(F.col("stays") != 0), path, epoch)

    run(deltas.writeStream.foreachBatch(publish), f"{out}/_checkpoint", every)
    return _latest_epoch(spark, path).filter(F.col("stays") > 0).select(
        "hospital_id", "status", F.col("stays").cast("long"))


# Discharged stays waiting for a bill --------------------------------------------------------

def stream_discharge_to_bill(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None,
                             every: str | None = None) -> DataFrame:
    """Follow every stay's current status and first submitted bill, from both feeds in any order.

    Both feeds form one stream with one aggregate per stay, kept without time limit: the highest version wins and the
    earliest submission counts, whatever comes first. Each epoch writes the stays it changed; ``waiting_for_bill``
    reads them at any time, also while the stream runs.
    """
    feed = (read_stream(spark, root, "status_feed", max_files_per_trigger).filter(F.col("status").isNotNull())
            .select("admission_id", F.struct("seq", "received_at", "event_id").alias("version"),
                    F.struct("status", "changed_at").alias("now")))
    bills = read_stream(spark, root, "bill_submissions", max_files_per_trigger).select("admission_id", "submitted_at")
    stays = feed.unionByName(bills, allowMissingColumns=True).groupBy("admission_id").agg(
        F.max_by("now", "version").alias("now"), F.min("submitted_at").alias("submitted_at"))

    def publish(batch: DataFrame, epoch: int) -> None:
        _write_epoch(batch.select("admission_id", "now.*", "submitted_at"), f"{out}/stays", epoch)

    run(stays.writeStream.outputMode("update").foreachBatch(publish), f"{out}/_checkpoint", every)
    return waiting_for_bill(spark, root, out)


def waiting_for_bill(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Discharged stays without a row in billing as it is now, with their first submission if one has come."""
    changes = read_epochs(spark, f"{out}/stays")
    latest = changes.groupBy("admission_id").agg(F.max_by(F.struct("status", "changed_at", "submitted_at"), "epoch").alias("s"))
    return (latest.select("admission_id", "s.*").filter(is_enum("status", "Discharged"))
            .join(Tables(spark, root).billing.select("admission_id"), "admission_id", "left_anti")
            .select("admission_id", F.col("changed_at").alias("discharged_at"), "submitted_at",
                    F.datediff(utc_date("submitted_at"), utc_date("changed_at")).alias("days_to_bill")))


# Guarded inserts ----------------------------------------------------------------------------

def stream_billing_guard(spark: SparkSession, root: str, out: str,
                         max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Screen incoming bills with the insert rules and the treatment-cost guard as they arrive.

    An epoch sees the stays billed by the table and by every earlier epoch's
    accepted bills; its own bills get ids above the highest id given so far.
    """
    start = max_id(Tables(spark, root).billing, "bill_id")
    decisions = f"{out}/decisions"

    def screen(batch: DataFrame, epoch: int) -> None:
        t = Tables(spark, root)
        prev = read_epochs(spark, decisions, before=epoch)
        billed = t.billing.select("admission_id")
        base = _high_water(spark, f"{out}/high_water", epoch, start)
        if prev is not None:
            # only the accepted stays among this batch's stays are read (pruned, semi-joined)
            billed = billed.unionByName(prev.filter(F.col("status") == "accepted").select("admission_id"))
        decided = decide_bills(t, batch, billed)
        ranked, _ = global_row_numbers(decided.filter(F.col("status") == "accepted"),
                                       [("submitted_at", False), ("submission_id", False)])
        accepted = ranked.withColumn("bill_id", F.lit(base) + F.col("_rn")).drop("_rn")
        rejected = decided.filter(F.col("status") == "rejected").withColumn("bill_id", F.lit(None).cast("long"))
        _write_epoch(apply_defaults(accepted, "billing", BILLING_DEFAULTS), f"{out}/billing_appends", epoch)
        _write_epoch(rejected.withColumn("message", F.when(F.col("reason") == "guard", GUARD_MESSAGE)),
                     f"{out}/quarantine", epoch)
        _write_epoch(accepted.unionByName(rejected).select("submission_id", "admission_id", "bill_id", "status",
                                                           "reason"), decisions, epoch)
        _write_high_water(accepted, "bill_id", base, f"{out}/high_water", epoch)

    subs = read_stream(spark, root, "bill_submissions", max_files_per_trigger)
    run(subs.writeStream.foreachBatch(screen), f"{out}/_checkpoint", every)
    return read_epochs(spark, decisions).drop("epoch")


def stream_admit_stays(spark: SparkSession, root: str, out: str, run_user: str = "audit_job",
                       max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Admit requested stays as requests arrive, with INSERT audit rows for accepted ones."""
    start = max_id(Tables(spark, root)["admissions"], "admission_id")
    log_base = _audit_base(spark, root, out)
    decisions = f"{out}/decisions"

    def admit(batch: DataFrame, epoch: int) -> None:
        base = _high_water(spark, f"{out}/high_water", epoch, start)
        decided = decide_stays(Tables(spark, root), batch)
        ranked, _ = global_row_numbers(decided.filter(F.col("status") == "accepted"),
                                       [("requested_at", False), ("request_id", False)])
        accepted = ranked.withColumn("admission_id", F.lit(base) + F.col("_rn")).drop("_rn")
        rejected = decided.filter(F.col("status") == "rejected").withColumn("admission_id", F.lit(None).cast("long"))
        stays = stay_rows(accepted, timestamp_literal(now_utc()))
        _write_epoch(stays, f"{out}/admissions_appends", epoch)
        audit = audit_rows(stays.withColumn("log_id", F.lit(log_base) + F.col("admission_id")),
                           "INSERT", insert_note(), F.lit(run_user), F.col("created_at"))
        _write_epoch(audit, f"{out}/audit_log_appends", epoch)
        _write_epoch(rejected, f"{out}/quarantine", epoch)
        _write_epoch(accepted.unionByName(rejected, allowMissingColumns=True)
                     .select("request_id", "admission_id", "status", "reason"), decisions, epoch)
        _write_high_water(accepted, "admission_id", base, f"{out}/high_water", epoch)

    reqs = read_stream(spark, root, "admission_requests", max_files_per_trigger)
    run(reqs.writeStream.foreachBatch(admit), f"{out}/_checkpoint", every)
    return read_epochs(spark, decisions).drop("epoch")


# Jobs over the tables under one root folder, writing to a new folder per run.

def stream_audit_insert_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_audit_insert(spark, root, scratch_dir(spark, "stream-audit-insert"))


def stream_audit_status_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_audit_status(spark, root, scratch_dir(spark, "stream-audit-status"))


def stream_billing_guard_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_billing_guard(spark, root, scratch_dir(spark, "stream-billing-guard"))


def stream_hospital_census_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_hospital_census(spark, root, scratch_dir(spark, "stream-census"))


def stream_monthly_admissions_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_monthly_admissions(spark, root, scratch_dir(spark, "stream-months"))


def stream_discharge_to_bill_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_discharge_to_bill(spark, root, scratch_dir(spark, "stream-discharge"))


def stream_admit_stays_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_admit_stays(spark, root, scratch_dir(spark, "stream-admit"))


# Reference SQL (DuckDB) for the streams whose final result is fixed by their input.

STREAM_AUDIT_STATUS_SQL = """
WITH f AS (SELECT * FROM (SELECT DISTINCT * FROM status_feed) WHERE status IS NOT NULL),
m AS (SELECT *, max(seq) OVER (PARTITION BY admission_id ORDER BY received_at, event_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM f),
k AS (SELECT *, lag(status) OVER (PARTITION BY admission_id ORDER BY received_at, event_id) AS old_status
      FROM m WHERE seen IS NULL OR seq > seen)
SELECT (SELECT coalesce(max(log_id), 0) FROM audit_log) + k.event_id AS log_id, 'Admissions' AS table_name,
       'UPDATE' AS operation, k.admission_id AS record_id, k.changed_by, k.changed_at,
       'Status changed from "' || k.old_status || '" to "' || k.status || '" for Patient ID ' || s.patient_id
         || ' | Condition: ' || s.medical_condition AS notes, k.seq
FROM k JOIN (SELECT DISTINCT * FROM admissions) s ON s.admission_id = k.admission_id
WHERE k.old_status IS NOT NULL AND k.status <> k.old_status
"""

STREAM_HOSPITAL_CENSUS_SQL = """
WITH c AS (SELECT admission_id, arg_max(status, struct_pack(s := seq, r := received_at, e := event_id)) AS status
           FROM (SELECT DISTINCT * FROM status_feed) WHERE status IS NOT NULL GROUP BY 1)
SELECT s.hospital_id, c.status, count(*) AS stays
FROM c JOIN (SELECT DISTINCT admission_id, hospital_id FROM admissions) s ON s.admission_id = c.admission_id
GROUP BY 1, 2
"""

STREAM_MONTHLY_ADMISSIONS_SQL = """
SELECT strftime(admission_date, '%Y-%m') AS adm_month, count(DISTINCT admission_id) AS total_admissions,
       count(DISTINCT admission_id) FILTER (WHERE lower(rtrim(admission_type)) = 'emergency') AS emergency_count
FROM admissions GROUP BY 1
"""

STREAM_DISCHARGE_TO_BILL_SQL = """
WITH c AS (SELECT admission_id, arg_max(struct_pack(st := status, at := changed_at),
                                        struct_pack(s := seq, r := received_at, e := event_id)) AS v
           FROM status_feed WHERE status IS NOT NULL GROUP BY 1),
b AS (SELECT admission_id, min(submitted_at) AS submitted_at FROM bill_submissions GROUP BY 1)
SELECT c.admission_id, c.v.at AS discharged_at, b.submitted_at,
       CAST(CAST(b.submitted_at AS DATE) - CAST(c.v.at AS DATE) AS INT) AS days_to_bill
FROM c LEFT JOIN b ON b.admission_id = c.admission_id
WHERE lower(rtrim(c.v.st)) = 'discharged' AND c.admission_id NOT IN (SELECT admission_id FROM billing)
"""

REFERENCE_SQL = {"stream_discharge_to_bill": STREAM_DISCHARGE_TO_BILL_SQL, "stream_audit_status": STREAM_AUDIT_STATUS_SQL, "stream_hospital_census": STREAM_HOSPITAL_CENSUS_SQL,
                 "stream_monthly_admissions": STREAM_MONTHLY_ADMISSIONS_SQL}
