"""Write jobs: bill posting with the treatment-cost guard, stay admission, audit
trails, status-feed application, restricted deletes, insurer retirement,
hospital re-keying and clustered table layouts.

Each job returns its per-row decisions or changes as a DataFrame and, when
given an output folder, writes there: new snapshots of the tables it changes
(never over a path being read), and, for the append-only audit log, only the
appended rows (``{out}/audit_log_appends``), so an append never copies the log.
Jobs that share an output folder build on each other: each reads the tables as the
runs before it left them (``Tables.continued``). A run is named for its job, or ``run``, and for the
batch of rows it was given: repeating a batch writes nothing twice, and a new batch is a new run.
Decisions are made set-at-a-time: rules that depend on earlier
rows ("an earlier accepted submission for the same stay") are resolved with
one aggregate per key instead of a row-by-row loop.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import AS_OF
from wardline.functions.expressions import canonical_enum, in_domain, timestamp_literal
from wardline.functions.sqltext import FEED, STAYS, TREATS
from wardline.operators.audit import audit_rows, ids_above, insert_note, max_id, number_after, status_note
from wardline.operators.mutations import (
    apply_defaults, purge_admissions, rekey_hospitals, restricted_parents, retire_insurers,
)
from wardline.operators.storage import named_run, read_output, scratch_dir, write_once
from wardline.sources.schema import ADMISSION_DEFAULTS, BILLING_DEFAULTS, ENUMS, FOREIGN_KEYS, SCHEMAS
from wardline.sources.tables import Tables

GUARD_MESSAGE = "Error: Billing total cannot be less than sum of treatment costs."


def keys_present(table: DataFrame, key: str, wanted: DataFrame, flag: str) -> DataFrame:
    """The values of ``key`` in ``wanted`` that ``table`` holds, with a true ``flag`` column.

    ``table`` is first reduced to the wanted keys with a left-semi join, so a small
    batch checks a large table without shuffling it (the batch's keys are broadcast
    when adaptive execution measures them small).
    """
    ids = wanted.select(key).filter(F.col(key).isNotNull()).distinct()
    return table.select(key).join(ids, key, "left_semi").distinct().withColumn(flag, F.lit(True))


def stay_treatment_totals(t: Tables, stays: DataFrame) -> DataFrame:
    """Sum of distinct treatment costs of the given stays.

    Only those stays' treatments are read past the semi-join, and their exact
    repeats are removed after it (a repeat shares its stay), so the whole
    treatments table is never shuffled for a small batch.
    """
    ids = stays.select("admission_id").filter(F.col("admission_id").isNotNull()).distinct()
    mine = t["treatments"].join(ids, "admission_id", "left_semi").dropDuplicates(["treatment_id"])
    return mine.groupBy("admission_id").agg(F.sum("treatment_cost").alias("_tt"))


def apply_bill_defaults(t: Tables) -> DataFrame:
    """Incoming bills shaped as billing rows: omitted columns take the billing defaults."""
    subs = t.bill_submissions
    columns = [f for f in SCHEMAS["billing"].fields if f.name != "bill_id"]
    return subs.select("submission_id", *[
        (F.col(f.name).cast(f.dataType) if f.name in subs.columns
         else F.lit(BILLING_DEFAULTS.get(f.name)).cast(f.dataType)).alias(f.name) for f in columns])


def assign_bill_ids(t: Tables) -> DataFrame:
    """New bill ids above the billing high-water mark, in submission order."""
    base = max_id(t.billing, "bill_id")
    return number_after(t.bill_submissions.select("submission_id", "submitted_at"), base,
                        [("submitted_at", False)], ["submission_id"], "bill_id").select("submission_id", "bill_id")


def guard_billing_floor(t: Tables) -> DataFrame:
    """Each incoming bill against its stay's treatment total: passes unless strictly below it."""
    subs = t.bill_submissions
    totals = stay_treatment_totals(t, subs)
    df = subs.join(totals, "admission_id", "left").withColumn(
        "treatment_total", F.coalesce("_tt", F.lit(0)).cast("decimal(22,2)"))
    return df.select("submission_id", "admission_id", "total_amount", "treatment_total",
                     F.coalesce(~(F.col("total_amount") < F.col("treatment_total")), F.lit(True)).alias("passed"))


def check_bills(t: Tables, subs: DataFrame, existing_admissions: DataFrame) -> DataFrame:
    """Submissions with flags for the insert rules that don't depend on each other: ``_not_null``, ``_foreign_key``,
    ``_free`` (the stay has no bill yet) and ``_guard``."""
    totals = stay_treatment_totals(t, subs)
    stays = keys_present(t["admissions"], "admission_id", subs, "_stay")
    insurers = t.dim("insurance_providers").select("provider_id").withColumn("_ins", F.lit(True))
    billed = keys_present(existing_admissions, "admission_id", subs, "_billed")
    df = (subs.join(totals, "admission_id", "left").join(stays, "admission_id", "left")
          .join(billed, "admission_id", "left").join(insurers, "provider_id", "left"))
    return df.select(
        *subs.columns, F.col("total_amount").isNotNull().alias("_not_null"),
        (F.col("_stay").isNotNull() & (F.col("provider_id").isNull() | F.col("_ins").isNotNull())).alias("_foreign_key"),
        F.col("_billed").isNull().alias("_free"), (~(F.col("total_amount") < F.coalesce("_tt", F.lit(0)))).alias("_guard"))


def broken_rule(unique: Column) -> Column:
    """The first insert rule that a checked bill breaks, null if none; ``unique`` tells whether its stay is free."""
    return (F.when(~F.col("_not_null"), "not_null").when(~F.col("_foreign_key"), "foreign_key")
            .when(~unique, "unique").when(~F.col("_guard"), "guard"))


def decide_bills(t: Tables, subs: DataFrame, existing_admissions: DataFrame) -> DataFrame:
    """Status and reason of each submission under the insert rules, in order.

    Rules, first failure wins: not_null (no total), foreign_key (unknown stay or
    insurer), unique (the stay has a bill, or an earlier accepted submission),
    guard (total below the stay's treatment total). A submission is accepted when
    it passes every rule and no earlier submission of its stay was accepted, i.e.
    it is the first one of its stay passing the other rules.
    """
    df = check_bills(t, subs, existing_admissions).withColumn("_order", F.struct("submitted_at", "submission_id"))
    first = df.filter("_not_null AND _foreign_key AND _free AND _guard").groupBy("admission_id").agg(F.min("_order").alias("_first"))
    df = df.join(first, "admission_id", "left")
    reason = broken_rule(F.col("_free") & ~F.coalesce(F.col("_first") < F.col("_order"), F.lit(False)))
    return df.select(*subs.columns, F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"), reason.alias("reason"))


def post_bill_submissions(t: Tables, out: str | None = None, run: str | None = None) -> DataFrame:
    """Insert incoming bills: defaults, new ids, constraint checks and the treatment-cost guard."""
    if out:
        run = named_run(t.spark, out, "post_bill_submissions", run, t.bill_submissions)
        t = t.continued(out, run)
    decided = decide_bills(t, t.bill_submissions, t.billing.select("admission_id"))
    base = max_id(t.billing, "bill_id")
    accepted = number_after(decided.filter(F.col("status") == "accepted"), base,
                            [("submitted_at", False)], ["submission_id"], "bill_id")
    rejected = decided.filter(F.col("status") == "rejected").withColumn("bill_id", F.lit(None).cast("long"))
    result = accepted.unionByName(rejected)
    if out:
        new_bills = apply_defaults(accepted, "billing", BILLING_DEFAULTS)
        write_once(t.billing.unionByName(new_bills), f"{out}/billing", run=run)
        write_once(rejected.withColumn("message", F.when(F.col("reason") == "guard", GUARD_MESSAGE)),
                   f"{out}/bill_quarantine", run=run)
    return result.select("submission_id", "admission_id", "bill_id", "status", "reason")


def decide_stays(t: Tables, reqs: DataFrame) -> DataFrame:
    """Status and reason of each admission request: not_null, domain, then foreign_key."""
    df = reqs
    for table, key in (("patients", "patient_id"), ("hospitals", "hospital_id"),
                       ("doctors", "doctor_id"), ("departments", "department_id")):
        df = df.join(keys_present(t[table], key, reqs, f"_has_{key}"), key, "left")
    not_null_ok = F.col("medical_condition").isNotNull()
    domain_ok = (F.col("admission_type").isNotNull() & in_domain("admission_type", ENUMS[("admissions", "admission_type")])
                 & in_domain("test_results", ENUMS[("admissions", "test_results")])
                 & (F.length("medical_condition") <= 100))
    fk_ok = (F.col("_has_patient_id").isNotNull() & F.col("_has_hospital_id").isNotNull()
             & F.col("_has_doctor_id").isNotNull() & F.col("_has_department_id").isNotNull())
    ok = not_null_ok & domain_ok & fk_ok
    reason = F.when(~not_null_ok, "not_null").when(~domain_ok, "domain").when(~fk_ok, "foreign_key")
    return df.select(*reqs.columns, F.when(ok, "accepted").otherwise("rejected").alias("status"),
                     F.when(~ok, reason).alias("reason"))


def now_utc() -> str:
    """The run time, fixed once so every table a run writes carries the same stamp."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def stay_rows(accepted: DataFrame, run_at) -> DataFrame:
    """Accepted requests as admissions rows: defaults filled, enums in their listed spelling.

    The decision columns (``status``, ``reason``) are dropped first: the stay's status
    is the admissions default, not the decision.
    """
    shaped = accepted.drop("status", "reason").withColumns({
        "admission_type": canonical_enum("admission_type", ENUMS[("admissions", "admission_type")]),
        "test_results": canonical_enum("test_results", ENUMS[("admissions", "test_results")]),
        "created_at": run_at,
    })
    return apply_defaults(shaped, "admissions", ADMISSION_DEFAULTS)


def admit_stays(t: Tables, out: str | None = None, run_at: str | None = None,
                run_user: str | None = "audit_job", run: str | None = None) -> DataFrame:
    """Insert requested stays with defaults, new ids, checks and an INSERT audit row each.

    The audit rows name ``run_user``, or the session's user if it is None.
    """
    if out:
        run = named_run(t.spark, out, "admit_stays", run, t.admission_requests)
        t = t.continued(out, run)
    decided = decide_stays(t, t.admission_requests)
    base = max_id(t["admissions"], "admission_id")
    accepted = number_after(decided.filter(F.col("status") == "accepted"), base,
                            [("requested_at", False)], ["request_id"], "admission_id")
    rejected = decided.filter(F.col("status") == "rejected").withColumn("admission_id", F.lit(None).cast("long"))
    result = accepted.unionByName(rejected, allowMissingColumns=True)
    if out:
        stamp = timestamp_literal(run_at or now_utc())
        new_stays = stay_rows(accepted, stamp)
        write_once(t["admissions"].unionByName(new_stays), f"{out}/admissions", run=run)
        log_base = max_id(t.audit_log, "log_id")
        audit = audit_rows(new_stays.withColumn("log_id", F.lit(log_base) + F.col("admission_id") - F.lit(base)),
                           "INSERT", insert_note(), F.lit(run_user) if run_user else F.session_user(), stamp)
        write_once(audit, f"{out}/audit_log_appends", run=run)
        write_once(rejected, f"{out}/admission_quarantine", run=run)
    return result.select("request_id", "admission_id", "status", "reason")


def audit_admission_insert(t: Tables, run_user: str = "audit_job", run_at: str = f"{AS_OF} 00:00:00",
                           out: str | None = None, run: str | None = None) -> DataFrame:
    """One INSERT audit row per distinct stay, ids above the audit log's and rising with admission id."""
    if out:
        run = named_run(t.spark, out, "audit_admission_insert", run, t["admissions"].select("admission_id"))
        t = t.continued(out, run)
    base = max_id(t.audit_log, "log_id")
    numbered = ids_above(t.stays, base, "admission_id", "log_id")
    rows = audit_rows(numbered, "INSERT", insert_note(), F.lit(run_user), timestamp_literal(run_at))
    if out:
        write_once(rows, f"{out}/audit_log_appends", run=run)
    return rows


def feed_status(t: Tables) -> DataFrame:
    """Per stay, the highest-seq feed version that has a status (ties: latest arrival, then event id).

    A repeated event cannot change a maximum, so the raw feed is aggregated directly:
    one shuffle, after map-side partial aggregation, and no de-duplicating pass.
    """
    order = F.when(F.col("status").isNotNull(), F.struct("seq", "received_at", "event_id"))
    return (t["status_feed"].groupBy("admission_id")
            .agg(F.max_by(F.struct("status", "changed_by", "changed_at"), order).alias("_v"))
            .filter(F.col("_v").isNotNull())
            .select("admission_id", F.col("_v.status").alias("feed_status"),
                    F.col("_v.changed_by").alias("feed_changed_by"), F.col("_v.changed_at").alias("feed_changed_at")))


def status_changes(t: Tables) -> DataFrame:
    """Stays whose snapshot status and feed status are both set and differ (byte comparison)."""
    return (t.stays.join(feed_status(t), "admission_id")
            .filter(F.col("status").isNotNull() & (F.col("status") != F.col("feed_status"))))


def status_audit_rows(t: Tables) -> DataFrame:
    base = max_id(t.audit_log, "log_id")
    changed = status_changes(t).withColumnsRenamed({"status": "old_status", "feed_status": "new_status"})
    numbered = ids_above(changed, base, "admission_id", "log_id")
    return audit_rows(numbered, "UPDATE", status_note(), F.col("feed_changed_by"), F.col("feed_changed_at"))


def audit_status_change(t: Tables, out: str | None = None, run: str | None = None) -> DataFrame:
    """One UPDATE audit row per stay whose status the feed changes."""
    if out:
        run = named_run(t.spark, out, "audit_status_change", run, t["status_feed"])
        t = t.continued(out, run)
    rows = status_audit_rows(t)
    if out:
        write_once(rows, f"{out}/audit_log_appends", run=run)
    return rows


def apply_status_feed(t: Tables, out: str | None = None, run: str | None = None) -> DataFrame:
    """New admissions snapshot with each stay's feed status applied, plus its audit trail."""
    if out:
        run = named_run(t.spark, out, "apply_status_feed", run, t["status_feed"])
        t = t.continued(out, run)
    stays = t["admissions"].distinct()
    updated = stays.join(feed_status(t).select("admission_id", "feed_status"), "admission_id", "left") \
        .withColumn("status", F.coalesce("feed_status", "status")).select(*SCHEMAS["admissions"].fieldNames())
    if out:
        write_once(updated, f"{out}/admissions", run=run)
        write_once(status_audit_rows(t), f"{out}/audit_log_appends", run=run)
    return updated


CLUSTER_LAYOUTS = {
    "admissions": (["admission_year", "patient_id", "admission_date"], ["admission_year"]),
    "billing": (["admission_id"], []),
    "treatments": (["admission_id", "treatment_date"], []),
    "patients": (["blood_type", "patient_id"], []),
}


def write_clustered(df: DataFrame, path: str, sort_by: list[str], partition_by: list[str]) -> None:
    """Range-partition and sort rows so files cover narrow key ranges (parquet min/max
    statistics then skip files and row groups for filters on the sort keys)."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n, *sort_by).sortWithinPartitions(*sort_by)
    write_once(laid_out, path, partition_by, run="write_clustered")


def write_clustered_tables(t: Tables, out: str) -> DataFrame:
    """Rewrite stays, bills, treatments and patients laid out for their common filters."""
    counts = []
    for name, (sort_by, partition_by) in CLUSTER_LAYOUTS.items():
        df = t[name]
        if name == "admissions":
            df = df.withColumn("admission_year", F.year("admission_date"))
        write_clustered(df, f"{out}/{name}", sort_by, partition_by)
        counts.append((name, read_output(t.spark, f"{out}/{name}").count()))
    return t.spark.createDataFrame(counts, "table_name string, rows_written bigint")


# Jobs over the tables under one root folder; written snapshots go to a new folder
# beside the session's checkpoints.

def apply_bill_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    return apply_bill_defaults(Tables(spark, root))


def assign_bill_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_bill_ids(Tables(spark, root))


def guard_billing_floor_job(spark: SparkSession, root: str) -> DataFrame:
    return guard_billing_floor(Tables(spark, root))


def post_bill_submissions_job(spark: SparkSession, root: str) -> DataFrame:
    return post_bill_submissions(Tables(spark, root), out=scratch_dir(spark, "post-bills"))


def admit_stays_job(spark: SparkSession, root: str) -> DataFrame:
    return admit_stays(Tables(spark, root), out=scratch_dir(spark, "admit-stays"))


def audit_admission_insert_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_admission_insert(Tables(spark, root), out=scratch_dir(spark, "audit-insert"))


def audit_status_change_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_status_change(Tables(spark, root), out=scratch_dir(spark, "audit-status"))


def apply_status_feed_job(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_dir(spark, "status-feed")
    apply_status_feed(Tables(spark, root), out=out)
    return read_output(spark, f"{out}/admissions")


def purge_admissions_job(spark: SparkSession, root: str) -> DataFrame:
    return purge_admissions(Tables(spark, root), out=scratch_dir(spark, "purge"))


def restricted_parents_job(spark: SparkSession, root: str) -> DataFrame:
    return restricted_parents(Tables(spark, root))


def retire_insurers_job(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_dir(spark, "retire-insurers")
    retire_insurers(Tables(spark, root), out=out)
    return read_output(spark, f"{out}/billing")


def rekey_hospitals_job(spark: SparkSession, root: str) -> DataFrame:
    return rekey_hospitals(Tables(spark, root), out=scratch_dir(spark, "rekey"))


def write_clustered_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return write_clustered_tables(Tables(spark, root), scratch_dir(spark, "clustered"))


# Reference SQL (DuckDB) stating what each decision job returns, over the raw tables.

GUARD_BILLING_FLOOR_SQL = f"""
WITH t AS (SELECT admission_id, sum(treatment_cost) AS tt FROM {TREATS} GROUP BY 1)
SELECT s.submission_id, s.admission_id, s.total_amount, CAST(coalesce(t.tt, 0) AS DECIMAL(22,2)) AS treatment_total,
       coalesce(NOT (s.total_amount < coalesce(t.tt, 0)), true) AS passed
FROM bill_submissions s LEFT JOIN t ON t.admission_id = s.admission_id
"""

APPLY_BILL_DEFAULTS_SQL = """
SELECT submission_id, admission_id, provider_id, total_amount, insurance_covered, patient_paid,
       'Pending' AS payment_status, CAST(NULL AS DATE) AS payment_date FROM bill_submissions
"""

ASSIGN_BILL_IDS_SQL = """
SELECT submission_id, (SELECT coalesce(max(bill_id), 0) FROM billing)
       + row_number() OVER (ORDER BY submitted_at, submission_id) AS bill_id FROM bill_submissions
"""

POST_BILL_SUBMISSIONS_SQL = f"""
WITH t AS (SELECT admission_id, sum(treatment_cost) AS tt FROM {TREATS} GROUP BY 1),
x AS (SELECT s.*, s.total_amount IS NOT NULL AS nn_ok,
             s.admission_id IN (SELECT admission_id FROM admissions)
               AND (s.provider_id IS NULL OR s.provider_id IN (SELECT provider_id FROM insurance_providers)) AS fk_ok,
             s.admission_id IN (SELECT admission_id FROM billing) AS billed,
             NOT (s.total_amount < coalesce(t.tt, 0)) AS guard_ok
      FROM bill_submissions s LEFT JOIN t ON t.admission_id = s.admission_id),
c AS (SELECT *, nn_ok AND fk_ok AND NOT billed AND coalesce(guard_ok, false) AS cand FROM x),
f AS (SELECT *, min(CASE WHEN cand THEN submitted_at END) OVER (PARTITION BY admission_id) AS first_at,
             arg_min(CASE WHEN cand THEN submission_id END, CASE WHEN cand THEN struct_pack(a := submitted_at, b := submission_id) END)
               OVER (PARTITION BY admission_id) AS first_id FROM c),
d AS (SELECT *, cand AND submission_id = first_id AS accepted,
             first_id IS NOT NULL AND (first_at < submitted_at OR (first_at = submitted_at AND first_id < submission_id)) AS earlier
      FROM f)
SELECT submission_id, admission_id,
       CASE WHEN accepted THEN (SELECT coalesce(max(bill_id), 0) FROM billing)
            + row_number() OVER (PARTITION BY accepted ORDER BY submitted_at, submission_id) END AS bill_id,
       CASE WHEN accepted THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN accepted THEN NULL WHEN NOT nn_ok THEN 'not_null' WHEN NOT fk_ok THEN 'foreign_key'
            WHEN billed OR earlier THEN 'unique' WHEN NOT guard_ok THEN 'guard' END AS reason
FROM d
"""

AUDIT_ADMISSION_INSERT_SQL = f"""
SELECT (SELECT coalesce(max(log_id), 0) FROM audit_log) + admission_id - min(admission_id) OVER () + 1 AS log_id,
       'Admissions' AS table_name, 'INSERT' AS operation, admission_id AS record_id, 'audit_job' AS changed_by,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS changed_at,
       'Patient ID ' || patient_id || ' admitted to Hospital ID ' || hospital_id || ' on '
         || strftime(admission_date, '%Y-%m-%d') || ' | Condition: ' || medical_condition || ' | Type: ' || admission_type AS notes
FROM {STAYS}
"""

AUDIT_STATUS_CHANGE_SQL = f"""
WITH c AS (SELECT admission_id, arg_max(struct_pack(st := status, cb := changed_by, ca := changed_at),
                                        struct_pack(s := seq, r := received_at, e := event_id)) AS v
           FROM {FEED} WHERE status IS NOT NULL GROUP BY 1),
x AS (SELECT s.*, c.v.st AS new_status, c.v.cb AS cb, c.v.ca AS ca FROM {STAYS} s JOIN c ON c.admission_id = s.admission_id
      WHERE s.status IS NOT NULL AND s.status <> c.v.st)
SELECT (SELECT coalesce(max(log_id), 0) FROM audit_log) + admission_id - min(admission_id) OVER () + 1 AS log_id,
       'Admissions' AS table_name, 'UPDATE' AS operation, admission_id AS record_id, cb AS changed_by, ca AS changed_at,
       'Status changed from "' || status || '" to "' || new_status || '" for Patient ID ' || patient_id
         || ' | Condition: ' || medical_condition AS notes
FROM x
"""

PURGE_ADMISSIONS_SQL = f"""
WITH c AS (SELECT DISTINCT admission_id FROM admissions WHERE admission_date < DATE '2019-04-01'),
k AS (SELECT c.admission_id,
             (SELECT count(*) FROM {TREATS} t WHERE t.admission_id = c.admission_id)
             + (SELECT count(*) FROM billing b WHERE b.admission_id = c.admission_id) AS child_rows FROM c)
SELECT admission_id, child_rows, CASE WHEN child_rows = 0 THEN 'deleted' ELSE 'blocked' END AS outcome FROM k
"""

RETIRE_INSURERS_SQL = """
SELECT bill_id, admission_id, CASE WHEN provider_id IN (3, 8) THEN NULL ELSE provider_id END AS provider_id,
       total_amount, insurance_covered, patient_paid, payment_status, payment_date FROM billing
"""

RESTRICTED_PARENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fk.parent}' AS parent_table, CAST(c.{fk.column} AS BIGINT) AS parent_id, '{fk.table}' AS child_table, "
    f"count(*) AS child_rows FROM (SELECT DISTINCT * FROM {fk.table}) c "
    f"WHERE c.{fk.column} IN (SELECT {fk.parent_column} FROM {fk.parent}) GROUP BY c.{fk.column}"
    for fk in FOREIGN_KEYS if fk.on_delete == "restrict")

REKEY_HOSPITALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST({key} AS BIGINT) AS record_id, hospital_id AS old_hospital_id, "
    f"CASE hospital_id WHEN 7 THEN 1007 WHEN 12 THEN 1012 END AS new_hospital_id "
    f"FROM (SELECT DISTINCT * FROM {name}) WHERE hospital_id IN (7, 12)"
    for name, key in (("hospitals", "hospital_id"), ("departments", "department_id"), ("doctors", "doctor_id"),
                      ("admissions", "admission_id")))

ADMIT_STAYS_SQL = """
WITH x AS (SELECT r.*, r.medical_condition IS NOT NULL AS nn_ok,
                  lower(rtrim(r.admission_type)) IN ('emergency', 'elective', 'urgent')
                  AND (r.test_results IS NULL OR lower(rtrim(r.test_results)) IN ('normal', 'abnormal', 'inconclusive'))
                  AND length(r.medical_condition) <= 100 AS dom_ok,
                  r.patient_id IN (SELECT patient_id FROM patients) AND r.hospital_id IN (SELECT hospital_id FROM hospitals)
                  AND r.doctor_id IN (SELECT doctor_id FROM doctors)
                  AND r.department_id IN (SELECT department_id FROM departments) AS fk_ok
           FROM admission_requests r),
d AS (SELECT *, coalesce(nn_ok AND dom_ok AND fk_ok, false) AS accepted FROM x)
SELECT request_id,
       CASE WHEN accepted THEN (SELECT max(admission_id) FROM admissions)
            + row_number() OVER (PARTITION BY accepted ORDER BY requested_at, request_id) END AS admission_id,
       CASE WHEN accepted THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN accepted THEN NULL WHEN NOT nn_ok THEN 'not_null' WHEN NOT coalesce(dom_ok, false) THEN 'domain'
            ELSE 'foreign_key' END AS reason
FROM d
"""

APPLY_STATUS_FEED_SQL = """
WITH c AS (SELECT admission_id, arg_max(status, struct_pack(s := seq, r := received_at, e := event_id)) AS fs
           FROM (SELECT DISTINCT * FROM status_feed) WHERE status IS NOT NULL GROUP BY 1)
SELECT a.admission_id, a.patient_id, a.hospital_id, a.doctor_id, a.department_id, a.admission_date, a.discharge_date,
       a.admission_type, a.room_number, a.medical_condition, a.test_results, coalesce(c.fs, a.status) AS status,
       a.created_at
FROM (SELECT DISTINCT * FROM admissions) a LEFT JOIN c ON c.admission_id = a.admission_id
"""

WRITE_CLUSTERED_TABLES_SQL = """
SELECT 'admissions' AS table_name, count(*) AS rows_written FROM admissions
UNION ALL SELECT 'billing', count(*) FROM billing
UNION ALL SELECT 'treatments', count(*) FROM treatments
UNION ALL SELECT 'patients', count(*) FROM patients
"""

REFERENCE_SQL = {
    "apply_status_feed": APPLY_STATUS_FEED_SQL, "write_clustered_tables": WRITE_CLUSTERED_TABLES_SQL,
    "restricted_parents": RESTRICTED_PARENTS_SQL, "rekey_hospitals": REKEY_HOSPITALS_SQL,
    "admit_stays": ADMIT_STAYS_SQL,
    "guard_billing_floor": GUARD_BILLING_FLOOR_SQL, "apply_bill_defaults": APPLY_BILL_DEFAULTS_SQL,
    "assign_bill_ids": ASSIGN_BILL_IDS_SQL, "post_bill_submissions": POST_BILL_SUBMISSIONS_SQL,
    "audit_admission_insert": AUDIT_ADMISSION_INSERT_SQL, "audit_status_change": AUDIT_STATUS_CHANGE_SQL,
    "purge_admissions": PURGE_ADMISSIONS_SQL, "retire_insurers": RETIRE_INSURERS_SQL,
}
