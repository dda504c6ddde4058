"""Validated load of the raw hospital tables, and publication of reporting marts.

``load_hospital_network`` reads the nine raw tables with their declared schemas,
drops exact repeats, rejects rows that break a not-null, domain or unique rule or
reference a parent row that was itself not accepted, and writes conformed tables
parents first, with rejected rows and all their failed rules in a quarantine.
Each table is written once (``operators.storage.write_once``), and children
check their references against the parents as written, so a stopped load
restarts where it stopped and gives the same tables and counts. Read the
results with ``operators.storage.read_output``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.expressions import canonical_enum
from wardline.operators.integrity import domain_failures, not_null_failures, unique_violations
from wardline.operators.storage import committed_attempts, read_output, scratch_dir, write_once
from wardline.plans import operations, reports, views
from wardline.sources.schema import CORE_TABLES, ENUMS, FOREIGN_KEYS, SCHEMAS, UNIQUE_KEYS, primary_key
from wardline.sources.tables import Tables


def _failed_rules(df: DataFrame, table: str, accepted_parents: dict[str, DataFrame]) -> DataFrame:
    """The different rows of ``df`` with ``_failed``: the array of rules (rule:column) each one breaks."""
    pk = primary_key(table)
    checks = [(cond, f"{rule}:{col}") for cond, rule, col in not_null_failures(table, df) + domain_failures(table, df)]
    out = df.distinct()
    for key in [k for k in UNIQUE_KEYS if k.table == table]:
        bad = unique_violations(df, table, key.column, key.collated).select(
            F.col("record_id").alias(pk)).distinct().withColumn(f"_dup_{key.column}", F.lit(True))
        out = out.join(bad, pk, "left")
        checks.append((F.col(f"_dup_{key.column}").isNotNull(), f"unique:{key.column}"))
    for fk in [f for f in FOREIGN_KEYS if f.table == table]:
        parents = accepted_parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct() \
            .withColumn(f"_ok_{fk.column}", F.lit(True))
        out = out.join(parents, fk.column, "left")
        checks.append((F.col(fk.column).isNotNull() & F.col(f"_ok_{fk.column}").isNull(), f"foreign_key:{fk.column}"))
    failed = F.filter(F.array(*[F.when(c, F.lit(label)) for c, label in checks]), lambda x: x.isNotNull())
    return out.withColumn("_failed", failed)


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Store enum values in their listed spelling."""
    return df.withColumns({c: canonical_enum(c, labels) for (tb, c), labels in ENUMS.items() if tb == table})


def load_hospital_network(t: Tables, out: str) -> DataFrame:
    """Load, validate and write the nine tables parents first; one row of counts per table."""
    spark = t.spark
    accepted: dict[str, DataFrame] = {}
    counts = []
    for name in CORE_TABLES:
        cols = SCHEMAS[name].fieldNames()
        # the checks run once; both tables are cut from their written result
        write_once(_failed_rules(t[name], name, accepted), f"{out}/checked/{name}")
        checked = read_output(spark, f"{out}/checked/{name}")
        write_once(_conform(checked.filter(F.size("_failed") == 0).select(*cols), name), f"{out}/{name}")
        write_once(checked.filter(F.size("_failed") > 0).select(*cols, F.col("_failed").alias("failed_rules")),
                   f"{out}/quarantine/{name}")
        accepted[name] = read_output(spark, f"{out}/{name}")
        n_read, n_accepted = t.rows(name), accepted[name].count()
        n_rejected = read_output(spark, f"{out}/quarantine/{name}").count()
        counts.append((name, n_read, n_read - n_rejected - n_accepted, n_rejected, n_accepted))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_repeated bigint, rows_rejected bigint, rows_accepted bigint")


MARTS = {
    "admission_summary": reports.admission_summary, "billing_breakdown": reports.billing_breakdown,
    "hospital_scorecard": reports.hospital_scorecard, "doctor_leaderboard": reports.doctor_leaderboard,
    "monthly_revenue": reports.monthly_revenue, "readmissions": reports.readmissions,
    "above_average_bills": reports.above_average_bills, "cost_reconciliation": reports.cost_reconciliation,
    "spend_quartiles": reports.spend_quartiles, "admission_trends": reports.admission_trends,
    "seniority_ladder": reports.seniority_ladder, "condition_severity": reports.condition_severity,
    "patient_dashboard": views.patient_dashboard, "hospital_revenue": views.hospital_revenue,
    "critical_patients": views.critical_patients, "revenue_by_hospital_month": operations.revenue_by_hospital_month,
}


def refresh_reporting_marts(t: Tables, out: str, run_id: str | None = None) -> DataFrame:
    """Recompute every report and view into a new versioned folder, then publish it.

    Marts are written under ``{out}/runs/{run_id}/``; the run becomes current only
    when its manifest (naming each mart's folder) is written to
    ``{out}/manifests/{run_id}`` after every mart is complete. Readers take the newest manifest, so they see the previous set or
    the new one, never a mix.
    """
    spark = t.spark
    run_id = run_id or _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:6]
    rows = []
    for name, build in MARTS.items():
        folder = write_once(build(t), f"{out}/runs/{run_id}/{name}")
        rows.append((name, folder, spark.read.parquet(folder).count()))
    manifest = spark.createDataFrame(rows, "mart string, path string, rows bigint").withColumn("run_id", F.lit(run_id))
    write_once(manifest.coalesce(1), f"{out}/manifests/{run_id}")
    return read_output(spark, f"{out}/manifests/{run_id}")


def current_marts(spark: SparkSession, out: str) -> DataFrame:
    """The manifest of the newest published run."""
    manifests = spark.read.parquet(*committed_attempts(spark, f"{out}/manifests/*/attempt-*"))
    latest = manifests.agg(F.max("run_id")).first()[0]
    return manifests.filter(F.col("run_id") == latest)


def load_hospital_network_job(spark: SparkSession, root: str) -> DataFrame:
    return load_hospital_network(Tables(spark, root), scratch_dir(spark, "load"))


def refresh_reporting_marts_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_reporting_marts(Tables(spark, root), scratch_dir(spark, "marts"))
