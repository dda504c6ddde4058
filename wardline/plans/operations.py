"""Operational reports: revenue by hospital and month, readmission rates, insurer
exposure, outcomes, deaths against expectation, stay length, census, bed occupancy, approximate dashboards,
stay-length curves, open receivables, unbilled stays, under-billing, the status feed's current state, history and stale
versions, and the latest audit entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import AS_OF
from wardline.functions import sqltext
from wardline.functions.expressions import as_of_date, is_any_enum, is_enum, los_days, month_key, pct, round_ratio
from wardline.functions.sqltext import FEED, STAYS, TREATS
from wardline.operators.sequence import max_before_within_key
from wardline.plans.reports import billed_stays, readmission_gaps, stays_with_previous, treatment_totals
from wardline.sources.tables import Tables


def revenue_by_hospital_month(t: Tables) -> DataFrame:
    """Billed stays per hospital and admission month: count, revenue, insured, collected."""
    return billed_stays(t).groupBy("hospital_id", month_key("admission_date").alias("month")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        F.sum("insurance_covered").cast("decimal(22,2)").alias("insured"),
        F.sum("patient_paid").cast("decimal(22,2)").alias("collected"))


def readmission_rates_by_hospital(t: Tables) -> DataFrame:
    """Share of each hospital's stays that are 30-day and 31-to-90-day readmissions."""
    gap = F.col("days_since_last_discharge")
    per_hospital = stays_with_previous(t).withColumn("gap", gap).groupBy("hospital_id").agg(
            F.count(F.lit(1)).alias("stays"),
            F.count_if(F.col("gap") <= 30).alias("readmit_30"),
            F.count_if(F.col("gap").between(31, 90)).alias("readmit_90"))
    return per_hospital.select(
        "hospital_id", "stays", "readmit_30", "readmit_90",
        pct(F.col("readmit_30"), F.col("stays"), 1).cast("decimal(4,1)").alias("rate_30_pct"),
        pct(F.col("readmit_90"), F.col("stays"), 1).cast("decimal(4,1)").alias("rate_90_pct"))


def readmission_cost_by_condition(t: Tables) -> DataFrame:
    """Billed cost of 30-day readmissions, by the condition of the stay they follow.

    Uses the same previous-stay rule as ``readmissions``; the bill is the
    readmission stay's own, and unbilled readmissions count too. Prices avoidable readmissions per condition.
    """
    gaps = readmission_gaps(t).filter(F.col("days_since_last_discharge") <= 30)
    billed = gaps.join(t.billing.select("admission_id", "total_amount"), "admission_id", "left")
    return billed.groupBy(F.col("prev_medical_condition").alias("prior_condition")).agg(
        F.count(F.lit(1)).alias("readmissions"),
        F.sum("total_amount").cast("decimal(22,2)").alias("readmission_billed"),
        F.count_distinct("patient_id").alias("patients"))


def insurer_exposure(t: Tables) -> DataFrame:
    """Each insurer's bills, billed and covered totals, and bills covered beyond total or policy maximum."""
    ins = t.dim("insurance_providers")
    per_insurer = (t.billing.join(ins.select("provider_id", "max_coverage"), "provider_id")
                   .groupBy("provider_id").agg(
                       F.count(F.lit(1)).alias("bills"),
                       F.sum("total_amount").cast("decimal(22,2)").alias("billed"),
                       F.sum("insurance_covered").cast("decimal(22,2)").alias("covered"),
                       F.count_if(F.col("insurance_covered") > F.col("total_amount")).alias("over_total"),
                       F.count_if(F.col("insurance_covered") > F.col("max_coverage")).alias("over_max")))
    return ins.select("provider_id", "provider_name", "coverage_type").join(per_insurer, "provider_id", "left") \
        .select("provider_id", "provider_name", "coverage_type",
                F.coalesce("bills", F.lit(0)).cast("long").alias("bills"), "billed", "covered",
                F.coalesce("over_total", F.lit(0)).cast("long").alias("over_total"),
                F.coalesce("over_max", F.lit(0)).cast("long").alias("over_max"))


def treatment_outcomes_by_doctor(t: Tables) -> DataFrame:
    """Outcome counts of the treatments in each doctor's stays, with a failure rate."""
    rows = t.treats.select("admission_id", "outcome").join(t.stays.select("admission_id", "doctor_id"), "admission_id")
    per_doctor = rows.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("treatments"),
        *[F.count_if(is_enum("outcome", o)).alias(o.lower()) for o in ("Successful", "Ongoing", "Failed", "Referred")])
    return per_doctor.select("doctor_id", "treatments", "successful", "ongoing", "failed", "referred",
                             pct(F.col("failed"), F.col("treatments"), 1).cast("decimal(4,1)").alias("failure_rate_pct"))


def length_of_stay_by_department(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Stay count, open stays, mean and longest stay per existing department."""
    los = los_days(as_of=as_of)
    per_dept = t.stays.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(F.col("discharge_date").isNull()).alias("open_stays"),
        F.sum(los).alias("_los"), F.max(los).alias("max_los_days"))
    return per_dept.join(t.dim("departments").select("department_id", "dept_name", "hospital_id"), "department_id") \
        .select("department_id", "dept_name", "hospital_id", "stays", "open_stays",
                round_ratio(F.col("_los"), F.col("stays"), 1).cast("decimal(12,1)").alias("avg_los_days"),
                F.col("max_los_days").cast("int"))


def open_stays_census(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Open stays per existing hospital today, the critical ones and the longest open."""
    per_hospital = t.stays_where(F.col("discharge_date").isNull()).groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("open_stays"),
        F.count_if(is_enum("status", "Critical")).alias("critical_open"),
        F.max(F.datediff(as_of_date(as_of), "admission_date")).cast("int").alias("longest_open_days"))
    return per_hospital.join(t.dim("hospitals").select("hospital_id", "hospital_name"), "hospital_id") \
        .select("hospital_id", "hospital_name", "open_stays", "critical_open", "longest_open_days")


def approx_unique_patients_by_hospital(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Estimate of distinct patients per hospital and admission month from mergeable HLL sketches.

    The sketch keeps exact hash coupons while a group is small and switches to
    2^lg_config_k registers when it grows (relative standard error about
    1.04 / sqrt(2^lg_config_k), 0.8% at 14), so small and large groups alike stay
    well inside a few percent. Sketches merge map-side, so each task sends one
    small sketch per group. Repeated rows cannot change a distinct count, so the
    raw table is read without the de-duplicating shuffle.
    """
    sketch = F.hll_sketch_agg("patient_id", lg_config_k)
    return t["admissions"].groupBy("hospital_id", month_key("admission_date").alias("month")).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("est_patients"))


def approx_bill_quantiles_by_condition(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile bill per condition (rank error about 1/accuracy)."""
    bills = t.billing.select("admission_id", "total_amount").join(
        t.stays.select("admission_id", "medical_condition"), "admission_id")
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return bills.groupBy("medical_condition").agg(F.count(F.lit(1)).alias("bills"), q.alias("_q")).select(
        "medical_condition", "bills", F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(12,2)").alias("p90"))


def bed_occupancy_by_day(t: Tables, first_day: str = "2019-01-01", last_day: str = "2024-12-31") -> DataFrame:
    """Beds occupied per hospital and day (midnight census) against bed capacity.

    Each stay contributes +1 on its admission day and -1 on its discharge day; a
    running sum per hospital over the event days gives the census, and each run of
    equal census is expanded to its days. Work grows with stays and output days,
    never with stays times days.
    """
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    occupying = t.stays_where(F.col("discharge_date").isNull() | (F.col("discharge_date") > F.col("admission_date")))
    starts = occupying.select("hospital_id", F.greatest("admission_date", lo).alias("day"), F.lit(1).alias("delta"))
    ends = occupying.filter(F.col("discharge_date").isNotNull()).select(
        "hospital_id", F.greatest("discharge_date", lo).alias("day"), F.lit(-1).alias("delta"))
    events = (starts.unionByName(ends).filter(F.col("day") <= hi)
              .join(t.dim("hospitals").select("hospital_id"), "hospital_id", "left_semi")
              .groupBy("hospital_id", "day").agg(F.sum("delta").alias("delta")))
    # one hospital's event days are bounded by the calendar range, so a per-hospital window is small
    w = Window.partitionBy("hospital_id").orderBy("day")
    runs = events.select(
        "hospital_id", "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("occupied"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), hi).alias("run_end"))
    days = runs.filter(F.col("occupied") >= 1).select(
        "hospital_id", "occupied", F.explode(F.sequence("day", "run_end")).alias("day"))
    cap = t.dim("hospitals").select("hospital_id", "bed_capacity")
    return days.join(cap, "hospital_id").select(
        "hospital_id", "day", F.col("occupied").cast("long"), "bed_capacity",
        round_ratio(F.col("occupied") * 100, F.col("bed_capacity"), 1).cast("decimal(10,1)").alias("occupancy_pct"))


def days_covered(t: Tables, as_of: str = AS_OF) -> tuple[str, str]:
    """From the first admission to the day before ``as_of``, or later if stays began or ended later."""
    yesterday = F.date_sub(as_of_date(as_of), 1)
    first, last = t["admissions"].agg(
        F.coalesce(F.min("admission_date"), yesterday),
        F.greatest(F.max("admission_date"), F.max("discharge_date"), yesterday)).first()
    return str(first), str(last)


def hospital_census_by_day_and_status(t: Tables, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Beds occupied per hospital, day and the stay's status as of that day, by default over all days that stays cover.

    A stay occupies a bed on day d as in ``bed_occupancy_by_day``. Its status on d is
    that of its status-feed version with the highest seq among those changed on or
    before d (repeats once, NULL statuses ignored); before its first version it is
    ``Unknown``. Each stay's status intervals are intersected with its occupancy
    interval and swept with +1/-1 events per (hospital, status), so work grows with
    stays, versions and output days, never stays times days.
    """
    if first_day is None or last_day is None:
        first, last = days_covered(t)
        first_day, last_day = first_day or first, last_day or last
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    occupying = t.stays_where(F.col("discharge_date").isNull() | (F.col("discharge_date") > F.col("admission_date")))
    occupying = occupying.join(t.dim("hospitals").select("hospital_id"), "hospital_id", "left_semi").select(
        "admission_id", "hospital_id", F.greatest("admission_date", lo).alias("occ_from"),
        F.least(F.coalesce(F.date_sub("discharge_date", 1), hi), hi).alias("occ_to"))
    # the best version per stay and change day, then the running best over change days
    daily = (t["status_feed"].filter(F.col("status").isNotNull())
             .groupBy("admission_id", F.to_date("changed_at").alias("day"))
             .agg(F.max(F.struct("seq", "status")).alias("best")))
    best = max_before_within_key(daily, "admission_id", ["day"], "best", "_before", lead="day")

    def span(status, start, end):
        return F.struct(status.alias("status"), F.greatest("occ_from", start).alias("d_from"),
                        F.least("occ_to", end).alias("d_to"))

    # greatest and least pass over NULLs: a stay without versions is unknown throughout, a last version has no end
    none = F.lit(None).cast("date")
    unknown = span(F.lit("Unknown"), none, F.date_sub("day", 1))
    version = span(F.greatest("best", "_before")["status"], F.col("day"), F.date_sub("next_day", 1))
    spans = (F.when(F.col("day").isNull(), F.array(unknown)).when(F.col("_before").isNull(), F.array(unknown, version))
             .otherwise(F.array(version)))
    segments = (occupying.join(best, "admission_id", "left").select("hospital_id", F.explode(spans).alias("s"))
                .filter(F.col("s.d_from") <= F.col("s.d_to")))
    changes = F.array(F.struct(F.col("s.d_from").alias("day"), F.lit(1).alias("delta")),
                      F.struct(F.date_add("s.d_to", 1).alias("day"), F.lit(-1).alias("delta")))
    events = (segments.select("hospital_id", "s.status", F.inline(changes))
              .groupBy("hospital_id", "status", "day").agg(F.sum("delta").alias("delta")))
    # one (hospital, status) series has at most one row per calendar day, so its window is small
    w = Window.partitionBy("hospital_id", "status").orderBy("day")
    runs = events.select(
        "hospital_id", "status", "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("occupied"),
        F.least(F.coalesce(F.date_sub(F.lead("day").over(w), 1), hi), hi).alias("run_end"))
    return runs.filter((F.col("occupied") >= 1) & (F.col("day") <= hi)).select(
        "hospital_id", F.explode(F.sequence("day", "run_end")).alias("day"), "status",
        F.col("occupied").cast("long"))


def unbilled_stays(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Stays without a bill, with days since they ended (or began, while open)."""
    return t.stays.join(t.billing.select("admission_id"), "admission_id", "left_anti").select(
        "admission_id", "patient_id", "hospital_id", "admission_date", "discharge_date", "status",
        F.datediff(as_of_date(as_of), F.coalesce("discharge_date", "admission_date")).cast("int")
        .alias("days_since_end"))


def bills_below_treatment_cost(t: Tables) -> DataFrame:
    """Existing bills below their stay's treatment cost (loaded without the insert guard)."""
    costs = treatment_totals(t).select("admission_id", "total_treatment_cost")
    df = t.billing.join(costs, "admission_id", "left").withColumn(
        "treatment_total", F.coalesce("total_treatment_cost", F.lit(0)).cast("decimal(22,2)"))
    return df.filter(F.col("total_amount") < F.col("treatment_total")).select(
        "bill_id", "admission_id", "total_amount", "treatment_total",
        (F.col("treatment_total") - F.col("total_amount")).cast("decimal(23,2)").alias("shortfall"))


def latest_audit_entries(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` latest audit rows (undated rows last, ties by larger log id); a top-k, not a sample."""
    return t.audit_log.orderBy(F.col("changed_at").desc_nulls_last(), F.col("log_id").desc()).limit(k)


def distinct_admissions(t: Tables) -> DataFrame:
    """Admissions without exact repeated rows; rows differing in any column are all kept."""
    return t["admissions"].distinct()


def current_admission_status(t: Tables) -> DataFrame:
    """One current state per stay of the status feed.

    The state is the highest-seq version with a status (ties: latest arrival,
    then largest event id). One partial aggregate per stay over the raw feed: repeated
    events cannot change a maximum, and versions are counted as distinct event ids.
    """
    order = F.struct("seq", "received_at", "event_id")
    return t["status_feed"].groupBy("admission_id").agg(
        F.count_distinct("event_id").alias("versions"),
        F.max("seq").alias("last_seq"),
        F.max_by(F.struct("status", "changed_at"), F.when(F.col("status").isNotNull(), order)).alias("_cur"),
    ).select("admission_id", "versions", F.col("last_seq").cast("int"),
             F.col("_cur.status").alias("status"), F.col("_cur.changed_at").alias("changed_at"))


def stale_status_versions(t: Tables) -> DataFrame:
    """Feed events that arrived after an equal-or-newer version of the same stay."""
    feed = t.feed.select("event_id", "admission_id", "seq", "status", "received_at")
    marked = max_before_within_key(feed, "admission_id", ["received_at", "event_id"], "seq", "superseded_by_seq")
    return marked.filter(F.col("superseded_by_seq") >= F.col("seq")).select(
        "event_id", "admission_id", "seq", "status", "received_at", F.col("superseded_by_seq").cast("int"))


def stay_status_history(t: Tables) -> DataFrame:
    """Each stay's status versions with the time for which they held.

    A stay has the status of its highest version that has happened. From the highest version down, the earliest
    moment so far is when a version is overtaken; one that is overtaken at or before its own moment never held,
    which also leaves out the second copy of a repeated event.
    """
    higher = Window.partitionBy("admission_id").orderBy(F.desc("seq"), F.desc("received_at"), F.desc("event_id")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (t["status_feed"].filter(F.col("status").isNotNull())
            .withColumn("valid_to", F.min("changed_at").over(higher))
            .filter(F.col("valid_to").isNull() | (F.col("changed_at") < F.col("valid_to")))
            .select("event_id", "admission_id", "seq", "status", F.col("changed_at").alias("valid_from"), "valid_to"))


def deaths_vs_expected_by_hospital(t: Tables) -> DataFrame:
    """Each hospital's deaths beside those expected from its mix of conditions and admission types.

    Stays are counted per hospital and group first; group rates meet these counts, not the stays.
    """
    group = ["medical_condition", "type"]
    counts = (t.stays.withColumn("type", F.lower(F.rtrim("admission_type"))).groupBy("hospital_id", *group)
              .agg(F.count(F.lit(1)).alias("stays"), F.count_if(is_enum("status", "Deceased")).alias("deaths")))
    rates = counts.groupBy(*group).agg((F.sum("deaths") / F.sum("stays")).alias("rate"))
    same = [F.col(f"c.{g}").eqNullSafe(F.col(f"r.{g}")) for g in group]
    hospitals = counts.alias("c").join(rates.alias("r"), same).groupBy("hospital_id").agg(
        F.sum("stays").alias("stays"), F.sum("deaths").alias("deaths"), F.sum(F.col("stays") * F.col("rate")).alias("expected_deaths"))
    return hospitals.withColumn("death_ratio", F.when(F.col("expected_deaths") > 0, F.col("deaths") / F.col("expected_deaths")))


def receivables_aging(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Open bills per hospital, insurer and time since discharge, with what is still owed."""
    open_bills = t.billing.filter(is_any_enum("payment_status", ["Pending", "Partially Paid"]))
    age = F.datediff(as_of_date(as_of), "discharge_date")
    band = (F.when(age.isNull(), "not discharged").when(age <= 30, "0-30").when(age <= 60, "31-60")
            .when(age <= 90, "61-90").otherwise("over 90"))
    owed = F.col("total_amount") - F.col("insurance_covered") - F.col("patient_paid")
    return (open_bills.join(t.stays.select("admission_id", "hospital_id", "discharge_date"), "admission_id")
            .groupBy("hospital_id", "provider_id", band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("open_bills"), F.count_if(owed.isNull()).alias("unknown_balances"),
                 F.sum(owed).cast("decimal(24,2)").alias("balance")))


def stay_length_curves(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Per condition, the estimated share of stays that last longer than each number of days.

    An open stay counts as being there until ``as_of`` and then drops out of the estimate (Kaplan-Meier). Stays are counted
    per condition and length first, so that the running product of a condition covers its days, not its stays.
    """
    days = F.datediff(F.coalesce("discharge_date", as_of_date(as_of)), "admission_date")
    lengths = (t.stays.withColumn("day", days).filter("day >= 0").groupBy("medical_condition", "day")
               .agg(F.count(F.lit(1)).alias("leaving"), F.count("discharge_date").alias("ended")))
    w = Window.partitionBy("medical_condition").orderBy("day")
    at_risk = lengths.withColumn("at_risk", F.sum("leaving").over(w.rowsBetween(0, Window.unboundedFollowing)))
    return (at_risk.filter("ended > 0")
            .withColumn("share_staying", F.product(1 - F.col("ended") / F.col("at_risk")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .select("medical_condition", "day", "at_risk", "ended", "share_staying"))


def receivables_aging_job(spark: SparkSession, root: str) -> DataFrame:
    return receivables_aging(Tables(spark, root))


def stay_length_curves_job(spark: SparkSession, root: str) -> DataFrame:
    return stay_length_curves(Tables(spark, root))


def stay_status_history_job(spark: SparkSession, root: str) -> DataFrame:
    return stay_status_history(Tables(spark, root))


def deaths_vs_expected_by_hospital_job(spark: SparkSession, root: str) -> DataFrame:
    return deaths_vs_expected_by_hospital(Tables(spark, root))


def readmission_cost_by_condition_job(spark: SparkSession, root: str) -> DataFrame:
    return readmission_cost_by_condition(Tables(spark, root))


def revenue_by_hospital_month_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_hospital_month(Tables(spark, root))


def readmission_rates_by_hospital_job(spark: SparkSession, root: str) -> DataFrame:
    return readmission_rates_by_hospital(Tables(spark, root))


def insurer_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    return insurer_exposure(Tables(spark, root))


def treatment_outcomes_by_doctor_job(spark: SparkSession, root: str) -> DataFrame:
    return treatment_outcomes_by_doctor(Tables(spark, root))


def length_of_stay_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return length_of_stay_by_department(Tables(spark, root))


def open_stays_census_job(spark: SparkSession, root: str) -> DataFrame:
    return open_stays_census(Tables(spark, root))


def approx_unique_patients_by_hospital_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_unique_patients_by_hospital(Tables(spark, root))


def approx_bill_quantiles_by_condition_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_bill_quantiles_by_condition(Tables(spark, root))


def bed_occupancy_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return bed_occupancy_by_day(Tables(spark, root))


def hospital_census_by_day_and_status_job(spark: SparkSession, root: str) -> DataFrame:
    return hospital_census_by_day_and_status(Tables(spark, root))


def unbilled_stays_job(spark: SparkSession, root: str) -> DataFrame:
    return unbilled_stays(Tables(spark, root))


def bills_below_treatment_cost_job(spark: SparkSession, root: str) -> DataFrame:
    return bills_below_treatment_cost(Tables(spark, root))


def latest_audit_entries_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_audit_entries(Tables(spark, root))


def distinct_admissions_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_admissions(Tables(spark, root))


def current_admission_status_job(spark: SparkSession, root: str) -> DataFrame:
    return current_admission_status(Tables(spark, root))


def stale_status_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_status_versions(Tables(spark, root))


# Reference SQL (DuckDB) stating what each report returns, over the raw tables.

REVENUE_BY_HOSPITAL_MONTH_SQL = f"""
SELECT s.hospital_id, strftime(s.admission_date, '%Y-%m') AS month, count(*) AS admissions,
       CAST(sum(b.total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(b.insurance_covered) AS DECIMAL(22,2)) AS insured,
       CAST(sum(b.patient_paid) AS DECIMAL(22,2)) AS collected
FROM {STAYS} s JOIN billing b ON b.admission_id = s.admission_id GROUP BY 1, 2
"""

READMISSION_RATES_BY_HOSPITAL_SQL = f"""
WITH s AS (SELECT * FROM {STAYS} WHERE patient_id IN (SELECT patient_id FROM patients)),
l AS (SELECT hospital_id, date_diff('day', lag(discharge_date) OVER (PARTITION BY patient_id
        ORDER BY admission_date, admission_id), admission_date) AS gap FROM s),
g AS (SELECT hospital_id, count(*) AS stays, count(*) FILTER (WHERE gap <= 30) AS r30,
             count(*) FILTER (WHERE gap BETWEEN 31 AND 90) AS r90 FROM l GROUP BY 1)
SELECT hospital_id, stays, r30 AS readmit_30, r90 AS readmit_90,
       {sqltext.rr('r30 * 100', 'stays', 1, 'DECIMAL(4,1)')} AS rate_30_pct, {sqltext.rr('r90 * 100', 'stays', 1, 'DECIMAL(4,1)')} AS rate_90_pct
FROM g
"""

READMISSION_COST_BY_CONDITION_SQL = f"""
WITH s AS (SELECT * FROM {STAYS} WHERE patient_id IN (SELECT patient_id FROM patients)),
l AS (SELECT admission_id, patient_id, lag(medical_condition) OVER w AS prior_condition,
             date_diff('day', lag(discharge_date) OVER w, admission_date) AS gap
      FROM s WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date, admission_id))
SELECT l.prior_condition, count(*) AS readmissions, CAST(sum(b.total_amount) AS DECIMAL(22,2)) AS readmission_billed,
       count(DISTINCT l.patient_id) AS patients
FROM l LEFT JOIN billing b ON b.admission_id = l.admission_id WHERE l.gap <= 30 GROUP BY 1
"""

INSURER_EXPOSURE_SQL = """
SELECT i.provider_id, i.provider_name, i.coverage_type, count(b.bill_id) AS bills,
       CAST(sum(b.total_amount) AS DECIMAL(22,2)) AS billed, CAST(sum(b.insurance_covered) AS DECIMAL(22,2)) AS covered,
       count(*) FILTER (WHERE b.insurance_covered > b.total_amount) AS over_total,
       count(*) FILTER (WHERE b.insurance_covered > i.max_coverage) AS over_max
FROM insurance_providers i LEFT JOIN billing b ON b.provider_id = i.provider_id GROUP BY 1, 2, 3
"""

TREATMENT_OUTCOMES_BY_DOCTOR_SQL = f"""
SELECT s.doctor_id, count(*) AS treatments,
       count(*) FILTER (WHERE {sqltext.enum('t.outcome', 'Successful')}) AS successful,
       count(*) FILTER (WHERE {sqltext.enum('t.outcome', 'Ongoing')}) AS ongoing,
       count(*) FILTER (WHERE {sqltext.enum('t.outcome', 'Failed')}) AS failed,
       count(*) FILTER (WHERE {sqltext.enum('t.outcome', 'Referred')}) AS referred,
       {sqltext.rr("count(*) FILTER (WHERE " + sqltext.enum('t.outcome', 'Failed') + ") * 100", 'count(*)', 1, 'DECIMAL(4,1)')} AS failure_rate_pct
FROM {TREATS} t JOIN {STAYS} s ON s.admission_id = t.admission_id GROUP BY 1
"""

LENGTH_OF_STAY_BY_DEPARTMENT_SQL = f"""
SELECT d.department_id, d.dept_name, d.hospital_id, count(*) AS stays,
       count(*) FILTER (WHERE s.discharge_date IS NULL) AS open_stays,
       {sqltext.rr('sum(' + sqltext.los('s.admission_date', 's.discharge_date') + ')', 'count(*)', 1, 'DECIMAL(12,1)')} AS avg_los_days,
       CAST(max({sqltext.los('s.admission_date', 's.discharge_date')}) AS INTEGER) AS max_los_days
FROM {STAYS} s JOIN departments d ON d.department_id = s.department_id GROUP BY 1, 2, 3
"""

OPEN_STAYS_CENSUS_SQL = f"""
SELECT h.hospital_id, h.hospital_name, count(*) AS open_stays,
       count(*) FILTER (WHERE {sqltext.enum('s.status', 'Critical')}) AS critical_open,
       CAST(max(date_diff('day', s.admission_date, DATE '2025-01-01')) AS INTEGER) AS longest_open_days
FROM {STAYS} s JOIN hospitals h ON h.hospital_id = s.hospital_id WHERE s.discharge_date IS NULL GROUP BY 1, 2
"""

BED_OCCUPANCY_BY_DAY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d)),
occ AS (SELECT s.hospital_id, days.day, count(*) AS occupied FROM {STAYS} s
        JOIN days ON s.admission_date <= days.day AND (s.discharge_date IS NULL OR s.discharge_date > days.day)
        GROUP BY 1, 2)
SELECT o.hospital_id, o.day, o.occupied, h.bed_capacity,
       {sqltext.rr('o.occupied * 100', 'h.bed_capacity', 1, 'DECIMAL(10,1)')} AS occupancy_pct
FROM occ o JOIN hospitals h ON h.hospital_id = o.hospital_id
"""

HOSPITAL_CENSUS_BY_DAY_AND_STATUS_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d)),
occ AS (SELECT s.admission_id, s.hospital_id, days.day FROM {STAYS} s
        JOIN days ON s.admission_date <= days.day AND (s.discharge_date IS NULL OR s.discharge_date > days.day)
        WHERE s.hospital_id IN (SELECT hospital_id FROM hospitals)),
v AS (SELECT * FROM {FEED} WHERE status IS NOT NULL),
st AS (SELECT o.hospital_id, o.day, o.admission_id,
              coalesce(arg_max(v.status, v.seq), 'Unknown') AS status
       FROM occ o LEFT JOIN v ON v.admission_id = o.admission_id AND CAST(v.changed_at AS DATE) <= o.day
       GROUP BY 1, 2, 3)
SELECT hospital_id, day, status, count(*) AS occupied FROM st GROUP BY 1, 2, 3
"""

UNBILLED_STAYS_SQL = f"""
SELECT admission_id, patient_id, hospital_id, admission_date, discharge_date, status,
       CAST(date_diff('day', coalesce(discharge_date, admission_date), DATE '2025-01-01') AS INTEGER) AS days_since_end
FROM {STAYS} s WHERE NOT EXISTS (SELECT 1 FROM billing b WHERE b.admission_id = s.admission_id)
"""

BILLS_BELOW_TREATMENT_COST_SQL = f"""
WITH t AS (SELECT admission_id, sum(treatment_cost) AS tt FROM {TREATS} GROUP BY 1),
x AS (SELECT b.bill_id, b.admission_id, b.total_amount, CAST(coalesce(t.tt, 0) AS DECIMAL(22,2)) AS treatment_total
      FROM billing b LEFT JOIN t ON t.admission_id = b.admission_id)
SELECT *, CAST(treatment_total - total_amount AS DECIMAL(23,2)) AS shortfall FROM x WHERE total_amount < treatment_total
"""

LATEST_AUDIT_ENTRIES_SQL = """
SELECT * FROM audit_log ORDER BY changed_at DESC NULLS LAST, log_id DESC LIMIT 10
"""

DISTINCT_ADMISSIONS_SQL = "SELECT DISTINCT * FROM admissions"

CURRENT_ADMISSION_STATUS_SQL = f"""
WITH f AS {FEED},
c AS (SELECT admission_id, arg_max(struct_pack(status := status, changed_at := changed_at),
                                   struct_pack(s := seq, r := received_at, e := event_id)) AS cur
      FROM f WHERE status IS NOT NULL GROUP BY 1)
SELECT f.admission_id, count(*) AS versions, CAST(max(f.seq) AS INTEGER) AS last_seq,
       any_value(c.cur.status) AS status, any_value(c.cur.changed_at) AS changed_at
FROM f LEFT JOIN c ON c.admission_id = f.admission_id GROUP BY 1
"""

STALE_STATUS_VERSIONS_SQL = f"""
WITH w AS (SELECT *, max(seq) OVER (PARTITION BY admission_id ORDER BY received_at, event_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sup FROM {FEED})
SELECT event_id, admission_id, seq, status, received_at, CAST(sup AS INTEGER) AS superseded_by_seq
FROM w WHERE sup >= seq
"""

STAY_STATUS_HISTORY_SQL = f"""
WITH f AS (SELECT * FROM {FEED} WHERE status IS NOT NULL),
m AS (SELECT DISTINCT admission_id, changed_at AS moment FROM f),
top AS (SELECT m.admission_id, m.moment, arg_max(f.event_id, struct_pack(s := f.seq, r := f.received_at, e := f.event_id)) AS event_id
        FROM m JOIN f ON f.admission_id = m.admission_id AND f.changed_at <= m.moment GROUP BY 1, 2),
h AS (SELECT admission_id, event_id, min(moment) AS valid_from FROM top GROUP BY 1, 2)
SELECT f.event_id, f.admission_id, f.seq, f.status, h.valid_from,
       lead(h.valid_from) OVER (PARTITION BY f.admission_id ORDER BY h.valid_from) AS valid_to
FROM h JOIN f ON f.event_id = h.event_id
"""

DEATHS_VS_EXPECTED_BY_HOSPITAL_SQL = f"""
WITH s AS (SELECT hospital_id, coalesce(medical_condition, '(none)') AS mc, lower(rtrim(admission_type)) AS ty,
                  coalesce(lower(rtrim(status)) = 'deceased', false)::INT AS died FROM {STAYS}),
x AS (SELECT *, avg(died) OVER (PARTITION BY mc, ty) AS rate FROM s)
SELECT hospital_id, count(*) AS stays, sum(died)::BIGINT AS deaths, sum(rate) AS expected_deaths,
       CASE WHEN sum(rate) > 0 THEN sum(died) / sum(rate) END AS death_ratio
FROM x GROUP BY 1
"""

RECEIVABLES_AGING_SQL = f"""
WITH x AS (SELECT s.hospital_id, b.provider_id, DATE '2025-01-01' - s.discharge_date AS age,
                  b.total_amount - b.insurance_covered - b.patient_paid AS owed
           FROM billing b JOIN {STAYS} s ON s.admission_id = b.admission_id
           WHERE lower(rtrim(b.payment_status)) IN ('pending', 'partially paid'))
SELECT hospital_id, provider_id,
       CASE WHEN age IS NULL THEN 'not discharged' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' ELSE 'over 90' END AS age_band,
       count(*) AS open_bills, count(*) - count(owed) AS unknown_balances, sum(owed) AS balance
FROM x GROUP BY 1, 2, 3
"""

STAY_LENGTH_CURVES_SQL = f"""
WITH s AS (SELECT coalesce(medical_condition, '(none)') AS mc, medical_condition, discharge_date IS NOT NULL AS over,
                  CAST(coalesce(discharge_date, DATE '2025-01-01') - admission_date AS INTEGER) AS day FROM {STAYS}),
e AS (SELECT mc, any_value(medical_condition) AS medical_condition, day, count(*) AS ended FROM s WHERE over AND day >= 0 GROUP BY mc, day),
r AS (SELECT e.*, (SELECT count(*) FROM s WHERE s.mc = e.mc AND s.day >= e.day) AS at_risk FROM e)
SELECT medical_condition, day, at_risk, ended,
       (SELECT product(1 - q.ended / q.at_risk) FROM r q WHERE q.mc = r.mc AND q.day <= r.day) AS share_staying FROM r
"""

REFERENCE_SQL = {
    "receivables_aging": RECEIVABLES_AGING_SQL, "stay_length_curves": STAY_LENGTH_CURVES_SQL,
    "stay_status_history": STAY_STATUS_HISTORY_SQL, "deaths_vs_expected_by_hospital": DEATHS_VS_EXPECTED_BY_HOSPITAL_SQL,
    "revenue_by_hospital_month": REVENUE_BY_HOSPITAL_MONTH_SQL,
    "readmission_rates_by_hospital": READMISSION_RATES_BY_HOSPITAL_SQL,
    "readmission_cost_by_condition": READMISSION_COST_BY_CONDITION_SQL, "insurer_exposure": INSURER_EXPOSURE_SQL,
    "treatment_outcomes_by_doctor": TREATMENT_OUTCOMES_BY_DOCTOR_SQL,
    "length_of_stay_by_department": LENGTH_OF_STAY_BY_DEPARTMENT_SQL, "open_stays_census": OPEN_STAYS_CENSUS_SQL,
    "bed_occupancy_by_day": BED_OCCUPANCY_BY_DAY_SQL,
    "hospital_census_by_day_and_status": HOSPITAL_CENSUS_BY_DAY_AND_STATUS_SQL, "unbilled_stays": UNBILLED_STAYS_SQL,
    "bills_below_treatment_cost": BILLS_BELOW_TREATMENT_COST_SQL, "latest_audit_entries": LATEST_AUDIT_ENTRIES_SQL,
    "distinct_admissions": DISTINCT_ADMISSIONS_SQL, "current_admission_status": CURRENT_ADMISSION_STATUS_SQL,
    "stale_status_versions": STALE_STATUS_VERSIONS_SQL,
}
