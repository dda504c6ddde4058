"""Parameterised procedures: patient history, revenue report, blood-donor matching.

Arguments are validated before any plan is built; a failed check raises
``ProcedureError`` carrying SQLSTATE 45000 and the user-facing message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import AS_OF
from wardline.functions import sqltext
from wardline.functions.expressions import (
    age_years, is_enum, los_days, month_key, name_matches, year_range,
)
from wardline.functions.sqltext import STAYS, TREATS
from wardline.sources.tables import Tables


class ProcedureError(Exception):
    sqlstate = "45000"


BLOOD_TYPES = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]


def _antigens(blood_type: str) -> set[str]:
    group, rh = blood_type[:-1], blood_type[-1]
    out = set(group) - {"O"}
    if rh == "+":
        out.add("Rh")
    return out


def compatible_donor_types(recipient_type: str | None) -> list[str]:
    """Donor types whose antigens (A, B, Rh+) are all carried by the recipient's type."""
    if recipient_type not in BLOOD_TYPES:
        return []
    return [d for d in BLOOD_TYPES if _antigens(d) <= _antigens(recipient_type)]


def patient_history(t: Tables, name: str | None = "varholt", start: str | None = None,
                    end: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Treatment-level history of the patients whose name contains ``name``.

    Repeated stays and treatments are removed after the joins that cut them to these patients.
    """
    if name is None or not name.strip():
        raise ProcedureError("Error: Patient name cannot be empty.")
    pats = t.patients.filter(name_matches("full_name", name)).select(
        "patient_id", F.col("full_name").alias("patient_name"), "dob", "blood_type")
    bounds = F.lit(True)
    if start is not None:
        bounds = bounds & (F.col("admission_date") >= F.lit(start).cast("date"))
    if end is not None:
        bounds = bounds & (F.col("admission_date") <= F.lit(end).cast("date"))
    df = (t["admissions"].filter(bounds).join(pats, "patient_id").dropDuplicates(["admission_id"])
          .join(t.billing.select("admission_id", "total_amount", "insurance_covered", "patient_paid",
                                 "payment_status"), "admission_id")
          .join(t.doctors.select("doctor_id", F.col("full_name").alias("doctor_name"), "specialization"),
                "doctor_id")
          .join(t.dim("hospitals").select("hospital_id", "hospital_name"), "hospital_id")
          .join(t["treatments"].select("admission_id", "treatment_id", "treatment_name", "medication",
                                       "treatment_cost", "treatment_date", F.col("outcome").alias("treatment_outcome")),
                "admission_id").dropDuplicates(["treatment_id"]))
    return df.orderBy("admission_date", "treatment_date", "admission_id", "treatment_id").select(
        "patient_id", "patient_name", age_years("dob", as_of).alias("age"), "blood_type", "admission_id",
        "admission_date", "discharge_date", los_days(as_of=as_of).cast("int").alias("los_days"),
        "admission_type", "medical_condition", "test_results", F.col("status").alias("admission_status"),
        "doctor_name", "specialization", "hospital_name", "treatment_name", "medication", "treatment_cost",
        "treatment_outcome", "total_amount", "insurance_covered", "patient_paid", "payment_status")


def _hospital_name(t: Tables, hospital_id: int) -> str:
    row = t["hospitals"].filter(F.col("hospital_id") == hospital_id).select("hospital_name").first()
    if row is None or row[0] is None:
        raise ProcedureError("Error: Hospital not found.")
    return row[0]


def _hospital_bills(t: Tables, hospital_id: int, year: int | None) -> DataFrame:
    cond = F.col("hospital_id") == hospital_id
    if year is not None:
        cond = cond & year_range("admission_date", year)
    stays = t.stays_where(cond)
    return stays.join(t.billing.drop("bill_id"), "admission_id")


def revenue_summary(t: Tables, hospital_id: int = 7, year: int | None = 2023) -> DataFrame:
    """One hospital's billed stays in one admission year (or all years): always one row."""
    name = _hospital_name(t, hospital_id)
    uncollected = F.col("_gross") - F.col("_ins") - F.col("_paid")
    return _hospital_bills(t, hospital_id, year).agg(
        F.count(F.lit(1)).alias("total_admissions"),
        F.sum("total_amount").alias("_gross"), F.sum("insurance_covered").alias("_ins"),
        F.sum("patient_paid").alias("_paid"),
        F.count_if(is_enum("payment_status", "Paid")).alias("fully_paid_bills"),
        F.count_if(F.col("payment_status").isNotNull() & ~is_enum("payment_status", "Paid"))
        .alias("outstanding_bills"),
    ).select(
        F.lit(name).alias("hospital"), F.lit(year).cast("int").alias("report_year"), "total_admissions",
        F.col("_gross").cast("decimal(22,2)").alias("gross_revenue"),
        F.col("_ins").cast("decimal(22,2)").alias("insured_amount"),
        F.col("_paid").cast("decimal(22,2)").alias("collected_from_patients"),
        uncollected.cast("decimal(24,2)").alias("uncollected"), "fully_paid_bills", "outstanding_bills")


def revenue_monthly(t: Tables, hospital_id: int = 7, year: int | None = 2023) -> DataFrame:
    """The same stays as ``revenue_summary``, by admission month."""
    _hospital_name(t, hospital_id)
    return _hospital_bills(t, hospital_id, year).groupBy(month_key("admission_date").alias("month")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        F.sum("insurance_covered").cast("decimal(22,2)").alias("insured"),
        F.sum("patient_paid").cast("decimal(22,2)").alias("collected"),
    ).orderBy("month")


PRIORITY_SAME = "⭐ Priority — Same Hospital"
PRIORITY_OTHER = "   Available — Different Hospital"


def blood_matcher(t: Tables, patient_id: int = 1, as_of: str = AS_OF) -> DataFrame:
    """Compatible donors aged 18 to 65 for one patient, same-hospital donors first, then youngest.

    The grain is (donor, donor's hospital, recipient's hospital) over all stays of
    both. The recipient's hospitals are one patient's (at most the hospital count),
    so they travel as a literal array; each donor-hospital row is repeated once per
    recipient hospital with ``explode`` instead of a cross join.
    """
    rec = t.patients.filter(F.col("patient_id") == patient_id).select("full_name", "blood_type").first()
    if rec is None or rec["full_name"] is None:
        raise ProcedureError("Error: Patient not found.")
    rec_hospitals = [r[0] for r in t["admissions"].filter(F.col("patient_id") == patient_id)
                     .select("hospital_id").distinct().collect()]
    donor_types = compatible_donor_types(rec["blood_type"])
    age = age_years("dob", as_of)
    donors = (t.patients.filter((F.col("patient_id") != patient_id) & F.col("blood_type").isin(donor_types))
              .withColumn("donor_age", age).filter(F.col("donor_age").between(18, 65))
              .select("patient_id", F.col("full_name").alias("donor_name"),
                      F.col("blood_type").alias("donor_blood_type"), "donor_age"))
    donor_hospitals = (t["admissions"].select("patient_id", "hospital_id").distinct()
                       .join(donors, "patient_id")
                       .join(t.dim("hospitals").select("hospital_id", F.col("hospital_name").alias("donor_hospital")),
                             "hospital_id"))
    k = len(rec_hospitals)
    if k == 0:
        return donor_hospitals.limit(0).select(
            F.lit(rec["full_name"]).alias("recipient_name"), F.lit(rec["blood_type"]).alias("recipient_blood_type"),
            "donor_name", "donor_blood_type", "donor_age", F.lit(0).alias("same_hospital"), "donor_hospital",
            F.lit(PRIORITY_OTHER).alias("match_priority"))
    same_here = F.col("hospital_id").isin(rec_hospitals)
    # one row per recipient hospital: the equal one (if any) gives same_hospital 1, the rest 0
    flags = F.when(same_here, F.concat(F.array(F.lit(1)), F.array_repeat(F.lit(0), k - 1))) \
        .otherwise(F.array_repeat(F.lit(0), k))
    rows = donor_hospitals.withColumn("same_hospital", F.explode(flags))
    return rows.orderBy(F.col("same_hospital").desc(), "donor_age", "patient_id", "hospital_id").select(
        F.lit(rec["full_name"]).alias("recipient_name"), F.lit(rec["blood_type"]).alias("recipient_blood_type"),
        "donor_name", "donor_blood_type", "donor_age", F.col("same_hospital").cast("int"), "donor_hospital",
        F.when(F.col("same_hospital") == 1, PRIORITY_SAME).otherwise(PRIORITY_OTHER).alias("match_priority"))


def compatibility_pairs(spark: SparkSession) -> DataFrame:
    """The compatible (recipient, donor) blood-type pairs as a small relation (27 rows, from the rule)."""
    rows = [(r, d) for r in BLOOD_TYPES for d in compatible_donor_types(r)]
    return spark.createDataFrame(rows, "recipient_type string, donor_type string")


def donor_counts_by_patient_hospital(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """For every existing patient with a stay and every hospital where they stayed: eligible
    compatible donors (other patients aged 18 to 65 with a stay) overall and with a stay at
    that hospital.

    Donors are counted per (hospital, blood type) and per blood type, tables bounded by
    hospitals x 8 types; the compatibility rule folds them into per-(hospital, recipient
    type) totals, and each patient-hospital pair reads its total with one join. No
    recipient-donor pairs are formed.
    """
    spark = t.spark
    pats = t.patients.select("patient_id", "blood_type", age_years("dob", as_of).alias("_age"))
    visits = t["admissions"].select("patient_id", "hospital_id").distinct().join(pats, "patient_id")
    eligible = F.col("_age").between(18, 65) & F.col("blood_type").isin(BLOOD_TYPES)
    compat = F.broadcast(compatibility_pairs(spark))
    donor_visits = visits.filter(eligible)
    at_hospital = (donor_visits.groupBy("hospital_id", F.col("blood_type").alias("donor_type")).count()
                   .join(compat, "donor_type").groupBy("hospital_id", F.col("recipient_type").alias("blood_type"))
                   .agg(F.sum("count").alias("_at")))
    overall = (donor_visits.select("patient_id", F.col("blood_type").alias("donor_type")).distinct()
               .groupBy("donor_type").count().join(compat, "donor_type")
               .groupBy(F.col("recipient_type").alias("blood_type")).agg(F.sum("count").alias("_all")))
    self_count = F.when(eligible, 1).otherwise(0)
    return (visits.join(at_hospital, ["hospital_id", "blood_type"], "left").join(F.broadcast(overall), "blood_type", "left")
            .select("patient_id", "blood_type", "hospital_id",
                    (F.coalesce("_at", F.lit(0)) - self_count).cast("long").alias("donors_at_hospital"),
                    (F.coalesce("_all", F.lit(0)) - self_count).cast("long").alias("donors_overall")))


def donor_counts_by_patient_hospital_job(spark: SparkSession, root: str) -> DataFrame:
    return donor_counts_by_patient_hospital(Tables(spark, root))


def patient_history_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_history(Tables(spark, root))


def revenue_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_summary(Tables(spark, root))


def revenue_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_monthly(Tables(spark, root))


def blood_matcher_job(spark: SparkSession, root: str) -> DataFrame:
    return blood_matcher(Tables(spark, root))


# Reference SQL (DuckDB) for the procedures with their standard arguments.

def _antigen_sql(col: str) -> dict[str, str]:
    return {"a": f"{col} IN ('A+', 'A-', 'AB+', 'AB-')", "b": f"{col} IN ('B+', 'B-', 'AB+', 'AB-')",
            "rh": f"{col} IN ('A+', 'B+', 'AB+', 'O+')",
            "known": f"{col} IN ('A+', 'A-', 'B+', 'B-', 'AB+', 'AB-', 'O+', 'O-')"}


_D, _R = _antigen_sql("d.blood_type"), _antigen_sql("r.blood_type")

BLOOD_MATCHER_SQL = f"""
WITH r AS (SELECT * FROM patients WHERE patient_id = 1),
rh AS (SELECT DISTINCT hospital_id FROM admissions WHERE patient_id = 1),
d AS (SELECT d.* FROM patients d, r
      WHERE d.patient_id <> 1 AND {sqltext.age('d.dob')} BETWEEN 18 AND 65 AND {_D['known']} AND {_R['known']}
        AND (NOT {_D['a']} OR {_R['a']}) AND (NOT {_D['b']} OR {_R['b']}) AND (NOT {_D['rh']} OR {_R['rh']})),
dh AS (SELECT DISTINCT d.patient_id, d.full_name, d.blood_type, {sqltext.age('d.dob')} AS donor_age, s.hospital_id, h.hospital_name
       FROM d JOIN admissions s ON s.patient_id = d.patient_id JOIN hospitals h ON h.hospital_id = s.hospital_id)
SELECT r.full_name AS recipient_name, r.blood_type AS recipient_blood_type, dh.full_name AS donor_name,
       dh.blood_type AS donor_blood_type, dh.donor_age, CAST(dh.hospital_id = rh.hospital_id AS INTEGER) AS same_hospital,
       dh.hospital_name AS donor_hospital,
       CASE WHEN dh.hospital_id = rh.hospital_id THEN '⭐ Priority — Same Hospital'
            ELSE '   Available — Different Hospital' END AS match_priority
FROM dh CROSS JOIN rh CROSS JOIN r
"""

PATIENT_HISTORY_SQL = f"""
SELECT p.patient_id, p.full_name AS patient_name, {sqltext.age('p.dob')} AS age, p.blood_type, s.admission_id, s.admission_date,
       s.discharge_date, CAST({sqltext.los('s.admission_date', 's.discharge_date')} AS INTEGER) AS los_days, s.admission_type,
       s.medical_condition, s.test_results, s.status AS admission_status, d.full_name AS doctor_name, d.specialization,
       h.hospital_name, t.treatment_name, t.medication, t.treatment_cost, t.outcome AS treatment_outcome,
       b.total_amount, b.insurance_covered, b.patient_paid, b.payment_status
FROM {STAYS} s JOIN patients p ON p.patient_id = s.patient_id JOIN billing b ON b.admission_id = s.admission_id
JOIN doctors d ON d.doctor_id = s.doctor_id JOIN hospitals h ON h.hospital_id = s.hospital_id
JOIN {TREATS} t ON t.admission_id = s.admission_id
WHERE strip_accents(lower(p.full_name)) LIKE '%varholt%'
"""

_HOSPITAL_BILLS = f"""(SELECT s.admission_date, b.* FROM {STAYS} s JOIN billing b ON b.admission_id = s.admission_id
  WHERE s.hospital_id = 7 AND s.admission_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31')"""

REVENUE_SUMMARY_SQL = f"""
SELECT (SELECT hospital_name FROM hospitals WHERE hospital_id = 7) AS hospital, 2023 AS report_year,
       count(*) AS total_admissions, CAST(sum(total_amount) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(sum(insurance_covered) AS DECIMAL(22,2)) AS insured_amount,
       CAST(sum(patient_paid) AS DECIMAL(22,2)) AS collected_from_patients,
       CAST(sum(total_amount) - sum(insurance_covered) - sum(patient_paid) AS DECIMAL(24,2)) AS uncollected,
       count(*) FILTER (WHERE {sqltext.enum('payment_status', 'Paid')}) AS fully_paid_bills,
       count(*) FILTER (WHERE payment_status IS NOT NULL AND NOT {sqltext.enum('payment_status', 'Paid')}) AS outstanding_bills
FROM {_HOSPITAL_BILLS}
"""

REVENUE_MONTHLY_SQL = f"""
SELECT strftime(admission_date, '%Y-%m') AS month, count(*) AS admissions,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(insurance_covered) AS DECIMAL(22,2)) AS insured,
       CAST(sum(patient_paid) AS DECIMAL(22,2)) AS collected
FROM {_HOSPITAL_BILLS} GROUP BY 1
"""

DONOR_COUNTS_BY_PATIENT_HOSPITAL_SQL = f"""
WITH p AS (SELECT patient_id, blood_type, {sqltext.age('dob')} AS age FROM patients),
v AS (SELECT DISTINCT s.patient_id, s.hospital_id FROM admissions s),
r AS (SELECT v.patient_id, p.blood_type, v.hospital_id FROM v JOIN p ON p.patient_id = v.patient_id),
d AS (SELECT r.patient_id, r.blood_type, r.hospital_id FROM r JOIN p USING (patient_id)
      WHERE p.age BETWEEN 18 AND 65 AND {_antigen_sql('r.blood_type')['known']}),
pairs AS (SELECT x.patient_id, x.hospital_id, y.patient_id AS donor, y.hospital_id AS donor_hospital
          FROM r x JOIN d y ON y.patient_id <> x.patient_id
          WHERE {_antigen_sql('x.blood_type')['known']}
            AND (NOT {_antigen_sql('y.blood_type')['a']} OR {_antigen_sql('x.blood_type')['a']})
            AND (NOT {_antigen_sql('y.blood_type')['b']} OR {_antigen_sql('x.blood_type')['b']})
            AND (NOT {_antigen_sql('y.blood_type')['rh']} OR {_antigen_sql('x.blood_type')['rh']}))
SELECT r.patient_id, r.blood_type, r.hospital_id,
       (SELECT count(DISTINCT donor) FROM pairs q WHERE q.patient_id = r.patient_id AND q.hospital_id = r.hospital_id
          AND q.donor_hospital = r.hospital_id) AS donors_at_hospital,
       (SELECT count(DISTINCT donor) FROM pairs q WHERE q.patient_id = r.patient_id) AS donors_overall
FROM r
"""

REFERENCE_SQL = {"donor_counts_by_patient_hospital": DONOR_COUNTS_BY_PATIENT_HOSPITAL_SQL,
                 "blood_matcher": BLOOD_MATCHER_SQL, "patient_history": PATIENT_HISTORY_SQL,
                 "revenue_summary": REVENUE_SUMMARY_SQL, "revenue_monthly": REVENUE_MONTHLY_SQL}
