"""Point lookups and the query shapes the tuning notes compare.

Date ranges are written as ranges (never ``year(d) = y``) so the Parquet scan
receives them as pushed filters; the ``IN`` and ``EXISTS`` forms of the
condition search both plan as one left-semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import sqltext
from wardline.functions.expressions import money_mean, name_matches, year_range
from wardline.functions.sqltext import STAYS
from wardline.plans.reports import condition_bill_stats
from wardline.sources.tables import Tables


def condition_average(t: Tables) -> DataFrame:
    """Average bill per medical condition, highest first."""
    _, stats = condition_bill_stats(t)
    return stats.select(
        "medical_condition",
        money_mean(F.col("_sum"), F.col("_n")).cast("decimal(16,2)").alias("avg_billing"),
    ).orderBy(F.col("avg_billing").desc())


def patient_stays(t: Tables, patient_id: int = 1, start: str = "2022-01-01", end: str = "2024-12-31") -> DataFrame:
    """One patient's stays admitted within [start, end]."""
    return (t["admissions"].filter((F.col("patient_id") == patient_id)
                                   & F.col("admission_date").between(F.lit(start).cast("date"),
                                                                     F.lit(end).cast("date")))
            .dropDuplicates(["admission_id"])
            .select("patient_id", "admission_date", "medical_condition"))


def patients_with_condition(t: Tables, condition: str = "Sepsis") -> DataFrame:
    """Patients with at least one stay of ``condition``, each once."""
    having = t["admissions"].filter(F.col("medical_condition") == condition).select("patient_id")
    return t.patients.join(having, "patient_id", "left_semi").select("full_name", "blood_type")


def bills_vs_condition_average(t: Tables) -> DataFrame:
    """Every billed stay (condition known) beside its condition's average bill."""
    bills, stats = condition_bill_stats(t)
    return (bills.filter(F.col("medical_condition").isNotNull())
            .join(stats, "medical_condition")
            .join(t.patients.select("patient_id", "full_name"), "patient_id")
            .select("full_name", "medical_condition", "total_amount",
                    money_mean(F.col("_sum"), F.col("_n")).cast("decimal(16,2)").alias("condition_avg")))


def admissions_in_year(t: Tables, year: int = 2023) -> DataFrame:
    """Every distinct stay row admitted in one calendar year."""
    return t["admissions"].filter(year_range("admission_date", year)).distinct()


def bills_by_name(t: Tables, name: str = "varholt", start: str = "2022-01-01", end: str = "2024-12-31") -> DataFrame:
    """Billed stays in [start, end] of the patients whose name contains ``name``.

    Stays meet the patients before their repeats are removed, so only the patients' own are shuffled for that.
    """
    pats = t.patients.filter(name_matches("full_name", name)).select("patient_id", "full_name")
    stays = t["admissions"].filter(F.col("admission_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return (stays.join(pats, "patient_id").dropDuplicates(["admission_id"])
            .join(t.billing.select("admission_id", "total_amount"), "admission_id")
            .select("full_name", "admission_date", "medical_condition", "total_amount"))


def condition_average_job(spark: SparkSession, root: str) -> DataFrame:
    return condition_average(Tables(spark, root))


def patient_stays_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_stays(Tables(spark, root))


def patients_with_condition_job(spark: SparkSession, root: str) -> DataFrame:
    return patients_with_condition(Tables(spark, root))


def bills_vs_condition_average_job(spark: SparkSession, root: str) -> DataFrame:
    return bills_vs_condition_average(Tables(spark, root))


def admissions_in_year_job(spark: SparkSession, root: str) -> DataFrame:
    return admissions_in_year(Tables(spark, root))


def bills_by_name_job(spark: SparkSession, root: str) -> DataFrame:
    return bills_by_name(Tables(spark, root))


# Reference SQL (DuckDB) stating what each lookup returns, over the raw tables.

CONDITION_AVERAGE_SQL = f"""
SELECT s.medical_condition, {sqltext.money_mean('sum(b.total_amount)', 'count(*)')} AS avg_billing
FROM billing b JOIN {STAYS} s ON s.admission_id = b.admission_id GROUP BY 1
"""

PATIENT_STAYS_SQL = f"""
SELECT patient_id, admission_date, medical_condition FROM {STAYS} s
WHERE patient_id = 1 AND admission_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
"""

PATIENTS_WITH_CONDITION_SQL = """
SELECT full_name, blood_type FROM patients p
WHERE EXISTS (SELECT 1 FROM admissions a WHERE a.patient_id = p.patient_id AND a.medical_condition = 'Sepsis')
"""

BILLS_VS_CONDITION_AVERAGE_SQL = f"""
WITH b AS (SELECT b.total_amount, s.patient_id, s.medical_condition FROM billing b
           JOIN {STAYS} s ON s.admission_id = b.admission_id),
c AS (SELECT medical_condition, {sqltext.money_mean('sum(total_amount)', 'count(*)')} AS condition_avg FROM b GROUP BY 1)
SELECT p.full_name, b.medical_condition, b.total_amount, c.condition_avg
FROM b JOIN c ON c.medical_condition = b.medical_condition JOIN patients p ON p.patient_id = b.patient_id
"""

ADMISSIONS_IN_YEAR_SQL = """
SELECT DISTINCT * FROM admissions WHERE admission_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
"""

BILLS_BY_NAME_SQL = f"""
SELECT p.full_name, s.admission_date, s.medical_condition, b.total_amount
FROM {STAYS} s JOIN patients p ON p.patient_id = s.patient_id JOIN billing b ON b.admission_id = s.admission_id
WHERE strip_accents(lower(p.full_name)) LIKE '%varholt%'
  AND s.admission_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
"""

REFERENCE_SQL = {"condition_average": CONDITION_AVERAGE_SQL, "patient_stays": PATIENT_STAYS_SQL, "patients_with_condition": PATIENTS_WITH_CONDITION_SQL,
                 "bills_vs_condition_average": BILLS_VS_CONDITION_AVERAGE_SQL,
                 "admissions_in_year": ADMISSIONS_IN_YEAR_SQL, "bills_by_name": BILLS_BY_NAME_SQL}
