"""Stays published for research, with nothing in them that singles out a patient."""

from __future__ import annotations

import hmac
from collections.abc import Callable
from secrets import token_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardline import AS_OF
from wardline.functions.expressions import age_years, as_of_date
from wardline.functions.sqltext import STAYS, age
from wardline.operators.storage import materialize, read_output, scratch_dir, write_once
from wardline.sources.tables import Tables

TRAITS = ["age_band", "gender", "state", "admission_year"]
DETAILS = ["medical_condition", "test_results", "status"]
#: Fewer patients than this can't hide among each other.
FEWEST = 5


def keyed_code(key: bytes, purpose: str) -> Callable[[Column], Column]:
    """A code for each id that can't be worked out without ``key``.

    The key travels inside the function, so it shows in no query plan or event log.
    """
    def codes(ids: pa.Array) -> pa.Array:
        return pa.array([hmac.digest(key, f"{purpose}:{i}".encode(), "sha256").hex() for i in ids.to_pylist()], pa.string())

    codes.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    return F.arrow_udf(codes, StringType())


def research_extract(t: Tables, key: bytes, out: str, as_of: str = AS_OF) -> DataFrame:
    """Write and return one row per stay, without those whose traits fewer than ``FEWEST`` patients share.

    Details that fewer patients have in the published rows are left empty. Patients get codes that depend on ``key``, and rows
    are written in the order of codes of their stays.
    """
    years = age_years("dob", as_of)
    decade = F.floor(years / 10) * 10
    band = (F.when(F.col("dob").isNull() | (F.col("dob") > as_of_date(as_of)), "unknown").when(years >= 90, "90+")
            .otherwise(F.concat_ws("-", decade.cast("string"), (decade + 9).cast("string"))))
    stays = (t.stays.join(t.patients.select("patient_id", "dob", "gender"), "patient_id")
             .join(t.dim("hospitals").select("hospital_id", "state"), "hospital_id")
             .select("admission_id", "patient_id", band.alias("age_band"), "gender", "state",
                     F.year("admission_date").alias("admission_year"), *DETAILS,
                     F.datediff("discharge_date", "admission_date").alias("los_days")))
    stays = materialize(stays)

    def common(rows: DataFrame, columns: list[str]) -> DataFrame:
        """The combinations of ``columns`` that enough patients have; each patient is counted once, before any shuffle by value."""
        return (rows.select("patient_id", *columns).distinct().groupBy(*columns).agg(F.count(F.lit(1)).alias("patients"))
                .filter(F.col("patients") >= FEWEST).select(*[F.col(c).alias(f"shared_{c}") for c in columns]))

    def same(columns: list[str]) -> list[Column]:
        return [F.col(c).eqNullSafe(F.col(f"shared_{c}")) for c in columns]

    published = materialize(stays.join(common(stays, TRAITS), same(TRAITS), "left_semi"))
    result = published
    for c in DETAILS:
        shared = common(published.filter(F.col(c).isNotNull()), [c])
        if t.has_few("admissions", c):
            shared = F.broadcast(shared)
        result = result.join(shared, F.col(c) == F.col(f"shared_{c}"), "left").drop(c).withColumnRenamed(f"shared_{c}", c)
    coded = result.withColumns({"person_code": keyed_code(key, "patient")(F.col("patient_id")),
                                "place": keyed_code(key, "stay")(F.col("admission_id"))})
    write_once(coded.orderBy("place").select("person_code", *TRAITS, *DETAILS, "los_days"), f"{out}/research_extract")
    return read_output(t.spark, f"{out}/research_extract")


def research_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """With a new key, which nobody keeps."""
    return research_extract(Tables(spark, root), token_bytes(32), scratch_dir(spark, "research"))


#: The extract with real patient ids in place of codes.
UNCODED_EXTRACT_SQL = f"""
WITH s AS (SELECT s.patient_id, p.gender, h.state, year(s.admission_date) AS admission_year,
                  s.medical_condition, s.test_results, s.status, s.discharge_date - s.admission_date AS los_days,
                  CASE WHEN p.dob IS NULL OR p.dob > DATE '2025-01-01' THEN 'unknown' WHEN {age('p.dob')} >= 90 THEN '90+'
                       ELSE ({age('p.dob')} // 10 * 10) || '-' || ({age('p.dob')} // 10 * 10 + 9) END AS age_band
           FROM {STAYS} s JOIN patients p ON p.patient_id = s.patient_id JOIN hospitals h ON h.hospital_id = s.hospital_id),
g AS (SELECT age_band, gender, state, admission_year FROM s GROUP BY ALL HAVING count(DISTINCT patient_id) >= 5),
x AS (SELECT s.* FROM s JOIN g ON s.age_band = g.age_band AND s.gender IS NOT DISTINCT FROM g.gender
      AND s.state = g.state AND s.admission_year = g.admission_year)
SELECT patient_id, age_band, gender, state, admission_year,
       CASE WHEN medical_condition IN (SELECT medical_condition FROM x GROUP BY 1 HAVING count(DISTINCT patient_id) >= 5) THEN medical_condition END,
       CASE WHEN test_results IN (SELECT test_results FROM x GROUP BY 1 HAVING count(DISTINCT patient_id) >= 5) THEN test_results END,
       CASE WHEN status IN (SELECT status FROM x GROUP BY 1 HAVING count(DISTINCT patient_id) >= 5) THEN status END, los_days
FROM x
"""
