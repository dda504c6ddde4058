"""Procedure argument checks and hand-computed results on small made-up tables."""

from __future__ import annotations

import os

import pytest

from wardline.plans.procedures import (
    ProcedureError, blood_matcher, compatible_donor_types, patient_history, revenue_summary,
)
from wardline.sources.tables import Tables


def test_compatibility_rule_has_27_pairs():
    types = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
    assert sum(len(compatible_donor_types(t)) for t in types) == 27
    assert compatible_donor_types("O-") == ["O-"] and len(compatible_donor_types("AB+")) == 8
    assert compatible_donor_types("0+") == []


def test_errors(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    with pytest.raises(ProcedureError, match="Patient name cannot be empty"):
        patient_history(t, "   ")
    with pytest.raises(ProcedureError, match="Hospital not found"):
        revenue_summary(t, hospital_id=-1)
    with pytest.raises(ProcedureError, match="Patient not found"):
        blood_matcher(t, patient_id=-1)


def test_revenue_summary_always_one_row(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    row = revenue_summary(t, hospital_id=7, year=1990).collect()
    assert len(row) == 1 and row[0]["total_admissions"] == 0 and row[0]["gross_revenue"] is None


def test_blood_matcher_rows_per_recipient_hospital(spark, tmp_path):
    # made-up patients: recipient 1 (O-) stayed at hospitals 10 and 20; donor 2 (O-) at 10; donor 3 (O+) at 20
    pats = spark.createDataFrame(
        [(1, "Rec", "1980-01-01", "O-"), (2, "Don", "1990-01-01", "O-"), (3, "Pos", "1990-01-01", "O+"),
         (4, "Kid", "2010-01-01", "O-")], "patient_id long, full_name string, dob string, blood_type string") \
        .selectExpr("patient_id", "full_name", "cast(dob as date) dob", "'Male' gender", "blood_type")
    stays = spark.createDataFrame([(1, 1, 10), (2, 1, 20), (3, 2, 10), (4, 3, 20), (5, 4, 10)],
                                  "admission_id long, patient_id long, hospital_id long")
    hosp = spark.createDataFrame([(10, "Ten"), (20, "Twenty")], "hospital_id long, hospital_name string")
    t = Tables(spark, str(tmp_path), {"patients": pats, "admissions": stays, "hospitals": hosp})
    rows = [(r.donor_name, r.same_hospital, r.donor_hospital) for r in blood_matcher(t, 1).collect()]
    assert sorted(rows) == [("Don", 0, "Ten"), ("Don", 1, "Ten")]
