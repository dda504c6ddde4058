"""Threshold, rounding and grain edges on small made-up tables (every row here is invented)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as Dec

from pyspark.sql import functions as F

from wardline.plans import procedures, reports, writes
from wardline.sources.schema import SCHEMAS
from wardline.sources.tables import Tables

D = dt.date.fromisoformat


def frame(spark, table, rows):
    """Rows given as dicts; omitted columns are NULL."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def tables(spark, tmp_path, **rows):
    return Tables(spark, str(tmp_path), {name: frame(spark, name, r) for name, r in rows.items()})


HOSPITALS = [{"hospital_id": 1, "hospital_name": "North", "state": "S", "type": "Public", "bed_capacity": 10},
             {"hospital_id": 2, "hospital_name": "South", "state": "S", "type": "private ", "bed_capacity": 0}]
PATIENTS = [{"patient_id": p, "full_name": f"P{p}", "dob": D("1990-01-01"), "blood_type": "O-"} for p in range(1, 9)]


def stay(aid, pid, adm, dis=None, hid=1, cond="Flu", **kw):
    return {"admission_id": aid, "patient_id": pid, "hospital_id": hid, "doctor_id": 1, "department_id": 1,
            "admission_date": D(adm), "discharge_date": D(dis) if dis else None, "admission_type": "Elective",
            "room_number": 1, "medical_condition": cond, **kw}


def test_readmission_flag_boundaries(spark, tmp_path):
    gaps = [-1, 0, 30, 31, 90, 91]
    stays = []
    for i, g in enumerate(gaps):
        first_end = D("2020-06-01")
        stays += [stay(100 + i, i + 1, "2020-05-01", "2020-06-01"),
                  stay(200 + i, i + 1, str(first_end + dt.timedelta(days=g)))]
    stays.append(stay(300, 7, "2020-01-01"))          # open stay ...
    stays.append(stay(301, 7, "2020-02-01", "2020-02-05"))  # ... so the next stay has no row
    stays.append(stays[0])                            # an exact repeat counts once
    t = tables(spark, tmp_path, admissions=stays, patients=PATIENTS)
    got = {r.days_since_last_discharge: r.readmission_flag for r in reports.readmissions(t).collect()}
    assert got == {-1: "🚨 30-Day Readmission", 0: "🚨 30-Day Readmission", 30: "🚨 30-Day Readmission",
                   31: "⚠️  90-Day Readmission", 90: "⚠️  90-Day Readmission", 91: "Routine Admission"}


def test_cost_gap_boundaries_and_journey(spark, tmp_path):
    gaps = {1: "3000.00", 2: "3000.01", 3: "10000.00", 4: "10000.01", 5: "-5.00"}
    stays = [stay(a, a, "2021-01-01", "2021-01-03") for a in gaps]
    treats = []
    for a in gaps:
        treats += [{"treatment_id": a * 10 + 2, "admission_id": a, "treatment_name": "B", "treatment_date": D("2021-01-02"),
                    "treatment_cost": Dec("50.00"), "outcome": "Successful"},
                   {"treatment_id": a * 10 + 1, "admission_id": a, "treatment_name": "A", "treatment_date": D("2021-01-02"),
                    "treatment_cost": Dec("50.00"), "outcome": "Successful"}]
    treats.append(treats[0])  # an exact repeat counts once
    bills = [{"bill_id": a, "admission_id": a, "total_amount": Dec(g) + Dec("100.00")} for a, g in gaps.items()]
    t = tables(spark, tmp_path, admissions=stays, treatments=treats, billing=bills, patients=PATIENTS)
    rows = {r.unexplained_gap: (r.gap_flag, r.num_treatments, r.treatment_journey)
            for r in reports.cost_reconciliation(t).collect()}
    assert rows[Dec("3000.00")][0] == "🟢 Within Normal Range"
    assert rows[Dec("3000.01")][0] == "🟡 Moderate Gap"
    assert rows[Dec("10000.00")][0] == "🟡 Moderate Gap"
    assert rows[Dec("10000.01")][0] == "🔴 High Gap — Audit Required"
    assert rows[Dec("-5.00")][0] == "🟢 Within Normal Range"
    assert {v[1:] for v in rows.values()} == {(2, "A → B")}


def test_scorecard_needs_three_billed_stays(spark, tmp_path):
    stays = [stay(i, i, "2022-01-01", "2022-01-02", hid=1 if i <= 3 else 2) for i in range(1, 6)]
    bills = [{"bill_id": i, "admission_id": i, "total_amount": Dec("10.00")} for i in range(1, 6)]
    t = tables(spark, tmp_path, admissions=stays, billing=bills, hospitals=HOSPITALS)
    assert [r.hospital_name for r in reports.hospital_scorecard(t).collect()] == ["North"]


def test_bill_equal_to_average_is_not_above(spark, tmp_path):
    stays = [stay(i, i, "2022-01-01") for i in range(1, 4)]
    amounts = ["10.00", "20.00", "30.00"]  # average 20.00 exactly
    bills = [{"bill_id": i, "admission_id": i, "total_amount": Dec(a)} for i, a in zip(range(1, 4), amounts)]
    t = tables(spark, tmp_path, admissions=stays, billing=bills, patients=PATIENTS, hospitals=HOSPITALS)
    rows = reports.above_average_bills(t).collect()
    assert [(r.this_bill, r.condition_avg_bill, r.above_avg_by) for r in rows] == [(Dec("30.00"), Dec("20.00"), Dec("10.00"))]


def test_guard_cent_boundaries(spark, tmp_path):
    stays = [stay(a, 1, "2024-12-20") for a in (1, 2, 3, 4)]
    treats = [{"treatment_id": a, "admission_id": a, "treatment_name": "X", "treatment_date": D("2024-12-21"),
               "treatment_cost": Dec("100.00"), "outcome": "Ongoing"} for a in (1, 2, 3)]
    subs = [{"submission_id": s, "admission_id": a, "total_amount": Dec(v), "submitted_at": dt.datetime(2024, 12, 22, s)}
            for s, a, v in ((1, 1, "99.99"), (2, 2, "100.00"), (3, 3, "100.01"), (4, 4, "0.00"))]
    subs.append({"submission_id": 5, "admission_id": 2, "total_amount": Dec("500.00"),
                 "submitted_at": dt.datetime(2024, 12, 23)})  # the stay already got a bill above
    subs.append({"submission_id": 6, "admission_id": 1, "total_amount": Dec("100.00"),
                 "submitted_at": dt.datetime(2024, 12, 23)})  # first passing bill of stay 1
    subs.append({"submission_id": 7, "admission_id": 99, "total_amount": None,
                 "submitted_at": dt.datetime(2024, 12, 23)})  # no total: not_null comes first
    t = tables(spark, tmp_path, admissions=stays, treatments=treats, bill_submissions=subs,
               billing=[{"bill_id": 40, "admission_id": 77, "total_amount": Dec("1.00")}], insurance_providers=[])
    passed = {r.submission_id: r.passed for r in writes.guard_billing_floor(t).collect()}
    assert passed == {1: False, 2: True, 3: True, 4: True, 5: True, 6: True, 7: True}
    got = {r.submission_id: (r.status, r.reason, r.bill_id) for r in writes.post_bill_submissions(t).collect()}
    assert got == {1: ("rejected", "guard", None), 2: ("accepted", None, 41), 3: ("accepted", None, 42),
                   4: ("accepted", None, 43), 5: ("rejected", "unique", None), 6: ("accepted", None, 44),
                   7: ("rejected", "not_null", None)}


def test_donor_age_boundaries(spark, tmp_path):
    def born(years_before):
        return D(f"{2025 - years_before}-01-01")

    pats = [{"patient_id": 1, "full_name": "Rec", "dob": D("1980-06-01"), "blood_type": "O-"}]
    ages = {2: 17, 3: 18, 4: 65, 5: 66}
    pats += [{"patient_id": p, "full_name": f"D{a}", "dob": born(a), "blood_type": "O-"} for p, a in ages.items()]
    pats.append({"patient_id": 6, "full_name": "Late", "dob": D("2007-01-02"), "blood_type": "O-"})  # 17 until tomorrow
    stays = [stay(p, p, "2024-01-01", "2024-01-02") for p in range(1, 7)]
    t = tables(spark, tmp_path, patients=pats, admissions=stays, hospitals=HOSPITALS)
    got = sorted(r.donor_age for r in procedures.blood_matcher(t, 1).collect())
    assert got == [18, 65]


def test_moving_average_skips_missing_months(spark, tmp_path):
    bills = [{"bill_id": i, "admission_id": i, "total_amount": Dec(a), "payment_date": D(d) if d else None}
             for i, (a, d) in enumerate([("30.00", "2023-09-05"), ("60.00", "2023-10-05"), ("91.00", "2023-12-05"),
                                         ("5.00", None)], start=1)]
    t = tables(spark, tmp_path, billing=bills)
    rows = reports.monthly_revenue(t).collect()
    assert [r.payment_month for r in rows] == ["2023-09", "2023-10", "2023-12"]
    assert rows[-1].moving_avg_3month == Dec("60.33") and rows[-1].running_total == Dec("181.00")


def test_quartile_sizes_and_ties(spark, tmp_path):
    pats = [{"patient_id": p, "full_name": f"P{p}", "blood_type": "A+"} for p in range(1, 8)]
    stays = [stay(p, p, "2022-01-01") for p in range(1, 8)]
    bills = [{"bill_id": p, "admission_id": p, "total_amount": Dec("10.00")} for p in range(1, 8)]  # all tied
    t = tables(spark, tmp_path, patients=pats, admissions=stays, billing=bills)
    rows = reports.spend_quartiles(t).orderBy("patient_id").collect()
    assert [r.spend_quartile for r in rows] == [1, 1, 2, 2, 3, 3, 4]
    assert {r.pct_of_total_revenue for r in rows} == {Dec("14.29")}


def test_severity_class_boundaries(spark, tmp_path):
    # zero stay length and zero cost leave score = (30e + 25a + 25c) / n
    def group(cond, start, n, emergencies, abnormal):
        out = []
        for i in range(n):
            out.append(stay(start + i, 1, "2022-03-01", "2022-03-01", cond=cond,
                            admission_type="EMERGENCY" if i < emergencies else "Elective",
                            test_results="abnormal " if i < abnormal else "Normal", status="Discharged"))
        return out

    stays = group("Fifteen", 10, 2, 1, 0) + group("TwentyFive", 20, 1, 0, 1) + group("Forty", 30, 4, 2, 4) \
        + group("Low", 40, 1, 0, 0)
    treats = [{"treatment_id": s["admission_id"], "admission_id": s["admission_id"], "treatment_name": "X",
               "treatment_date": D("2022-03-01"), "treatment_cost": Dec("0.00"), "outcome": "Failed"} for s in stays]
    bills = [{"bill_id": s["admission_id"], "admission_id": s["admission_id"], "total_amount": Dec("0.00"),
              "insurance_covered": Dec("0.00"), "patient_paid": Dec("0.00")} for s in stays]
    t = tables(spark, tmp_path, admissions=stays, treatments=treats, billing=bills)
    got = {r.medical_condition: (r.severity_score, r.risk_classification, r.severity_rank)
           for r in reports.condition_severity(t).collect()}
    assert got == {"Forty": (Dec("40.00"), "🔴 Critical Condition", 1), "TwentyFive": (Dec("25.00"), "🟠 High Risk", 2),
                   "Fifteen": (Dec("15.00"), "🟡 Moderate Risk", 3), "Low": (Dec("0.00"), "🟢 Manageable", 4)}


def test_unique_emails_ignore_case_and_repeats(spark, tmp_path):
    from wardline.operators.integrity import chk_unique

    docs = [{"doctor_id": 1, "contact_email": "Ann@x.org"}, {"doctor_id": 2, "contact_email": "ann@X.org"},
            {"doctor_id": 3, "contact_email": "bob@x.org"}, {"doctor_id": 3, "contact_email": "bob@x.org"},
            {"doctor_id": 4, "contact_email": None}, {"doctor_id": 5, "contact_email": None}]
    t = tables(spark, tmp_path, doctors=docs, **{n: [] for n in ("hospitals", "departments", "insurance_providers",
                                                                  "patients", "admissions", "treatments", "billing",
                                                                  "audit_log")})
    rows = {(r.record_id, r.column_name) for r in chk_unique(t).collect()}
    assert rows == {(2, "contact_email")}


def test_zero_total_has_no_coverage_share(spark, tmp_path):
    stays = [stay(1, 1, "2022-01-01")]
    bills = [{"bill_id": 1, "admission_id": 1, "total_amount": Dec("0.00"), "insurance_covered": Dec("0.00"),
              "patient_paid": Dec("0.00"), "provider_id": 9}]
    t = tables(spark, tmp_path, admissions=stays, billing=bills, patients=PATIENTS, hospitals=HOSPITALS,
               insurance_providers=[])
    row = reports.billing_breakdown(t).first()
    assert row.insurance_coverage_pct is None and row.insurer is None and row.outstanding_balance == 0
    assert row.payment_date == "Not Yet Paid"
