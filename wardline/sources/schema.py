"""Declared schemas and constraints of the hospital tables, as data.

Every job reads with these schemas (no inference) and every integrity check
walks these definitions, so a constraint is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

L, S, D, TS = LongType(), StringType(), DateType(), TimestampType()
MONEY = DecimalType(12, 2)


def _struct(*cols):
    return StructType([StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "hospitals": _struct(
        ("hospital_id", L), ("hospital_name", S), ("city", S), ("state", S), ("type", S),
        ("bed_capacity", IntegerType()), ("established_yr", ShortType()), ("created_at", TS)),
    "departments": _struct(
        ("department_id", L), ("hospital_id", L), ("dept_name", S), ("floor_number", ByteType())),
    "insurance_providers": _struct(
        ("provider_id", L), ("provider_name", S), ("coverage_type", S), ("max_coverage", MONEY),
        ("contact_email", S)),
    "doctors": _struct(
        ("doctor_id", L), ("hospital_id", L), ("department_id", L), ("full_name", S),
        ("specialization", S), ("years_exp", ByteType()), ("contact_email", S), ("joining_date", D),
        ("status", S)),
    "patients": _struct(
        ("patient_id", L), ("full_name", S), ("dob", D), ("gender", S), ("blood_type", S),
        ("contact_phone", S), ("contact_email", S), ("city", S), ("state", S), ("created_at", TS)),
    "admissions": _struct(
        ("admission_id", L), ("patient_id", L), ("hospital_id", L), ("doctor_id", L),
        ("department_id", L), ("admission_date", D), ("discharge_date", D), ("admission_type", S),
        ("room_number", ShortType()), ("medical_condition", S), ("test_results", S), ("status", S),
        ("created_at", TS)),
    "treatments": _struct(
        ("treatment_id", L), ("admission_id", L), ("treatment_name", S), ("medication", S),
        ("dosage", S), ("treatment_date", D), ("treatment_cost", DecimalType(10, 2)), ("outcome", S)),
    "billing": _struct(
        ("bill_id", L), ("admission_id", L), ("provider_id", L), ("total_amount", MONEY),
        ("insurance_covered", MONEY), ("patient_paid", MONEY), ("payment_status", S),
        ("payment_date", D)),
    "audit_log": _struct(
        ("log_id", L), ("table_name", S), ("operation", S), ("record_id", L), ("changed_by", S),
        ("changed_at", TS), ("notes", S)),
    "status_feed": _struct(
        ("event_id", L), ("admission_id", L), ("seq", IntegerType()), ("status", S),
        ("changed_at", TS), ("received_at", TS), ("source", S), ("changed_by", S)),
    "bill_submissions": _struct(
        ("submission_id", L), ("admission_id", L), ("provider_id", L), ("total_amount", MONEY),
        ("insurance_covered", MONEY), ("patient_paid", MONEY), ("submitted_at", TS), ("channel", S)),
    "admission_requests": _struct(
        ("request_id", L), ("patient_id", L), ("hospital_id", L), ("doctor_id", L),
        ("department_id", L), ("admission_date", D), ("admission_type", S),
        ("room_number", ShortType()), ("medical_condition", S), ("test_results", S),
        ("requested_at", TS), ("source", S)),
}

# The nine tables of the hospital schema, parents before children.
CORE_TABLES = [
    "hospitals", "departments", "insurance_providers", "doctors", "patients",
    "admissions", "treatments", "billing", "audit_log",
]

# Allowed values of the enumerated columns, in their listed spelling.
ENUMS: dict[tuple[str, str], list[str]] = {
    ("hospitals", "type"): ["Public", "Private", "Non-Profit"],
    ("doctors", "status"): ["Active", "On Leave", "Resigned"],
    ("patients", "gender"): ["Male", "Female", "Other"],
    ("patients", "blood_type"): ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"],
    ("insurance_providers", "coverage_type"): ["Basic", "Standard", "Premium"],
    ("admissions", "admission_type"): ["Emergency", "Elective", "Urgent"],
    ("admissions", "test_results"): ["Normal", "Abnormal", "Inconclusive"],
    ("admissions", "status"): ["Admitted", "Discharged", "Critical", "Deceased"],
    ("treatments", "outcome"): ["Successful", "Ongoing", "Failed", "Referred"],
    ("billing", "payment_status"): ["Paid", "Pending", "Partially Paid", "Rejected"],
    ("audit_log", "operation"): ["INSERT", "UPDATE", "DELETE"],
}

# Maximum text lengths in characters.
LENGTHS: dict[tuple[str, str], int] = {
    ("hospitals", "hospital_name"): 150, ("hospitals", "city"): 100, ("hospitals", "state"): 50,
    ("departments", "dept_name"): 100,
    ("doctors", "full_name"): 150, ("doctors", "specialization"): 100,
    ("doctors", "contact_email"): 150,
    ("patients", "full_name"): 150, ("patients", "contact_phone"): 20,
    ("patients", "contact_email"): 150, ("patients", "city"): 100, ("patients", "state"): 50,
    ("insurance_providers", "provider_name"): 150, ("insurance_providers", "contact_email"): 150,
    ("admissions", "medical_condition"): 100,
    ("treatments", "treatment_name"): 150, ("treatments", "medication"): 150,
    ("treatments", "dosage"): 100,
    ("audit_log", "table_name"): 100, ("audit_log", "changed_by"): 100,
}

# Columns that may hold NULL; every other column of the nine tables is required.
NULLABLE: dict[str, set[str]] = {
    "hospitals": {"created_at"},
    "departments": set(),
    "insurance_providers": {"contact_email"},
    "doctors": {"status"},
    "patients": {"contact_phone", "contact_email", "city", "state", "created_at"},
    "admissions": {"discharge_date", "test_results", "status", "created_at"},
    "treatments": {"medication", "dosage"},
    "billing": {"provider_id", "insurance_covered", "patient_paid", "payment_status",
                "payment_date"},
    "audit_log": {"changed_by", "changed_at", "notes"},
}


@dataclass(frozen=True)
class UniqueKey:
    table: str
    column: str
    # Text keys compared ignoring case and accents.
    collated: bool = False


UNIQUE_KEYS: list[UniqueKey] = [UniqueKey(t, SCHEMAS[t].fieldNames()[0]) for t in CORE_TABLES] + [
    UniqueKey("doctors", "contact_email", collated=True),
    UniqueKey("billing", "admission_id"),
]


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_column: str
    # What deleting a referenced parent does: restrict the delete, or set the child to NULL.
    on_delete: str = "restrict"


FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("departments", "hospital_id", "hospitals", "hospital_id"),
    ForeignKey("doctors", "hospital_id", "hospitals", "hospital_id"),
    ForeignKey("doctors", "department_id", "departments", "department_id"),
    ForeignKey("admissions", "patient_id", "patients", "patient_id"),
    ForeignKey("admissions", "hospital_id", "hospitals", "hospital_id"),
    ForeignKey("admissions", "doctor_id", "doctors", "doctor_id"),
    ForeignKey("admissions", "department_id", "departments", "department_id"),
    ForeignKey("treatments", "admission_id", "admissions", "admission_id"),
    ForeignKey("billing", "admission_id", "admissions", "admission_id"),
    ForeignKey("billing", "provider_id", "insurance_providers", "provider_id", on_delete="set_null"),
]


def primary_key(table: str) -> str:
    return SCHEMAS[table].fieldNames()[0]


# Defaults of columns that inserts omit (an explicit NULL stays NULL).
BILLING_DEFAULTS = {"payment_status": "Pending", "payment_date": None}
ADMISSION_DEFAULTS = {"status": "Admitted", "discharge_date": None}
