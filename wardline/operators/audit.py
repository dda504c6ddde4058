"""Audit rows for admission inserts and status changes, and new audit ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.sequence import global_row_numbers


def insert_note() -> Column:
    """Note of an admission insert; NULL if any part is NULL."""
    return F.concat(F.lit("Patient ID "), F.col("patient_id").cast("string"),
                    F.lit(" admitted to Hospital ID "), F.col("hospital_id").cast("string"),
                    F.lit(" on "), F.date_format("admission_date", "yyyy-MM-dd"),
                    F.lit(" | Condition: "), F.col("medical_condition"),
                    F.lit(" | Type: "), F.col("admission_type"))


def status_note(old: str = "old_status", new: str = "new_status") -> Column:
    """Note of an admission status change; NULL if any part is NULL."""
    return F.concat(F.lit('Status changed from "'), F.col(old), F.lit('" to "'), F.col(new),
                    F.lit('" for Patient ID '), F.col("patient_id").cast("string"),
                    F.lit(" | Condition: "), F.col("medical_condition"))


def max_id(df: DataFrame, column: str) -> int:
    """Largest id in a table (0 when empty): the high-water mark new ids start above."""
    value = df.agg(F.max(column)).first()[0]
    return int(value or 0)


def number_after(df: DataFrame, base: int, keys: list[tuple[str, bool]], tiebreak: list[str], out: str) -> DataFrame:
    """Give each row ``base`` + its 1-based position in the order ``keys`` then ``tiebreak``."""
    numbered, _ = global_row_numbers(df, keys + [(c, False) for c in tiebreak])
    return numbered.withColumn(out, F.lit(base) + F.col("_rn")).drop("_rn")


def ids_above(df: DataFrame, base: int, column: str, out: str) -> DataFrame:
    """New ids ``base + (column - min(column) + 1)``: distinct when ``column`` is, above ``base``,
    and rising with ``column``; one small aggregate instead of a global ordering pass."""
    low = df.agg(F.min(column)).first()[0]
    return df.withColumn(out, F.lit(base + 1 - (low or 0)) + F.col(column))


AUDIT_COLUMNS = ["log_id", "table_name", "operation", "record_id", "changed_by", "changed_at", "notes"]


def audit_rows(df: DataFrame, operation: str, note: Column, changed_by: Column, changed_at: Column) -> DataFrame:
    """Audit rows of table Admissions; ``df`` holds ``log_id`` and ``admission_id``."""
    return df.select(F.col("log_id").cast("long"), F.lit("Admissions").alias("table_name"),
                     F.lit(operation).alias("operation"), F.col("admission_id").cast("long").alias("record_id"),
                     changed_by.cast("string").alias("changed_by"), changed_at.cast("timestamp").alias("changed_at"),
                     note.alias("notes"))
