"""One record per person: patient records that describe the same person, found and merged."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardline.operators.links import components
from wardline.operators.storage import materialize, named_run, scratch_dir, write_once
from wardline.sources.schema import SCHEMAS
from wardline.sources.tables import Tables


def _without_stroke(letter: str) -> str:
    """``o`` for ``ø``: letters with a stroke have no decomposition, but their Unicode names tell the plain letter."""
    named = re.fullmatch(r"(LATIN SMALL LETTER \w+) WITH (?:\w+ )?STROKE", unicodedata.name(letter, ""))
    return unicodedata.lookup(named[1]) if named else letter


def plain_name(name: str | None) -> str | None:
    """A name without case, accents, strokes and surplus white space, in one Unicode form; None for blank ones."""
    if name is None:
        return None
    letters = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    if not letters.isascii():
        letters = "".join(_without_stroke(c) for c in letters if unicodedata.category(c) != "Mn")
    return " ".join(letters.split()) or None


def _plain_names(names: pa.Array) -> pa.Array:
    return pa.array([plain_name(n) for n in names.to_pylist()], pa.string())


_plain_names.__annotations__ = {"names": pa.Array, "return": pa.Array}


def _filled(c: str) -> Column:
    """The column, with null for text that is blank."""
    return F.when(F.col(c).rlike(r"(?U)\S"), F.col(c))


def same_person(patients: DataFrame) -> DataFrame:
    """``patient_id`` and ``person_id``, the person's smallest patient id, of all patients with several records.

    Records match if name and blood type are equal and so is the date of birth, the phone number or the e-mail
    address. Each shared value links its records to the smallest one that has it, so links grow with the
    records and not with their pairs.
    """
    email = F.lower(F.regexp_replace(_filled("contact_email"), r"(?U)^\s+|\s+$", ""))
    known = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (
        ("dob", F.col("dob").cast("string")), ("phone", _filled("contact_phone")), ("email", email))])
    traits = materialize(
        patients.select("patient_id", F.arrow_udf(_plain_names, StringType())("full_name").alias("name"),
                        _filled("blood_type").alias("blood"), F.explode(known).alias("trait"))
        .filter("name IS NOT NULL AND blood IS NOT NULL AND trait.value IS NOT NULL")
        .select("patient_id", "name", "blood", "trait.kind", "trait.value"))
    key = ["name", "blood", "kind", "value"]
    shared = (traits.groupBy(*key).agg(F.min("patient_id").alias("first"), F.max("patient_id").alias("last"))
              .filter("first < last").drop("last"))
    links = traits.join(shared, key).select(F.col("first").alias("a"), F.col("patient_id").alias("b"))
    return components(links).select(F.col("node").alias("patient_id"), F.col("component").alias("person_id"))


def merge_patient_records(t: Tables, out: str | None = None, run: str | None = None) -> DataFrame:
    """Each patient record's ``person_id``, with the person's number of ``records`` and ``stays``.

    With ``out``, patients are written there with one row per person, whose missing values come from the person's
    other records (smallest id first), and admissions with the person's id as patient id.
    """
    if out:
        run = named_run(t.spark, out, "merge_patient_records", run, t.patients)
        t = t.continued(out, run)
    patients = t.patients
    merged = materialize(same_person(patients))
    people = patients.join(merged, "patient_id", "left").withColumn("person_id", F.coalesce("person_id", "patient_id"))
    if out:
        columns = [c for c in SCHEMAS["patients"].fieldNames() if c != "patient_id"]
        text = {f.name for f in SCHEMAS["patients"] if isinstance(f.dataType, StringType)}
        known = {c: _filled(c).isNotNull() if c in text else F.col(c).isNotNull() for c in columns}
        several = people.join(merged.select("patient_id"), "patient_id", "left_semi").groupBy("person_id").agg(
            *[F.coalesce(F.min_by(c, F.when(known[c], F.col("patient_id"))), F.min_by(c, "patient_id")).alias(c) for c in columns])
        single = patients.join(merged, "patient_id", "left_anti")
        write_once(single.unionByName(several.withColumnRenamed("person_id", "patient_id")), f"{out}/patients", run=run)
        moved = merged.filter("patient_id <> person_id")
        write_once(t.admissions.join(moved, "patient_id", "left")
                   .withColumn("patient_id", F.coalesce("person_id", "patient_id"))
                   .select(*SCHEMAS["admissions"].fieldNames()), f"{out}/admissions", run=run)
    stays = t.stays.groupBy("patient_id").agg(F.count(F.lit(1)).alias("stays"))
    counted = people.select("patient_id", "person_id").join(stays, "patient_id", "left")
    totals = counted.groupBy("person_id").agg(F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("stays"), F.lit(0)).alias("stays"))
    return counted.drop("stays").join(totals, "person_id").select("patient_id", "person_id", "records", "stays")


def merge_patient_records_job(spark: SparkSession, root: str) -> DataFrame:
    return merge_patient_records(Tables(spark, root), out=scratch_dir(spark, "people"))
