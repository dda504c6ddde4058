"""Table mutation as snapshot jobs: defaults, restricted deletes, set-null, re-keying.

Parquet tables are immutable, so a mutation reads the current snapshot and
writes a new one to a new folder (``operators.storage.write_once``). A write is
skipped when a completed copy is already there, so rerunning a stopped job
neither duplicates nor loses rows, and nothing is ever overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.storage import write_once
from wardline.sources.schema import FOREIGN_KEYS, SCHEMAS, primary_key
from wardline.sources.tables import Tables


def apply_defaults(df: DataFrame, table: str, defaults: dict[str, object]) -> DataFrame:
    """Shape ``df`` as ``table``: fill the columns it omits with their defaults (else NULL).

    Columns ``df`` carries are copied, NULLs included: an explicit NULL is not a default.
    """
    out = []
    for f in SCHEMAS[table].fields:
        if f.name in df.columns:
            out.append(F.col(f.name).cast(f.dataType))
        else:
            out.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*out)


def update_rows(df: DataFrame, where: Column, assignments: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """``UPDATE ... SET assignments WHERE where`` as a new snapshot, plus the changed rows
    before and after (columns ``old_*`` and ``new_*`` of the assigned columns). Rows whose
    predicate is NULL are not updated. One projection; no join.
    """
    hit = F.coalesce(where, F.lit(False))
    new = df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                      for c in df.columns])
    changes = df.filter(hit).select(*df.columns, *[assignments[c].alias(f"new_{c}") for c in assignments]) \
        .withColumnsRenamed({c: f"old_{c}" for c in assignments})
    return new, changes


def delete_rows(df: DataFrame, where: Column) -> DataFrame:
    """``DELETE ... WHERE where`` as a new snapshot: rows whose predicate is NULL survive."""
    return df.filter(~F.coalesce(where, F.lit(False)))


RESTRICT_KEYS = [fk for fk in FOREIGN_KEYS if fk.on_delete == "restrict"]


def child_rows(t: Tables, table: str) -> DataFrame:
    """A child table with exact repeats removed."""
    return {"admissions": t.stays, "treatments": t.treats}.get(table) or t[table]


def restricted_parents(t: Tables) -> DataFrame:
    """Parent rows a delete would be refused for, with the number of child rows holding each."""
    frames = []
    for fk in RESTRICT_KEYS:
        held = child_rows(t, fk.table).filter(F.col(fk.column).isNotNull()).groupBy(
            F.col(fk.column).alias("parent_id")).agg(F.count(F.lit(1)).alias("child_rows"))
        parents = t[fk.parent].select(F.col(fk.parent_column).alias("parent_id")).distinct()
        frames.append(held.join(parents, "parent_id").select(
            F.lit(fk.parent).alias("parent_table"), F.col("parent_id").cast("long"),
            F.lit(fk.table).alias("child_table"), F.col("child_rows").cast("long")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def purge_admissions(t: Tables, cutoff: str = "2019-04-01", out: str | None = None,
                     run: str = "purge_admissions") -> DataFrame:
    """Delete stays admitted before ``cutoff`` unless treatments or bills still reference them."""
    t = t.continued(out, run) if out else t
    candidates = t.stays_where(F.col("admission_date") < F.lit(cutoff).cast("date")).select("admission_id")
    treated = t.treats.join(candidates, "admission_id", "left_semi").groupBy("admission_id").agg(
        F.count(F.lit(1)).alias("_t"))
    billed = t.billing.join(candidates, "admission_id", "left_semi").groupBy("admission_id").agg(
        F.count(F.lit(1)).alias("_b"))
    result = (candidates.join(treated, "admission_id", "left").join(billed, "admission_id", "left")
              .select("admission_id",
                      (F.coalesce("_t", F.lit(0)) + F.coalesce("_b", F.lit(0))).cast("long").alias("child_rows")))
    result = result.withColumn("outcome", F.when(F.col("child_rows") == 0, "deleted").otherwise("blocked"))
    if out:
        deleted = result.filter(F.col("outcome") == "deleted").select("admission_id")
        # the table as it was, without the deleted stays
        write_once(t["admissions"].join(deleted, "admission_id", "left_anti").select(*SCHEMAS["admissions"].fieldNames()),
                   f"{out}/admissions", run=run)
    return result


def retire_insurers(t: Tables, provider_ids: tuple[int, ...] = (3, 8), out: str | None = None,
                    run: str = "retire_insurers") -> DataFrame:
    """Delete insurers and clear their id from the bills that referenced them (ON DELETE SET NULL)."""
    t = t.continued(out, run) if out else t
    ids = list(provider_ids)
    bills, _ = update_rows(t.billing, F.col("provider_id").isin(ids), {"provider_id": F.lit(None).cast("long")})
    if out:
        write_once(delete_rows(t.insurance_providers, F.col("provider_id").isin(ids)), f"{out}/insurance_providers", run=run)
        write_once(bills, f"{out}/billing", run=run)
    return bills


class RekeyConflict(Exception):
    pass


HOSPITAL_CHILDREN = ["departments", "doctors", "admissions"]


def rekey_hospitals(t: Tables, mapping: dict[int, int] | None = None, out: str | None = None,
                    run: str = "rekey_hospitals") -> DataFrame:
    """Change hospital ids and carry the change into every referencing table (ON UPDATE CASCADE).

    The mapping is a handful of ids, so it travels as a literal map. Fails before
    writing anything if a new id already exists.
    """
    t = t.continued(out, run) if out else t
    mapping = mapping if mapping is not None else {7: 1007, 12: 1012}
    clash = t.hospitals.filter(F.col("hospital_id").isin(list(mapping.values()))).limit(1).count()
    if clash:
        raise RekeyConflict("a new hospital id already exists")
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k).cast("long"), F.lit(v).cast("long"))])
    new_id = F.coalesce(F.try_element_at(m, F.col("hospital_id")), F.col("hospital_id"))
    tables = {"hospitals": t.hospitals, "departments": t.departments, "doctors": t.doctors,
              "admissions": t["admissions"]}
    changes = []
    for name, df in tables.items():
        # repeats are exact copies: filter first, then keep each changed row once
        changed = df.filter(F.col("hospital_id").isin(list(mapping))).distinct()
        changes.append(changed.select(
            F.lit(name).alias("table_name"), F.col(primary_key(name)).cast("long").alias("record_id"),
            F.col("hospital_id").alias("old_hospital_id"), new_id.alias("new_hospital_id")))
        if out:
            # the new snapshot is the table as it was, with only the hospital ids changed
            write_once(df.withColumn("hospital_id", new_id), f"{out}/{name}", run=run)
    result = changes[0]
    for c in changes[1:]:
        result = result.unionByName(c)
    return result
