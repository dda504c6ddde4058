"""Constraint checks over the hospital tables, driven by the declared schema.

Every check returns rows ``(table_name, record_id, rule, column_name)``. Each
table is scanned once per rule family: the failed columns of a row are
collected in an array and exploded, so checking N columns does not mean N
scans. Exact repeated rows report once because the output rows are
de-duplicated (a copy yields the same output row).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.expressions import in_domain, pct
from wardline.sources.schema import (
    CORE_TABLES, ENUMS, FOREIGN_KEYS, LENGTHS, NULLABLE, SCHEMAS, UNIQUE_KEYS, primary_key,
)
from wardline.sources.tables import Tables

CHECK_COLUMNS = ["table_name", "record_id", "rule", "column_name"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _explode_failures(df: DataFrame, table: str, failures: list[tuple[Column, str, str]]) -> DataFrame:
    """Rows for each (failed predicate, rule, column) of ``df``; one pass over the table."""
    pk = primary_key(table)
    arr = F.filter(F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
                             for cond, rule, col in failures]), lambda x: x.isNotNull())
    return (df.select(F.col(pk).cast("long").alias("record_id"), F.explode(arr).alias("f"))
            .select(F.lit(table).alias("table_name"), "record_id", "f.rule", "f.column_name"))


def not_null_failures(table: str, df: DataFrame) -> list[tuple[Column, str, str]]:
    required = [c for c in SCHEMAS[table].fieldNames() if c not in NULLABLE[table]]
    return [(F.col(c).isNull(), "not_null", c) for c in required]


def domain_failures(table: str, df: DataFrame) -> list[tuple[Column, str, str]]:
    out = []
    for c in SCHEMAS[table].fieldNames():
        if (table, c) in ENUMS:
            out.append((~in_domain(c, ENUMS[(table, c)]), "enum", c))
        if (table, c) in LENGTHS:
            out.append((F.length(c) > LENGTHS[(table, c)], "length", c))
    return out


def chk_not_null(t: Tables, tables: list[str] = CORE_TABLES) -> DataFrame:
    """Required values that are missing."""
    return _union([_explode_failures(t[n], n, not_null_failures(n, t[n])) for n in tables]).distinct()


def chk_domain(t: Tables, tables: list[str] = CORE_TABLES) -> DataFrame:
    """Enum values outside their list (ignoring case and trailing spaces) and over-long text."""
    frames = [_explode_failures(t[n], n, domain_failures(n, t[n])) for n in tables if domain_failures(n, t[n])]
    return _union(frames).distinct()


def row_digest(df: DataFrame) -> Column:
    """128 bits that equal rows share and different rows don't, so that whole rows needn't be shuffled to compare them."""
    missing = [F.col(c).isNull() for c in df.columns]  # nulls alone leave a hash as it was
    return F.struct(F.xxhash64(*df.columns, *missing).alias("a"), F.xxhash64(*missing, *df.columns).alias("b"))


def unique_violations(df: DataFrame, table: str, column: str, collated: bool = False) -> DataFrame:
    """Rows breaking uniqueness of ``column``: among distinct rows sharing a value, the one with
    the smallest primary key is kept and every other is reported (all of them, when several
    distinct rows share that smallest key). Rows are counted by key; only digests tell whether those
    of one key are copies. As keys hardly repeat, rows are dealt by key before they are grouped: grouping
    them where they are read would hold all keys of a file at once and save nothing.
    """
    pk = primary_key(table)
    value = F.collate(F.col(column), "UNICODE_CI_AI") if collated else F.col(column)
    per_key = (df.select(value.alias("_v"), F.col(pk).alias("_pk"), row_digest(df).alias("_row"))
               .filter(F.col("_v").isNotNull() & F.col("_pk").isNotNull())
               .select("_v", "_pk", "_row.*").repartition("_v")
               .groupBy("_v", "_pk").agg(((F.min("a") != F.max("a")) | (F.min("b") != F.max("b"))).alias("_differ")))
    if column == pk:
        bad = per_key.filter("_differ")
    else:
        per_value = per_key.groupBy("_v").agg(F.min("_pk").alias("_min_pk"))
        bad = per_key.join(per_value, "_v").filter((F.col("_pk") > F.col("_min_pk")) | F.col("_differ"))
    return bad.select(F.lit(table).alias("table_name"), F.col("_pk").cast("long").alias("record_id"),
                      F.lit("unique").alias("rule"), F.lit(column).alias("column_name"))


def chk_unique(t: Tables, tables: list[str] = CORE_TABLES) -> DataFrame:
    """Primary-key and unique-constraint violations."""
    return _union([unique_violations(t[k.table], k.table, k.column, k.collated)
                   for k in UNIQUE_KEYS if k.table in tables]).distinct()


def foreign_key_violations(child: DataFrame, parent: DataFrame, fk) -> DataFrame:
    keys = parent.select(F.col(fk.parent_column).alias(fk.column)).filter(F.col(fk.column).isNotNull())
    orphans = child.filter(F.col(fk.column).isNotNull()).join(keys, fk.column, "left_anti")
    return orphans.select(F.lit(fk.table).alias("table_name"),
                          F.col(primary_key(fk.table)).cast("long").alias("record_id"),
                          F.lit("foreign_key").alias("rule"), F.lit(fk.column).alias("column_name"))


def chk_foreign_key(t: Tables, tables: list[str] = CORE_TABLES) -> DataFrame:
    """Child rows whose reference points at no parent row (NULL references pass)."""
    return _union([foreign_key_violations(t[fk.table], t[fk.parent], fk)
                   for fk in FOREIGN_KEYS if fk.table in tables]).distinct()


def all_violations(t: Tables) -> DataFrame:
    """Every violation row, repeats not removed: one pass per table covers the not-null and
    domain rules together; unique and foreign-key rules add one aggregate or anti-join each."""
    per_row = [_explode_failures(t[n], n, not_null_failures(n, t[n]) + domain_failures(n, t[n]))
               for n in CORE_TABLES]
    unique = [unique_violations(t[k.table], k.table, k.column, k.collated) for k in UNIQUE_KEYS]
    foreign = [foreign_key_violations(t[fk.table], t[fk.parent], fk) for fk in FOREIGN_KEYS]
    return _union(per_row + unique + foreign)


def data_quality_scorecard(t: Tables) -> DataFrame:
    """Violations per (table, rule, column) against the table's distinct row count."""
    counts = _union([t[n].select(row_digest(t[n])).distinct().agg(F.count(F.lit(1)).alias("rows_in_table"))
                     .withColumn("table_name", F.lit(n)) for n in CORE_TABLES])
    per_rule = all_violations(t).groupBy("table_name", "rule", "column_name").agg(
        F.count_distinct("record_id").alias("violations"))
    return per_rule.join(F.broadcast(counts), "table_name").select(
        "table_name", "rule", "column_name", "violations", "rows_in_table",
        pct(F.col("violations"), F.col("rows_in_table"), 2).cast("decimal(7,2)").alias("violation_pct"))


def chk_not_null_job(spark, root: str) -> DataFrame:
    return chk_not_null(Tables(spark, root))


def chk_domain_job(spark, root: str) -> DataFrame:
    return chk_domain(Tables(spark, root))


def chk_unique_job(spark, root: str) -> DataFrame:
    return chk_unique(Tables(spark, root))


def chk_foreign_key_job(spark, root: str) -> DataFrame:
    return chk_foreign_key(Tables(spark, root))


def data_quality_scorecard_job(spark, root: str) -> DataFrame:
    return data_quality_scorecard(Tables(spark, root))


# Reference SQL (DuckDB) for the checks, written out from the same declared constraints.

def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _not_null_sql() -> str:
    parts = []
    for n in CORE_TABLES:
        pk = primary_key(n)
        for c in SCHEMAS[n].fieldNames():
            if c not in NULLABLE[n]:
                parts.append(f"SELECT '{n}' AS table_name, CAST({pk} AS BIGINT) AS record_id, 'not_null' AS rule, "
                             f"'{c}' AS column_name FROM {n} WHERE {c} IS NULL")
    return f"SELECT DISTINCT * FROM (\n{_sql_union(parts)}\n)"


def _domain_sql() -> str:
    parts = []
    for n in CORE_TABLES:
        pk = primary_key(n)
        for c in SCHEMAS[n].fieldNames():
            if (n, c) in ENUMS:
                allowed = ", ".join(f"'{v.lower()}'" for v in ENUMS[(n, c)])
                parts.append(f"SELECT '{n}', CAST({pk} AS BIGINT), 'enum', '{c}' FROM {n} "
                             f"WHERE {c} IS NOT NULL AND lower(rtrim({c})) NOT IN ({allowed})")
            if (n, c) in LENGTHS:
                parts.append(f"SELECT '{n}', CAST({pk} AS BIGINT), 'length', '{c}' FROM {n} "
                             f"WHERE length({c}) > {LENGTHS[(n, c)]}")
    body = _sql_union(parts)
    return f"SELECT DISTINCT * FROM (\n{body}\n) AS v(table_name, record_id, rule, column_name)"


def _unique_sql() -> str:
    parts = []
    for k in UNIQUE_KEYS:
        pk = primary_key(k.table)
        value = f"strip_accents(lower({k.column}))" if k.collated else k.column
        parts.append(f"""SELECT '{k.table}', CAST(g.pk AS BIGINT), 'unique', '{k.column}' FROM (
  SELECT {value} AS v, {pk} AS pk, count(*) AS c FROM (SELECT DISTINCT * FROM {k.table})
  WHERE {k.column} IS NOT NULL AND {pk} IS NOT NULL GROUP BY 1, 2) g
JOIN (SELECT {value} AS v, min({pk}) AS mp FROM (SELECT DISTINCT * FROM {k.table})
      WHERE {k.column} IS NOT NULL AND {pk} IS NOT NULL GROUP BY 1) m ON m.v = g.v
WHERE g.pk > m.mp OR g.c > 1""")
    return f"SELECT DISTINCT * FROM (\n{_sql_union(parts)}\n) AS v(table_name, record_id, rule, column_name)"


def _foreign_key_sql() -> str:
    parts = []
    for fk in FOREIGN_KEYS:
        pk = primary_key(fk.table)
        parts.append(f"SELECT '{fk.table}', CAST({pk} AS BIGINT), 'foreign_key', '{fk.column}' FROM {fk.table} "
                     f"WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
                     f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL)")
    return f"SELECT DISTINCT * FROM (\n{_sql_union(parts)}\n) AS v(table_name, record_id, rule, column_name)"


CHK_NOT_NULL_SQL = _not_null_sql()
CHK_DOMAIN_SQL = _domain_sql()
CHK_UNIQUE_SQL = _unique_sql()
CHK_FOREIGN_KEY_SQL = _foreign_key_sql()

_ROW_COUNTS_SQL = _sql_union([f"SELECT '{n}' AS table_name, count(*) AS rows_in_table FROM (SELECT DISTINCT * FROM {n})"
                              for n in CORE_TABLES])

DATA_QUALITY_SCORECARD_SQL = f"""
WITH v AS ({CHK_NOT_NULL_SQL} UNION ALL {CHK_DOMAIN_SQL} UNION ALL {CHK_UNIQUE_SQL} UNION ALL {CHK_FOREIGN_KEY_SQL}),
g AS (SELECT table_name, rule, column_name, count(DISTINCT record_id) AS violations FROM v GROUP BY 1, 2, 3),
r AS ({_ROW_COUNTS_SQL})
SELECT g.table_name, g.rule, g.column_name, g.violations, r.rows_in_table,
       CAST(CAST(sign(g.violations) * ((2 * g.violations * 100 * 100 + r.rows_in_table) // (2 * r.rows_in_table))
            AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(38,2)) AS DECIMAL(7,2)) AS violation_pct
FROM g JOIN r ON r.table_name = g.table_name
"""

REFERENCE_SQL = {"chk_not_null": CHK_NOT_NULL_SQL, "chk_domain": CHK_DOMAIN_SQL, "chk_unique": CHK_UNIQUE_SQL,
                 "chk_foreign_key": CHK_FOREIGN_KEY_SQL, "data_quality_scorecard": DATA_QUALITY_SCORECARD_SQL}
