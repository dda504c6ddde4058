"""Building blocks of the reference SQL (DuckDB dialect) kept beside each job.

The reference SQL states what a job returns in plain SQL over the raw tables,
so tests can compare the DataFrame job with an independent engine. Rounding is
done on integers there too (DuckDB divides decimals in floating point).
"""

from __future__ import annotations

AS_OF_SQL = "DATE '2025-01-01'"

# Exact repeats removed, as every job sees them.
STAYS = "(SELECT DISTINCT * FROM admissions)"
TREATS = "(SELECT DISTINCT * FROM treatments)"
FEED = "(SELECT DISTINCT * FROM status_feed)"


def rr(n: str, d: str, k: int, scale_type: str | None = None) -> str:
    """``n / d`` rounded half away from zero to ``k`` decimals, from integer operands."""
    n_, d_ = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    q = f"(2 * abs({n_}) * {10**k} + abs({d_})) // (2 * abs({d_}))"
    val = f"CAST(sign({n_}) * sign({d_}) * {q} AS DECIMAL(38,0))"
    if k:
        val = f"({val} * CAST(0.{'0' * (k - 1)}1 AS DECIMAL(38,{k})))"
    out = f"CASE WHEN ({d}) = 0 THEN NULL ELSE {val} END"
    return f"CAST({out} AS {scale_type})" if scale_type else out


def cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def money_mean(total: str, count: str, out: str = "DECIMAL(16,2)") -> str:
    return f"CAST({rr(cents(total), count, 0)} * 0.01 AS {out})"


def enum(col: str, label: str) -> str:
    return f"lower(rtrim({col})) = '{label.lower()}'"


def age(dob: str) -> str:
    return f"CAST(2025 - year({dob}) - CASE WHEN month({dob}) * 100 + day({dob}) > 101 THEN 1 ELSE 0 END AS INTEGER)"


def los(adm: str = "admission_date", dis: str = "discharge_date") -> str:
    return f"date_diff('day', {adm}, coalesce({dis}, {AS_OF_SQL}))"
