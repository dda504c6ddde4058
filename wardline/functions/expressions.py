"""Column expressions: dates, exact ratios, enum matching, name search, labels.

All arithmetic that ends in a rounded figure is done on integers (counts, day
counts, money in cents) and rounded half away from zero from the exact
quotient, so results never depend on floating point.
"""

from __future__ import annotations

import re
import unicodedata

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "ARROW", "as_of_date", "age_years", "los_days", "month_key", "is_enum", "is_any_enum",
    "canonical_enum", "in_domain", "utc_date", "cents", "round_ratio", "money_mean", "pct", "idiv",
    "name_matches", "fold_accents", "year_range", "timestamp_literal",
]

# Separator of treatment journeys and seniority paths: space, arrow, space.
ARROW = " → "


def as_of_date(as_of: str | _dt.date) -> Column:
    return F.lit(str(as_of)).cast("date")


def timestamp_literal(value: str) -> Column:
    """A timestamp given as ``yyyy-MM-dd HH:mm:ss``, read in UTC whatever the session time zone."""
    return F.lit(f"{value}Z").cast("timestamp")


def utc_date(moment: Column | str) -> Column:
    """The day of a timestamp in UTC, whatever the session time zone."""
    moment = F.col(moment) if isinstance(moment, str) else moment
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def age_years(dob: Column | str, as_of: str | _dt.date) -> Column:
    """Completed years from ``dob`` to ``as_of`` (a 29 February birthday completes on 1 March)."""
    dob = F.col(dob) if isinstance(dob, str) else dob
    today = _dt.date.fromisoformat(str(as_of))
    before_birthday = (F.month(dob) * 100 + F.dayofmonth(dob)) > F.lit(today.month * 100 + today.day)
    return (F.lit(today.year) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def los_days(admission: str = "admission_date", discharge: str = "discharge_date",
             as_of: str | _dt.date = "2025-01-01") -> Column:
    """Length of stay in days; an open stay runs to ``as_of``. Negative when dates are swapped."""
    return F.datediff(F.coalesce(F.col(discharge), as_of_date(as_of)), F.col(admission))


def month_key(d: Column | str) -> Column:
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyy-MM")


def _norm(c: Column | str) -> Column:
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def is_enum(c: Column | str, label: str) -> Column:
    """True when ``c`` is ``label`` ignoring case and trailing spaces."""
    return _norm(c) == F.lit(label.lower())


def is_any_enum(c: Column | str, labels: list[str]) -> Column:
    return _norm(c).isin([x.lower() for x in labels])


def in_domain(c: Column | str, labels: list[str]) -> Column:
    """NULL passes; otherwise the value must be one of ``labels`` ignoring case and trailing spaces."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | is_any_enum(col, labels)


def canonical_enum(c: Column | str, labels: list[str]) -> Column:
    """The listed spelling of an enum value; values outside the list are kept as given."""
    col = F.col(c) if isinstance(c, str) else c
    out = col
    for label in reversed(labels):
        out = F.when(is_enum(col, label), F.lit(label)).otherwise(out)
    return out


def cents(c: Column | str) -> Column:
    """Money as an integer number of cents (exact for decimal(p,2))."""
    col = F.col(c) if isinstance(c, str) else c
    return (col * 100).cast("decimal(38,0)")


def idiv(c: Column, k: int) -> Column:
    """Floor division of a non-negative integer column by a positive constant, exactly."""
    c = c.cast("long")
    return ((c - c % F.lit(k)) / F.lit(k)).cast("long")


def round_ratio(n: Column, d: Column, k: int = 0) -> Column:
    """``n / d`` rounded half away from zero to ``k`` decimals, from integer operands.

    Computed as ``sign * ((2*|n|*10^k + |d|) div (2*|d|)) / 10^k`` in decimal(38,0),
    so the result is exact; NULL when ``d`` is 0 or either side is NULL.
    """
    n = n.cast("decimal(38,0)")
    d = d.cast("decimal(38,0)")
    num = F.abs(n) * F.lit(2 * 10**k) + F.abs(d)
    den = F.abs(d) * F.lit(2)
    q = ((num - num % den) / den).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed / F.lit(10**k)).cast(f"decimal(38,{k})"))


def money_mean(total: Column, count: Column) -> Column:
    """Mean of money, to the cent, from an exact sum and a count."""
    return (round_ratio(cents(total), count, 0) / F.lit(100)).cast("decimal(38,2)")


def pct(part: Column, whole: Column, k: int = 1) -> Column:
    """``100 * part / whole`` to ``k`` decimals, for integer counts."""
    return round_ratio(part.cast("decimal(38,0)") * F.lit(100), whole, k)


def _plain_letters() -> dict[str, str]:
    """Every accented Latin letter with its plain form, from the Unicode names of the letters."""
    plain = {"ß": "ss", "ẞ": "SS", "ı": "i"}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]:
        named = re.fullmatch(r"LATIN (SMALL|CAPITAL) LETTER ([A-Z]) WITH .*", unicodedata.name(chr(code), ""))
        if named:
            plain[chr(code)] = named[2].lower() if named[1] == "SMALL" else named[2]
    return plain


_PLAIN = _plain_letters()
_SINGLE = {k: v for k, v in _PLAIN.items() if len(v) == 1}


def fold_accents(c: Column) -> Column:
    """The text with plain letters; combining marks are dropped and ß becomes ss."""
    single = F.translate(F.regexp_replace(c, r"\p{Mn}", ""), "".join(_SINGLE), "".join(_SINGLE.values()))
    return F.replace(F.replace(single, F.lit("ß"), F.lit("ss")), F.lit("ẞ"), F.lit("SS"))


def name_matches(c: Column | str, text: str) -> Column:
    """``c`` contains ``text`` ignoring case and accents; ``%`` and ``_`` in ``text`` are wildcards.

    Without wildcards this is a collated substring test; with them, both sides are
    lower-cased and accent-folded and compared with LIKE.
    """
    col = F.col(c) if isinstance(c, str) else c
    if "%" in text or "_" in text:
        folded = re.sub(r"[\u0300-\u036f]", "", text.lower()).translate(str.maketrans(_PLAIN))
        return fold_accents(F.lower(col)).like(f"%{folded}%")
    return F.contains(F.collate(col, "UNICODE_CI_AI"), F.lit(text))


def year_range(c: str, year: int) -> Column:
    """Rows of one calendar year, as a date range the Parquet scan can push down."""
    return F.col(c).between(F.lit(f"{year:04d}-01-01").cast("date"), F.lit(f"{year:04d}-12-31").cast("date"))
