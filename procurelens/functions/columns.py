"""Scalar column expressions.

All of these stay inside Spark's whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allowed spellings of the labelled columns of the vendor feeds.  Raw values are
# trimmed and matched ignoring case; anything else becomes NULL.
VENDOR_CATEGORIES = ("Software", "Freight", "Components", "Advisory", "Packaging", "Facilities", "Chemicals")
VENDOR_STATUSES = ("Active", "Under Review", "Inactive")
RISK_LEVELS = ("Low", "Medium", "High")
PERFORMANCE_SOURCES = ("stored", "file")
MITIGATION_STATUSES = ("Not Started", "In Progress", "Completed", "Monitoring")
COMPLIANCE_STATUSES = ("Compliant", "Under Review", "Non-Compliant")
CORRECTIVE_ACTION_STATUSES = ("Open", "In Progress", "Closed", "Not Required")
RELATIONSHIP_HEALTH = ("Strong", "Stable", "Strained", "At Risk")
ALERT_SEVERITIES = ("High", "Medium", "Low")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing whitespace (spaces, tabs, newlines)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def canon_label(c: Column | str, allowed: Sequence[str]) -> Column:
    """Trimmed, case-insensitive match against ``allowed``; returns the listed spelling or NULL."""
    spelled = F.create_map(*[F.lit(text) for value in allowed for text in (value.lower(), value)])
    return F.try_element_at(spelled, F.lower(trim_ws(c)))


def round_half_up(c: Column | str, scale: int = 0) -> Column:
    """Round half away from zero on the decimal value (Spark's ``round`` is HALF_UP)."""
    return F.round(_col(c), scale)


def money(c: Column | str) -> Column:
    """Decimal money as double, for output after exact decimal arithmetic."""
    return _col(c).cast("double")


def safe_div(num: Column | str, den: Column | str) -> Column:
    """Division that yields NULL for a zero or NULL denominator (ANSI-safe)."""
    return F.try_divide(_col(num), _col(den))


def normalize_quarter(c: Column | str) -> Column:
    """``YYYY-Qn`` or ``Qn-YYYY`` (trimmed, Q in either case, n 1-4) to the quarter's first day, else NULL."""
    # The pattern runs once per row: the label is read in no condition, so Spark shares its value.
    label = F.regexp_extract(_col(c), r"^\s*((?!0000)\d{4}-[Qq][1-4]|[Qq][1-4]-(?!0000)\d{4})\s*$", 1)
    year = F.regexp_extract(label, r"\d{4}", 0).try_cast("int")
    quarter = F.regexp_extract(label, r"[Qq](\d)", 1).try_cast("int")
    return F.make_date(year, quarter * 3 - 2, F.lit(1))


def quarter_label(c: Column | str) -> Column:
    """A quarter date as its ``yyyy-Qn`` label."""
    d = _col(c)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def period_of(c: Column | str, unit: str = "quarter") -> Column:
    """A date or timestamp truncated to the first day of its month or quarter."""
    if unit not in ("month", "quarter", "year"):
        raise ValueError(f"unsupported period unit: {unit}")
    return F.trunc(_col(c).cast("date"), unit)


def coerce_number(c: Column | str, default: float | None = None) -> Column:
    """Lenient numeric cast: unparsable text and NaN become NULL (or ``default``)."""
    v = F.expr(f"try_cast({_sql(c)} as double)") if isinstance(c, str) else c.try_cast("double")
    v = F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)
    return v if default is None else F.coalesce(v, F.lit(float(default)))


def coerce_date(c: Column | str, formats: Sequence[str] = ("yyyy-MM-dd", "MM/dd/yyyy", "dd.MM.yyyy")) -> Column:
    """Lenient date parsing: the first of ``formats`` that parses the trimmed text, else NULL."""
    text = trim_ws(_col(c).cast("string"))
    return F.coalesce(*[F.to_date(F.try_to_timestamp(text, F.lit(fmt))) for fmt in formats])


def _sql(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def format_metric(c: Column | str, kind: str) -> Column:
    """Display text: compact money ($1.2M / $12K / $950), full money (2 dp) or percent (1 dp, dash if missing)."""
    v = _col(c).cast("double")
    if kind == "compact_money":
        return (
            F.when(v.isNull(), F.lit("-"))
            .when(F.abs(v) >= 1e6, F.concat(F.lit("$"), F.format_number(v / 1e6, 1), F.lit("M")))
            .when(F.abs(v) >= 1e3, F.concat(F.lit("$"), F.format_number(v / 1e3, 0), F.lit("K")))
            .otherwise(F.concat(F.lit("$"), F.format_number(v, 0)))
        )
    if kind == "money":
        return F.when(v.isNull(), F.lit("-")).otherwise(F.concat(F.lit("$"), F.format_number(v, 2)))
    if kind == "percent":
        return F.when(v.isNull(), F.lit("-")).otherwise(F.concat(F.format_string("%.1f", v), F.lit("%")))
    raise ValueError(f"unknown metric format: {kind}")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps one copy of each key column."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], renamed[f"__r_{k}"]))
    return joined.drop(*[f"__r_{k}" for k in keys])
