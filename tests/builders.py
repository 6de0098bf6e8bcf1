"""Small hand-built feed tables written as Parquet files for tests (values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from procurelens.sources.schemas import APPLICATION_SCHEMAS, RAW_SCHEMAS

D = dt.date
TS = dt.datetime


def vendor(vid, name="Acme", category="Software", status="Active", level="Low", value="1000.00", end=None, email="a@x.example", modified=None):
    return (vid, name, category, email, "+1-555-0000", Decimal(value) if value is not None else None, D(2020, 1, 1), end,
            status, level, "USA", 4.0, modified or TS(2024, 1, 1))


def reading(mid, vid, date, on_time=90.0, defect=1.0, quality=90.0, overall=88.0, source="stored", recorded=None, cost=0.0, name="Acme"):
    return (mid, vid, name, date, on_time, defect, cost, quality, overall, source, recorded or TS(date.year, date.month, date.day, 12))


def fin(fid, vid, period, spend="100.00", savings="10.00", modified=None, category="Software", roi=1.0, contract="120.00", actual="110.00"):
    def m(v):
        return Decimal(v) if v is not None else None

    return (fid, vid, period, category, m(spend), m(savings), 3, 30.0, m(contract), m(actual), 99.0, 80.0, roi, 1, 1.0,
            modified or TS(2024, 1, 1))


def risk(rid, vid, date, fin_r=40.0, ops=40.0, comp=40.0, overall=40.0, level="Medium", mitigation="Completed", incident=0):
    return (rid, vid, date, fin_r, ops, comp, 20.0, 20.0, overall, level, mitigation, incident, None)


def audit(cid, vid, date, score=85.0, status="Compliant", next_date=None):
    return (cid, vid, date, score, status, "ISO9001", 0, 1, 0, "Closed", next_date, "auditor", "none")


def outcome(oid, vid, period, renewed=0, churned=0, escalation=0, sla=0, health="Stable", incidents=0):
    return (oid, vid, period, renewed, 12 if renewed else None, churned, escalation, incidents, sla, 0, health)


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write every declared table (empty unless given) as ``<folder>/<name>.parquet``."""
    for name, schema in (RAW_SCHEMAS | APPLICATION_SCHEMAS).items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
