"""Stand-ins for vendors and figures as past reviews knew them, against brute force (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from procurelens.operators.backups import backup_vendors
from procurelens.operators.revisions import quarter_revisions


def test_stand_ins_match_comparing_all_vendors(spark):
    rng = random.Random(4)
    # Many firms share a contract value, so the closest ones are often of equal size.
    sizes = [None, Decimal("0.00"), *[Decimal(rng.randrange(40)) for _ in range(12)]]
    rows = [
        (i, rng.choice(["Freight", "Freight", "Software", None]), rng.choice(["Active", "Active", "Inactive", None]), rng.choice(["Low", "High", None]), rng.choice(sizes), rng.choice([None, 60.0, 80.0, 90.0]))
        for i in range(250)
    ] + [(900, "Advisory", "Active", "Low", Decimal(5), 99.0)]
    card = spark.createDataFrame(rows, "vendor_id bigint, category string, status string, risk_level string, contract_value decimal(18,2), avg_performance double")
    targets = {"Freight": 80.0, "All Industries": 90.0}
    found = {r.vendor_id: r for r in backup_vendors(card, spark.createDataFrame(list(targets.items()), "category string, avg_performance_benchmark double")).collect()}
    assert len(found) == len(rows)
    for vendor, category, *_, size, _ in rows:
        others = [
            (abs((s or 0) - (size or 0)), v) for v, c, status, level, s, score in rows
            if v != vendor and c and c == category and status == "Active" and level != "High" and score is not None and score >= targets.get(c, 90.0)
        ]
        assert (found[vendor].candidates, found[vendor].backups) == (len(others), [v for _, v in sorted(others)[:3]])


def test_a_review_keeps_what_it_knew(spark):
    day = dt.datetime
    readings = [
        (1, dt.date(2022, 1, 5), 50.0, "stored", day(2022, 1, 6)),
        (1, dt.date(2022, 2, 5), 70.0, "stored", day(2022, 4, 1)),  # arrives as the first review begins
        (1, dt.date(2022, 1, 5), 90.0, "file", day(2022, 8, 1)),  # replaces both from the third review on
        (2, dt.date(2022, 1, 9), None, "stored", day(2022, 8, 1)),
        (2, dt.date(2022, 1, 9), 10.0, "stored", None),
    ]
    bills = [
        (1, 1, dt.date(2022, 1, 1), Decimal(100), None, day(2022, 2, 1)),
        (2, 1, dt.date(2022, 1, 1), Decimal(120), Decimal(3), day(2022, 5, 1)),
        (3, 1, dt.date(2022, 1, 1), Decimal(130), Decimal(4), day(2022, 6, 1)),
        (4, 1, dt.date(2022, 1, 1), Decimal(999), Decimal(9), day(2023, 6, 1)),  # after the last review
    ]
    found = quarter_revisions(
        spark.createDataFrame(readings, "vendor_id bigint, metric_date date, overall_score double, source string, recorded_at timestamp"),
        spark.createDataFrame(bills, "fin_id bigint, vendor_id bigint, quarter date, total_spend decimal(18,2), cost_savings decimal(18,2), last_modified timestamp"),
        "2022-04-01", "2022-10-01",
    )
    quarter = dt.date(2022, 1, 1)
    assert [tuple(r) for r in found.orderBy("reviewed_on").collect()] == [
        (dt.date(2022, 4, 1), quarter, 1, 50.0, 1, 100.0, None),
        (dt.date(2022, 7, 1), quarter, 2, 60.0, 1, 130.0, 4.0),
        (dt.date(2022, 10, 1), quarter, 2, 90.0, 1, 130.0, 4.0),
    ]
