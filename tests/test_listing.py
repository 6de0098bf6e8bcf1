"""The vendor listing's filters and pages, and the review queue where no risk is known (all rows are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from procurelens.plans import analytics, portfolio
from tests.builders import reading, risk, vendor, write_tables

DAY = dt.date(2024, 3, 1)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    vendors = [
        vendor(1, "Northwind 100%", "Freight", "Active", "Low", "100.00"),
        vendor(2, "northwind_b", "Freight", "Inactive", "High", "200.00"),
        vendor(3, "Southwind", "Software", "Active", "High", "300.00"),
        vendor(4, "Eastwind", "Software", "active ", None, None),
        vendor(5, None, None, None, "Low", "200.00"),
    ]
    readings = [reading(i, i, DAY) for i in range(1, 5)]
    return write_tables(spark, str(tmp_path_factory.mktemp("listing")), {"vendor_master": vendors, "performance_metrics": readings})


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, [1, 2, 3, 4, 5]),
        ({"categories": ["Freight"]}, [1, 2]),
        ({"categories": []}, []),
        ({"status": "ACTIVE"}, [1, 3, 4]),
        ({"risk_level": "high"}, [2, 3]),
        ({"search": "NORTH"}, [1, 2]),
        ({"search": "0%"}, [1]),
        ({"search": "_"}, [2]),
        ({"value_range": (200, 300)}, [2, 3, 5]),
        ({"categories": ["Freight", "Software"], "status": "active", "value_range": (0, 250)}, [1]),
    ],
)
def test_every_filter_must_hold(spark, root, filters, expected):
    rows = portfolio.vendor_listing_api(spark, root, **filters).collect()
    assert [r.vendor_id for r in sorted(rows, key=lambda r: r.vendor_id)] == expected
    assert all((r.total_rows, r.total_pages) == (len(expected), 1) for r in rows)


def test_pages_follow_each_other(spark, root):
    pages = [portfolio.vendor_listing_api(spark, root, page=p, per_page=2).collect() for p in (1, 2, 3, 4)]
    assert [sorted(r.vendor_id for r in page) for page in pages] == [[1, 2], [3, 4], [5], []]
    assert {(r.total_rows, r.total_pages) for page in pages for r in page} == {(5, 3)}


def test_missing_overall_risks_are_filled_only_if_all_are_missing(spark, tmp_path):
    vendors = [vendor(i, f"Firm {i}", level=None) for i in (1, 2, 3)]
    parts = [risk(1, 1, DAY, 80.0, 60.0, 40.0, overall=None), risk(2, 2, DAY, 10.0, None, 40.0, overall=None)]
    for name, more, expected in (
        ("none", [], {1: 63.0, 2: 14.0}),
        ("one", [risk(3, 3, DAY, overall=40.0)], {1: None, 2: None, 3: 40.0}),
    ):
        root = write_tables(spark, str(tmp_path / name), {"vendor_master": vendors, "risk_assessments": parts + more})
        found = {r.vendor_id: r.overall_risk for r in analytics.risk_review_queue(spark, root).collect()}
        assert {v: found[v] for v in expected} == expected
