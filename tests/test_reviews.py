"""Reviews of the past and means over sorted blocks, against brute force (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from procurelens.operators import reviews, risk
from procurelens.operators.sequence import trailing_mean


def test_scores_around_a_review_match_brute_force(spark):
    rng = random.Random(1)
    start = dt.date(2023, 1, 1)
    readings = [(rng.choice([1, 1, 1, 2]), start + dt.timedelta(rng.randrange(500)), rng.choice([None, 50.0, 60.0, 80.0])) for _ in range(1500)]
    cases = [(f"c{i}", rng.choice([1, 2, 3]), "approved", start + dt.timedelta(rng.randrange(400))) for i in range(40)]
    cases = [(*c, c[3] + dt.timedelta(rng.randrange(20))) for c in cases]
    found = reviews.review_impact(spark.createDataFrame(cases, "case_id string, vendor_id bigint, decision string, opened_on date, closed_on date"), spark.createDataFrame(readings, "vendor_id bigint, metric_date date, overall_score double"))
    rows = {r.case_id: r for r in found.collect()}

    def mean(vendor, first, last):
        scores = [s for v, d, s in readings if v == vendor and s is not None and first <= d <= last]
        return sum(scores) / len(scores) if scores else None

    day = dt.timedelta(1)
    for case, vendor, _, opened, closed in cases:
        before, after = mean(vendor, opened - 90 * day, opened - day), mean(vendor, closed + day, closed + 90 * day)
        assert rows[case].score_before == pytest.approx(before) and rows[case].score_after == pytest.approx(after)
        assert rows[case].target_met == (None if None in (before, after) else round(100 * (after - before) / before, 4) >= 10)
    assert len(rows) == 40


def test_auc_of_groups_with_ties_and_one_class(spark):
    rng = random.Random(2)
    rows = [(g, rng.randrange(6) / 5, float(rng.random() < 0.3)) for g in "ab" for _ in range(150)] + [("one", 0.5, 1.0), ("one", 0.7, 1.0), (None, 0.2, 0.0), (None, 0.2, 1.0)]
    found = {r.g: r.roc_auc for r in reviews.grouped_auc(spark.createDataFrame(rows, "g string, p double, y double"), ["g"], "p", "y").collect()}
    for g in ("a", "b", None):
        good, bad = ([p for k, p, y in rows if k == g and y == label] for label in (1.0, 0.0))
        assert found[g] == pytest.approx(sum((x > z) + (x == z) / 2 for x in good for z in bad) / len(good) / len(bad))
    assert found["one"] is None and len(found) == 4


@pytest.mark.parametrize("rows", [2, 3, 5])
def test_trailing_means_cross_the_blocks_of_a_large_group(spark, rows):
    rng = random.Random(rows)
    values = [(1 if i < 300 else rng.randrange(2, 9), i, rng.choice([None, 1.0, 2.0, 5.0])) for i in range(400)]
    found = trailing_mean(spark.createDataFrame(values, "k bigint, i bigint, v double"), "k", ["i"], "v", "mean", rows).collect()
    for r in found:
        last = [v for k, i, v in values if k == r.k and i <= r.i][-rows:]
        held = [v for v in last if v is not None]
        assert r["mean"] == (pytest.approx(sum(held) / len(held)) if held else None)
    assert len(found) == 400


def test_risk_is_estimated_where_no_vendor_has_one(spark):
    profile = spark.createDataFrame([(1, "Acme", None, None, 90.0, 80.0)], "vendor_id bigint, vendor_name string, overall_risk double, risk_level string, avg_performance double, compliance_score double")
    assessed = spark.createDataFrame([(1, 5, dt.date(2024, 1, 1), 80.0, 60.0, 40.0, None, "Completed")], "vendor_id bigint, risk_id bigint, assessment_date date, financial_risk double, operational_risk double, compliance_risk double, overall_risk double, mitigation_status string")
    audits = spark.createDataFrame([], "vendor_id bigint, compliance_id bigint, audit_date date, compliance_status string, next_audit_date date")
    bills = spark.createDataFrame([(1, 30.0, 2)], "vendor_id bigint, payment_days double, overdue_invoices bigint")
    row = risk.risk_review_queue(profile, bills, audits, assessed).first()
    assert (row.overall_risk, row.risk_level) == (63.0, "High")
