"""Reports read what they need of the vendor profile from one stored table."""

from __future__ import annotations

from procurelens.plans import reporting


def test_briefs_compute_the_vendor_profile_once(spark, sf001):
    briefs = reporting.portfolio_briefs(spark, sf001)
    files = briefs.inputFiles()
    assert any("/portfolio_briefs/" in f for f in files)
    assert not any(feed in f for f in files for feed in ("performance_metrics", "risk_assessments", "audits"))
    assert {r.brief for r in briefs.collect()} == {"executive", "compliance", "financial", "risk"}
