"""Every job runs on empty feeds; model fits refuse clearly."""

from __future__ import annotations

import pytest

from procurelens.plans import alerting, analytics, modeling, operations, portfolio, reporting, streams
from tests.builders import write_tables

MODULES = (alerting, analytics, modeling, operations, portfolio, reporting, streams)
NEEDS_TRAINING = {
    "churn_training_run",
    "churn_scoring_run",
    "churn_exposure",
    "churn_feature_importance",
    "churn_reasons",
    "holdout_churn_metrics",
    "vendor_segmentation",
    "score_regression_model",
}
JOBS = {
    name: getattr(m, name)
    for m in MODULES
    for name in dir(m)
    if not name.startswith("_")
    and callable(getattr(m, name))
    and getattr(getattr(m, name), "__module__", "") == m.__name__
    and name not in ("feeds", "job_folder", "sub", "write_and_read", "scorecard_of", "read_prediction_log")
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("feeds")
    return {"empty": write_tables(spark, str(base / "empty"), {})}


@pytest.mark.parametrize("kind", ["empty"])
def test_jobs_run_without_data(spark, folders, kind):
    failures = []
    for name, job in sorted(JOBS.items()):
        if name in NEEDS_TRAINING:
            with pytest.raises(ValueError):
                job(spark, folders[kind]).count()
            continue
        try:
            job(spark, folders[kind]).count()
        except Exception as exc:
            failures.append(f"{name}: {exc}")
    assert not failures, failures
