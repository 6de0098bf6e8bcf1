"""Model jobs: churn panel, training, scoring and metrics; forecasts; segments; anomalies; regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators import anomaly, churn, forecast, performance, regression, reviews, scorecard, segments
from procurelens.plans.common import AS_OF, feeds, job_folder, lasting_folder, sub, write_and_read
from procurelens.session import stored_files
from procurelens.sources.feeds import read_table, table_path
from procurelens.sources.versioned import VersionedTable

_MODELS: dict[tuple, tuple[churn.ChurnModel, DataFrame]] = {}


def _panel(spark: SparkSession, root: str) -> DataFrame:
    f = feeds(spark, root)
    return churn.churn_panel(f.outcomes, f.performance, f.financials, f.risk)


def churn_feature_panel(spark: SparkSession, root: str) -> DataFrame:
    """Vendor-by-quarter churn panel: fourteen features and the next outcome row's churn flag."""
    return _panel(spark, root).drop("outcome_id")


def _trained_with_panel(spark: SparkSession, root: str) -> tuple[churn.ChurnModel, DataFrame]:
    """The churn model, saved with its training medians, and the stored panel; made again only after the feeds' files have changed."""
    tables = ("vendor_master", "vendor_outcomes", "performance_metrics", "financials", "risk_assessments")
    key = (spark.sparkContext.applicationId, *(tuple(stored_files(spark, table_path(root, t))) for t in tables))
    if key not in _MODELS:
        folder = job_folder(spark, "churn_model")
        # Training and scoring read the panel many times, so it is made once; the plans stay small too.
        panel = write_and_read(_panel(spark, root), sub(folder, "panel"))
        model = churn.train_churn_model(panel)
        model.model.write().overwrite().save(sub(folder, "model"))
        model.medians.write.mode("overwrite").parquet(sub(folder, "medians"))
        holdout = model.score(model.test).select("churn_probability", F.col("churn_next").alias("y"))
        churn.classifier_metrics(holdout, "churn_probability", "y").write.mode("overwrite").parquet(sub(folder, "holdout_metrics"))
        _MODELS[key] = model, panel
    return _MODELS[key]


def _trained(spark: SparkSession, root: str) -> churn.ChurnModel:
    return _trained_with_panel(spark, root)[0]


def churn_training_run(spark: SparkSession, root: str) -> DataFrame:
    """Train the next-quarter churn model (logistic regression or boosted trees by vendor-grouped CV AUC) and report the run."""
    m = _trained(spark, root)
    return spark.createDataFrame(
        [(m.name, m.cv_auc_mean, m.cv_auc_std, m.n_train, m.n_test, m.base_churn_rate)],
        "model_name string, cv_auc_mean double, cv_auc_std double, n_train bigint, n_test bigint, base_churn_rate double",
    )


def classifier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the stand-in score p = (100 - clipped avg_score) / 100 against the next-quarter label."""
    panel = _panel(spark, root).filter(F.col("churn_next").isNotNull() & F.col("avg_score").isNotNull())
    s = F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("avg_score")))
    return churn.classifier_metrics(panel.select(((100 - s) / 100).alias("p"), F.col("churn_next").alias("y")))


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_scores(*_trained_with_panel(spark, root), feeds(spark, root).vendors)


def churn_scoring_run(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Score the latest quarter and log the dated, versioned predictions.

    ``log`` is a lasting folder, by default in the shared workspace; a run
    for the same date replaces its own entries.  See ``read_prediction_log``.
    """
    m = _trained(spark, root)
    scores = write_and_read(_scores(spark, root), sub(job_folder(spark, "churn_predictions"), "latest"))
    dated = scores.withColumn("model_version", F.lit(m.name)).withColumn("prediction_date", F.lit(AS_OF).cast("date"))
    log = log or lasting_folder(spark, "churn_prediction_log", root)
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("prediction_date").parquet(log)
    read_prediction_log(spark, log, feeds(spark, root).vendors).write.parquet(sub(job_folder(spark, "churn_predictions"), "log_view"))
    return scores


def prediction_log(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Log delivered predictions once each, and read the log back with vendor attributes, newest first."""
    columns = ["prediction_id", "vendor_id", "prediction_date", "model_version", "churn_prob", "risk_score", "performance_forecast"]
    delivered = read_table(spark, root, "ml_predictions").select(columns).dropDuplicates(["prediction_id"])
    table = VersionedTable(spark, log or lasting_folder(spark, "prediction_log", root))
    table.append_new(delivered, "prediction_id", note="predictions")
    vendors = feeds(spark, root).vendors.select("vendor_id", "vendor_name", "category", "risk_level").dropDuplicates(["vendor_id"])
    out = table.read().join(vendors, "vendor_id")
    return out.select("prediction_id", "vendor_id", "vendor_name", "category", "risk_level", *columns[2:]).orderBy(F.desc("prediction_date"), "prediction_id")


def churn_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Value at risk summed over the ten vendors most likely to churn."""
    return churn.churn_exposure(_scores(spark, root), 10)


def churn_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each churn feature in the chosen model, ranked."""
    m = _trained(spark, root)
    ranked = sorted(m.importance(), key=lambda kv: (-kv[1], kv[0]))
    rows = [(name, float(v), i + 1) for i, (name, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def _series(spark: SparkSession, root: str) -> DataFrame:
    return performance.monthly_score_series(feeds(spark, root).performance)


def performance_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """Six-month forecasts with an error band for every vendor's and the portfolio's monthly score."""
    return forecast.forecast_scores(_series(spark, root), 6)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """One-step rolling-origin backtest of the forecast against a last-value forecast."""
    return forecast.forecast_backtest(_series(spark, root), 6)


def vendor_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """K-means segments of vendors on performance, on-time, defect rate and spend, k chosen by silhouette."""
    f = feeds(spark, root)
    card = scorecard.vendor_scorecard(f.vendors, f.performance, f.risk)
    return segments.segment_vendors(card, f.financials)


def segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Category segments profiled with personas; watch-list totals are written beside them."""
    f = feeds(spark, root)
    card = scorecard.vendor_scorecard(f.vendors, f.performance, f.risk)
    profiles, watch = segments.segment_profiles(segments.category_segments(card, f.financials))
    folder = job_folder(spark, "segment_profiles")
    watch.write.mode("overwrite").parquet(sub(folder, "watch_list"))
    return write_and_read(profiles, sub(folder, "profiles"))


def anomaly_scan(spark: SparkSession, root: str) -> DataFrame:
    """Isolation-forest anomaly score and flag per vendor; a summary row is written beside it."""
    f = feeds(spark, root)
    card = scorecard.vendor_scorecard(f.vendors, f.performance, f.risk)
    folder = job_folder(spark, "anomaly_scan")
    flags = write_and_read(anomaly.anomaly_scan(card)[0], sub(folder, "flags"))
    anomaly.anomaly_summary(flags).write.parquet(sub(folder, "summary"))
    return flags


def score_regression_model(spark: SparkSession, root: str, retrain: bool = False, folder: str | None = None) -> DataFrame:
    """Random forest predicting the score from on-time, defect and quality; reports hold-out R-squared and saves the model.

    With ``retrain`` the saved model is one fitted on every eligible reading; the
    report stays that of the model which had the hold-out readings left to test it.
    """
    readings = feeds(spark, root).performance
    model, report = regression.train_score_model(readings)
    if retrain:
        model = regression.retrain_score_model(readings)
    model.write().overwrite().save(sub(folder or job_folder(spark, "score_regression_model"), "model"))
    return report


def watch_list_totals(spark: SparkSession, root: str) -> DataFrame:
    """Vendor count and summed spend of the watch-list segments."""
    f = feeds(spark, root)
    card = scorecard.vendor_scorecard(f.vendors, f.performance, f.risk)
    return segments.segment_profiles(segments.category_segments(card, f.financials))[1]


def holdout_churn_metrics(spark: SparkSession, root: str) -> DataFrame:
    """ROC-AUC, average precision and Brier score of the trained churn model on its held-out quarters."""
    m = _trained(spark, root)
    holdout = m.score(m.test).select("churn_probability", F.col("churn_next").alias("y"))
    return churn.classifier_metrics(holdout, "churn_probability", "y")


def read_prediction_log(spark: SparkSession, log_path: str, vendors: DataFrame) -> DataFrame:
    """The dated, versioned prediction log with vendor name and category, newest first."""
    log = spark.read.parquet(log_path).drop("vendor_name")
    return log.join(vendors.select("vendor_id", "vendor_name", "category"), "vendor_id", "inner").orderBy(
        F.col("prediction_date").desc(), F.col("churn_probability").desc(), "vendor_id"
    )


def churn_prediction_review(spark: SparkSession, root: str) -> DataFrame:
    """How past churn predictions compare with what happened next, per model version and quarter."""
    return reviews.churn_prediction_review(read_table(spark, root, "ml_predictions"), feeds(spark, root).outcomes)


def churn_reasons(spark: SparkSession, root: str) -> DataFrame:
    """The up to three features that raise each scored vendor's churn probability most."""
    model, panel = _trained_with_panel(spark, root)
    return churn.churn_reasons(model, churn.latest_panel_rows(panel))
