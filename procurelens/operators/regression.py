"""Random-forest regression of the overall score from on-time, defect and quality readings."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INPUTS = ("on_time_pct", "defect_rate_pct", "quality_score")


def eligible_readings(performance: DataFrame) -> DataFrame:
    cond = F.col("overall_score").isNotNull()
    for c in INPUTS:
        cond = cond & F.col(c).isNotNull()
    return performance.filter(cond)


def split_by_hash(rows: DataFrame, id_col: str = "metric_id", test_share: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic split: ids whose hash falls in the last ``test_share`` percent go to test."""
    bucket = F.pmod(F.xxhash64(id_col), F.lit(100))
    return rows.filter(bucket >= test_share), rows.filter(bucket < test_share)


#: A forest keeps each row with a weight per tree, some 500 bytes with 100 trees, so a task with this many holds about 100 MB.
ROWS_PER_TASK = 200_000


def spread_rows(rows: DataFrame, most: int = ROWS_PER_TASK) -> DataFrame:
    """The columns that the model learns from, dealt out so that no task gets many more than ``most`` rows; smaller tables stay as they are."""
    rows = rows.select("metric_id", *INPUTS, "overall_score")
    n = rows.count()
    if n <= most:
        return rows
    return rows.repartition(max(math.ceil(n / most), rows.sparkSession.sparkContext.defaultParallelism), "metric_id")


def score_pipeline(trees: int = 100, seed: int = 11) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(INPUTS), outputCol="features"),
            RandomForestRegressor(featuresCol="features", labelCol="overall_score", numTrees=trees, seed=seed),
        ]
    )


def train_score_model(performance: DataFrame, trees: int = 100) -> tuple[PipelineModel, DataFrame]:
    """Fit on ~80% of eligible readings; returns the model and a one-row report with hold-out R-squared."""
    rows = eligible_readings(performance)
    train, test = split_by_hash(rows)
    if train.isEmpty():
        raise ValueError("no complete readings to train the score model on")
    model = score_pipeline(trees).fit(spread_rows(train))
    r2 = RegressionEvaluator(labelCol="overall_score", predictionCol="prediction", metricName="r2").evaluate(model.transform(test))
    report = rows.agg(
        F.count(F.lit(1)).alias("eligible_rows"),
        F.count_if(F.pmod(F.xxhash64("metric_id"), F.lit(100)) >= 20).alias("n_train"),
        F.count_if(F.pmod(F.xxhash64("metric_id"), F.lit(100)) < 20).alias("n_test"),
    ).withColumn("r2", F.lit(float(r2)))
    return model, report


def retrain_score_model(performance: DataFrame, trees: int = 100) -> PipelineModel:
    """Refit the regressor on every eligible reading (the retraining request)."""
    return score_pipeline(trees).fit(spread_rows(eligible_readings(performance)))
