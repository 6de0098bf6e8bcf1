"""Looking back: whether reviews improved vendors, whether predictions came true, whether issues were handled in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.functions.columns import period_of, round_half_up
from procurelens.operators.sequence import exact_quantiles, latest_by, ordered_sequence
from procurelens.operators.workflow import with_deadlines


def review_cases(workflow_log: DataFrame) -> DataFrame:
    """(case_id, vendor_id, decision, opened_on, closed_on) of the performance reviews that ended with an approval step."""
    steps = workflow_log.where("workflow = 'performance_review'")
    closing = F.when((F.col("step") == "approval") & F.col("ended_at").isNotNull(), F.struct("ended_at", "run_id"))
    cases = steps.groupBy("case_id").agg(F.max_by(F.struct("vendor_id", "status", "ended_at"), closing).alias("last"), F.min("started_at").alias("opened"))
    return cases.where("last is not null").select("case_id", "last.vendor_id", F.col("last.status").alias("decision"), F.to_date("opened").alias("opened_on"), F.to_date("last.ended_at").alias("closed_on"))


def review_impact(cases: DataFrame, readings: DataFrame, days: int = 90, target_pct: float = 10.0) -> DataFrame:
    """Each case with its vendor's mean score in the ``days`` before it opened and after it closed, and the improvement.

    Readings are first summed per vendor and day, and days are joined in blocks
    of ``days``: a window touches two blocks, and a vendor with any number of
    readings is spread over as many keys as it has blocks.
    """
    daily = readings.where("overall_score is not null").groupBy("vendor_id", "metric_date").agg(F.sum("overall_score").alias("total"), F.count("*").alias("n"))

    def block(day: Column) -> Column:
        return F.floor(F.unix_date(day) / days)

    def window(name: str, first: Column, last: Column) -> Column:
        return F.struct(F.lit(name).alias("part"), first.alias("first_day"), last.alias("last_day"))

    before = window("before", F.date_sub("opened_on", days), F.date_sub("opened_on", 1))
    after = window("after", F.date_add("closed_on", 1), F.date_add("closed_on", days))
    windows = cases.select("case_id", "vendor_id", F.inline(F.array(before, after)))
    windows = windows.withColumn("block", F.explode(F.sequence(block(F.col("first_day")), block(F.col("last_day")))))
    met = windows.join(daily.withColumn("block", block(F.col("metric_date"))), ["vendor_id", "block"]).where("metric_date between first_day and last_day")
    means = met.groupBy("case_id").agg(*[(F.sum(F.when(F.col("part") == p, F.col("total"))) / F.sum(F.when(F.col("part") == p, F.col("n")))).alias(f"score_{p}") for p in ("before", "after")])
    change = 100 * (F.col("score_after") - F.col("score_before")) / F.when(F.col("score_before") != 0, F.col("score_before"))
    out = cases.join(means, "case_id", "left").withColumn("improvement_pct", round_half_up(change, 4))
    return out.withColumn("target_met", F.col("improvement_pct") >= target_pct)


def next_outcomes(rows: DataFrame, outcomes: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """``rows`` (``key``, vendor_id, quarter, ...) with a struct ``outcome`` of ``columns``: the vendor's first outcome of a later quarter.

    Ties go to the smallest ``outcome_id``; NULL if no later outcome exists.  A
    vendor has one outcome for each quarter of the calendar, at most, after the
    first step, so a row meets only a few.
    """
    per_quarter = outcomes.groupBy("vendor_id", F.col("quarter").alias("outcome_quarter")).agg(F.min_by(F.struct("outcome_id", *columns), "outcome_id").alias("outcome"))
    met = rows.select(key, "vendor_id", "quarter").join(per_quarter, "vendor_id").where("outcome_quarter > quarter")
    return rows.join(met.groupBy(key).agg(F.min_by("outcome", "outcome_quarter").alias("outcome")), key, "left")


def grouped_auc(scored: DataFrame, keys: list[str], prob: str, label: str) -> DataFrame:
    """(keys, roc_auc): the chance that a positive row of a group scores higher than a negative one, ties counting half.

    NULL for a group with one kind of row only.  Rows are reduced to one per group
    and probability; running sums over the sorted probabilities, spread over all
    tasks, say how many negatives each positive beats.
    """
    per_value = scored.groupBy(*keys, prob).agg(F.sum(label).cast("long").alias("pos"), F.sum(1 - F.col(label)).cast("long").alias("neg"))
    running = ordered_sequence(per_value, keys, [prob], running_sums=["neg"])
    beaten = F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2))
    pairs = F.sum("pos") * F.sum("neg")
    return running.groupBy(*keys).agg((beaten / F.when(pairs > 0, pairs)).alias("roc_auc"))


def churn_prediction_review(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per model version and quarter: how past churn predictions compare with each vendor's next outcome.

    A vendor's latest prediction of a quarter counts, even without a probability.
    """
    keys = ["model_version", "quarter"]
    once = predictions.dropDuplicates(["prediction_id"]).withColumn("quarter", period_of("prediction_date", "quarter"))
    latest = latest_by(once, ["vendor_id", *keys], ["prediction_date", "prediction_id"], ["prediction_id", "churn_prob"])
    rows = next_outcomes(latest, outcomes, "prediction_id", ("churned",)).withColumn("y", F.when(F.col("churn_prob").isNotNull(), F.col("outcome.churned").cast("double")))
    p, y = F.when(F.col("y").isNotNull(), F.col("churn_prob")), F.col("y")
    totals = rows.groupBy(*keys).agg(
        F.count("*").alias("predictions"), F.count("y").alias("reviewed"), F.coalesce(F.sum("y"), F.lit(0)).cast("long").alias("churned"),
        F.avg("y").alias("churn_rate"), F.avg(p).alias("mean_predicted"), F.avg((p - y) * (p - y)).alias("brier"),
    )
    auc = grouped_auc(rows.where("y is not null").select(*keys, "churn_prob", "y"), keys, "churn_prob", "y")
    same = [totals[k].eqNullSafe(auc[k]) for k in keys]
    return totals.join(auc, same, "left").select(*[totals[c] for c in totals.columns], "roc_auc")


def issue_sla_report(issues: DataFrame, as_of: str) -> DataFrame:
    """Per month and severity level: issues answered and resolved in time or too late, and the median hours to resolve."""
    now = F.to_timestamp(F.lit(as_of))
    keys = ["month", "level"]
    hours = (F.unix_micros("resolved_at") - F.unix_micros("opened_at")) / 3.6e9
    rows = with_deadlines(issues).withColumn("month", F.to_date(F.date_trunc("month", "opened_at"))).withColumn("hours", hours)

    def in_time(done: str, by: str) -> Column:
        return F.count_if(F.col(done) <= F.col(by))

    def missed(done: str, by: str) -> Column:
        return F.count_if(F.coalesce(F.col(done), now) > F.col(by))

    counted = rows.groupBy(*keys).agg(
        F.count("*").alias("issues"),
        in_time("responded_at", "respond_by").alias("responded_in_time"), missed("responded_at", "respond_by").alias("response_missed"),
        in_time("resolved_at", "resolve_by").alias("resolved_in_time"), missed("resolved_at", "resolve_by").alias("resolution_missed"),
    )

    def rate(good: str, bad: str) -> Column:
        total = F.col(good) + F.col(bad)
        return 100 * F.col(good) / F.when(total > 0, total)

    medians = exact_quantiles(rows, keys, "hours", [0.5], ["median_resolve_hours"], ["issue_id"]).drop("n")
    rated = counted.withColumn("response_rate", rate("responded_in_time", "response_missed")).withColumn("resolution_rate", rate("resolved_in_time", "resolution_missed"))
    return rated.join(medians, keys, "left")


def alert_outcomes(alerts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per alert type and severity: how many alerts were followed by trouble, and how much of all trouble they announced.

    Trouble is an outcome with a churn, an escalation or a breached service level.
    """
    keys = ["alert_type", "severity"]
    flagged = outcomes.withColumn("trouble", F.greatest(*[F.coalesce((F.col(c) == 1).cast("int"), F.lit(0)) for c in ("churned", "escalation_flag", "sla_breach_flag")]))
    rows = next_outcomes(alerts.withColumn("quarter", period_of("raised_at", "quarter")), flagged, "alert_id", ("trouble",))
    hit = F.when(F.col("outcome.trouble") == 1, F.col("outcome.outcome_id"))
    groups = rows.groupBy(*keys).agg(F.count("*").alias("alerts"), F.count("outcome").alias("reviewed"), F.count(hit).alias("troubled"), F.count_distinct(hit).alias("caught"))
    totals = flagged.agg(F.count("*").alias("outcomes"), F.coalesce(F.sum("trouble"), F.lit(0)).alias("troubles"))
    both = groups.join(F.broadcast(totals))

    def percent(part: str, whole: str) -> Column:
        return 100 * F.col(part) / F.when(F.col(whole) > 0, F.col(whole))

    return both.select(*keys, "alerts", "reviewed", "troubled", percent("troubled", "reviewed").alias("trouble_rate"), percent("troubles", "outcomes").alias("base_rate"), percent("caught", "troubles").alias("caught_rate"))
