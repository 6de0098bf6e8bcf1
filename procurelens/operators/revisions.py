"""How reported figures changed between reviews, as late readings and restated financials came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.columns import money, period_of, safe_div


def _in_reviews(totals: DataFrame) -> DataFrame:
    """``totals`` (quarter, known, until) once for each later review from ``known`` to the last before ``until``."""
    each = F.explode(F.expr("sequence(known, add_months(until, -3), interval 3 months)")).alias("reviewed_on")
    return totals.where("known < until").select("*", each).where("quarter < reviewed_on")


def quarter_revisions(readings: DataFrame, financials: DataFrame, first: str = "2022-04-01", last: str = "2025-01-01") -> DataFrame:
    """Each quarter's figures as every quarterly review from ``first`` to ``last`` knew them.

    Takes all valid rows, replaced ones included.  A review knows what arrived
    before its day.  A stored reading counts until its vendor delivers a file,
    and a vendor's bill for a quarter until it is restated, so every row
    belongs to one unbroken run of reviews.  Rows are summed per run, in one
    pass, and only these few sums are repeated for each review.  Rows without a
    time of arrival are known to none.
    """
    end = F.add_months(F.lit(last).cast("date"), 3)

    def next_review(arrival: str) -> Column:
        return F.greatest(F.lit(first).cast("date"), F.add_months(F.trunc(arrival, "quarter"), 3))

    scored = readings.where("recorded_at is not null").withColumn("known", next_review("recorded_at"))
    files = scored.where("source = 'file'").groupBy("vendor_id").agg(F.min("known").alias("file_known"))
    until = F.least(F.when(F.col("source") == "stored", F.col("file_known")), end)
    scored = scored.join(files, "vendor_id", "left").groupBy(period_of("metric_date", "quarter").alias("quarter"), "known", until.alias("until"))
    scored = _in_reviews(scored.agg(F.count("*").alias("n"), F.count("overall_score").alias("held"), F.sum("overall_score").alias("total")))
    scored = scored.groupBy("reviewed_on", "quarter").agg(F.sum("n").alias("readings"), safe_div(F.sum("total"), F.sum("held")).alias("mean_score"))

    # At most one row per review remains of a vendor's quarter, however often it was restated.
    billed = financials.where("last_modified is not null").groupBy("vendor_id", "quarter", next_review("last_modified").alias("known"))
    billed = billed.agg(F.max_by(F.struct("total_spend", "cost_savings"), F.struct("last_modified", "fin_id")).alias("bill"))
    restated = F.lead("known").over(Window.partitionBy("vendor_id", "quarter").orderBy("known"))
    billed = billed.withColumn("until", F.least(restated, end)).groupBy("quarter", "known", "until")
    billed = _in_reviews(billed.agg(F.count("*").alias("n"), F.sum("bill.total_spend").alias("spend"), F.sum("bill.cost_savings").alias("savings")))
    billed = billed.groupBy("reviewed_on", "quarter").agg(
        F.sum("n").alias("vendors_billed"), money(F.sum("spend")).alias("spend"), money(F.sum("savings")).alias("savings")
    )
    return scored.join(billed, ["reviewed_on", "quarter"], "full").select(
        "reviewed_on", "quarter", F.coalesce("readings", F.lit(0)).alias("readings"), "mean_score", F.coalesce("vendors_billed", F.lit(0)).alias("vendors_billed"), "spend", "savings"
    )
