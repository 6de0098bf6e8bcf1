"""Spend, savings and cost analytics over canonical financial rows (one row per vendor-quarter)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.columns import money, round_half_up, safe_div
from procurelens.operators.sequence import ordered_sequence


def financial_summary(financials: DataFrame) -> DataFrame:
    """Spend, savings, distinct vendors, savings rate and savings share per feed category and 'All'.

    One ``rollup`` pass; rows of a NULL category count only in the total.
    """
    g = financials.rollup("category").agg(
        F.sum("total_spend").alias("__spend"),
        F.sum("cost_savings").alias("__savings"),
        F.count_distinct("vendor_id").alias("vendors"),
        F.grouping("category").alias("__total"),
    )
    g = g.filter((F.col("__total") == 1) | F.col("category").isNotNull())
    all_savings = g.filter(F.col("__total") == 1).select(F.col("__savings").alias("__all_savings"))
    g = g.crossJoin(all_savings)
    spend, savings = money("__spend"), money("__savings")
    rate = F.coalesce(round_half_up(safe_div(100 * savings, F.when(spend != 0, spend)), 1), F.lit(0.0))
    share = safe_div(100 * savings, F.when(money("__all_savings") != 0, money("__all_savings")))
    return g.select(
        F.when(F.col("__total") == 1, F.lit("All")).otherwise(F.col("category")).alias("category"),
        spend.alias("spend"),
        savings.alias("savings"),
        "vendors",
        rate.alias("savings_rate"),
        share.alias("savings_share"),
    )


def quarterly_spend(financials: DataFrame) -> DataFrame:
    """Spend, savings and row count per quarter (a date, so quarters sort truly)."""
    return financials.groupBy("quarter").agg(
        money(F.sum("total_spend")).alias("spend"),
        money(F.sum("cost_savings")).alias("savings"),
        F.count(F.lit(1)).alias("rows"),
    )


def vendor_financials(financials: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per vendor roll-up: spend, savings, invoices, overdue, mean payment days and ROI, planned vs actual."""
    agg = financials.groupBy("vendor_id").agg(
        F.sum("total_spend").alias("__spend"),
        F.sum("cost_savings").alias("__savings"),
        F.sum("invoice_count").alias("invoices"),
        F.sum("overdue_invoices").alias("overdue"),
        F.avg("payment_days").alias("payment_days_avg"),
        F.avg("roi_score").alias("roi_avg"),
    )
    out = vendors.select("vendor_id", "vendor_name").join(agg, "vendor_id", "left")
    planned = F.col("__spend") - F.col("__savings")
    return out.select(
        "vendor_id",
        "vendor_name",
        money("__spend").alias("total_spend"),
        money("__savings").alias("total_savings"),
        "invoices",
        "overdue",
        "payment_days_avg",
        "roi_avg",
        money(planned).alias("planned_cost"),
        money("__spend").alias("actual_cost"),
        money(F.col("__spend") - planned).alias("cost_variance"),
    )


def savings_realization(financials: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per master category: vendors, savings and spend (whole units), savings rate, quarters with savings."""
    rows = financials.drop("category").join(vendors.select("vendor_id", "category"), "vendor_id", "left")
    g = rows.groupBy("category").agg(
        F.count_distinct("vendor_id").alias("vendors"),
        F.sum("cost_savings").alias("__savings"),
        F.sum("total_spend").alias("__spend"),
        F.count_if(F.col("cost_savings") > 0).alias("quarters_with_savings"),
    )
    rate = safe_div(100 * money("__savings"), F.when(money("__spend") != 0, money("__spend")))
    return g.select(
        "category",
        "vendors",
        money(round_half_up("__savings", 0)).alias("total_savings"),
        money(round_half_up("__spend", 0)).alias("total_spend"),
        round_half_up(rate, 2).alias("savings_rate_pct"),
        "quarters_with_savings",
    )


def qoq_spend(financials: DataFrame) -> DataFrame:
    """Previous quarter's spend per vendor (quarter order) and the percentage change."""
    # A vendor has one row per quarter here, so this window spans a bounded calendar.
    prev = money(F.lag("total_spend").over(Window.partitionBy("vendor_id").orderBy("quarter", "fin_id")))
    cur = money("total_spend")
    pct = round_half_up(safe_div(100 * (cur - prev), F.when(prev != 0, prev)), 1)
    return financials.select(
        "vendor_id", "quarter", cur.alias("total_spend"), prev.alias("prev_spend"), pct.alias("qoq_spend_change_pct")
    )


def vendor_spend(financials: DataFrame) -> DataFrame:
    """Exact total spend per vendor (NULL when all its spend values are NULL)."""
    return financials.groupBy("vendor_id").agg(F.sum("total_spend").alias("spend"))


def spend_concentration(financials: DataFrame) -> DataFrame:
    """Each vendor's share of total spend and the cumulative share from the largest down."""
    per_vendor = vendor_spend(financials)
    total = per_vendor.agg(F.sum("spend").alias("__t"))
    order = [F.col("spend").isNull(), F.col("spend").desc(), F.col("vendor_id")]
    seq = ordered_sequence(per_vendor, [], order, name="__pos", running_sums=["spend"])
    t = F.when(money("__t") != 0, money("__t"))
    return seq.crossJoin(total).select(
        "vendor_id",
        money("spend").alias("spend"),
        round_half_up(safe_div(100 * money("spend"), t), 2).alias("pct_of_total"),
        round_half_up(safe_div(100 * money("cum_spend"), t), 1).alias("cumulative_pct"),
    )


def spend_tiers(financials: DataFrame) -> DataFrame:
    """Four equal-count spend buckets (first n mod 4 buckets one larger): Tail to Strategic."""
    per_vendor = vendor_spend(financials)
    seq = ordered_sequence(per_vendor, [], [F.col("spend").asc_nulls_first(), F.col("vendor_id")], name="__r")
    n = per_vendor.agg(F.count(F.lit(1)).alias("__n"))
    seq = seq.crossJoin(n)
    q = F.floor(F.col("__n") / 4)
    rem = F.col("__n") % 4
    big = rem * (q + 1)
    r = F.col("__r")
    bucket = F.when(r <= big, F.ceil(r / (q + 1))).otherwise(rem + F.ceil((r - big) / q)).cast("int")
    names = F.element_at(F.array(F.lit("Tail"), F.lit("Transactional"), F.lit("Core"), F.lit("Strategic")), bucket)
    return seq.select("vendor_id", money("spend").alias("spend"), bucket.alias("spend_quartile"), names.alias("spend_tier"))


def cost_variance_rows(financials: DataFrame) -> DataFrame:
    """Per financial row, actual cost minus contracted amount (exact), and whether it is over budget."""
    v = F.col("actual_cost") - F.col("contract_value")
    return financials.select(
        "fin_id", "vendor_id", "quarter", money(v).alias("cost_variance"), F.when(v.isNotNull(), v > 0).alias("over_budget")
    )


def facts_with_vendor(financials: DataFrame, vendors: DataFrame) -> DataFrame:
    """Financial rows with vendor name and master category beside the feed's own category."""
    v = vendors.select("vendor_id", "vendor_name", "category")
    rows = financials.select("fin_id", "vendor_id", "quarter", F.col("category").alias("feed_category"))
    out = rows.join(v, "vendor_id", "inner")
    mismatch = F.coalesce(
        F.col("category").isNotNull() & F.col("feed_category").isNotNull() & (F.col("category") != F.col("feed_category")),
        F.lit(False),
    )
    return out.select("fin_id", "vendor_id", "quarter", "vendor_name", "category", "feed_category", mismatch.alias("category_mismatch"))
