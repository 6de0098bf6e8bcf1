"""Report tables: monthly totals, scheduled report runs, quarterly reviews, portfolio facts and briefs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.columns import money, normalize_quarter, null_safe_join, period_of, safe_div
from procurelens.operators.sequence import latest_by


def monthly_totals(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Monthly sum and row count of ``value_col`` by ``date_col``; months without rows in between are 0."""
    rows = df.filter(F.col(date_col).isNotNull()).select(period_of(date_col, "month").alias("month"), F.col(value_col).alias("__v"))
    sums = rows.groupBy("month").agg(F.sum("__v").alias("__t"), F.count(F.lit(1)).alias("issues"))
    span = rows.agg(F.min("month").alias("__lo"), F.max("month").alias("__hi"))
    # The calendar spine is one row per month between the first and the last month.
    spine = span.filter(F.col("__lo").isNotNull()).select(
        F.explode(F.sequence("__lo", "__hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    out = spine.join(sums, "month", "left")
    return out.select(
        "month",
        F.coalesce(F.col("__t").cast("double"), F.lit(0.0)).alias("total"),
        F.coalesce(F.col("issues"), F.lit(0)).cast("long").alias("issues"),
    ).orderBy("month")


def report_summary(source: DataFrame, report_type: str, value_col: str) -> DataFrame:
    """Record count, total and mean of the value column (NULL counted as 0) for one report type."""
    v = F.coalesce(F.col(value_col).cast("double"), F.lit(0.0))
    return source.agg(F.count(F.lit(1)).alias("record_count"), F.sum(v).alias("value_total")).select(
        F.lit(report_type).alias("report_type"),
        "record_count",
        F.coalesce(F.col("value_total"), F.lit(0.0)).alias("value_total"),
        F.when(F.col("record_count") > 0, F.col("value_total") / F.col("record_count")).alias("value_mean"),
    )


def top_rows(source: DataFrame, value_col: str, id_col: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest value (NULL last), ties by id."""
    return source.orderBy(F.col(value_col).desc_nulls_last(), F.col(id_col)).limit(k)


def quarterly_business_review(
    vendors: DataFrame,
    performance: DataFrame,
    financials: DataFrame,
    risk: DataFrame,
    quarter: str = "2024-Q4",
) -> DataFrame:
    """A quarter against the one before, per master category (NULL kept) and 'All'."""
    spark = vendors.sparkSession
    quarters = spark.range(1).select(normalize_quarter(F.lit(quarter)).alias("__q")).select(
        F.explode(F.array(F.add_months("__q", -3), F.col("__q"))).alias("quarter")
    )
    cats = vendors.select("vendor_id", "category")
    grid = quarters.crossJoin(cats.select("category").distinct())

    # Readings are reduced to per-vendor quarterly sums before meeting the vendor master.
    perf = (
        performance.select("vendor_id", period_of("metric_date", "quarter").alias("quarter"), "overall_score")
        .join(F.broadcast(quarters), "quarter")
        .groupBy("vendor_id", "quarter")
        .agg(F.sum("overall_score").alias("__s"), F.count("overall_score").alias("__n"))
        .join(cats, "vendor_id")
    )
    fin = financials.select("vendor_id", "quarter", "total_spend", "cost_savings", "roi_score")
    fin = fin.join(F.broadcast(quarters), "quarter").join(cats, "vendor_id")
    # Each risk row qualifies for every reviewed quarter ending on or after its date.
    qualified = risk.select("vendor_id", "risk_id", "assessment_date", "risk_level").join(
        F.broadcast(quarters.withColumn("__end", F.last_day(F.add_months("quarter", 2)))),
        F.col("assessment_date") <= F.col("__end"),
    )
    levels = latest_by(qualified, ["quarter", "vendor_id"], ["assessment_date", "risk_id"], ["risk_level"]).join(cats, "vendor_id")

    def grouped(df: DataFrame, *aggs: Column) -> DataFrame:
        g = df.rollup("quarter", "category").agg(*aggs, F.grouping_id().alias("__gid"))
        g = g.filter(F.col("__gid") < 3)
        return g.withColumn("category", F.when(F.col("__gid") == 1, F.lit("All")).otherwise(F.col("category"))).drop("__gid")

    p = grouped(perf, safe_div(F.sum("__s"), F.sum("__n").cast("double")).alias("mean_score"))
    f = grouped(
        fin,
        F.sum("total_spend").alias("__spend"),
        F.sum("cost_savings").alias("__savings"),
        F.avg("roi_score").alias("mean_roi"),
    )
    r = grouped(
        levels,
        F.count_if(F.col("risk_level") == "High").alias("high_vendors"),
        F.count_if(F.col("risk_level") == "Medium").alias("medium_vendors"),
        F.count_if(F.col("risk_level") == "Low").alias("low_vendors"),
    )
    full = grid.unionByName(quarters.withColumn("category", F.lit("All")))
    out = null_safe_join(full, p, ["quarter", "category"], "left")
    out = null_safe_join(out, f, ["quarter", "category"], "left")
    out = null_safe_join(out, r, ["quarter", "category"], "left")
    # Two quarters per group: the lag spans at most two rows.
    w = Window.partitionBy("category").orderBy("quarter")
    spend, savings = money("__spend"), money("__savings")
    return out.select(
        "quarter",
        "category",
        "mean_score",
        (F.col("mean_score") - F.lag("mean_score").over(w)).alias("score_change"),
        F.coalesce(F.col("high_vendors"), F.lit(0)).cast("long").alias("high_vendors"),
        F.coalesce(F.col("medium_vendors"), F.lit(0)).cast("long").alias("medium_vendors"),
        F.coalesce(F.col("low_vendors"), F.lit(0)).cast("long").alias("low_vendors"),
        spend.alias("spend"),
        savings.alias("savings"),
        safe_div(100 * savings, F.when(spend != 0, spend)).alias("savings_rate"),
        "mean_roi",
    )


def portfolio_extremes(profile: DataFrame, cost_rows: DataFrame) -> DataFrame:
    """Question-answering facts over the whole profile: counts, means, best and worst vendors."""
    spark = profile.sparkSession

    def best(df: DataFrame, col: str, fact: str) -> DataFrame:
        cand = df.filter(F.col(col).isNotNull())
        return cand.agg(F.max_by(F.struct(F.col("vendor_id"), F.col(col).alias("value")), F.struct(F.col(col), -F.col("vendor_id"))).alias("__b")).filter(
            F.col("__b").isNotNull()
        ).select(F.lit(fact).alias("fact"), F.col("__b.vendor_id").alias("vendor_id"), F.col("__b.value").cast("double").alias("value"))

    variance = cost_rows.groupBy("vendor_id").agg(F.sum("cost_variance").alias("cost_variance"))
    counts = profile.agg(F.count_distinct("vendor_id").alias("__n"), F.avg("compliance_score").alias("__m"))
    scalars = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("vendor_count").alias("fact"), F.col("__n").cast("double").alias("value")),
                F.struct(F.lit("mean_compliance").alias("fact"), F.col("__m").alias("value")),
            )
        ).alias("__s")
    ).select("__s.fact", F.lit(None).cast("long").alias("vendor_id"), "__s.value")
    scalars = scalars.filter((F.col("fact") == "vendor_count") | F.col("value").isNotNull())
    worst = (
        profile.filter(F.col("composite_score").isNotNull())
        .orderBy("composite_score", "vendor_id")
        .limit(3)
        .withColumn("__i", F.row_number().over(Window.orderBy("composite_score", "vendor_id")))
        .select(F.concat(F.lit("worst_composite_"), F.col("__i").cast("string")).alias("fact"), "vendor_id", F.col("composite_score").alias("value"))
    )
    parts: Sequence[DataFrame] = [
        scalars,
        best(variance, "cost_variance", "top_cost_variance"),
        best(profile, "composite_score", "best_composite"),
        worst,
        best(profile, "avg_on_time", "best_on_time"),
        best(profile, "avg_quality", "best_quality"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def portfolio_briefs(profile: DataFrame, cost_rows: DataFrame, threshold: float = 70.0, names: int = 5) -> DataFrame:
    """Executive, compliance, financial and risk briefs as (brief, text) rows.

    Each brief names at most ``names`` vendors per list (a summary, like a top-k
    report) and states the full counts.
    """
    facts = portfolio_extremes(profile, cost_rows)
    named = facts.join(profile.select("vendor_id", "vendor_name"), "vendor_id", "left")

    def fact(name: str) -> Column:
        return F.max(F.when(F.col("fact") == name, F.format_string("%s (%.1f)", F.coalesce("vendor_name", F.col("vendor_id").cast("string")), F.col("value"))))

    f = named.agg(
        fact("best_composite").alias("best"),
        fact("worst_composite_1").alias("worst"),
        fact("top_cost_variance").alias("variance"),
        F.max(F.when(F.col("fact") == "vendor_count", F.col("value"))).alias("n"),
        F.max(F.when(F.col("fact") == "mean_compliance", F.col("value"))).alias("mean_compliance"),
        F.concat_ws(", ", F.array_sort(F.collect_list(F.when(F.col("fact").startswith("worst_composite"), F.struct("fact", "vendor_name"))))["vendor_name"]).alias("bottom3"),
    )
    below = profile.filter(F.col("compliance_score") < threshold)
    low = below.orderBy("compliance_score", "vendor_id").limit(names).agg(
        F.concat_ws(", ", F.transform(F.array_sort(F.collect_list(F.struct("compliance_score", "vendor_id", "vendor_name"))), lambda s: s["vendor_name"])).alias("lowest")
    )
    n_below = below.agg(F.count(F.lit(1)).alias("n_below"))
    f = f.crossJoin(low).crossJoin(n_below)
    na = F.lit("n/a")
    executive = F.format_string(
        "Portfolio of %d vendors. Best composite: %s. Weakest composite: %s. Largest cost overrun: %s.",
        F.coalesce(F.col("n"), F.lit(0.0)).cast("int"), F.coalesce("best", na), F.coalesce("worst", na), F.coalesce("variance", na),
    )
    compliance = F.format_string(
        "%d vendors score below %d on compliance (portfolio mean %s). Lowest: %s.",
        F.col("n_below"), F.lit(int(threshold)), F.coalesce(F.format_number("mean_compliance", 1), na), F.coalesce(F.when(F.col("lowest") != "", F.col("lowest")), F.lit("none")),
    )
    financial = F.format_string(
        "Largest cost overrun: %s. Weakest overall vendor: %s.", F.coalesce("variance", na), F.coalesce("worst", na)
    )
    risk = F.format_string(
        "Bottom three by composite score: %s. Strongest vendor: %s.",
        F.coalesce(F.when(F.col("bottom3") != "", F.col("bottom3")), F.lit("none")), F.coalesce("best", na),
    )
    return f.select(
        F.explode(
            F.array(
                F.struct(F.lit("executive").alias("brief"), executive.alias("text")),
                F.struct(F.lit("compliance").alias("brief"), compliance.alias("text")),
                F.struct(F.lit("financial").alias("brief"), financial.alias("text")),
                F.struct(F.lit("risk").alias("brief"), risk.alias("text")),
            )
        ).alias("__b")
    ).select("__b.brief", "__b.text")


def vendor_detail_records(vendors: DataFrame, performance: DataFrame, financials: DataFrame, risk: DataFrame) -> DataFrame:
    """One nested record per vendor: ordered performance history, financial rows and latest risk.

    The record itself holds a vendor's whole history, so each vendor's rows are
    gathered into one row; the sort happens inside that row's arrays.
    """
    perf = performance.groupBy("vendor_id").agg(
        F.array_sort(
            F.collect_list(F.struct("metric_date", "metric_id", "on_time_pct", "defect_rate_pct", "quality_score", "overall_score"))
        ).alias("__p")
    )
    fin = financials.groupBy("vendor_id").agg(
        F.array_sort(F.collect_list(F.struct("quarter", "fin_id", "total_spend", "cost_savings", "invoice_count", "payment_days"))).alias("__f")
    )
    latest = latest_by(risk, ["vendor_id"], ["assessment_date", "risk_id"], ["assessment_date", "overall_risk", "risk_level", "mitigation_status"])
    out = vendors.select("vendor_id", "vendor_name").join(perf, "vendor_id", "left").join(fin, "vendor_id", "left").join(latest, "vendor_id", "left")
    history = F.transform(
        F.coalesce(F.col("__p"), F.array()),
        lambda s: F.struct(
            s["metric_date"].alias("metric_date"),
            s["on_time_pct"].alias("on_time_pct"),
            s["defect_rate_pct"].alias("defect_rate_pct"),
            s["quality_score"].alias("quality_score"),
            s["overall_score"].alias("overall_score"),
        ),
    )
    rows = F.transform(
        F.coalesce(F.col("__f"), F.array()),
        lambda s: F.struct(
            s["quarter"].alias("quarter"),
            s["total_spend"].alias("total_spend"),
            s["cost_savings"].alias("cost_savings"),
            s["invoice_count"].alias("invoice_count"),
            s["payment_days"].alias("payment_days"),
        ),
    )
    latest_risk = F.when(
        F.col("assessment_date").isNotNull(),
        F.struct("assessment_date", "overall_risk", "risk_level", "mitigation_status"),
    )
    return out.select("vendor_id", "vendor_name", history.alias("performance_history"), rows.alias("financial_rows"), latest_risk.alias("latest_risk"))


def below_threshold_names(profile: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Every vendor that the compliance brief counts: (vendor_id, vendor_name, compliance_score) below ``threshold``."""
    return profile.filter(F.col("compliance_score") < threshold).select("vendor_id", "vendor_name", "compliance_score")
