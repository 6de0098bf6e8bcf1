"""Vendor scorecard and the views built on it.

The scorecard is the hub: one row per vendor with its average performance
measures and its latest assessed risk.  Every per-vendor aggregate is computed
*before* joining to the vendor master, so joins are one-to-one on ``vendor_id``
and no join key is skewed, however many readings a vendor has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.columns import money, round_half_up, safe_div
from procurelens.operators.sequence import exact_quantiles, latest_by, ordered_sequence

SCORECARD_COLUMNS = (
    "vendor_id",
    "vendor_name",
    "category",
    "status",
    "contract_value",
    "avg_performance",
    "avg_on_time",
    "avg_defect_rate",
    "avg_quality",
    "overall_risk",
    "risk_level",
)

RISK_ORDER = ("assessment_date", "risk_id")
AUDIT_ORDER = ("audit_date", "compliance_id")


def performance_averages(performance: DataFrame) -> DataFrame:
    """Per vendor means of overall, on-time, defect and quality over all readings (NULLs skipped)."""
    return performance.groupBy("vendor_id").agg(
        F.avg("overall_score").alias("avg_performance"),
        F.avg("on_time_pct").alias("avg_on_time"),
        F.avg("defect_rate_pct").alias("avg_defect_rate"),
        F.avg("quality_score").alias("avg_quality"),
    )


def latest_risk(risk: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each vendor's newest assessment (greatest date, then risk_id)."""
    cols = list(columns) if columns else [c for c in risk.columns if c != "vendor_id"]
    cols = list(dict.fromkeys([*cols, *RISK_ORDER]))
    return latest_by(risk, ["vendor_id"], list(RISK_ORDER), cols)


def latest_audit(audits: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each vendor's newest audit (greatest date, then compliance_id)."""
    cols = list(columns) if columns else [c for c in audits.columns if c != "vendor_id"]
    cols = list(dict.fromkeys([*cols, *AUDIT_ORDER]))
    return latest_by(audits, ["vendor_id"], list(AUDIT_ORDER), cols)


def _has_rows(df: DataFrame, flag: str) -> DataFrame:
    """One-row frame telling whether ``df`` has any row (joined back as a broadcast scalar)."""
    return df.agg((F.count(F.lit(1)) > 0).alias(flag))


def vendor_scorecard(vendors: DataFrame, performance: DataFrame, risk: DataFrame) -> DataFrame:
    """Every vendor with average performance measures and its latest assessed risk.

    The assessed level replaces the master's level (NULL if never assessed); the
    master's level passes through only when there are no risk rows at all.
    """
    averages = performance_averages(performance)
    current = latest_risk(risk, ["overall_risk", "risk_level"]).select(
        "vendor_id", "overall_risk", F.col("risk_level").alias("__assessed_level"), F.lit(True).alias("__assessed")
    )
    out = (
        vendors.select("vendor_id", "vendor_name", "category", "status", "contract_value", F.col("risk_level").alias("__master_level"))
        .join(averages, "vendor_id", "left")
        .join(current, "vendor_id", "left")
        .crossJoin(_has_rows(risk, "__any_risk"))
    )
    level = F.when(F.col("__any_risk"), F.col("__assessed_level")).otherwise(F.col("__master_level"))
    return out.select(
        "vendor_id",
        "vendor_name",
        "category",
        "status",
        "contract_value",
        "avg_performance",
        "avg_on_time",
        "avg_defect_rate",
        "avg_quality",
        F.when(F.col("__any_risk"), F.col("overall_risk")).alias("overall_risk"),
        level.alias("risk_level"),
    )


def vendor_profile(scorecard: DataFrame, audits: DataFrame) -> DataFrame:
    """Scorecard plus latest audit score and a composite of compliance, on-time, quality and performance."""
    audit = latest_audit(audits, ["audit_score"]).select("vendor_id", F.col("audit_score").alias("__audit_score"))
    out = scorecard.join(audit, "vendor_id", "left").crossJoin(_has_rows(audits, "__any_audit"))
    compliance = F.when(F.col("__any_audit"), F.col("__audit_score")).otherwise(F.col("avg_performance"))
    out = out.withColumn("compliance_score", compliance)
    parts = F.array_compact(F.array("compliance_score", "avg_on_time", "avg_quality", "avg_performance"))
    composite = F.when(
        F.size(parts) > 0,
        F.aggregate(parts, F.lit(0.0), lambda acc, x: acc + x) / F.size(parts),
    )
    return out.select(
        "vendor_id",
        "vendor_name",
        "category",
        "avg_performance",
        "avg_on_time",
        "avg_quality",
        "avg_defect_rate",
        "overall_risk",
        "risk_level",
        "compliance_score",
        composite.alias("composite_score"),
    )


def kpi_summary(vendors: DataFrame, performance: DataFrame, risk: DataFrame, financials: DataFrame) -> DataFrame:
    """Headline KPIs: vendor counts, mean score over readings, vendors now High risk, value and savings."""
    v = vendors.agg(
        F.count(F.lit(1)).alias("total_vendors"),
        F.count_if(F.col("status") == "Active").alias("active_vendors"),
        money(F.sum("contract_value")).alias("total_contract_value"),
    )
    p = performance.agg(round_half_up(F.avg("overall_score"), 1).alias("avg_score"))
    r = latest_risk(risk, ["risk_level"]).agg(F.count_if(F.col("risk_level") == "High").alias("high_risk_vendors"))
    f = financials.agg(money(F.sum("cost_savings")).alias("total_savings"))
    return v.crossJoin(p).crossJoin(r).crossJoin(f).select(
        "total_vendors", "active_vendors", "avg_score", "high_risk_vendors", "total_contract_value", "total_savings"
    )


def overview_kpis(scorecard: DataFrame, vendors: DataFrame, financials: DataFrame) -> DataFrame:
    """Overview KPIs over (a possibly filtered) scorecard; each vendor weighs once."""
    master = vendors.select("vendor_id", F.col("risk_level").alias("__master_level"))
    sc = scorecard.join(master, "vendor_id", "left")
    kpis = sc.agg(
        F.count(F.lit(1)).alias("vendors"),
        F.count_if(F.col("status") == "Active").alias("active_vendors"),
        F.avg("avg_performance").alias("mean_performance"),
        F.avg("avg_on_time").alias("mean_on_time"),
        F.avg("avg_defect_rate").alias("mean_defect_rate"),
        F.avg("avg_quality").alias("mean_quality"),
        F.count_if(F.col("__master_level") == "High").alias("high_master_vendors"),
        money(F.sum("contract_value")).alias("total_contract_value"),
    )
    savings = financials.join(scorecard.select("vendor_id"), "vendor_id", "left_semi").agg(
        money(F.sum("cost_savings")).alias("total_savings")
    )
    return kpis.crossJoin(savings)


def category_performance(scorecard: DataFrame) -> DataFrame:
    """Mean of vendor average scores per category (NULL category left out)."""
    return (
        scorecard.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("vendors"), F.avg("avg_performance").alias("mean_performance"))
    )


def label_distribution(df: DataFrame, column: str) -> DataFrame:
    """Count and percentage share of rows per non-NULL value of ``column`` (shares sum to 100)."""
    labelled = df.filter(F.col(column).isNotNull())
    counts = labelled.groupBy(column).agg(F.count(F.lit(1)).alias("vendors"))
    total = labelled.agg(F.count(F.lit(1)).alias("__total"))
    return counts.crossJoin(total).select(
        column, "vendors", (F.lit(100.0) * F.col("vendors") / F.col("__total")).alias("share_pct")
    )


def risk_level_distribution(scorecard: DataFrame) -> DataFrame:
    """Count and share of vendors per current assessed risk level."""
    return label_distribution(scorecard, "risk_level")


def performance_tiers(scorecard: DataFrame) -> DataFrame:
    """Watchlist / Stable / Top Tier thirds of the ordinal rank by average performance.

    r of n (ascending, ties by vendor_id); tier = max(1, ceil(3(r-1)/(n-1))) in
    exact integer arithmetic; Stable when n = 1.  Not ``ntile``.
    """
    rated = scorecard.filter(F.col("avg_performance").isNotNull()).select("vendor_id", "avg_performance")
    ranked = ordered_sequence(rated, [], ["avg_performance", "vendor_id"], name="__r")
    n = rated.agg(F.count(F.lit(1)).alias("__n"))
    ranked = ranked.crossJoin(n)
    num = 3 * (F.col("__r") - 1)
    den = F.col("__n") - 1
    t = F.when(F.col("__n") == 1, F.lit(2)).otherwise(
        F.greatest(F.lit(1), ((num + den - 1) / den).cast("long"))
    )
    ranked = ranked.withColumn("tier_rank", t.cast("long"))
    tier = F.when(F.col("tier_rank") == 1, "Watchlist").when(F.col("tier_rank") == 2, "Stable").otherwise("Top Tier")
    return ranked.select("vendor_id", "avg_performance", "tier_rank", tier.alias("tier"))


def tier_statistics(tiers: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Per tier: vendors, mean performance and mean risk points (Low 20, Medium 50, High 80, else 0)."""
    joined = tiers.join(scorecard.select("vendor_id", "risk_level"), "vendor_id", "left")
    points = (
        F.when(F.col("risk_level") == "Low", 20)
        .when(F.col("risk_level") == "Medium", 50)
        .when(F.col("risk_level") == "High", 80)
        .otherwise(0)
    )
    return joined.groupBy("tier").agg(
        F.count(F.lit(1)).alias("vendors"),
        round_half_up(F.avg("avg_performance"), 2).alias("mean_performance"),
        round_half_up(F.avg(points.cast("double")), 2).alias("mean_risk_points"),
    )


def score_quartiles(scorecard: DataFrame) -> DataFrame:
    """Box-plot data per category: min, quartiles and max of vendor averages (exact, interpolated)."""
    rows = scorecard.filter(F.col("avg_performance").isNotNull() & F.col("category").isNotNull())
    q = exact_quantiles(
        rows,
        ["category"],
        "avg_performance",
        [0.0, 0.25, 0.5, 0.75, 1.0],
        ["min_score", "q1", "median", "q3", "max_score"],
        tiebreak=["vendor_id"],
    )
    return q.select("category", F.col("n").alias("vendors"), "min_score", "q1", "median", "q3", "max_score")


def approx_score_quartiles(performance: DataFrame, vendors: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of readings per master category with a mergeable quantile sketch."""
    rows = (
        performance.filter(F.col("overall_score").isNotNull())
        .select("vendor_id", "overall_score")
        .join(vendors.select("vendor_id", "category"), "vendor_id")
        .filter(F.col("category").isNotNull())
    )
    q = F.percentile_approx("overall_score", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("readings"), q.alias("__q")).select(
        "category", "readings", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3")
    )


def score_bands(scorecard: DataFrame, edges: Sequence[float] = (60.0, 80.0)) -> DataFrame:
    """Vendors, contract value and mean score per performance band."""
    lo, hi = edges
    lo_name = f"below_{int(lo)}"
    mid_name = f"{int(lo)}_to_{int(hi)}"
    hi_name = f"{int(hi)}_plus"
    p = F.col("avg_performance")
    band = F.when(p < lo, lo_name).when(p < hi, mid_name).otherwise(hi_name)
    return (
        scorecard.filter(p.isNotNull())
        .withColumn("band", band)
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("vendors"),
            money(F.sum("contract_value")).alias("contract_value"),
            F.avg("avg_performance").alias("mean_score"),
        )
    )


def minmax_normalize(scorecard: DataFrame) -> DataFrame:
    """(x - min) / (max - min + 1e-9) per metric, with min and max broadcast back as a one-row frame."""
    metrics = {
        "avg_performance": "norm_performance",
        "avg_on_time": "norm_on_time",
        "avg_quality": "norm_quality",
        "avg_defect_rate": "norm_defect_rate",
    }
    bounds = scorecard.agg(
        *[F.min(m).alias(f"__min_{m}") for m in metrics], *[F.max(m).alias(f"__max_{m}") for m in metrics]
    )
    out = scorecard.crossJoin(bounds)
    return out.select(
        "vendor_id",
        *[
            ((F.col(m) - F.col(f"__min_{m}")) / (F.col(f"__max_{m}") - F.col(f"__min_{m}") + F.lit(1e-9))).alias(n)
            for m, n in metrics.items()
        ],
    )


def low_performance_alerts(scorecard: DataFrame, threshold: float = 70.0, limit: int = 5) -> DataFrame:
    """The first ``limit`` vendors by id whose average performance (NULL as 0) is below the threshold."""
    p = F.coalesce(F.col("avg_performance"), F.lit(0.0))
    return (
        scorecard.filter(p < threshold)
        .orderBy("vendor_id")
        .limit(limit)
        .select("vendor_id", "vendor_name", "avg_performance", F.when(p < 60, "High").otherwise("Medium").alias("severity"))
    )


def weighted_risk_labels(scorecard: DataFrame) -> DataFrame:
    """Rule-based risk: 0.5(100 - perf) + 5 defect + 0.3(100 - on-time); High > 60, Medium > 35."""
    r = 0.5 * (100 - F.col("avg_performance")) + 5 * F.col("avg_defect_rate") + 0.3 * (100 - F.col("avg_on_time"))
    level = F.when(r.isNull(), F.lit(None)).when(r > 60, "High").when(r > 35, "Medium").otherwise("Low")
    return scorecard.select(
        "vendor_id", r.alias("predicted_risk"), level.alias("predicted_level"), F.col("risk_level").alias("assessed_level")
    )


def label_agreement(labels: DataFrame) -> DataFrame:
    """Share of vendors whose predicted label equals the assessed level (NULL disagrees)."""
    agree = F.col("predicted_level").isNotNull() & (F.col("predicted_level") == F.col("assessed_level"))
    out = labels.agg(F.count(F.lit(1)).alias("vendors"), F.count_if(F.coalesce(agree, F.lit(False))).alias("agreeing"))
    return out.withColumn("agreement_pct", safe_div(F.lit(100.0) * F.col("agreeing"), F.col("vendors")))


def attrition_risk(scorecard: DataFrame) -> DataFrame:
    """min(100, (100 - perf) * m) with m 1.3 for High, 0.7 for Low, else 1; High > 70, Medium > 40."""
    m = F.when(F.col("risk_level") == "High", 1.3).when(F.col("risk_level") == "Low", 0.7).otherwise(1.0)
    raw = (100 - F.col("avg_performance")) * m
    score = F.when(raw.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.lit(100.0), raw))
    level = F.when(score.isNull(), F.lit(None)).when(score > 70, "High").when(score > 40, "Medium").otherwise("Low")
    return scorecard.select("vendor_id", "risk_level", score.alias("attrition_score"), level.alias("attrition_level"))


def compliance_screen(scorecard: DataFrame) -> DataFrame:
    """Compliant if perf >= 80 and not High risk; Needs Review if perf >= 60; else Non-Compliant."""
    p = F.coalesce(F.col("avg_performance"), F.lit(0.0))
    not_high = ~F.col("risk_level").eqNullSafe(F.lit("High"))
    screen = F.when((p >= 80) & not_high, "Compliant").when(p >= 60, "Needs Review").otherwise("Non-Compliant")
    return scorecard.select("vendor_id", "avg_performance", "risk_level", screen.alias("screen"))


def review_triggers(scorecard: DataFrame, score_below: float = 60.0) -> DataFrame:
    """Vendors due an unscheduled review: score below 60 or assessed level High (either suffices)."""
    low = F.coalesce(F.col("avg_performance") < score_below, F.lit(False))
    high = F.coalesce(F.col("risk_level") == "High", F.lit(False))
    reasons = F.array_compact(F.array(F.when(low, F.lit("low_score")), F.when(high, F.lit("high_risk"))))
    return scorecard.filter(low | high).select("vendor_id", "avg_performance", "risk_level", reasons.alias("reasons"))


def vendor_action_items(scorecard: DataFrame, vendors: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Per vendor report actions: urgency from score, mitigation from level, renewal, next review."""
    d = F.to_date(F.lit(as_of))
    sc = scorecard.join(vendors.select("vendor_id", "end_date"), "vendor_id", "left")
    p = F.col("avg_performance")
    perf_action = F.when(p.isNull(), F.lit(None)).when(p < 60, "urgent").when(p < 75, "improve").otherwise("maintain")
    risk_action = F.when(F.col("risk_level") == "High", "mitigate").when(F.col("risk_level") == "Medium", "monitor")
    days = F.datediff(F.col("end_date"), d)
    renew = F.coalesce((days >= 0) & (days < 90), F.lit(False))
    return sc.select(
        "vendor_id",
        perf_action.alias("performance_action"),
        risk_action.alias("risk_action"),
        days.cast("int").alias("days_to_end"),
        renew.alias("renew"),
        F.date_add(d, 90).alias("next_review"),
        F.array_compact(F.array(perf_action, risk_action, F.when(renew, F.lit("renew")))).alias("actions"),
    )


def top_vendors(vendors: DataFrame, k: int = 10) -> DataFrame:
    """The k vendors with the largest contract value (NULL last, ties by id), ranked 1..k."""
    top = vendors.orderBy(F.col("contract_value").desc_nulls_last(), F.col("vendor_id")).limit(k)
    # The window runs over the k rows left after the top-k, never the whole table.
    by_value = Window.orderBy(F.col("contract_value").desc_nulls_last(), F.col("vendor_id"))
    ranked = top.select("vendor_id", "vendor_name", "contract_value").withColumn(
        "rank", F.row_number().over(by_value).cast("int")
    )
    return ranked.select("rank", "vendor_id", "vendor_name", "contract_value")


def compare_vendors(scorecard: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Side-by-side averages for chosen vendor pairs, one row per pair and metric."""
    spark = scorecard.sparkSession
    pair_df = spark.createDataFrame([(int(a), int(b)) for a, b in pairs], "left_vendor_id bigint, right_vendor_id bigint")
    metrics = ["avg_performance", "avg_on_time", "avg_quality"]
    long = scorecard.select(
        "vendor_id",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("__m"),
    ).select("vendor_id", "__m.metric", "__m.value")
    metric_df = spark.createDataFrame([(m,) for m in metrics], "metric string")
    grid = pair_df.crossJoin(metric_df)
    left = long.select(F.col("vendor_id").alias("left_vendor_id"), "metric", F.col("value").alias("left_value"))
    right = long.select(F.col("vendor_id").alias("right_vendor_id"), "metric", F.col("value").alias("right_value"))
    out = grid.join(left, ["left_vendor_id", "metric"], "left").join(right, ["right_vendor_id", "metric"], "left")
    return out.select(
        "left_vendor_id",
        "right_vendor_id",
        "metric",
        "left_value",
        "right_value",
        (F.col("left_value") - F.col("right_value")).alias("difference"),
    )


def facet_values(vendors: DataFrame, text_columns: Sequence[str] = ("category", "status", "risk_level", "country"),
                 numeric_columns: Sequence[str] = ("contract_value", "rating")) -> DataFrame:
    """Filter options: sorted distinct values of text columns, min and max of numeric ones."""
    text = vendors.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in text_columns])).alias("__t")
    ).select("__t.column_name", "__t.v").filter(F.col("v").isNotNull()).distinct()
    text = text.groupBy("column_name").agg(F.array_sort(F.collect_list("v")).alias("values"))
    names = vendors.sparkSession.createDataFrame([(c,) for c in text_columns], "column_name string")
    text = names.join(text, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("values"), F.array().cast("array<string>")).alias("values"),
        F.lit(None).cast("double").alias("min_value"),
        F.lit(None).cast("double").alias("max_value"),
    )
    stats = vendors.agg(
        *[F.min(F.col(c).cast("double")).alias(f"min_{c}") for c in numeric_columns],
        *[F.max(F.col(c).cast("double")).alias(f"max_{c}") for c in numeric_columns],
    )
    num = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"min_{c}").alias("min_value"), F.col(f"max_{c}").alias("max_value"))
                    for c in numeric_columns
                ]
            )
        ).alias("__n")
    ).select(
        "__n.column_name",
        F.array().cast("array<string>").alias("values"),
        "__n.min_value",
        "__n.max_value",
    )
    return text.unionByName(num)


def filter_vendors(
    scorecard: DataFrame,
    categories: Sequence[str] | None = None,
    status: str | None = None,
    risk_level: str | None = None,
    search: str | None = None,
    value_range: tuple[float, float] | None = None,
) -> DataFrame:
    """AND of optional filters; NULL fails any filter set on its column; search is a literal substring."""
    cond = F.lit(True)
    if categories is not None:
        cond = cond & F.coalesce(F.col("category").isin(list(categories)), F.lit(False))
    if status is not None:
        cond = cond & F.coalesce(F.lower(F.col("status")) == status.lower(), F.lit(False))
    if risk_level is not None:
        cond = cond & F.coalesce(F.lower(F.col("risk_level")) == risk_level.lower(), F.lit(False))
    if search is not None:
        cond = cond & F.coalesce(F.instr(F.lower(F.col("vendor_name")), search.lower()) > 0, F.lit(False))
    if value_range is not None:
        lo, hi = value_range
        cond = cond & F.coalesce(F.col("contract_value").between(lo, hi), F.lit(False))
    return scorecard.filter(cond)


def paginate(df: DataFrame, order: Sequence[str], page: int = 1, per_page: int = 20) -> DataFrame:
    """One page of rows in ``order`` with total_rows and total_pages on every row."""
    page = max(1, int(page))
    total = df.agg(F.count(F.lit(1)).alias("total_rows")).withColumn(
        "total_pages", F.ceil(F.col("total_rows") / F.lit(per_page)).cast("long")
    )
    rows = df.orderBy(*order).offset((page - 1) * per_page).limit(per_page)
    return rows.crossJoin(total)


def with_targets(scorecard: DataFrame, targets: DataFrame) -> DataFrame:
    """Scorecard rows with the industry targets of their category, or of 'All Industries' where it has none."""
    known = targets.select(F.col("category").alias("__tcat"))
    sc = scorecard.join(F.broadcast(known), scorecard["category"] == F.col("__tcat"), "left")
    sc = sc.withColumn(
        "benchmark_category", F.when(F.col("__tcat").isNotNull(), F.col("category")).otherwise(F.lit("All Industries"))
    ).drop("__tcat")
    return sc.join(F.broadcast(targets.withColumnRenamed("category", "benchmark_category")), "benchmark_category", "left")


def benchmark_gap(scorecard: DataFrame, financials: DataFrame, targets: DataFrame) -> DataFrame:
    """Gap to the category's performance benchmark and savings target; top-performer and over-risk flags."""
    fin = financials.groupBy("vendor_id").agg(
        safe_div(100 * money(F.sum("cost_savings")), F.when(money(F.sum("total_spend")) != 0, money(F.sum("total_spend")))).alias("savings_rate")
    )
    out = with_targets(scorecard, targets).join(fin, "vendor_id", "left")
    return out.select(
        "vendor_id",
        "benchmark_category",
        (F.col("avg_performance") - F.col("avg_performance_benchmark")).alias("performance_gap"),
        "savings_rate",
        (F.col("savings_rate") - F.col("cost_savings_target")).alias("savings_gap"),
        (F.col("avg_performance") >= F.col("top_performer_threshold")).alias("top_performer"),
        (F.col("overall_risk") > F.col("risk_threshold")).alias("over_risk"),
    )
