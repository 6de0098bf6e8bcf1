"""Hypothesis tests reduced to sufficient statistics by Spark.

Each test aggregates its input to a few counts, sums or moments (partial
aggregates, so the input size never matters), computes the statistic with
column expressions and only then evaluates the p-value on the one-row result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.functions.columns import money, round_half_up
from procurelens.functions.distributions import chi2_from_cells, f_pvalue, t_pvalue

ALPHA = 0.05


def _sig(p: Column) -> Column:
    return F.when(p.isNotNull(), p < ALPHA)


def contingency_chi2(df: DataFrame, row: str, col: str, row_levels: list | None = None) -> DataFrame:
    """Pearson chi-squared of ``row`` x ``col`` with empty cells kept; Yates correction for 2x2.

    Spark reduces the input to its contingency cells (one partial aggregate); the
    cells, at most (row levels x column levels) of them, are folded into one row
    and the statistic is evaluated there.  Returns one row: n, r, c, chi2, dof,
    p_value, cramers_v (unrounded); statistics NULL when a margin is empty or dof is 0.
    """
    cells = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(
        F.col(row).cast("string").alias("r"), F.col(col).cast("string").alias("c")
    ).agg(F.count(F.lit(1)).alias("o"))
    levels = [str(v) for v in row_levels] if row_levels is not None else None
    table = cells.agg(F.collect_list(F.struct("r", "c", "o")).alias("cells"))
    return table.select(chi2_from_cells(F.col("cells"), levels).alias("t")).select("t.*")


def escalation_renewal_test(outcomes: DataFrame) -> DataFrame:
    """Chi-squared of escalation x renewal (2x2, Yates), Cramer's V and both renewal rates."""
    rows = outcomes.select(F.col("escalation_flag").cast("int").alias("esc"), F.col("contract_renewed").cast("int").alias("ren"))
    rows = rows.filter(F.col("esc").isNotNull() & F.col("ren").isNotNull())
    test = contingency_chi2(rows, "esc", "ren", row_levels=[0, 1])
    rates = rows.agg(
        F.try_divide(100.0 * F.count_if((F.col("esc") == 1) & (F.col("ren") == 1)), F.count_if(F.col("esc") == 1)).alias("__re"),
        F.try_divide(100.0 * F.count_if((F.col("esc") == 0) & (F.col("ren") == 1)), F.count_if(F.col("esc") == 0)).alias("__rn"),
    )
    ok = F.col("chi2").isNotNull()
    return test.crossJoin(rates).select(
        "n",
        round_half_up("chi2", 3).alias("chi2"),
        "dof",
        round_half_up("p_value", 4).alias("p_value"),
        round_half_up("cramers_v", 3).alias("cramers_v"),
        F.when(ok, round_half_up("__re", 1)).alias("renewal_rate_escalated"),
        F.when(ok, round_half_up("__rn", 1)).alias("renewal_rate_not"),
        _sig(F.col("p_value")).alias("significant"),
    )


def sla_health_test(outcomes: DataFrame) -> DataFrame:
    """Chi-squared of SLA breach x relationship health (levels present), with Cramer's V."""
    rows = outcomes.filter(F.col("relationship_health").isNotNull()).select(
        F.col("sla_breach_flag").cast("int").alias("sla"), "relationship_health"
    )
    test = contingency_chi2(rows, "sla", "relationship_health", row_levels=[0, 1])
    return test.select(
        "n",
        round_half_up("chi2", 3).alias("chi2"),
        "dof",
        round_half_up("p_value", 4).alias("p_value"),
        round_half_up("cramers_v", 3).alias("cramers_v"),
        _sig(F.col("p_value")).alias("significant"),
    )


def welch_test(values: DataFrame, group: str, value: str, first: object, second: object) -> DataFrame:
    """Two-sided Welch t-test of ``value`` between group ``first`` and ``second`` with Cohen's d."""
    g = values.agg(
        F.count_if(F.col(group) == first).alias("k1"),
        F.count_if(F.col(group) == second).alias("k2"),
        F.avg(F.when(F.col(group) == first, F.col(value))).alias("m1"),
        F.avg(F.when(F.col(group) == second, F.col(value))).alias("m2"),
        F.var_samp(F.when(F.col(group) == first, F.col(value))).alias("v1"),
        F.var_samp(F.when(F.col(group) == second, F.col(value))).alias("v2"),
    )
    ok = (F.col("k1") >= 2) & (F.col("k2") >= 2)
    se2 = F.col("v1") / F.col("k1") + F.col("v2") / F.col("k2")
    t = F.when(ok, F.try_divide(F.col("m1") - F.col("m2"), F.sqrt(se2)))
    dof_den = (F.col("v1") / F.col("k1")) ** 2 / (F.col("k1") - 1) + (F.col("v2") / F.col("k2")) ** 2 / (F.col("k2") - 1)
    dof = F.when(ok, F.try_divide(se2 * se2, dof_den))
    d = F.when(ok, F.try_divide(F.col("m1") - F.col("m2"), F.sqrt((F.col("v1") + F.col("v2")) / 2)))
    return g.select("k1", "k2", "m1", "m2", t.alias("t"), dof.alias("dof"), d.alias("d")).withColumn(
        "p", t_pvalue(F.col("t"), F.col("dof"))
    )


def churn_performance_test(outcomes: DataFrame, performance: DataFrame) -> DataFrame:
    """Welch t-test of vendor mean scores, ever-churned minus retained vendors, with Cohen's d."""
    churn = outcomes.groupBy("vendor_id").agg(F.max("churned").alias("__churned"))
    score = performance.groupBy("vendor_id").agg(F.avg("overall_score").alias("__score"))
    vendors = churn.join(score, "vendor_id").filter(F.col("__score").isNotNull())
    test = welch_test(vendors.withColumn("__g", F.col("__churned") == 1), "__g", "__score", True, False)
    return test.select(
        F.col("k1").alias("n_churned"),
        F.col("k2").alias("n_retained"),
        F.col("m1").alias("mean_churned"),
        F.col("m2").alias("mean_retained"),
        round_half_up("t", 3).alias("t_stat"),
        F.col("dof").alias("dof"),
        round_half_up("p", 4).alias("p_value"),
        round_half_up("d", 3).alias("cohens_d"),
        _sig(F.col("p")).alias("significant"),
    )


def category_anova(performance: DataFrame, vendors: DataFrame) -> DataFrame:
    """One-way ANOVA of readings by master category: F, p, eta squared, best and worst category.

    Readings are first reduced to per-vendor count, mean and sum of squared
    deviations (map-side combined, so a vendor with a third of the readings is
    no straggler); vendors are then merged into categories with the parallel
    variance formula.
    """
    readings = performance.filter(F.col("overall_score").isNotNull())
    per_vendor = readings.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("__n"), F.avg("overall_score").alias("__m"), F.var_pop("overall_score").alias("__v")
    ).join(vendors.select("vendor_id", "category").filter(F.col("category").isNotNull()), "vendor_id")
    cat_mean = per_vendor.groupBy("category").agg((F.sum(F.col("__n") * F.col("__m")) / F.sum("__n")).alias("__cm"))
    groups = per_vendor.join(F.broadcast(cat_mean), "category").groupBy("category", "__cm").agg(
        F.sum("__n").alias("__gn"),
        F.sum(F.col("__n") * F.col("__v") + F.col("__n") * (F.col("__m") - F.col("__cm")) ** 2).alias("__gss"),
    )
    grand = groups.agg((F.sum(F.col("__gn") * F.col("__cm")) / F.sum("__gn")).alias("__grand"))
    g = groups.crossJoin(grand).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("__gn").alias("n"),
        F.sum(F.col("__gn") * (F.col("__cm") - F.col("__grand")) ** 2).alias("__ssb"),
        F.sum("__gss").alias("__ssw"),
        F.max_by("category", F.struct("__cm", F.col("category"))).alias("best_category"),
        F.min_by("category", F.struct("__cm", F.col("category"))).alias("worst_category"),
    )
    ok = (F.col("groups") >= 2) & (F.col("__ssw") > 0) & (F.col("n") > F.col("groups"))
    f = F.when(ok, (F.col("__ssb") / (F.col("groups") - 1)) / (F.col("__ssw") / (F.col("n") - F.col("groups"))))
    eta = F.when(ok, F.col("__ssb") / (F.col("__ssb") + F.col("__ssw")))
    g = g.withColumn("__f", f).withColumn("__p", f_pvalue(F.col("__f"), F.col("groups") - 1, F.col("n") - F.col("groups")))
    return g.select(
        F.col("groups").cast("int").alias("groups"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        round_half_up("__f", 3).alias("f_stat"),
        round_half_up("__p", 4).alias("p_value"),
        round_half_up(eta, 3).alias("eta_squared"),
        "best_category",
        "worst_category",
        _sig(F.col("__p")).alias("significant"),
    )


def pearson_test(df: DataFrame, x: Column, y: Column) -> DataFrame:
    """Pearson r over complete pairs with a two-sided t-based p-value (one row: n, r, p)."""
    pairs = df.select(x.cast("double").alias("__x"), y.cast("double").alias("__y")).filter(
        F.col("__x").isNotNull() & F.col("__y").isNotNull()
    )
    s = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy("__y", "__x").alias("__sxy"),
        F.regr_sxx("__y", "__x").alias("__sxx"),
        F.regr_syy("__y", "__x").alias("__syy"),
    )
    ok = (F.col("n") >= 3) & (F.col("__sxx") > 0) & (F.col("__syy") > 0)
    r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("__sxy") / F.sqrt(F.col("__sxx") * F.col("__syy")))))
    s = s.withColumn("r", r)
    t = F.when(F.abs(F.col("r")) >= 1, F.col("r") * F.lit(float("inf"))).otherwise(
        F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") ** 2))
    )
    return s.withColumn("p", t_pvalue(t, F.col("n") - 2)).select("n", "r", "p")


def spend_roi_correlation(financials: DataFrame) -> DataFrame:
    """Correlation of quarterly spend against ROI; |r| <= 0.1 reads as no relationship."""
    test = pearson_test(financials, money("total_spend"), F.col("roi_score"))
    rel = F.when(F.col("r").isNull(), F.lit(None)).when(F.abs(F.col("r")) <= 0.1, "none").when(F.col("r") > 0, "positive").otherwise("negative")
    return test.select(
        F.col("n").cast("long").alias("n"),
        round_half_up("r", 3).alias("r"),
        round_half_up("p", 4).alias("p_value"),
        rel.alias("relationship"),
        _sig(F.col("p")).alias("significant"),
    )


def hypothesis_test_battery(outcomes: DataFrame, performance: DataFrame, financials: DataFrame, vendors: DataFrame) -> DataFrame:
    """All five tests as rows of (test, statistic, p_value, effect_size, significant, sentence)."""

    def row(df: DataFrame, name: str, stat: str, effect: str, present: Column, what: str) -> DataFrame:
        sentence = F.when(
            F.col("statistic").isNull(),
            F.lit(f"Not enough data to test {what}."),
        ).otherwise(
            F.format_string(
                "%s " + what + " (statistic %.3f, p = %.4f, effect size %.3f).",
                F.when(F.col("significant"), F.lit("There is a significant")).otherwise(F.lit("There is no significant")),
                F.col("statistic"),
                F.col("p_value"),
                F.coalesce(F.col("effect_size"), F.lit(float("nan"))),
            )
        )
        out = df.filter(present).select(
            F.lit(name).alias("test"),
            F.col(stat).cast("double").alias("statistic"),
            F.col("p_value").cast("double").alias("p_value"),
            F.col(effect).cast("double").alias("effect_size"),
            F.col("significant"),
        )
        return out.withColumn("sentence", sentence)

    has_out = outcomes.agg((F.count(F.lit(1)) > 0).alias("__has"))
    has_perf = performance.agg((F.count(F.lit(1)) > 0).alias("__hp"))
    has_fin = financials.agg((F.count(F.lit(1)) > 0).alias("__hf"))
    esc = escalation_renewal_test(outcomes).crossJoin(has_out)
    sla = sla_health_test(outcomes).crossJoin(has_out)
    churn = churn_performance_test(outcomes, performance).crossJoin(has_out).crossJoin(has_perf)
    anova = category_anova(performance, vendors).crossJoin(has_perf)
    roi = spend_roi_correlation(financials).withColumn("effect_size", F.col("r")).crossJoin(has_fin)
    return (
        row(esc, "escalation_renewal", "chi2", "cramers_v", F.col("__has"), "association between escalation and contract renewal")
        .unionByName(row(sla, "sla_health", "chi2", "cramers_v", F.col("__has"), "association between SLA breaches and relationship health"))
        .unionByName(row(churn, "churn_performance", "t_stat", "cohens_d", F.col("__has") & F.col("__hp"), "difference in mean score between churned and retained vendors"))
        .unionByName(row(anova, "category_anova", "f_stat", "eta_squared", F.col("__hp"), "difference in scores across vendor categories"))
        .unionByName(row(roi, "spend_roi", "r", "effect_size", F.col("__hf"), "correlation between quarterly spend and ROI"))
    )
