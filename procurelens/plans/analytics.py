"""Jobs over spend, risk, compliance, outcomes and performance readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.operators import cohorts, compliance, performance, risk, scorecard, spend, stats
from procurelens.plans.common import AS_OF, feeds, job_folder, sub, write_and_read
from procurelens.operators.risk import QUEUE_COLUMNS

# Spend ---------------------------------------------------------------------------------


def financial_summary(spark: SparkSession, root: str) -> DataFrame:
    """Spend, savings, vendors, savings rate and savings share per feed category and for all rows."""
    return spend.financial_summary(feeds(spark, root).financials)


def quarterly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend, savings and row count per quarter, in date order."""
    return spend.quarterly_spend(feeds(spark, root).financials).orderBy("quarter")


def vendor_financials(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor: spend, savings, invoices, overdue invoices, mean payment days and ROI, planned and actual cost and their variance."""
    f = feeds(spark, root)
    return spend.vendor_financials(f.financials, f.vendors)


def savings_realization(spark: SparkSession, root: str) -> DataFrame:
    """Per master category: vendors, savings and spend in whole units, savings rate and quarters with savings."""
    f = feeds(spark, root)
    return spend.savings_realization(f.financials, f.vendors)


def qoq_spend(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor-quarter's spend with the previous quarter's spend and the percentage change."""
    return spend.qoq_spend(feeds(spark, root).financials)


def spend_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's share of total spend and the cumulative share from the largest spender down."""
    return spend.spend_concentration(feeds(spark, root).financials)


def spend_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Vendors in four equal-count spend buckets: Tail, Transactional, Core, Strategic."""
    return spend.spend_tiers(feeds(spark, root).financials)


def cost_variance_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per financial row, actual cost minus contracted amount and whether it is over budget."""
    return spend.cost_variance_rows(feeds(spark, root).financials)


def facts_with_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Financial rows with the vendor's name and master category beside the feed's own category."""
    f = feeds(spark, root)
    return spend.facts_with_vendor(f.financials, f.vendors)


# Risk ----------------------------------------------------------------------------------


def risk_banding(spark: SparkSession, root: str) -> DataFrame:
    """Each assessment's mean of financial, operational and compliance risk, banded and compared with the stored level."""
    return risk.risk_banding(feeds(spark, root).risk)


def risk_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Each assessment labelled escalated into High, improved into Low, or stable against the vendor's previous one."""
    return risk.risk_transitions(feeds(spark, root).risk)


def _queue(spark: SparkSession, root: str) -> DataFrame:
    f = feeds(spark, root)
    return risk.risk_queue(f.risk, f.vendors)


def risk_queue(spark: SparkSession, root: str) -> DataFrame:
    """The risk page queue: latest assessment per vendor with its weighted review priority and change, highest priority first."""
    q = _queue(spark, root)
    return q.select(*QUEUE_COLUMNS).orderBy(q["review_priority"].desc(), q["overall_risk"].desc(), q["vendor_id"])


def risk_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Risk page KPIs over the queue: vendors, High count, priority of 45 or more, mean risk and incident flags."""
    return risk.risk_kpis(_queue(spark, root))


def risk_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean current risk and vendor count per category, NULL category kept, riskiest first."""
    return risk.risk_by_category(_queue(spark, root))


def risk_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per assessment date, over queued vendors: mean overall and financial risk and vendors assessed."""
    f = feeds(spark, root)
    return risk.risk_trend(f.risk, risk.risk_queue(f.risk, f.vendors)).orderBy("assessment_date")


def risk_components(spark: SparkSession, root: str) -> DataFrame:
    """The non-NULL components of each vendor's latest assessment, one row per component."""
    return risk.risk_components(feeds(spark, root).risk)


def overdue_assessments(spark: SparkSession, root: str) -> DataFrame:
    """Vendors last assessed more than 90 days before the reference date, or never, most overdue first."""
    f = feeds(spark, root)
    return risk.overdue_assessments(f.vendors, f.risk, AS_OF, 90)


def risk_review_queue(spark: SparkSession, root: str) -> DataFrame:
    """The review queue; its KPI row is written beside it."""
    f = feeds(spark, root)
    card = scorecard.vendor_scorecard(f.vendors, f.performance, f.risk)
    profile = scorecard.vendor_profile(card, f.audits)
    review = risk.risk_review_queue(profile, f.financials, f.audits, f.risk)
    out = job_folder(spark, "risk_review_queue")
    written = write_and_read(review, sub(out, "queue"))
    risk.review_kpis(written).write.mode("overwrite").parquet(sub(out, "kpis"))
    return written.orderBy(written["priority_score"].desc(), written["vendor_id"])


def leadership_review_packs(spark: SparkSession, root: str) -> DataFrame:
    """Per assessed vendor: level, trend, mitigation, latest relationship facts, up to four actions and a note."""
    f = feeds(spark, root)
    return risk.leadership_review_packs(f.risk, f.outcomes)


# Compliance ------------------------------------------------------------------------------


def audit_status_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each audit's status derived from its score beside the stored status, flagging disagreements."""
    return compliance.audit_status_labels(feeds(spark, root).audits)


def compliance_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Over each vendor's latest audit: vendors, Compliant and Non-Compliant counts, mean score."""
    return compliance.compliance_kpis(feeds(spark, root).audits)


def upcoming_audits(spark: SparkSession, root: str) -> DataFrame:
    """Vendors whose next audit falls within 90 days of the reference date, overdue ones included, soonest first."""
    return compliance.upcoming_audits(feeds(spark, root).audits, AS_OF, 90)


# Outcomes and cohorts --------------------------------------------------------------------


def outcome_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Renewals, escalations and SLA breaches in each vendor's latest quarter, and vendors that ever churned."""
    return cohorts.outcome_kpis(feeds(spark, root).outcomes)


def quarterly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter: vendors with outcomes, churns, renewals, churn rate and cumulative survival."""
    return cohorts.quarterly_retention(feeds(spark, root).outcomes)


def renewal_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The funnel; the stage with the largest drop-off is written beside it."""
    f = feeds(spark, root)
    folder = job_folder(spark, "renewal_funnel")
    funnel = write_and_read(cohorts.renewal_funnel(f.vendors, f.outcomes), sub(folder, "funnel"))
    cohorts.largest_drop_off(funnel).write.parquet(sub(folder, "largest_drop_off"))
    return funnel.orderBy("stage_order")


def performance_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Quartile cohort of each vendor's mean score in the portfolio's first quarter."""
    return cohorts.performance_cohorts(feeds(spark, root).performance)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort and quarter, the share of outcome rows that precede the vendor's first churn; the best and worst cohort are written beside it."""
    f = feeds(spark, root)
    folder = job_folder(spark, "cohort_retention")
    retention = write_and_read(cohorts.cohort_retention(f.outcomes, cohorts.performance_cohorts(f.performance)), sub(folder, "retention"))
    cohorts.cohort_extremes(retention).write.parquet(sub(folder, "extremes"))
    return retention.orderBy("cohort", "quarter")


# Performance readings --------------------------------------------------------------------


def performance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean score, on-time and defect rate per exact reading date."""
    return performance.performance_trend(feeds(spark, root).performance).orderBy("metric_date")


def performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor: newest reading's date, score and quality, and the mean score."""
    return performance.performance_summary(feeds(spark, root).performance)


def monthly_health(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean score, its change from the previous month and mean defect rate."""
    return performance.monthly_health(feeds(spark, root).performance).orderBy("month")


def monthly_score_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean score per vendor and for the portfolio, the series forecasting reads."""
    return performance.monthly_score_series(feeds(spark, root).performance)


def rolling_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each reading's score and the two readings before it."""
    return performance.rolling_score(feeds(spark, root).performance)


def recent_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's six newest readings."""
    return performance.recent_scores(feeds(spark, root).performance, 6)


def vendor_history(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the chosen vendors numbered in date order."""
    return performance.vendor_history(feeds(spark, root).performance, [1000000, 1000001, 1000002])


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than two population standard deviations from the mean score."""
    return performance.zscore_outliers(feeds(spark, root).performance, "overall_score", 2.0)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the performance metrics."""
    return performance.correlation_matrix(feeds(spark, root).performance)


def peer_gap(spark: SparkSession, root: str) -> DataFrame:
    """Vendors scoring below their category's mean over all readings, worst first."""
    f = feeds(spark, root)
    return performance.peer_gap(f.performance, f.vendors)


def category_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank within master category by mean score, best first, with an ascending percentile."""
    f = feeds(spark, root)
    return performance.category_rank(f.performance, f.vendors)


# Statistics -------------------------------------------------------------------------------


def escalation_renewal_test(spark: SparkSession, root: str) -> DataFrame:
    """Chi-squared test of escalation against renewal with Cramer's V and both renewal rates."""
    return stats.escalation_renewal_test(feeds(spark, root).outcomes)


def sla_health_test(spark: SparkSession, root: str) -> DataFrame:
    """Chi-squared test of SLA breach against relationship health with Cramer's V."""
    return stats.sla_health_test(feeds(spark, root).outcomes)


def churn_performance_test(spark: SparkSession, root: str) -> DataFrame:
    """Welch t-test of vendor mean scores, ever-churned minus retained, with Cohen's d."""
    f = feeds(spark, root)
    return stats.churn_performance_test(f.outcomes, f.performance)


def category_anova(spark: SparkSession, root: str) -> DataFrame:
    """One-way ANOVA of readings by master category with eta squared and best and worst category."""
    f = feeds(spark, root)
    return stats.category_anova(f.performance, f.vendors)


def spend_roi_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of quarterly spend against ROI with a two-sided p-value."""
    return stats.spend_roi_correlation(feeds(spark, root).financials)


def hypothesis_test_battery(spark: SparkSession, root: str) -> DataFrame:
    """The five tests as one row each with statistic, p-value, effect size, significance and a sentence."""
    f = feeds(spark, root)
    return stats.hypothesis_test_battery(f.outcomes, f.performance, f.financials, f.vendors)


def review_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The review queue's KPI row: vendors, High count, weak or missing compliance, mean priority."""
    f = feeds(spark, root)
    card = scorecard.vendor_scorecard(f.vendors, f.performance, f.risk)
    review = risk.risk_review_queue(scorecard.vendor_profile(card, f.audits), f.financials, f.audits, f.risk)
    return risk.review_kpis(review)


def certification_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Vendors per certification in their latest audit, with the share of audited vendors."""
    return compliance.certification_coverage(feeds(spark, root).audits)
