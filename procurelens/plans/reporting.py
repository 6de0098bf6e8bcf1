"""Report jobs: scheduled report tables, quarterly business review, portfolio facts, briefs, detail records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators import reports, revisions, scorecard, spend
from procurelens.plans.common import feeds, job_folder, sub, write_and_read
from procurelens.sources.feeds import read_table

# Report types with their source table, value column, id column and date column.
REPORT_SOURCES = (
    ("vendor", "vendor_master", "contract_value", "vendor_id", "start_date"),
    ("performance", "performance_metrics", "overall_score", "metric_id", "metric_date"),
    ("financial", "financials", "total_spend", "fin_id", "quarter"),
    ("risk", "risk_assessments", "overall_risk", "risk_id", "assessment_date"),
    ("compliance", "audits", "audit_score", "compliance_id", "audit_date"),
)


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Financial impact of issues per month opened, empty months as zero."""
    return reports.monthly_totals(read_table(spark, root, "issue_tickets"), "opened_at", "financial_impact")


def scheduled_report_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Summary per report type; top-ten and monthly-trend tables and a log of runs, failed ones too, are written beside it."""
    folder = folder or job_folder(spark, "scheduled_report_tables")

    def log(status: str, detail: str | None = None) -> None:
        run = spark.range(1).select(F.current_timestamp().alias("run_at"), F.lit(status).alias("status"), F.lit(len(REPORT_SOURCES)).alias("reports"), F.lit(detail).cast("string").alias("detail"))
        run.write.mode("append").parquet(sub(folder, "run_log"))

    try:
        f = feeds(spark, root)
        summaries = []
        for report_type, table, value, ident, date_col in REPORT_SOURCES:
            source = f.canonical(table)
            reports.top_rows(source, value, ident, 10).write.mode("overwrite").parquet(sub(folder, "top10", report_type))
            reports.monthly_totals(source, date_col, value).write.mode("overwrite").parquet(sub(folder, "trend", report_type))
            summaries.append(reports.report_summary(source, report_type, value))
        out = summaries[0]
        for s in summaries[1:]:
            out = out.unionByName(s)
        out = write_and_read(out, sub(folder, "summary"))
    except Exception as error:
        log("failed", str(error)[:500])
        raise
    log("success")
    return out


def quarterly_business_review(spark: SparkSession, root: str, quarter: str = "2024-Q4") -> DataFrame:
    """A quarter against the one before, per category and overall."""
    f = feeds(spark, root)
    return reports.quarterly_business_review(f.vendors, f.performance, f.financials, f.risk, quarter)


def _profile_and_costs(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The vendor profile, stored in ``folder`` since a report reads it once per fact, and the financial rows' cost variance."""
    f = feeds(spark, root)
    card = scorecard.vendor_scorecard(f.vendors, f.performance, f.risk)
    profile = write_and_read(scorecard.vendor_profile(card, f.audits), sub(folder, "profile"))
    return profile, spend.cost_variance_rows(f.financials)


def portfolio_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Question-answering facts over the whole profile."""
    profile, costs = _profile_and_costs(spark, root, job_folder(spark, "portfolio_extremes"))
    return reports.portfolio_extremes(profile, costs)


def portfolio_briefs(spark: SparkSession, root: str) -> DataFrame:
    """Executive, compliance, financial and risk briefs; every vendor below the compliance threshold is written beside them."""
    folder = job_folder(spark, "portfolio_briefs")
    profile, costs = _profile_and_costs(spark, root, folder)
    reports.below_threshold_names(profile).write.parquet(sub(folder, "below_compliance"))
    return reports.portfolio_briefs(profile, costs)


def vendor_detail_records(spark: SparkSession, root: str) -> DataFrame:
    """One nested detail record per vendor."""
    f = feeds(spark, root)
    return reports.vendor_detail_records(f.vendors, f.performance, f.financials, f.risk)


def quarter_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each quarter's scores, spend and savings as every quarterly review knew them."""
    f = feeds(spark, root)
    return revisions.quarter_revisions(f.valid("performance_metrics"), f.valid("financials"))
