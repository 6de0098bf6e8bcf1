"""Scorecard-centred jobs: the flagship scorecard and the portfolio views derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.columns import format_metric
from procurelens.operators import backups
from procurelens.operators import scorecard as sc
from procurelens.plans.common import AS_OF, feeds, job_folder, sub, write_and_read
from procurelens.sources.feeds import read_table


def scorecard_of(spark: SparkSession, root: str) -> DataFrame:
    """The vendor scorecard as a lazy DataFrame."""
    f = feeds(spark, root)
    return sc.vendor_scorecard(f.vendors, f.performance, f.risk)


def vendor_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Build the scorecard and write it as the scorecard table; returns the written table."""
    out = job_folder(spark, "vendor_scorecard")
    return write_and_read(scorecard_of(spark, root), sub(out, "scorecard"))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs: vendor counts, mean score over readings, vendors now High risk, contract value and savings."""
    f = feeds(spark, root)
    return sc.kpi_summary(f.vendors, f.performance, f.risk, f.financials)


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Overview KPIs over the scorecard, each vendor weighing once."""
    f = feeds(spark, root)
    return sc.overview_kpis(sc.vendor_scorecard(f.vendors, f.performance, f.risk), f.vendors, f.financials)


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Mean of vendor average scores per category."""
    return sc.category_performance(scorecard_of(spark, root))


def risk_level_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of vendors per current assessed risk level."""
    return sc.risk_level_distribution(scorecard_of(spark, root))


def performance_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist, Stable and Top Tier thirds by average performance rank."""
    return sc.performance_tiers(scorecard_of(spark, root))


def tier_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per tier: vendors, mean performance and mean risk points."""
    card = scorecard_of(spark, root)
    return sc.tier_statistics(sc.performance_tiers(card), card)


def score_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact box-plot statistics of vendor average scores per category."""
    return sc.score_quartiles(scorecard_of(spark, root))


def approx_score_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of reading scores per category from a mergeable sketch."""
    f = feeds(spark, root)
    return sc.approx_score_quartiles(f.performance, f.vendors)


def score_bands(spark: SparkSession, root: str) -> DataFrame:
    """Vendors, contract value and mean score per performance band."""
    return sc.score_bands(scorecard_of(spark, root))


def minmax_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Min-max normalised scorecard metrics per vendor."""
    return sc.minmax_normalize(scorecard_of(spark, root))


def low_performance_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The first five vendors by id averaging below 70."""
    return sc.low_performance_alerts(scorecard_of(spark, root))


def weighted_risk_labels(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based vendor risk from weak performance, defects and lateness."""
    return sc.weighted_risk_labels(scorecard_of(spark, root))


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Share of vendors whose rule-based label equals the assessed level."""
    return sc.label_agreement(sc.weighted_risk_labels(scorecard_of(spark, root)))


def attrition_risk(spark: SparkSession, root: str) -> DataFrame:
    """Attrition score and level from the performance gap and risk level."""
    return sc.attrition_risk(scorecard_of(spark, root))


def compliance_screen(spark: SparkSession, root: str) -> DataFrame:
    """Compliant, Needs Review or Non-Compliant per vendor from performance and risk level."""
    return sc.compliance_screen(scorecard_of(spark, root))


def review_triggers(spark: SparkSession, root: str) -> DataFrame:
    """Vendors due an unscheduled review, with the reasons."""
    return sc.review_triggers(scorecard_of(spark, root))


def vendor_action_items(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor report actions: urgency, mitigation, renewal and next review date."""
    f = feeds(spark, root)
    return sc.vendor_action_items(sc.vendor_scorecard(f.vendors, f.performance, f.risk), f.vendors, AS_OF)


def top_vendors_by_value(spark: SparkSession, root: str) -> DataFrame:
    """The ten vendors with the largest contract value."""
    return sc.top_vendors(feeds(spark, root).vendors, k=10)


def compare_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Side-by-side averages for chosen vendor pairs."""
    pairs = [(1000000, 1000001), (1000001, 1000002)]
    f, chosen = feeds(spark, root), F.col("vendor_id").isin(*{vendor for pair in pairs for vendor in pair})
    return sc.compare_vendors(sc.vendor_scorecard(f.vendors.where(chosen), f.performance.where(chosen), f.risk.where(chosen)), pairs)


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Filter options of the vendor pages."""
    return sc.facet_values(feeds(spark, root).vendors)


def vendor_profile(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard plus latest audit score and a composite score."""
    f = feeds(spark, root)
    return sc.vendor_profile(sc.vendor_scorecard(f.vendors, f.performance, f.risk), f.audits)


def below_compliance(spark: SparkSession, root: str, threshold: float = 70.0) -> DataFrame:
    """Vendors whose compliance score is below 70, lowest first."""
    prof = vendor_profile(spark, root)
    return (
        prof.filter(F.col("compliance_score") < threshold)
        .select("vendor_id", "vendor_name", "compliance_score")
        .orderBy("compliance_score", "vendor_id")
    )


def benchmark_gap(spark: SparkSession, root: str) -> DataFrame:
    """Gaps to the industry targets of each vendor's category."""
    f = feeds(spark, root)
    card = sc.vendor_scorecard(f.vendors, f.performance, f.risk)
    return sc.benchmark_gap(card, f.financials, read_table(spark, root, "industry_targets"))


def vendor_listing_api(
    spark: SparkSession,
    root: str,
    categories=None,
    status=None,
    risk_level=None,
    search=None,
    value_range=None,
    page: int = 1,
    per_page: int = 20,
) -> DataFrame:
    """One page of the filtered scorecard, also serialised as JSON records with explicit nulls."""
    rows = sc.filter_vendors(scorecard_of(spark, root), categories, status, risk_level, search, value_range)
    page_df = sc.paginate(rows, ["vendor_id"], page, per_page)
    out = job_folder(spark, "vendor_listing_api")
    page_df.write.mode("overwrite").option("ignoreNullFields", "false").json(sub(out, "page"))
    return page_df


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """The headline KPIs as display tiles: compact money, one-decimal scores and counts."""
    kpis = kpi_summary(spark, root)
    tiles = [
        ("total_vendors", F.col("total_vendors").cast("double"), F.format_number("total_vendors", 0)),
        ("active_vendors", F.col("active_vendors").cast("double"), F.format_number("active_vendors", 0)),
        ("avg_score", F.col("avg_score"), F.coalesce(F.format_string("%.1f", "avg_score"), F.lit("-"))),
        ("high_risk_vendors", F.col("high_risk_vendors").cast("double"), F.format_number("high_risk_vendors", 0)),
        ("total_contract_value", F.col("total_contract_value"), format_metric("total_contract_value", "compact_money")),
        ("total_savings", F.col("total_savings"), format_metric("total_savings", "compact_money")),
    ]
    return kpis.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("kpi"), value.alias("value"), text.alias("display")) for name, value, text in tiles])
        ).alias("__t")
    ).select("__t.*")


def backup_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Up to three stand-ins for every vendor: sound firms of its category, closest in contract value."""
    return backups.backup_vendors(scorecard_of(spark, root), read_table(spark, root, "industry_targets"))
