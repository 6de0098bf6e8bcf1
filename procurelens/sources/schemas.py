"""Declared schemas of the raw vendor feeds.

Every feed is read with its declared ``StructType`` (never inferred), so a file
with a drifted layout fails loudly at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "money": MONEY,
    "array<string>": T.ArrayType(T.StringType()),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "vendor_master": _schema(
        "vendor_id bigint, vendor_name string, category string, email string, phone string,"
        " contract_value money, start_date date, end_date date, status string, risk_level string,"
        " country string, rating double, last_modified timestamp"
    ),
    "performance_metrics": _schema(
        "metric_id bigint, vendor_id bigint, vendor_name string, metric_date date, on_time_pct double,"
        " defect_rate_pct double, cost_variance double, quality_score double, overall_score double,"
        " source string, recorded_at timestamp"
    ),
    "financials": _schema(
        "fin_id bigint, vendor_id bigint, period string, category string, total_spend money,"
        " cost_savings money, invoice_count bigint, payment_days double, contract_value money,"
        " actual_cost money, invoice_accuracy double, budget_utilization double, roi_score double,"
        " overdue_invoices bigint, discount_availed double, last_modified timestamp"
    ),
    "risk_assessments": _schema(
        "risk_id bigint, vendor_id bigint, assessment_date date, financial_risk double,"
        " operational_risk double, compliance_risk double, geopolitical_risk double, cyber_risk double,"
        " overall_risk double, risk_level string, mitigation_status string, incident_flag int, notes string"
    ),
    "audits": _schema(
        "compliance_id bigint, vendor_id bigint, audit_date date, audit_score double,"
        " compliance_status string, certifications string, major_findings int, minor_findings int,"
        " regulatory_breach_flag int, corrective_action_status string, next_audit_date date,"
        " auditor string, findings string"
    ),
    "vendor_outcomes": _schema(
        "outcome_id bigint, vendor_id bigint, period string, contract_renewed int,"
        " renewal_term_months int, churned int, escalation_flag int, incident_count int,"
        " sla_breach_flag int, payment_dispute_flag int, relationship_health string"
    ),
    "industry_targets": _schema(
        "category string, avg_performance_benchmark double, top_performer_threshold double,"
        " risk_threshold double, cost_savings_target double, revenue_growth_target double"
    ),
    "alert_events": _schema(
        "event_id bigint, alert_id bigint, ts timestamp, action string, alert_type string,"
        " severity string, vendor_id bigint, message string, actor string, notes string,"
        " recipients array<string>"
    ),
    "sync_marks": _schema(
        "record_id bigint, record_type string, system string, last_sync_time timestamp,"
        " sync_status string, message string"
    ),
    "enrichment_feed": _schema(
        "vendor_id bigint, provider string, business_risk_score double, financial_stress_score double,"
        " last_updated timestamp"
    ),
    "issue_tickets": _schema(
        "issue_id bigint, vendor_id bigint, opened_at timestamp, responded_at timestamp,"
        " resolved_at timestamp, status string, financial_impact money, impact_score int,"
        " system_outage int, compliance_breach int, safety_risk int, performance_breach int,"
        " multi_stakeholder int, single_process int, customer_impact int, title string, description string"
    ),
    "workflow_log": _schema(
        "run_id bigint, workflow string, case_id string, vendor_id bigint, step string,"
        " started_at timestamp, ended_at timestamp, status string, score double, detail string"
    ),
}

# The six feeds that are conformed into canonical tables, with the key whose
# equal values mark exact copies of a row.
FEED_KEYS: dict[str, str] = {
    "vendor_master": "vendor_id",
    "performance_metrics": "metric_id",
    "financials": "fin_id",
    "risk_assessments": "risk_id",
    "audits": "compliance_id",
    "vendor_outcomes": "outcome_id",
}

ALL_TABLES = tuple(RAW_SCHEMAS)

# Tables of the application itself, which are no vendor feeds.
APPLICATION_SCHEMAS: dict[str, T.StructType] = {
    "stored_vendors": _schema(
        """vendor_id bigint, name string, email string, phone string, category string, status string,
        risk_level string, contract_value money, rating double, join_date date, country string"""
    ),
    "ml_predictions": _schema(
        """prediction_id bigint, vendor_id bigint, prediction_date date, risk_score double,
        performance_forecast double, churn_prob double, model_version string"""
    ),
}
