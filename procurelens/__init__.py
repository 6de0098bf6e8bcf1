"""procurelens: vendor-portfolio analytics on Apache Spark.

Pure ``DataFrame -> DataFrame`` operators that turn vendor master, performance,
spend, risk, audit and contract-outcome tables into scorecards, rankings, review
queues, cohort analyses, hypothesis tests, churn predictions, forecasts, segments
and alerts.  Everything runs as Spark SQL / MLlib / Structured Streaming jobs.
"""

__version__ = "0.1.0"
