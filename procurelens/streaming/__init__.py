"""Structured Streaming jobs: readings scored as they arrive, period KPIs, sync upserts, alert state."""
