"""Runnable jobs: each takes a Spark session and the folder of raw tables and returns a DataFrame.

These compose the operators with their default parameters and perform the
job's side effects (writing tables, logs, outboxes) under the session's
shared workspace folder.
"""
