"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (taxi_trips, taxi_zones, landing_lines as Parquet) and returns a
DataFrame. Jobs that build tables do so in a fresh database under the session's
checkpoint folder and return what they stored, read back.

Modules holding reference SQL define it as *_SQL constants beside the job; the
SQL is DuckDB dialect over the same three tables and states what the job returns.
"""
