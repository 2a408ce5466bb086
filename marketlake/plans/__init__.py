"""The jobs: silver cleaning, gold analytics, quality audits, reports, change feeds and analytics.

Each `build_*` function is a pure `DataFrame -> DataFrame` step. Each `run_*` function takes a
session and the folder of raw Parquet tables, runs the step over the whole input, stores the
result where the step's job stores it, and returns the stored rows.
"""
