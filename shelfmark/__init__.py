"""shelfmark: lending-library data work (loading, validation, bulk changes,
circulation reports and checkout/return processing) as Spark DataFrame jobs.

Layout:
  sources    declared schemas, table readers, CSV loading and sinks
  functions  column expressions shared by the jobs (dates, text, money)
  operators  DataFrame -> DataFrame logic: reports, integrity checks,
             table changes, request processing, analytics
  plans      one job per named query, taking (spark, root) and reading the tables
  streaming  Structured Streaming jobs over the change and request logs
"""

from shelfmark.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
