"""mixlens: Spark analytics for half-hourly electricity-mix exports.

The package loads tab-separated export files whose headers drift from year to
year, keeps the readings that carry a consumption value, reports energy and
power per generation source, profiles every column into a data card, checks
data quality, and follows a stream of real-time revisions. Every job is a
DataFrame plan; nothing is collected to the driver except bounded metadata
(headers, the 40-row card, k-means centres).

Layout:
  functions/  column catalogue and reusable column expressions
  sources/    table readers and the raw export parser
  operators/  DataFrame -> DataFrame building blocks
  streaming/  Structured Streaming jobs and their idempotent sinks
  plans/      end-to-end jobs taking (spark, data_dir)
"""

__version__ = "0.3.0"
