"""Flight punctuality analytics on Apache Spark.

Flight CSV files are validated into a staging table, upserted into a fact table of flight legs and
aggregated into daily KPIs per route and airport. Audits, reports, streaming jobs and models build
on these tables.
"""
