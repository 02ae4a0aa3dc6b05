"""rentwatch: rental-listing ingest and market analytics on Apache Spark.

Captured building web pages are turned into unit-level listing rows, normalised into one
validated ten-column record, appended to a date-partitioned observation history, and analysed
for availability and rent. Every job is a composition of DataFrame operations.
"""

__all__ = ["config", "schemas"]
