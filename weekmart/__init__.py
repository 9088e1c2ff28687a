"""Spark-native weekly retail sales warehouse.

Profiles the landed store list, department sales and store context deliveries,
stages them into typed tables, keeps overwrite-in-place dimensions and a fully
versioned sales fact, checks data quality on every layer, and reports on
sales by store, department, calendar, holiday, promotion and economic context.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
