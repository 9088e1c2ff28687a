"""Retail jobs: the warehouse, its profile, checks, delivery audits and reports."""
