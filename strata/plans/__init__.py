"""Warehouse plans: the cleaned layer, the star schema, checks and reports.

Only this package knows the six source tables; it assembles the generic
operators into the warehouse's jobs.
"""
