"""Reusable DataFrame -> DataFrame operators.

Each operator takes column names as arguments, so it composes with
``DataFrame.transform`` and is not tied to one table.
"""
