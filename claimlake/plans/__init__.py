"""Runnable jobs: each reads the raw tables from one folder and returns a DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters with defaults, so
it can be scheduled as is or called with a different run time.
"""
