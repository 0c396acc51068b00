"""Medical claims warehouse on Spark.

Raw claim, member and provider feeds are typed and deduplicated into staging
tables, checked by quality gates, and published as a partitioned Parquet star
schema (claims fact, member and provider dimensions, daily summary) with
monitoring, analytics, history and streaming jobs around it.

Every job is a lazy DataFrame plan built from Spark's public DataFrame API;
only gates and sinks trigger actions.
"""

__version__ = "0.1.0"
