"""repolens: a Spark-native warehouse for source-code repository activity.

The library turns landed API responses about repositories, contributors,
commits and languages into typed Parquet tables, merges new syncs into them
in batches or as a stream, audits their integrity and answers the activity
reports (contributor rankings and shares, monthly activity, running totals,
language breakdowns, repository summaries and dashboard datasets).

Every job is a function of DataFrames built from Spark's own DataFrame and
SQL operators, so Catalyst and adaptive execution plan the shuffles.
"""

__version__ = "0.1.0"
