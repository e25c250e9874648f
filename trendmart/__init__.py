"""trendmart: a Spark-native pipeline for trending-video snapshots.

Raw API responses and a historical CSV seed are normalized into raw logs,
cleaned, deduplicated and upserted into curated tables, and aggregated into
daily, category and channel marts.  Report measures, dashboard queries and
data-quality checks sit on top.  Every operator is a function from
DataFrames to DataFrames, so Catalyst plans each job end to end.
"""

__version__ = "0.1.0"
