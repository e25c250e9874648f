"""How far the distribution of a counter moved from one day to the next."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTERS = ("views", "likes", "comment_count")
GROUP = ("region", "trending_date_parsed", "counter")


def counter_drift_by_day(curated: DataFrame) -> DataFrame:
    """Per region, trending day and counter: rows, and the largest gap between the day's distribution and the day before's.

    The gap is that between the shares of rows with at most some value (the
    two-sample Kolmogorov-Smirnov distance); it is null when the region has no
    rows on the day before.  Rows are first counted by value.  Shares are then
    added up within ranges of values that double in size, on top of the
    totals of the ranges below, so a large region-day is spread over tasks.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("value")) for c in COUNTERS]))
    counts = (
        curated.select("region", "trending_date_parsed", values.alias("_v")).select("region", "trending_date_parsed", "_v.*")
        .groupBy(*GROUP, "value").agg(F.count("*").alias("n"))
    )
    # Each count belongs to its own day, and to the next one as that of the day before.
    days = F.explode(F.array(
        F.struct(F.col("trending_date_parsed").alias("day"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.date_add("trending_date_parsed", 1).alias("day"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")),
    ))
    both = counts.select("region", "counter", "value", days.alias("_d")).select(
        "region", F.col("_d.day").alias("trending_date_parsed"), "counter", "value", "_d.now", "_d.before",
        (F.signum("value") * F.length(F.bin(F.abs("value")))).alias("_range"),
    )
    group = Window.partitionBy(*GROUP)
    below = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = both.groupBy(*GROUP, "_range").agg(F.sum("now").alias("_now"), F.sum("before").alias("_before"))
    ranges = ranges.select(
        *GROUP, "_range", F.sum("_now").over(group).alias("row_count"), F.sum("_before").over(group).alias("_rows_before"),
        F.coalesce(F.sum("_now").over(below), F.lit(0)).alias("_now_below"),
        F.coalesce(F.sum("_before").over(below), F.lit(0)).alias("_before_below"),
    ).where("row_count > 0")
    upto = Window.partitionBy(*GROUP, "_range").orderBy("value")
    now = (F.col("_now_below") + F.sum("now").over(upto)) / F.col("row_count")
    before = (F.col("_before_below") + F.sum("before").over(upto)) / F.nullif("_rows_before", F.lit(0))
    gaps = both.join(ranges, [*GROUP, "_range"]).select(*GROUP, "row_count", F.abs(now - before).alias("_gap"))
    return gaps.groupBy(*GROUP, "row_count").agg(F.max("_gap").alias("distance")).select(*GROUP, "row_count", "distance")


# Reference SQL (DuckDB): both shares at every value that either day has.
COUNTER_DRIFT_BY_DAY_SQL = """
    WITH v AS (
      SELECT region, trending_date_parsed AS d, unnest(['views', 'likes', 'comment_count']) AS counter,
             unnest([views, likes, comment_count]) AS x FROM curated_stats),
    b AS (
      SELECT region, d, counter, x, 1 AS now, 0 AS prev FROM v UNION ALL
      SELECT region, d + 1, counter, x, 0, 1 FROM v),
    s AS (
      SELECT region, d, counter, sum(now) OVER g AS n, sum(prev) OVER g AS m,
             sum(now) OVER (g ORDER BY x RANGE UNBOUNDED PRECEDING) AS a, sum(prev) OVER (g ORDER BY x RANGE UNBOUNDED PRECEDING) AS b
      FROM b WINDOW g AS (PARTITION BY region, d, counter))
    SELECT region, CAST(d AS DATE) AS trending_date_parsed, counter, CAST(n AS BIGINT) AS row_count,
           max(CASE WHEN m > 0 THEN abs(a / n - b / m) END) AS distance
    FROM s WHERE n > 0 GROUP BY region, d, counter, n"""
