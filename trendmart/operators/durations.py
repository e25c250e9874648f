"""How long videos keep trending, and how soon after publication they start."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions import parse_instant, sql, utc_date
from trendmart.operators.marts import with_category_name


def trending_survival(curated: DataFrame) -> DataFrame:
    """Per source, region and length of stay: stays at least that long, stays that ended there, and the share that lasts longer.

    A stay runs from a video's first to its last trending day.  Stays that
    reach the latest day of their source and region are still open: they count
    as at risk, never as ended (the product-limit estimate).
    """
    stays = curated.groupBy("source", "region", "video_id").agg(
        F.min("trending_date_parsed").alias("_first"), F.max("trending_date_parsed").alias("_last"))
    length = F.date_diff("_last", "_first") + 1
    lengths = stays.groupBy("source", "region", length.cast("long").alias("days"), "_last").agg(F.count("*").alias("_stays"))
    group = Window.partitionBy("source", "region")
    # What follows has one row per length and last day at most, however many videos there are.
    ended = F.when(F.col("_last") < F.max("_last").over(group), F.col("_stays")).otherwise(0)
    by_length = lengths.withColumn("_ended", ended).groupBy("source", "region", "days").agg(
        F.sum("_stays").alias("_stays"), F.sum("_ended").alias("ended"))
    at_risk = by_length.withColumn("at_risk", F.sum("_stays").over(group.orderBy(F.desc("days"))))
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(group.orderBy("days"))
    return at_risk.select("source", "region", "days", "at_risk", "ended", survival.alias("survival"))


def days_to_trending(curated: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per region and category name: videos, and the median and 90th percentile of days from publication to trending.

    Each video counts once per region, with its first trending day there; it
    is left out if that row's publication time can't be read.  Percentiles are
    read from counts per delay, so no group of videos is sorted.
    """
    first = curated.groupBy("video_id", "region").agg(F.min(F.struct("trending_date_parsed", "publish_time", "category_id")).alias("_first"))
    delay = F.date_diff("_first.trending_date_parsed", utc_date(parse_instant(F.col("_first.publish_time"))))
    delays = first.select("region", F.col("_first.category_id").alias("category_id"), delay.cast("long").alias("_delay"))
    counted = delays.where(F.col("_delay").isNotNull()).groupBy("region", "category_id", "_delay").agg(F.count("*").alias("_n"))
    named = with_category_name(counted, lookup).groupBy("region", "category_name", "_delay").agg(F.sum("_n").alias("_n"))
    group = Window.partitionBy("region", "category_name")
    placed = named.withColumn("videos", F.sum("_n").over(group)).withColumn("_upto", F.sum("_n").over(group.orderBy("_delay")))
    smallest = lambda reached: F.min(F.when(reached, F.col("_delay")))
    lower, upper = smallest(2 * F.col("_upto") >= F.col("videos")), smallest(2 * F.col("_upto") > F.col("videos"))
    return placed.groupBy("region", "category_name", "videos").agg(
        ((lower + upper) / 2).alias("median_days"), smallest(10 * F.col("_upto") >= 9 * F.col("videos")).alias("p90_days"))


# Reference SQL (DuckDB).
TRENDING_SURVIVAL_SQL = """
    WITH s AS (SELECT source, region, video_id, min(trending_date_parsed) AS a, max(trending_date_parsed) AS z
               FROM curated_stats GROUP BY source, region, video_id),
    l AS (SELECT source, region, z - a + 1 AS days, z < max(z) OVER (PARTITION BY source, region) AS over FROM s),
    h AS (SELECT source, region, days, count(*) AS n, count(*) FILTER (WHERE over) AS ended FROM l GROUP BY source, region, days),
    r AS (SELECT h.*, (SELECT sum(n) FROM h o WHERE o.source = h.source AND o.region = h.region AND o.days >= h.days) AS at_risk FROM h)
    SELECT source, region, days, CAST(at_risk AS BIGINT) AS at_risk, ended,
           (SELECT product(1 - o.ended / o.at_risk) FROM r o
            WHERE o.source = r.source AND o.region = r.region AND o.days <= r.days) AS survival
    FROM r"""


def _days_to_trending_sql() -> str:
    from trendmart.operators.curate import CURATED_REFERENCE_DATA_SQL
    published = sql.utc_date(sql.instant("publish_time"))
    return f"""
    WITH f AS (SELECT *, row_number() OVER (PARTITION BY video_id, region ORDER BY trending_date_parsed) AS n FROM curated_stats),
    d AS (SELECT f.region, coalesce(c.category_name, 'Unknown') AS category_name, trending_date_parsed - {published} AS delay
          FROM f LEFT JOIN ({CURATED_REFERENCE_DATA_SQL}) c ON c.id = f.category_id AND c.region = f.region WHERE n = 1)
    SELECT region, category_name, count(*) AS videos, median(delay) AS median_days, quantile_disc(delay, 0.9) AS p90_days
    FROM d WHERE delay IS NOT NULL GROUP BY region, category_name"""


DAYS_TO_TRENDING_SQL = _days_to_trending_sql()
