"""Trend views over curated statistics: channel increments and video trending streaks.

Curated counters are cumulative snapshots, one per video, region and day.
These queries turn them into what trend reports need: how much a channel
gained since its previous trending day, and for how long each video kept
trending.  Every window here is partitioned by a channel or a video within
a region and ordered by day, so a window partition holds at most one row
per day, however many rows a channel has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions import sql
from trendmart.operators.curate import ingestion_instant


def channel_view_increments(curated: DataFrame) -> DataFrame:
    """Per channel, region and trending day: views, the channel's previous trending day and the change.

    ``total_views`` adds the day's cumulative counters of the channel's
    videos; ``views_change`` is the difference from the channel's previous
    trending day in that region (null on its first day).
    """
    daily = (
        curated.where(F.col("channel_title").isNotNull())
        .groupBy("channel_title", "region", "trending_date_parsed")
        .agg(F.count_distinct("video_id").alias("videos"), F.sum("views").cast("bigint").alias("total_views"))
    )
    by_day = Window.partitionBy("channel_title", "region").orderBy("trending_date_parsed")
    previous_day = F.lag("trending_date_parsed").over(by_day)
    previous_views = F.lag("total_views").over(by_day)
    return daily.select(
        "channel_title", "region", "trending_date_parsed", "videos", "total_views",
        previous_day.alias("previous_trending_date"),
        (F.col("total_views") - previous_views).alias("views_change"),
    )


def video_trending_streaks(curated: DataFrame) -> DataFrame:
    """Per video and region: first and last trending day, days trending and the longest consecutive run.

    Consecutive days share ``day - position``, so each run of days is one
    group of a second aggregation (gaps and islands).
    """
    days = curated.select("video_id", "region", "trending_date_parsed").distinct()
    position = F.row_number().over(Window.partitionBy("video_id", "region").orderBy("trending_date_parsed"))
    islands = days.withColumn("_island", F.date_sub("trending_date_parsed", position))
    runs = islands.groupBy("video_id", "region", "_island").agg(
        F.count(F.lit(1)).alias("_run"), F.min("trending_date_parsed").alias("_start"),
        F.max("trending_date_parsed").alias("_end"),
    )
    return runs.groupBy("video_id", "region").agg(
        F.min("_start").alias("first_trending_date"),
        F.max("_end").alias("last_trending_date"),
        F.sum("_run").cast("bigint").alias("trending_days"),
        F.max("_run").cast("bigint").alias("longest_streak"),
    )


def channel_region_overlap(curated: DataFrame) -> DataFrame:
    """Per channel: the regions it trends in, and the days it trends in two or more regions at once.

    ``regions`` lists the channel's regions sorted by code point; titles
    compare exactly.  The first aggregate is keyed by channel and day, so a
    channel with a large share of all rows is still combined per task
    before the shuffle.
    """
    per_day = (
        curated.where(F.col("channel_title").isNotNull())
        .groupBy("channel_title", "trending_date_parsed")
        .agg(F.collect_set("region").alias("_regions"))
    )
    return per_day.groupBy("channel_title").agg(
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_regions")))), ",").alias("regions"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_regions")))).cast("bigint").alias("region_count"),
        F.count(F.lit(1)).cast("bigint").alias("trending_days"),
        F.count_if(F.size("_regions") >= 2).cast("bigint").alias("multi_region_days"),
    )


# Reference SQL (DuckDB, over views named like the input tables).
CHANNEL_VIEW_INCREMENTS_SQL = """
    SELECT channel_title, region, trending_date_parsed, videos, total_views,
           lag(trending_date_parsed) OVER w AS previous_trending_date,
           total_views - lag(total_views) OVER w AS views_change
    FROM (SELECT channel_title, region, trending_date_parsed, count(DISTINCT video_id) AS videos,
                 CAST(sum(views) AS BIGINT) AS total_views
          FROM curated_stats WHERE channel_title IS NOT NULL
          GROUP BY channel_title, region, trending_date_parsed)
    WINDOW w AS (PARTITION BY channel_title, region ORDER BY trending_date_parsed)"""

VIDEO_TRENDING_STREAKS_SQL = """
    WITH d AS (SELECT DISTINCT video_id, region, trending_date_parsed FROM curated_stats),
    i AS (SELECT *, trending_date_parsed - CAST(row_number() OVER (PARTITION BY video_id, region
                 ORDER BY trending_date_parsed) AS INTEGER) AS island FROM d),
    r AS (SELECT video_id, region, island, count(*) AS run, min(trending_date_parsed) AS s,
                 max(trending_date_parsed) AS e FROM i GROUP BY ALL)
    SELECT video_id, region, min(s) AS first_trending_date, max(e) AS last_trending_date,
           CAST(sum(run) AS BIGINT) AS trending_days, CAST(max(run) AS BIGINT) AS longest_streak
    FROM r GROUP BY video_id, region"""

CHANNEL_REGION_OVERLAP_SQL = """
    WITH d AS (SELECT channel_title, trending_date_parsed, count(DISTINCT region) AS n
               FROM curated_stats WHERE channel_title IS NOT NULL GROUP BY ALL),
    r AS (SELECT channel_title, array_to_string(list_sort(list_distinct(list(region))), ',') AS regions,
                 count(DISTINCT region) AS region_count
          FROM curated_stats WHERE channel_title IS NOT NULL GROUP BY channel_title)
    SELECT r.channel_title, regions, region_count, count(*) AS trending_days,
           count(*) FILTER (WHERE n >= 2) AS multi_region_days
    FROM r JOIN d USING (channel_title) GROUP BY r.channel_title, regions, region_count"""


def region_category_drift(categories: DataFrame) -> DataFrame:
    """Per region, ISO week and category name: the week's views, its view share and the change since the week before.

    Weeks start on Monday.  ``share_change`` compares with the same
    category in the calendar week before (null when it had no rows then), in
    percentage points.  Shares are null for a region-week with no views.
    """
    weekly = categories.withColumn("week_start", F.date_trunc("week", "trending_date_parsed").cast("date")) \
        .groupBy("region", "week_start", "category_name").agg(F.sum("total_views").cast("bigint").alias("views"))
    region_views = F.sum("views").over(Window.partitionBy("region", "week_start"))
    shared = weekly.withColumn(
        "view_share_pct", F.when(region_views != 0, F.col("views").cast("double") * 100.0 / region_views.cast("double")))
    previous = shared.select(
        "region", F.date_add("week_start", 7).alias("week_start"), "category_name",
        F.col("view_share_pct").alias("_previous_share"),
    )
    joined = shared.join(previous, ["region", "week_start", "category_name"], "left")
    return joined.select(
        "region", "week_start", "category_name", "views", "view_share_pct",
        (F.col("view_share_pct") - F.col("_previous_share")).alias("share_change"),
    )


def _region_category_drift_sql() -> str:
    from trendmart.operators.marts import CATEGORY_ANALYTICS_SQL
    return f"""
    WITH w AS (SELECT region, CAST(date_trunc('week', trending_date_parsed) AS DATE) AS week_start, category_name,
                      CAST(sum(total_views) AS BIGINT) AS views
               FROM ({CATEGORY_ANALYTICS_SQL}) GROUP BY ALL),
    s AS (SELECT *, CASE WHEN sum(views) OVER r <> 0
                         THEN CAST(views AS DOUBLE) * 100.0 / CAST(sum(views) OVER r AS DOUBLE) END AS view_share_pct
          FROM w WINDOW r AS (PARTITION BY region, week_start))
    SELECT c.region, c.week_start, c.category_name, c.views, c.view_share_pct,
           c.view_share_pct - p.view_share_pct AS share_change
    FROM s c LEFT JOIN s p ON p.region = c.region AND p.category_name = c.category_name
         AND p.week_start = c.week_start - INTERVAL 7 DAY"""


# Reference SQL (DuckDB) of the weekly category drift.
REGION_CATEGORY_DRIFT_SQL = _region_category_drift_sql()


def video_region_spread(curated: DataFrame) -> DataFrame:
    """Per video that trends in several regions, and each of them: its first trending day and the days since its very first.

    The window holds one row per region of a video.
    """
    first = curated.groupBy("video_id", "region").agg(F.min("trending_date_parsed").alias("first_trending_date"))
    video = Window.partitionBy("video_id")
    days = F.date_diff("first_trending_date", F.min("first_trending_date").over(video)).cast("bigint")
    spread = first.select("*", days.alias("days_after_first"), F.count("*").over(video).alias("_regions"))
    return spread.where("_regions >= 2").drop("_regions")


def video_view_velocity(raw: DataFrame) -> DataFrame:
    """Per snapshot of a video, except its first: views gained since the snapshot before, and per hour.

    A video's counter is the same in all regions, so these are pooled.  Where
    rows of one instant differ, the greatest counter counts.  Copies collapse
    before the shuffle, and the window holds one row per instant of a video.
    """
    usable = raw.where(
        (F.col("source") == "youtube_api_v3") & F.col("views").isNotNull() & (F.col("video_id") != "")
    ).select("video_id", "views", ingestion_instant().alias("captured_at"))
    snapshots = usable.where(F.col("captured_at").isNotNull()).groupBy("video_id", "captured_at").agg(F.max("views").alias("views"))
    by_time = Window.partitionBy("video_id").orderBy("captured_at")
    hours = (F.unix_micros("captured_at") - F.unix_micros(F.lag("captured_at").over(by_time))) / 3_600_000_000
    gains = snapshots.select(
        "*", hours.alias("hours_elapsed"), (F.col("views") - F.lag("views").over(by_time)).alias("views_gained")
    )
    return gains.where(F.col("hours_elapsed").isNotNull()).withColumn(
        "views_per_hour", F.col("views_gained") / F.col("hours_elapsed")
    )


# Reference SQL (DuckDB) of the spread over regions and of the view velocity.
VIDEO_REGION_SPREAD_SQL = """
    WITH r AS (SELECT video_id, region, min(trending_date_parsed) AS d FROM curated_stats GROUP BY ALL),
    v AS (SELECT video_id, min(d) AS first FROM r GROUP BY video_id HAVING count(*) >= 2)
    SELECT video_id, region, d AS first_trending_date, date_diff('day', first, d) AS days_after_first
    FROM r JOIN v USING (video_id)"""

VIDEO_VIEW_VELOCITY_SQL = f"""
    WITH s AS (SELECT video_id, {sql.instant('_ingestion_timestamp')} AS seen, max(views) AS views FROM raw_stats_log
               WHERE source = 'youtube_api_v3' AND views IS NOT NULL AND video_id <> '' GROUP BY ALL HAVING seen IS NOT NULL),
    g AS (SELECT s.*, epoch_us(seen) - epoch_us(lag(seen) OVER w) AS micros, views - lag(views) OVER w AS gained
          FROM s WINDOW w AS (PARTITION BY video_id ORDER BY seen))
    SELECT video_id, timezone('UTC', seen) AS captured_at, views, micros / 3.6e9 AS hours_elapsed, gained AS views_gained,
           gained / (micros / 3.6e9) AS views_per_hour
    FROM g WHERE micros IS NOT NULL"""
