"""Report datasets and dashboard queries over the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.measures import daily_views


def kpi_overview(trending: DataFrame, channels: DataFrame) -> DataFrame:
    """Header cards: total views, video-region-days, mean engagement rate and distinct channels.

    The two marts' aggregates meet through a union, so no join is planned.
    """
    t = trending.select(
        "total_views", "total_videos", "avg_engagement_rate", F.lit(None).cast("string").alias("channel_title")
    )
    h = channels.select(
        F.lit(None).cast("bigint").alias("total_views"), F.lit(None).cast("bigint").alias("total_videos"),
        F.lit(None).cast("double").alias("avg_engagement_rate"), "channel_title",
    )
    return t.unionByName(h).agg(
        F.sum("total_views").cast("bigint").alias("total_trending_views"),
        F.sum("total_videos").cast("bigint").alias("total_videos_tracked"),
        F.avg("avg_engagement_rate").alias("average_engagement_rate"),
        F.count_distinct("channel_title").cast("bigint").alias("total_active_channels"),
    )


def region_overview(trending: DataFrame) -> DataFrame:
    """Total views and mean engagement rate per region."""
    return trending.groupBy("region").agg(
        F.sum("total_views").cast("bigint").alias("total_trending_views"),
        F.avg("avg_engagement_rate").alias("average_engagement_rate"),
    )


def daily_views_trend(trending: DataFrame) -> DataFrame:
    """Total views per trending day over all regions."""
    return daily_views(trending)


def category_share_breakdown(categories: DataFrame) -> DataFrame:
    """Mean view share per category name."""
    return categories.groupBy("category_name").agg(F.avg("view_share_pct").alias("category_view_share_pct"))


def category_views_by_region(categories: DataFrame) -> DataFrame:
    """Total views per category name and region, all days and ids of that name included."""
    return categories.groupBy("category_name", "region").agg(F.sum("total_views").cast("bigint").alias("total_views"))


def category_videos_vs_share(categories: DataFrame) -> DataFrame:
    """Summed videos and mean view share per category name."""
    return categories.groupBy("category_name").agg(
        F.sum("total_videos").cast("bigint").alias("total_videos"),
        F.avg("view_share_pct").alias("category_view_share_pct"),
    )


def channel_leaderboard(channels: DataFrame) -> DataFrame:
    """Every channel with region, rank, views and engagement; rank-one channels flagged."""
    return channels.select(
        "channel_title", "region", "rank_in_region", "total_views", "avg_engagement_rate",
        (F.col("rank_in_region") == 1).alias("is_top"),
    )


def serve_top_channels(channels: DataFrame, per_region: int = 10, limit: int = 50) -> DataFrame:
    """The top channels of each region by views, in region then rank order, at most ``limit`` rows."""
    top = channels.where(F.col("rank_in_region") <= per_region).orderBy("region", "rank_in_region").limit(limit)
    return top.select("channel_title", "region", "total_views", "avg_engagement_rate", "rank_in_region")


def serve_top_categories(categories: DataFrame, limit: int = 20) -> DataFrame:
    """The region-day-category rows with the most views; rows are not re-aggregated."""
    order = [F.desc("total_views"), "region", "trending_date_parsed", "category_id", "category_name"]
    return categories.orderBy(*order).limit(limit).select("category_name", "region", "total_views", "view_share_pct")


def serve_trending_summary(trending: DataFrame, limit: int = 20) -> DataFrame:
    """The most recent region-day rows of the trending mart."""
    latest = trending.orderBy(F.desc("trending_date_parsed"), "region").limit(limit)
    return latest.select("region", "trending_date_parsed", "total_videos", "total_views", "avg_engagement_rate")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeated rows included."""
    counts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def _report_sql():
    from trendmart.operators.marts import CATEGORY_ANALYTICS_SQL as C
    from trendmart.operators.marts import CHANNEL_ANALYTICS_SQL as H
    from trendmart.operators.marts import TRENDING_ANALYTICS_SQL as T
    return {
        "kpi_overview": f"""
            WITH t AS (SELECT CAST(sum(total_views) AS BIGINT) AS total_trending_views,
                              CAST(sum(total_videos) AS BIGINT) AS total_videos_tracked,
                              avg(avg_engagement_rate) AS average_engagement_rate FROM ({T})),
                 h AS (SELECT count(DISTINCT channel_title) AS total_active_channels FROM ({H}))
            SELECT * FROM t, h""",
        "region_overview": f"""
            SELECT region, CAST(sum(total_views) AS BIGINT) AS total_trending_views,
                   avg(avg_engagement_rate) AS average_engagement_rate FROM ({T}) GROUP BY region""",
        "daily_views_trend": f"""
            SELECT trending_date_parsed, CAST(sum(total_views) AS BIGINT) AS total_trending_views
            FROM ({T}) GROUP BY trending_date_parsed""",
        "category_share_breakdown": f"""
            SELECT category_name, avg(view_share_pct) AS category_view_share_pct FROM ({C}) GROUP BY category_name""",
        "category_views_by_region": f"""
            SELECT category_name, region, CAST(sum(total_views) AS BIGINT) AS total_views
            FROM ({C}) GROUP BY category_name, region""",
        "category_videos_vs_share": f"""
            SELECT category_name, CAST(sum(total_videos) AS BIGINT) AS total_videos,
                   avg(view_share_pct) AS category_view_share_pct FROM ({C}) GROUP BY category_name""",
        "channel_leaderboard": f"""
            SELECT channel_title, region, rank_in_region, total_views, avg_engagement_rate,
                   rank_in_region = 1 AS is_top FROM ({H})""",
        "serve_top_channels": f"""
            SELECT channel_title, region, total_views, avg_engagement_rate, rank_in_region FROM ({H})
            WHERE rank_in_region <= 10 ORDER BY region, rank_in_region LIMIT 50""",
        "serve_top_categories": f"""
            SELECT category_name, region, total_views, view_share_pct FROM ({C})
            ORDER BY total_views DESC, region, trending_date_parsed, category_id, category_name LIMIT 20""",
        "serve_trending_summary": f"""
            SELECT region, trending_date_parsed, total_videos, total_views, avg_engagement_rate FROM ({T})
            ORDER BY trending_date_parsed DESC, region LIMIT 20""",
        "table_row_counts": f"""
            SELECT 'raw_statistics' AS table_name, count(*) AS row_count FROM raw_stats_log
            UNION ALL SELECT 'curated_statistics', count(*) FROM curated_stats
            UNION ALL SELECT 'trending_analytics', count(*) FROM ({T})
            UNION ALL SELECT 'category_analytics', count(*) FROM ({C})
            UNION ALL SELECT 'channel_analytics', count(*) FROM ({H})""",
    }


# Reference SQL (DuckDB) of each report dataset and dashboard query.
REPORTS_SQL = _report_sql()
