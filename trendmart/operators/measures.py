"""Report measures over the marts.

T, C and H are the trending, category and channel marts.  Each measure is
an aggregate over a mart; a measure that reads two marts combines their
one-row aggregates through a union, never a join, and measures that shift
the day or rank regions compute over all data before any filter.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _intensity(engagement, like):
    return (engagement * 100.0) * (like * 100.0)


def total_trending_views(trending: DataFrame) -> DataFrame:
    """Sum of the trending mart's views; each day's cumulative counters are added."""
    return trending.agg(F.sum("total_views").cast("bigint").alias("total_trending_views"))


def total_likes(trending: DataFrame) -> DataFrame:
    """Sum of the trending mart's likes."""
    return trending.agg(F.sum("total_likes").cast("bigint").alias("total_likes"))


def total_comments(trending: DataFrame) -> DataFrame:
    """Sum of the trending mart's comments."""
    return trending.agg(F.sum("total_comments").cast("bigint").alias("total_comments"))


def total_videos_tracked(trending: DataFrame) -> DataFrame:
    """Video-region-days tracked: the sum of per-region-day distinct video counts."""
    return trending.agg(F.sum("total_videos").cast("bigint").alias("total_videos_tracked"))


def average_engagement_rate(trending: DataFrame) -> DataFrame:
    """Unweighted mean of the region-day mean engagement rates."""
    return trending.agg(F.avg("avg_engagement_rate").alias("average_engagement_rate"))


def average_like_ratio(trending: DataFrame) -> DataFrame:
    """Unweighted mean of the region-day mean like ratios."""
    return trending.agg(F.avg("avg_like_ratio").alias("average_like_ratio"))


def total_active_channels(channels: DataFrame) -> DataFrame:
    """Distinct channel titles of the channel mart, compared exactly."""
    return channels.agg(F.count_distinct("channel_title").cast("bigint").alias("total_active_channels"))


def total_active_categories(categories: DataFrame) -> DataFrame:
    """Distinct category names of the category mart, 'Unknown' included."""
    return categories.agg(F.count_distinct("category_name").cast("bigint").alias("total_active_categories"))


def total_regions_analyzed(trending: DataFrame) -> DataFrame:
    """Distinct regions of the trending mart."""
    return trending.agg(F.count_distinct("region").cast("bigint").alias("total_regions_analyzed"))


def category_view_share_pct(categories: DataFrame) -> DataFrame:
    """Mean view share over the category mart's rows; null shares are ignored."""
    return categories.agg(F.avg("view_share_pct").alias("category_view_share_pct"))


def _top_name(name: str, views: str):
    """The name with the greatest summed views, ties to the first name in code-point order."""
    return F.min_by(F.col(name), F.struct((-F.col(views)).alias("v"), F.col(name).alias("n")))


def top_performing_category(categories: DataFrame) -> DataFrame:
    """The category name with the most summed views, over all category rows."""
    summed = categories.groupBy("category_name").agg(F.sum("total_views").alias("views"))
    return summed.agg(_top_name("category_name", "views").alias("top_performing_category"))


def top_channel_in_region(channels: DataFrame) -> DataFrame:
    """The greatest channel title among rank-one channels over all regions."""
    top = F.when(F.col("rank_in_region") == 1, F.col("channel_title"))
    return channels.agg(F.max(top).alias("top_channel_in_region"))


def channel_views_per_video(trending: DataFrame, channels: DataFrame) -> DataFrame:
    """Trending-mart views over the channel mart's summed video counts; 0.0 on a zero or missing divisor."""
    sides = trending.select(F.col("total_views").alias("v"), F.lit(None).cast("bigint").alias("n")).unionByName(
        channels.select(F.lit(None).cast("bigint").alias("v"), F.col("total_videos").alias("n"))
    )
    totals = sides.agg(F.sum("v").alias("v"), F.sum("n").alias("n"))
    ratio = (
        F.when(F.col("v").isNull(), F.lit(None).cast("double"))
        .when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit(0.0))
        .otherwise(F.col("v").cast("double") / F.col("n").cast("double"))
    )
    return totals.select(ratio.alias("channel_views_per_video"))


def engagement_intensity_index(trending: DataFrame) -> DataFrame:
    """(mean engagement rate x 100) x (mean like ratio x 100) over the trending mart."""
    means = trending.agg(F.avg("avg_engagement_rate").alias("e"), F.avg("avg_like_ratio").alias("l"))
    return means.select(_intensity(F.col("e"), F.col("l")).alias("engagement_intensity_index"))


def daily_views(trending: DataFrame) -> DataFrame:
    """Total views per trending day over all regions; days without rows are absent."""
    return trending.groupBy("trending_date_parsed").agg(
        F.sum("total_views").cast("bigint").alias("total_trending_views")
    )


def views_previous_day(trending: DataFrame) -> DataFrame:
    """Each day's total views and those of the calendar day before (null after a gap)."""
    daily = daily_views(trending)
    previous = daily.select(
        F.date_add("trending_date_parsed", 1).alias("trending_date_parsed"),
        F.col("total_trending_views").alias("views_previous_day"),
    )
    return daily.join(previous, "trending_date_parsed", "left").select(
        "trending_date_parsed", "total_trending_views", "views_previous_day"
    )


def _growth(current, previous):
    return F.when(previous != 0, (current - previous).cast("double") / previous.cast("double"))


def views_day_over_day_growth(trending: DataFrame) -> DataFrame:
    """Growth of each day's views over the previous calendar day, as a fraction."""
    days = views_previous_day(trending)
    return days.select(
        "trending_date_parsed",
        _growth(F.col("total_trending_views"), F.col("views_previous_day")).alias("views_day_over_day_growth"),
    )


def regional_day_over_day_growth(trending: DataFrame) -> DataFrame:
    """Per region and day: views, the previous calendar day's views in that region, and growth."""
    current = trending.select("region", "trending_date_parsed", F.col("total_views").alias("total_trending_views"))
    previous = trending.select(
        "region", F.date_add("trending_date_parsed", 1).alias("trending_date_parsed"),
        F.col("total_views").alias("views_previous_day"),
    )
    joined = current.join(previous, ["region", "trending_date_parsed"], "left")
    return joined.select(
        "region", "trending_date_parsed", "total_trending_views", "views_previous_day",
        _growth(F.col("total_trending_views"), F.col("views_previous_day")).alias("views_day_over_day_growth"),
    )


def region_engagement_ranking(trending: DataFrame) -> DataFrame:
    """Per region: mean engagement rate and its dense rank among all regions, highest first.

    The window sees one row per region, so it is small whatever the data size.
    """
    per_region = trending.groupBy("region").agg(F.avg("avg_engagement_rate").alias("average_engagement_rate"))
    rank = F.dense_rank().over(Window.orderBy(F.desc_nulls_last("average_engagement_rate")))
    return per_region.select("region", "average_engagement_rate", rank.cast("bigint").alias("region_engagement_rank"))


def region_engagement_ranking_by_day(trending: DataFrame) -> DataFrame:
    """Per trending day and region: the mean engagement rate and its dense rank among that day's regions.

    The mart holds one row per region and day, so a window is as small as the list of regions.
    """
    rank = F.dense_rank().over(Window.partitionBy("trending_date_parsed").orderBy(F.desc_nulls_last("avg_engagement_rate")))
    return trending.select(
        "region", "trending_date_parsed", F.col("avg_engagement_rate").alias("average_engagement_rate"),
        rank.cast("bigint").alias("region_engagement_rank"),
    )


def measures_by_region(trending: DataFrame) -> DataFrame:
    """The trending-mart measures evaluated per region."""
    per_region = trending.groupBy("region").agg(
        F.sum("total_views").cast("bigint").alias("total_trending_views"),
        F.sum("total_likes").cast("bigint").alias("total_likes"),
        F.sum("total_comments").cast("bigint").alias("total_comments"),
        F.sum("total_videos").cast("bigint").alias("total_videos_tracked"),
        F.avg("avg_engagement_rate").alias("average_engagement_rate"),
        F.avg("avg_like_ratio").alias("average_like_ratio"),
    )
    return per_region.withColumn(
        "engagement_intensity_index",
        _intensity(F.col("average_engagement_rate"), F.col("average_like_ratio")),
    )


def top_category_by_region(categories: DataFrame) -> DataFrame:
    """Per region: the category name with the most summed views, and that sum."""
    summed = categories.groupBy("region", "category_name").agg(F.sum("total_views").alias("views"))
    best = F.min_by(
        F.struct(F.col("category_name"), F.col("views")),
        F.struct((-F.col("views")).alias("v"), F.col("category_name").alias("n")),
    )
    top = summed.groupBy("region").agg(best.alias("top"))
    return top.select(
        "region", F.col("top.category_name").alias("top_category"),
        F.col("top.views").cast("bigint").alias("top_category_views"),
    )


def top_channel_by_region(channels: DataFrame) -> DataFrame:
    """Per region: the rank-one channel and its views."""
    top = F.max_by(F.struct("channel_title", "total_views"), F.col("channel_title"))
    ranked = channels.where(F.col("rank_in_region") == 1).groupBy("region").agg(top.alias("top"))
    return ranked.select(
        "region", F.col("top.channel_title").alias("top_channel"),
        F.col("top.total_views").cast("bigint").alias("top_channel_views"),
    )


def _over(mart_sql: str, body: str) -> str:
    return f"WITH m AS ({mart_sql}) {body}"


def _measure_sql():
    from trendmart.operators.marts import CATEGORY_ANALYTICS_SQL as C
    from trendmart.operators.marts import CHANNEL_ANALYTICS_SQL as H
    from trendmart.operators.marts import TRENDING_ANALYTICS_SQL as T
    daily = "SELECT trending_date_parsed, CAST(sum(total_views) AS BIGINT) AS total_trending_views FROM m GROUP BY 1"
    previous = f"""
      SELECT d.trending_date_parsed, d.total_trending_views, p.total_trending_views AS views_previous_day
      FROM ({daily}) d LEFT JOIN ({daily}) p ON p.trending_date_parsed = d.trending_date_parsed - INTERVAL 1 DAY"""
    growth = ("CASE WHEN views_previous_day <> 0 THEN CAST(total_trending_views - views_previous_day AS DOUBLE)"
              " / CAST(views_previous_day AS DOUBLE) END")
    return {
        "total_trending_views": _over(T, "SELECT CAST(sum(total_views) AS BIGINT) AS total_trending_views FROM m"),
        "total_likes": _over(T, "SELECT CAST(sum(total_likes) AS BIGINT) AS total_likes FROM m"),
        "total_comments": _over(T, "SELECT CAST(sum(total_comments) AS BIGINT) AS total_comments FROM m"),
        "total_videos_tracked": _over(T, "SELECT CAST(sum(total_videos) AS BIGINT) AS total_videos_tracked FROM m"),
        "average_engagement_rate": _over(T, "SELECT avg(avg_engagement_rate) AS average_engagement_rate FROM m"),
        "average_like_ratio": _over(T, "SELECT avg(avg_like_ratio) AS average_like_ratio FROM m"),
        "total_regions_analyzed": _over(T, "SELECT count(DISTINCT region) AS total_regions_analyzed FROM m"),
        "engagement_intensity_index": _over(
            T, "SELECT (avg(avg_engagement_rate) * 100.0) * (avg(avg_like_ratio) * 100.0)"
               " AS engagement_intensity_index FROM m"),
        "total_active_channels": _over(H, "SELECT count(DISTINCT channel_title) AS total_active_channels FROM m"),
        "total_active_categories": _over(C, "SELECT count(DISTINCT category_name) AS total_active_categories FROM m"),
        "category_view_share_pct": _over(C, "SELECT avg(view_share_pct) AS category_view_share_pct FROM m"),
        "top_performing_category": _over(
            C, "SELECT (SELECT category_name FROM m GROUP BY category_name"
               " ORDER BY sum(total_views) DESC, category_name LIMIT 1) AS top_performing_category"),
        "top_channel_in_region": _over(
            H, "SELECT max(channel_title) FILTER (WHERE rank_in_region = 1) AS top_channel_in_region FROM m"),
        "channel_views_per_video": f"""
            WITH t AS (SELECT sum(total_views) AS v FROM ({T})), h AS (SELECT sum(total_videos) AS n FROM ({H}))
            SELECT CASE WHEN v IS NULL THEN NULL WHEN coalesce(n, 0) = 0 THEN 0.0
                        ELSE CAST(v AS DOUBLE) / CAST(n AS DOUBLE) END AS channel_views_per_video FROM t, h""",
        "views_previous_day": _over(T, previous),
        "views_day_over_day_growth": _over(
            T, f"SELECT trending_date_parsed, {growth} AS views_day_over_day_growth FROM ({previous})"),
        "regional_day_over_day_growth": _over(T, f"""
            SELECT region, trending_date_parsed, total_trending_views, views_previous_day,
                   {growth} AS views_day_over_day_growth FROM (
              SELECT c.region, c.trending_date_parsed, c.total_views AS total_trending_views,
                     p.total_views AS views_previous_day
              FROM m c LEFT JOIN m p ON p.region = c.region
                   AND p.trending_date_parsed = c.trending_date_parsed - INTERVAL 1 DAY)"""),
        "region_engagement_ranking": _over(T, """
            SELECT region, average_engagement_rate,
                   dense_rank() OVER (ORDER BY average_engagement_rate DESC NULLS LAST) AS region_engagement_rank
            FROM (SELECT region, avg(avg_engagement_rate) AS average_engagement_rate FROM m GROUP BY region)"""),
        "region_engagement_ranking_by_day": _over(T, """
            SELECT region, trending_date_parsed, avg_engagement_rate AS average_engagement_rate,
                   dense_rank() OVER (PARTITION BY trending_date_parsed ORDER BY avg_engagement_rate DESC NULLS LAST)
                   AS region_engagement_rank
            FROM m"""),
        "measures_by_region": _over(T, """
            SELECT region, CAST(sum(total_views) AS BIGINT) AS total_trending_views,
                   CAST(sum(total_likes) AS BIGINT) AS total_likes,
                   CAST(sum(total_comments) AS BIGINT) AS total_comments,
                   CAST(sum(total_videos) AS BIGINT) AS total_videos_tracked,
                   avg(avg_engagement_rate) AS average_engagement_rate, avg(avg_like_ratio) AS average_like_ratio,
                   (avg(avg_engagement_rate) * 100.0) * (avg(avg_like_ratio) * 100.0) AS engagement_intensity_index
            FROM m GROUP BY region"""),
        "top_category_by_region": _over(C, """
            SELECT region, category_name AS top_category, views AS top_category_views FROM (
              SELECT region, category_name, CAST(sum(total_views) AS BIGINT) AS views,
                     row_number() OVER (PARTITION BY region ORDER BY sum(total_views) DESC, category_name) AS k
              FROM m GROUP BY region, category_name) WHERE k = 1"""),
        "top_channel_by_region": _over(H, """
            SELECT region, max(channel_title) AS top_channel, CAST(arg_max(total_views, channel_title) AS BIGINT)
                   AS top_channel_views
            FROM m WHERE rank_in_region = 1 GROUP BY region"""),
    }


# Reference SQL (DuckDB) of each measure, keyed by measure name.
MEASURES_SQL = _measure_sql()
