"""The three marts: trending (region-day), category (region-day-category) and channel.

All three are rebuilt from curated statistics.  The category lookup is the
curated reference table, one row per category id and region; its size is
small, and AQE broadcasts it by its measured size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart import schemas
from trendmart.operators.ranking import rank_within_groups
from trendmart.sources.tables import conform

UNKNOWN_CATEGORY = "Unknown"


def trending_analytics(curated: DataFrame) -> DataFrame:
    """Per region and trending day: distinct videos, summed counters and mean ratios.

    Means are unweighted over the group's rows, zero-view rows included;
    totals add each day's cumulative counters.
    """
    rows = curated.where(F.col("region").isNotNull() & F.col("trending_date_parsed").isNotNull())
    mart = rows.groupBy("region", "trending_date_parsed").agg(
        F.count_distinct("video_id").alias("total_videos"),
        F.sum("views").alias("total_views"),
        F.sum("likes").alias("total_likes"),
        F.sum("comment_count").alias("total_comments"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg("like_ratio").alias("avg_like_ratio"),
    )
    return conform(mart, schemas.TRENDING_ANALYTICS)


def category_lookup(curated_reference: DataFrame) -> DataFrame:
    """``(id, region, category_name)`` of the curated reference table, ready to join."""
    return curated_reference.select(
        F.col("id").alias("_lookup_id"), F.col("region").alias("_lookup_region"),
        F.col("category_name").alias("_lookup_name"),
    )


def with_category_name(stats: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach ``category_name`` by category id and region; unmatched or null names are 'Unknown'."""
    cond = (stats.category_id == lookup._lookup_id) & (stats.region == lookup._lookup_region)
    joined = stats.join(lookup, cond, "left")
    name = F.coalesce(F.col("_lookup_name"), F.lit(UNKNOWN_CATEGORY))
    return joined.withColumn("category_name", name).drop("_lookup_id", "_lookup_region", "_lookup_name")


def category_days(curated: DataFrame) -> DataFrame:
    """Per region, day and category id: distinct videos and views.  Rows with a null category id are left out."""
    return curated.where(F.col("category_id").isNotNull()).groupBy("region", "trending_date_parsed", "category_id").agg(
        F.count_distinct("video_id").alias("total_videos"), F.sum("views").alias("total_views")
    )


def category_mart(days: DataFrame, lookup: DataFrame) -> DataFrame:
    """The category mart from its rows by category id: their names and the share of the region-day's views.

    A region-day with zero views has a null share.
    """
    day_views = F.sum("total_views").over(Window.partitionBy("region", "trending_date_parsed"))
    share = F.when(day_views != 0, F.col("total_views").cast("double") * 100.0 / day_views.cast("double"))
    return conform(with_category_name(days, lookup).withColumn("view_share_pct", share), schemas.CATEGORY_ANALYTICS)


def category_analytics(curated: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per region, day and category: distinct videos, views and the share of the region-day's views.

    Rows are aggregated by category id first, so only the small result meets
    the lookup.
    """
    return category_mart(category_days(curated), lookup)


def with_category_list(channels: DataFrame, lookup: DataFrame) -> DataFrame:
    """Turn ``category_ids`` (an array of structs with ``category_id``) into ``categories``, the sorted names joined by commas.

    Ids without a name, and a null id, are 'Unknown'.  The names of a region
    are one map, so a channel meets them in one join, whatever its ids.
    """
    named = lookup.where(F.col("_lookup_id").isNotNull() & F.col("_lookup_name").isNotNull())
    names = named.groupBy("_lookup_region").agg(
        F.map_from_entries(F.collect_set(F.struct("_lookup_id", "_lookup_name"))).alias("_names"))
    joined = channels.join(names, channels["region"] == names["_lookup_region"], "left")
    name_of = lambda entry: F.coalesce(F.when(entry["category_id"].isNotNull(), F.col("_names")[entry["category_id"]]), F.lit(UNKNOWN_CATEGORY))
    found = F.array_join(F.array_sort(F.array_distinct(F.transform("category_ids", name_of))), ",")
    return joined.withColumn("categories", found).drop("category_ids", "_lookup_region", "_names")


def channel_rollup(curated: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per channel and region over all days: distinct videos, views, mean engagement, category list."""
    channels = curated.where(F.col("channel_title").isNotNull()).groupBy("channel_title", "region").agg(
        F.count_distinct("video_id").alias("total_videos"),
        F.sum("views").alias("total_views"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.collect_set(F.struct("category_id")).alias("category_ids"),
    )
    return with_category_list(channels, lookup)


def rank_in_region(channels: DataFrame) -> DataFrame:
    """Rank 1..n within each region by views descending, ties by channel title ascending.

    The ranking is spread over many tasks even when one region holds most
    channels (see :mod:`trendmart.operators.ranking`).  The offsets table
    it broadcasts has one row per sort partition and region.
    """
    order = [F.col("total_views").desc_nulls_last(), F.col("channel_title").asc_nulls_first()]
    return rank_within_groups(channels, "region", order, "rank_in_region")


def top_channels_per_region(channels: DataFrame, k: int) -> DataFrame:
    """The channel rollup's first ``k`` channels of each region, with ``rank_in_region``.

    The same ranks as the full mart for ranks up to ``k``, computed as
    ``row_number() <= k``, which Spark limits per task before the shuffle,
    so each region sends at most ``k`` rows per map task.
    """
    window = Window.partitionBy("region").orderBy(F.col("total_views").desc_nulls_last(),
                                                  F.col("channel_title").asc_nulls_first())
    ranked = channels.withColumn("rank_in_region", F.row_number().over(window).cast("bigint"))
    return ranked.where(F.col("rank_in_region") <= k)


def channel_analytics(curated: DataFrame, lookup: DataFrame) -> DataFrame:
    """The channel mart: channel rollup plus each channel's view rank in its region."""
    return conform(rank_in_region(channel_rollup(curated, lookup)), schemas.CHANNEL_ANALYTICS)


def build_marts(curated: DataFrame, curated_reference: DataFrame) -> dict[str, DataFrame]:
    """The three marts over one curated table and one category lookup."""
    lookup = category_lookup(curated_reference)
    return {
        "trending_analytics": trending_analytics(curated),
        "category_analytics": category_analytics(curated, lookup),
        "channel_analytics": channel_analytics(curated, lookup),
    }


MART_COLUMNS = (
    "region", "trending_date_parsed", "category_id", "category_name", "channel_title", "total_videos", "total_views",
    "total_likes", "total_comments", "avg_engagement_rate", "avg_like_ratio", "view_share_pct", "categories", "rank_in_region",
)


def all_marts(built: dict[str, DataFrame]) -> DataFrame:
    """All rows of the marts in one table; ``mart`` says which, and columns that a mart lacks are null."""
    rows = None
    for name, mart in built.items():
        one = mart.withColumn("mart", F.lit(name.removesuffix("_analytics")))
        rows = one if rows is None else rows.unionByName(one, allowMissingColumns=True)
    return rows.select("mart", *MART_COLUMNS)


def _named_stats_sql(where: str) -> str:
    from trendmart.operators.curate import CURATED_REFERENCE_DATA_SQL
    return f"""
    SELECT c.*, coalesce(r.category_name, 'Unknown') AS category_name
    FROM curated_stats c LEFT JOIN ({CURATED_REFERENCE_DATA_SQL}) r ON c.category_id = r.id AND c.region = r.region
    WHERE {where}"""


# Reference SQL (DuckDB, over views named like the input tables).
TRENDING_ANALYTICS_SQL = """
    SELECT region, trending_date_parsed, count(DISTINCT video_id) AS total_videos,
           CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(likes) AS BIGINT) AS total_likes,
           CAST(sum(comment_count) AS BIGINT) AS total_comments,
           avg(engagement_rate) AS avg_engagement_rate, avg(like_ratio) AS avg_like_ratio
    FROM curated_stats WHERE region IS NOT NULL AND trending_date_parsed IS NOT NULL
    GROUP BY region, trending_date_parsed"""

CATEGORY_ANALYTICS_SQL = f"""
    WITH g AS (
      SELECT region, trending_date_parsed, category_id, category_name,
             count(DISTINCT video_id) AS total_videos, CAST(sum(views) AS BIGINT) AS total_views
      FROM ({_named_stats_sql("c.category_id IS NOT NULL")})
      GROUP BY region, trending_date_parsed, category_id, category_name)
    SELECT *, CASE WHEN sum(total_views) OVER d <> 0
                   THEN CAST(total_views AS DOUBLE) * 100.0 / CAST(sum(total_views) OVER d AS DOUBLE) END
              AS view_share_pct
    FROM g WINDOW d AS (PARTITION BY region, trending_date_parsed)"""

CHANNEL_ANALYTICS_SQL = f"""
    WITH g AS (
      SELECT channel_title, region, count(DISTINCT video_id) AS total_videos,
             CAST(sum(views) AS BIGINT) AS total_views, avg(engagement_rate) AS avg_engagement_rate,
             array_to_string(list_sort(list_distinct(list(category_name))), ',') AS categories
      FROM ({_named_stats_sql("c.channel_title IS NOT NULL")})
      GROUP BY channel_title, region)
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_views DESC, channel_title ASC) AS rank_in_region
    FROM g"""


def _updated_marts_sql() -> str:
    from trendmart.operators.curate import BUILD_CURATED_STATISTICS_SQL
    built = {"trending": TRENDING_ANALYTICS_SQL, "category": CATEGORY_ANALYTICS_SQL, "channel": CHANNEL_ANALYTICS_SQL}
    rows = " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS mart, * FROM ({sql.replace('curated_stats', 'updated')})" for name, sql in built.items())
    return f"WITH updated AS MATERIALIZED ({BUILD_CURATED_STATISTICS_SQL}) {rows}"


# Reference SQL (DuckDB): the marts rebuilt from curated statistics after one curated build.
UPDATED_MARTS_SQL = _updated_marts_sql()


def category_region_gaps(curated: DataFrame, curated_reference: DataFrame) -> DataFrame:
    """Category ids that curated rows use in a region whose category list lacks them.

    These are the rows the marts name 'Unknown'.  Per gap: the videos and
    views affected, and the regions where that id does have a name (sorted,
    comma-joined; null when none), to tell a missing list from an unknown id.
    Ids and regions compare exactly, as the lookup does.
    """
    used = curated.where(F.col("category_id").isNotNull()).groupBy("category_id", "region").agg(
        F.count_distinct("video_id").alias("videos"), F.sum("views").cast("bigint").alias("views")
    )
    known = curated_reference.select(F.col("id").alias("_id"), F.col("region").alias("_region")).distinct()
    gaps = used.join(known, (used.category_id == known._id) & (used.region == known._region), "left_anti")
    named_in = known.groupBy("_id").agg(F.array_join(F.array_sort(F.collect_set("_region")), ",").alias("named_in"))
    return gaps.join(named_in, gaps.category_id == named_in._id, "left").select(
        "category_id", "region", "videos", "views", "named_in"
    )


def _category_region_gaps_sql() -> str:
    from trendmart.operators.curate import CURATED_REFERENCE_DATA_SQL
    return f"""
    WITH k AS (SELECT DISTINCT id, region FROM ({CURATED_REFERENCE_DATA_SQL})),
    u AS (SELECT category_id, region, count(DISTINCT video_id) AS videos, CAST(sum(views) AS BIGINT) AS views
          FROM curated_stats WHERE category_id IS NOT NULL GROUP BY category_id, region),
    n AS (SELECT id, array_to_string(list_sort(list_distinct(list(region))), ',') AS named_in FROM k GROUP BY id)
    SELECT u.category_id, u.region, u.videos, u.views, n.named_in
    FROM u LEFT JOIN n ON n.id = u.category_id
    WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.id = u.category_id AND k.region = u.region)"""


# Reference SQL (DuckDB) of the category gaps.
CATEGORY_REGION_GAPS_SQL = _category_region_gaps_sql()
