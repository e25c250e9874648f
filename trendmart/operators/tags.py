"""The tag mart: how videos with a tag do in each region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.functions import lower_stripped, sql


def tag_list(source: Column, tags: Column) -> Column:
    """A row's distinct tags, lower-cased and stripped; null for an unknown source.

    API tags are joined by commas.  Historical ones are quoted and joined by
    bars, and ``[none]`` stands for none.
    """
    unquoted = F.transform(F.split(tags, r"\|"), lambda tag: F.regexp_replace(tag, r'(?s)\A"(.*)"\z', "$1"))
    pieces = F.when(source == "youtube_api_v3", F.split(tags, ",")).when(
        (source == "kaggle_historical") & (tags != "[none]"), unquoted
    )
    return F.array_distinct(F.filter(F.transform(pieces, lower_stripped), lambda tag: tag != ""))


def tag_analytics(curated: DataFrame) -> DataFrame:
    """Per region and tag over all days: distinct videos, summed views and mean engagement rate.

    A tag counts once per row.  The exact distinct count first groups by video
    too, so a very common tag is spread over many tasks.
    """
    tagged = curated.select(
        "region", "video_id", "views", "engagement_rate", F.explode(tag_list(F.col("source"), F.col("tags"))).alias("tag")
    )
    return tagged.groupBy("region", "tag").agg(
        F.count_distinct("video_id").alias("total_videos"),
        F.sum("views").cast("bigint").alias("total_views"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
    )


# Reference SQL (DuckDB, over views named like the input tables).
TAG_ANALYTICS_SQL = f"""
    WITH pieces AS (
      SELECT row_number() OVER () AS row_no, region, video_id, views, engagement_rate,
             unnest(CASE WHEN source = 'youtube_api_v3' THEN string_split(tags, ',')
                         WHEN source = 'kaggle_historical' AND tags <> '[none]'
                         THEN list_transform(string_split(tags, '|'), lambda t: regexp_replace(t, '^"(.*)"$', '\\1', 's')) END) AS piece
      FROM curated_stats),
    tagged AS (SELECT DISTINCT row_no, region, video_id, views, engagement_rate, {sql.normalize_region('piece')} AS tag FROM pieces)
    SELECT region, tag, count(DISTINCT video_id) AS total_videos, CAST(sum(views) AS BIGINT) AS total_views,
           avg(engagement_rate) AS avg_engagement_rate
    FROM tagged WHERE tag <> '' GROUP BY region, tag"""
