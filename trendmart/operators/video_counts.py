"""Exact distinct counts of videos for any days and regions, from stored bitmaps.

Distinct counts of days can't be added up, but sets can be merged.  Every
video gets a number once, in the order in which videos first trend, and each
region and day keeps the numbers of its videos as bitmaps of 32,768 numbers
each.  Videos of one time have numbers close together, so a day fills few
bitmaps.  A count over a period merges its days' bitmaps, and reads no curated
rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.ranking import rank_within_groups

PERIODS = ("week", "month")


def number_new_videos(curated: DataFrame, numbered: DataFrame, after: int) -> DataFrame:
    """``video_id`` and ``number`` for the videos that have no number yet, counted on from ``after``."""
    first = curated.groupBy("video_id").agg(F.min("trending_date_parsed").alias("first_day"))
    new = first.join(numbered.select("video_id"), "video_id", "left_anti").withColumn("_all", F.lit(0))
    ranked = rank_within_groups(new, "_all", [F.col("first_day"), F.col("video_id")], "_rank")
    return ranked.select("video_id", (F.col("_rank") + after).alias("number"))


def day_bitmaps(curated: DataFrame, numbered: DataFrame) -> DataFrame:
    """Per region, trending day and range of numbers (``bucket``): the bitmap of the videos there."""
    return (
        curated.select("region", "trending_date_parsed", "video_id").join(numbered, "video_id")
        .groupBy("region", F.bitmap_bucket_number("number").alias("bucket"), "trending_date_parsed")
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("videos"))
    )


def _merged_count(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    merged = bitmaps.groupBy(*keys, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("videos")).alias("_videos"))
    return merged.groupBy(*keys).agg(F.sum("_videos").alias("distinct_videos"))


def count_videos(bitmaps: DataFrame, first_day=None, last_day=None, regions: Sequence[str] | None = None) -> int:
    """How many different videos trended from ``first_day`` to ``last_day`` in the regions (default: all)."""
    kept = bitmaps
    if first_day is not None:
        kept = kept.where(F.col("trending_date_parsed") >= F.lit(first_day))
    if last_day is not None:
        kept = kept.where(F.col("trending_date_parsed") <= F.lit(last_day))
    if regions is not None:
        kept = kept.where(F.col("region").isin(list(regions)))
    return _merged_count(kept, []).first()["distinct_videos"] or 0


def distinct_videos_by_period(bitmaps: DataFrame) -> DataFrame:
    """Distinct videos per week (from Monday) and month, per region, and with a null region over all regions."""
    periods = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.date_trunc(p, "trending_date_parsed").cast("date").alias("period_start")) for p in PERIODS
    ]))
    rows = bitmaps.select("region", "bucket", "videos", periods.alias("_p")).select("_p.*", "region", "bucket", "videos")
    everywhere = _merged_count(rows, ["period", "period_start"]).withColumn("region", F.lit(None).cast("string"))
    found = _merged_count(rows, ["period", "period_start", "region"]).unionByName(everywhere)
    return found.select("period", "period_start", "region", "distinct_videos")


# Reference SQL (DuckDB): counts straight from curated rows.
DISTINCT_VIDEOS_BY_PERIOD_SQL = """
    WITH p AS (SELECT unnest(['week', 'month']) AS period),
    r AS (SELECT period, CAST(date_trunc(period, trending_date_parsed) AS DATE) AS period_start, region, video_id
          FROM curated_stats, p)
    SELECT period, period_start, region, count(DISTINCT video_id) AS distinct_videos
    FROM r GROUP BY GROUPING SETS ((period, period_start, region), (period, period_start))"""
