"""Channel totals that follow changes of single days.

A channel's views, rows and categories are sums over days, so a changed day
changes them by the difference between its rows after and before.  Totals
have one row per channel, region and category id.  Distinct videos are no sum: a video that appears on a day counts only if the channel
has it on no other day.  So only videos that came to a day or left it are
looked up among the other days.  They are counted per channel, so ``videos``
has a meaning only when summed over a channel's rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart import schemas

CHANNEL = ("region", "channel_title")
RATE = schemas.EXACT


def channel_videos(curated: DataFrame) -> DataFrame:
    """What each curated row adds to its channel.  Rates are decimals, so sums don't depend on their order."""
    return curated.where(F.col("channel_title").isNotNull()).select(
        *CHANNEL, "category_id", "video_id", "views", F.col("engagement_rate").cast(RATE).alias("rate"), "trending_date_parsed"
    )


def moved_videos(before: DataFrame, after: DataFrame) -> DataFrame:
    """Videos that a channel has in only one of the two versions of the changed days: ``came`` is 1, or -1 if it left."""
    both = before.withColumn("_after", F.lit(False)).unionByName(after.withColumn("_after", F.lit(True)))
    return both.where(F.col("video_id").isNotNull()).groupBy(*CHANNEL, "video_id").agg(
        F.when(F.bool_and("_after"), 1).when(~F.bool_or("_after"), -1).alias("came")
    ).where(F.col("came").isNotNull())


def total_changes(before: DataFrame, after: DataFrame, moved: DataFrame, other_days: DataFrame) -> DataFrame:
    """Changes of the totals, as rows of their table.

    The other days are only searched for the moved videos: they are many, the
    moved videos few, so Spark sends the few to the many.
    """
    signed = after.withColumn("_sign", F.lit(1)).unionByName(before.withColumn("_sign", F.lit(-1)))
    sums = signed.groupBy(*CHANNEL, "category_id").agg(
        F.sum("_sign").alias("days"), F.sum(F.col("views") * F.col("_sign")).alias("views"),
        F.sum(F.when(F.col("_sign") == 1, F.col("rate")).otherwise(-F.col("rate"))).cast(RATE).alias("rates"), F.lit(0).alias("videos"),
    )
    here = moved.select(F.struct(*CHANNEL, "video_id").alias("_video"), *CHANNEL, "came")
    there = other_days.select(F.struct(*CHANNEL, "video_id").alias("_video"))
    elsewhere = there.join(here.select("_video"), "_video", "left_semi").distinct()
    videos = here.join(elsewhere, "_video", "left_anti").groupBy(*CHANNEL).agg(F.sum("came").alias("videos"))
    none = F.lit(0)
    return sums.unionByName(videos.select(
        *CHANNEL, F.lit(None).cast("string").alias("category_id"), none.alias("days"), none.alias("views"),
        none.cast(RATE).alias("rates"), "videos"))


def add_changes(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """The totals after the changes; rows that count for nothing any more are dropped."""
    values = ("days", "views", "rates", "videos")
    summed = totals.unionByName(changes).groupBy(*CHANNEL, "category_id").agg(*[F.sum(v).alias(v) for v in values])
    return summed.where((F.col("days") != 0) | (F.col("videos") != 0))


def channels_of_totals(totals: DataFrame) -> DataFrame:
    """Per channel and region: distinct videos, views, mean engagement and the category ids that its rows have."""
    return totals.groupBy("channel_title", "region").agg(
        F.sum("videos").alias("total_videos"), F.sum("views").alias("total_views"),
        (F.sum("rates").cast("double") / F.sum("days")).alias("avg_engagement_rate"),
        F.collect_set(F.when(F.col("days") > 0, F.struct("category_id"))).alias("category_ids"), F.sum("days").alias("_days"),
    ).where("_days > 0").drop("_days")
