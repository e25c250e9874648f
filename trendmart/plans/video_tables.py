"""Tables about single videos: bitmaps for distinct counts, and the history of titles, channels and categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart import schemas
from trendmart.operators import video_counts, video_history
from trendmart.plans.layout import CURATED_PARTITION, Layout, read_curated
from trendmart.plans.mart_updates import curated_versions
from trendmart.session import new_run_dir, use_utc
from trendmart.sources.tables import (
    append_table,
    finish_replacements,
    overwrite_table,
    read_table,
    read_table_or_empty,
    replace_partitions,
)


def _write_bitmaps(spark: SparkSession, layout: Layout, curated: DataFrame) -> None:
    """Number the videos of ``curated`` that are new, and replace the bitmaps of its days."""
    numbered = read_table_or_empty(spark, layout.partial("video_numbers"), schemas.VIDEO_NUMBERS)
    used = numbered.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    append_table(video_counts.number_new_videos(curated, numbered, used), layout.partial("video_numbers"), schemas.VIDEO_NUMBERS)
    numbered = read_table_or_empty(spark, layout.partial("video_numbers"), schemas.VIDEO_NUMBERS)
    replace_partitions(video_counts.day_bitmaps(curated, numbered), layout.partial("video_bitmaps"), schemas.VIDEO_BITMAPS,
                       [CURATED_PARTITION])


def read_video_bitmaps(spark: SparkSession, layout: Layout) -> DataFrame:
    finish_replacements(spark, layout.partial("video_bitmaps"), schemas.VIDEO_BITMAPS, [CURATED_PARTITION])
    return read_table_or_empty(spark, layout.partial("video_bitmaps"), schemas.VIDEO_BITMAPS)


def update_video_bitmaps(spark: SparkSession, layout: Layout) -> list[str]:
    """Bring the bitmaps in line with curated statistics, reading only days written since the last time; returns those days."""
    use_utc(spark)
    seen = read_table_or_empty(spark, layout.partial("video_bitmap_days"), schemas.SEEN_PARTS)
    known, now = dict(map(tuple, seen.collect())), curated_versions(spark, layout)
    changed = sorted(day for day, version in now.items() if known.get(day) != version)
    if changed:
        read_video_bitmaps(spark, layout)
        days = [F.lit(day).cast("date") for day in changed]
        _write_bitmaps(spark, layout, read_curated(spark, layout).where(F.col(CURATED_PARTITION).isin(days)))
        overwrite_table(spark.createDataFrame(list(now.items()), schemas.SEEN_PARTS), layout.partial("video_bitmap_days"),
                        schemas.SEEN_PARTS)
    return changed


def build_metadata_history(spark: SparkSession, layout: Layout, raw: DataFrame | None = None) -> DataFrame:
    """Write the history of video metadata, by default from the layout's raw log, and return it."""
    use_utc(spark)
    raw = raw if raw is not None else read_table_or_empty(spark, layout.raw_statistics, schemas.RAW_STATISTICS)
    path = layout.path("curated", "video_metadata_history")
    overwrite_table(video_history.video_metadata_history(raw), path, schemas.VIDEO_METADATA_HISTORY)
    return read_table_or_empty(spark, path, schemas.VIDEO_METADATA_HISTORY)


def distinct_videos_by_period_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store the bitmaps of the curated table and count the distinct videos of every week and month from them."""
    use_utc(spark)
    layout = Layout(new_run_dir(spark, "video-bitmaps"))
    _write_bitmaps(spark, layout, read_table(spark, folder, "curated_stats"))
    return video_counts.distinct_videos_by_period(read_video_bitmaps(spark, layout))


def video_metadata_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the metadata history of the raw log to a fresh table and return its rows."""
    use_utc(spark)
    layout = Layout(new_run_dir(spark, "video-history"))
    return build_metadata_history(spark, layout, read_table(spark, folder, "raw_stats_log"))
