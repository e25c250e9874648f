"""Upkeep of the raw log: compaction, and an audit of curated statistics against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart import schemas
from trendmart.functions import sql
from trendmart.operators.curate import (
    BUILD_CURATED_STATISTICS_SQL,
    DEDUP_LATEST_STATISTICS_SQL,
    clean_raw_statistics,
    ingestion_instant,
    watermark_value,
)

CONTENT = [name for name in schemas.RAW_STATISTICS.fieldNames() if name != "_ingestion_timestamp"]


def compact_raw_statistics(raw: DataFrame) -> DataFrame:
    """The log without re-appended copies: of rows equal in all but their ingestion time, the latest stays.

    Times are compared as instants.  Unparseable ones come first, and ties go
    to the greatest text.  Nothing is cleaned, so curation gives the same
    result before and after.  Rows are shuffled once, unsorted, and those of a
    video go together: they repeat its long texts, which then compress well in
    the shuffle and in the new log.  Rows without a video id are spread by
    their content.  A hash leads the content, so that sorting rarely compares
    long texts.
    """
    video = F.when(F.col("video_id") != "", F.xxhash64("video_id")).otherwise(F.xxhash64(*CONTENT))
    latest = F.max(F.struct(ingestion_instant().alias("at"), "_ingestion_timestamp"))
    together = raw.withColumn("_video", video).repartition("_video")
    kept = together.groupBy("_video", F.xxhash64(*CONTENT).alias("_hash"), *CONTENT).agg(latest.alias("_latest"))
    return kept.withColumn("_ingestion_timestamp", F.col("_latest._ingestion_timestamp")).select(
        *schemas.RAW_STATISTICS.fieldNames()
    )


def reconcile_curated_with_raw(curated: DataFrame, raw: DataFrame) -> DataFrame:
    """Keys on which curated statistics, after the next incremental build, differ from the whole raw log.

    ``missing`` keys are in the log alone, ``untraced`` ones in curated alone,
    and ``stale`` ones have a later row in the log.  The next build takes every
    key with a row above the high-water mark, so these need no check, and
    neither table is built: each side is one aggregate of times by key.
    """
    keys = list(schemas.STATISTICS_KEY)
    newest = clean_raw_statistics(raw).groupBy(*keys).agg(F.max(ingestion_instant()).alias("raw_time"))
    held = curated.groupBy(*keys).agg(F.max(ingestion_instant()).alias("curated_time"), F.lit(True).alias("_held"))
    mark = F.lit(watermark_value(curated))
    finding = (
        F.when(F.col("_held").isNull(), "missing")
        .when(F.col("raw_time").isNull(), "untraced")
        .when(F.col("curated_time").isNull() | (F.col("raw_time") > F.col("curated_time")), "stale")
    )
    return (
        newest.join(held, keys, "full").where(F.col("raw_time").isNull() | (F.col("raw_time") <= mark))
        .withColumn("finding", finding).where(F.col("finding").isNotNull())
        .select(*keys, "finding", "raw_time", "curated_time")
    )


# Reference SQL (DuckDB, over views named like the input tables).
COMPACT_RAW_STATISTICS_SQL = f"""
    SELECT * EXCLUDE (_rank) FROM (
      SELECT *, row_number() OVER (PARTITION BY {', '.join(CONTENT)} ORDER BY
             {sql.instant('_ingestion_timestamp')} DESC NULLS LAST, _ingestion_timestamp DESC) AS _rank
      FROM raw_stats_log) WHERE _rank = 1"""

RECONCILE_CURATED_WITH_RAW_SQL = f"""
    WITH b AS (SELECT *, {sql.instant('_ingestion_timestamp')} AS at FROM ({BUILD_CURATED_STATISTICS_SQL})),
    f AS (SELECT *, {sql.instant('_ingestion_timestamp')} AS at FROM ({DEDUP_LATEST_STATISTICS_SQL}))
    SELECT video_id, region, trending_date_parsed,
           CASE WHEN b._source_file IS NULL THEN 'missing' WHEN f._source_file IS NULL THEN 'untraced' ELSE 'stale' END AS finding,
           timezone('UTC', f.at) AS raw_time, timezone('UTC', b.at) AS curated_time
    FROM b FULL JOIN f USING (video_id, region, trending_date_parsed)
    WHERE b._source_file IS NULL OR f._source_file IS NULL OR b.at IS NULL OR f.at > b.at"""
