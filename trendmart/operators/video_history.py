"""Every version of a video's title, channel and category, with the time it was valid.

Curated statistics keep only the latest row per day.  The raw log has every
snapshot; a version is an unbroken series of snapshots with equal values.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions import normalize_region, sql
from trendmart.operators.curate import ingestion_instant
from trendmart.operators.normalize import API_SOURCE

VALUES = ("title", "channel_title", "category_id")


def video_metadata_history(raw: DataFrame) -> DataFrame:
    """One row per version: video, region, ``valid_from``, ``valid_to`` (null for the last) and its values.

    Rows of one instant count once, the greatest source file winning, so
    re-appended copies collapse before the shuffle.
    """
    snapshots = (
        raw.where((F.col("source") == API_SOURCE) & (F.col("video_id") != ""))
        .select("video_id", normalize_region(F.col("region")).alias("region"), ingestion_instant().alias("valid_from"),
                F.struct("_source_file", *VALUES).alias("_row"))
        .where(F.col("valid_from").isNotNull())
        .groupBy("video_id", "region", "valid_from").agg(F.max("_row").alias("_row"))
    )
    in_time = Window.partitionBy("video_id", "region").orderBy("valid_from")
    values = F.struct(*[F.col(f"_row.{name}").alias(name) for name in VALUES])
    compared = snapshots.select("video_id", "region", "valid_from", values.alias("_values"))
    starts = compared.withColumn("_before", F.lag("_values").over(in_time)).where(~F.col("_values").eqNullSafe(F.col("_before")))
    return starts.withColumn("valid_to", F.lead("valid_from").over(in_time)).select(
        "video_id", "region", "valid_from", "valid_to", "_values.*")


def metadata_at(history: DataFrame, moments: DataFrame) -> DataFrame:
    """The rows of ``moments`` (``video_id``, ``region``, ``at`` and others) with the version valid then, or nulls."""
    known = history.withColumnsRenamed({"video_id": "_video", "region": "_region"})
    valid = (
        (moments["video_id"] == known["_video"]) & (moments["region"] == known["_region"])
        & (moments["at"] >= known["valid_from"]) & (known["valid_to"].isNull() | (moments["at"] < known["valid_to"]))
    )
    return moments.join(known, valid, "left").drop("_video", "_region")


# Reference SQL (DuckDB) of the history.
VIDEO_METADATA_HISTORY_SQL = f"""
    WITH s AS (
      SELECT video_id, {sql.normalize_region('region')} AS region, {sql.instant('_ingestion_timestamp')} AS t, title,
             channel_title, category_id, _source_file
      FROM raw_stats_log WHERE source = '{API_SOURCE}' AND video_id <> ''),
    o AS (
      SELECT *, row_number() OVER (PARTITION BY video_id, region, t
               ORDER BY _source_file DESC NULLS LAST, title DESC NULLS LAST, channel_title DESC NULLS LAST,
                        category_id DESC NULLS LAST) AS n
      FROM s WHERE t IS NOT NULL),
    c AS (SELECT *, row(title, channel_title, category_id) AS v FROM o WHERE n = 1),
    b AS (SELECT *, lag(v) OVER w AS p, row_number() OVER w AS i FROM c WINDOW w AS (PARTITION BY video_id, region ORDER BY t)),
    k AS (SELECT * FROM b WHERE i = 1 OR v IS DISTINCT FROM p)
    SELECT video_id, region, timezone('UTC', t) AS valid_from,
           timezone('UTC', lead(t) OVER (PARTITION BY video_id, region ORDER BY t)) AS valid_to, title, channel_title, category_id
    FROM k"""
