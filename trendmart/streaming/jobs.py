"""Streaming replacements for the hourly rescans.

``stream_staging_to_raw`` reads each newly landed statistics file once and
appends its rows to a raw table of its own.  ``stream_upsert_curated`` folds
raw rows into curated statistics, the latest row per key winning.  Both use
``foreachBatch`` with a checkpoint: each micro-batch writes to a location
named by its batch id, or recomputes a keyed latest-wins merge, so a
replayed batch leaves the same result and a restart resumes where it
stopped.
"""

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart import schemas
from trendmart.operators import curate
from trendmart.operators.normalize import normalize_api_statistics
from trendmart.session import use_utc
from trendmart.sources.staging import quarantine_bad_files, relative_to, with_route
from trendmart.sources.tables import (
    by_partition,
    conform,
    finish_replacements,
    overwrite_partitions,
    path_exists,
    read_table_or_empty,
    replace_partitions,
)

CURATED_PARTITION = "trending_date_parsed"
SHARE_ROWS = 100_000  # rows of one day that a task merges at once, about


def read_staging_stream(spark: SparkSession, root: str, max_files_per_batch: int = 1000) -> DataFrame:
    """New ``.json`` files of a staging folder as a stream of ``(path, landed_ts, body)``, oldest first."""
    stream = (
        spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json").option("maxFilesPerTrigger", max_files_per_batch).load(root)
        .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("file_path"),
                F.col("_metadata.file_modification_time").alias("landed_ts"))
    )
    return stream.select(relative_to(F.col("file_path"), root).alias("path"), "landed_ts", "body")


def _processing_time() -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"


def stream_staging_to_raw(spark: SparkSession, docs: DataFrame, raw_path: str, bad_path: str,
                          checkpoint: str, available_now: bool = True):
    """Append the rows of each new statistics file to ``raw_path``; report bad files to ``bad_path``.

    Documents without an envelope time take the time their batch is
    processed.  Each batch lands under ``batch=<id>``, overwritten on
    replay, so no file is lost or loaded twice across restarts.
    """
    use_utc(spark)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        statistics = with_route(batch).where(F.col("route") == "statistics_json").select("path", "landed_ts", "body")
        statistics.persist()
        try:
            rows = normalize_api_statistics(statistics, _processing_time())
            rows.write.mode("overwrite").parquet(f"{raw_path.rstrip('/')}/batch={batch_id}")
            bad = quarantine_bad_files(statistics)
            bad.write.mode("overwrite").parquet(f"{bad_path.rstrip('/')}/batch={batch_id}")
        finally:
            statistics.unpersist()

    writer = docs.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table written by :func:`stream_staging_to_raw`, with its declared columns."""
    return conform(spark.read.parquet(raw_path), schemas.RAW_STATISTICS)


def read_raw_stream(spark: SparkSession, raw_path: str, max_files_per_batch: int = 1000) -> DataFrame:
    """New files of a raw statistics folder as a stream of raw rows, oldest first.

    The folder may be partitioned, as the output of
    :func:`stream_staging_to_raw` is (``batch=<id>``); only the declared
    columns are kept.
    """
    stream = (spark.readStream.schema(schemas.RAW_STATISTICS).option("maxFilesPerTrigger", max_files_per_batch)
              .option("basePath", raw_path).parquet(raw_path))
    return conform(stream, schemas.RAW_STATISTICS)


def initialize_curated(curated: DataFrame, curated_path: str) -> None:
    """Write the starting state of curated statistics, partitioned by trending day.

    Rows of a video repeat its texts in every region, so they lie together and compress well.
    """
    rows = by_partition(curated, [CURATED_PARTITION]).sortWithinPartitions(CURATED_PARTITION, "video_id", "region")
    overwrite_partitions(rows, curated_path, schemas.CURATED_STATISTICS, [CURATED_PARTITION])


def merge_latest(spark: SparkSession, batch: DataFrame, curated_path: str) -> None:
    """Fold one batch of cleaned rows into curated statistics, latest row per key winning.

    Only the trending days present in the batch are read and rewritten.
    The merge keeps the latest row of stored and new rows together, so it
    does not depend on batch order and a replayed batch changes nothing.

    The batch is first shuffled by video, unsorted: its many rows repeat the
    video's texts and compress well.  Its latest rows then meet the stored
    ones by day and share of the day's videos, as they are written.
    """
    arrived = dict(batch.groupBy(CURATED_PARTITION).count().collect())
    if not arrived:
        return
    largest = max(arrived.values())
    latest = curate.dedup_latest_statistics(batch.repartition("video_id"))
    finish_replacements(spark, curated_path, schemas.CURATED_STATISTICS, [CURATED_PARTITION])
    if path_exists(spark, curated_path):
        stored = read_table_or_empty(spark, curated_path, schemas.CURATED_STATISTICS)
        stored = stored.where(F.col(CURATED_PARTITION).isin(list(arrived)))
        largest += max((n for _, n in stored.groupBy(CURATED_PARTITION).count().collect()), default=0)
        latest = stored.unionByName(latest)
    share = F.pmod(F.xxhash64("video_id"), F.lit(math.ceil(largest / SHARE_ROWS)))
    rows = latest.withColumn("_share", share).repartition(CURATED_PARTITION, "_share")
    merged = curate.latest_per_key(rows, [CURATED_PARTITION, "_share", "video_id", "region"], curate.statistics_order())
    replace_partitions(merged, curated_path, schemas.CURATED_STATISTICS, [CURATED_PARTITION], True)


def stream_upsert_curated(spark: SparkSession, raw: DataFrame, curated_path: str, checkpoint: str,
                          available_now: bool = True):
    """Fold a stream of raw statistics rows into the curated table at ``curated_path``.

    Each row is cleaned as in the batch build, with no watermark, so late
    rows are accepted; the curated table itself is the state.
    """
    use_utc(spark)

    def fold(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, curate.clean_raw_statistics(batch), curated_path)

    writer = raw.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
