"""Curation of raw statistics and categories.

Cleaning is a narrow projection and filter.  Deduplication keeps the latest
row per key with ``row_number() == 1``, which Spark plans as a partial
per-partition group limit before the shuffle and a final one after it, so
even a key with a huge number of copies sends at most one row per map task
across the network.  The upsert replaces matching keys and keeps the rest.
"""

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart import schemas
from trendmart.functions import (
    EPOCH,
    engagement_rate,
    like_ratio,
    normalize_region,
    parse_instant,
    parse_trending_date,
    utc_format,
    zero_fill,
)
from trendmart.session import new_run_dir
from trendmart.sources.tables import conform


def ingestion_instant() -> Column:
    """The row's ``_ingestion_timestamp`` read as an instant."""
    return parse_instant(F.col("_ingestion_timestamp"))


def high_watermark(curated: DataFrame) -> DataFrame:
    """One row: the latest ingestion instant in curated, or the epoch when there is none."""
    return curated.agg(F.coalesce(F.max(ingestion_instant()), _instant_literal(EPOCH)).alias("watermark"))


def watermark_value(curated: DataFrame) -> _dt.datetime:
    """The high-water mark as an aware UTC datetime (one small aggregate)."""
    row = curated.agg(
        utc_format(F.max(ingestion_instant()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("w")
    ).first()
    if row is None or row["w"] is None:
        return EPOCH
    return _dt.datetime.fromisoformat(row["w"]).replace(tzinfo=_dt.timezone.utc)


def _instant_literal(value: _dt.datetime) -> Column:
    text = value.astimezone(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.to_timestamp(F.lit(text))


def filter_after_watermark(raw: DataFrame, watermark: _dt.datetime = EPOCH) -> DataFrame:
    """Rows ingested strictly after the watermark; unparseable times are dropped.

    A coarse text bound (the day before the mark) is added in front of the
    exact instant test: it can be pushed down to the Parquet scan, while the
    instant comparison, which parses text, cannot.
    """
    kept = raw
    if watermark > EPOCH:
        bound = (watermark.astimezone(_dt.timezone.utc) - _dt.timedelta(days=1)).strftime("%Y-%m-%d")
        kept = kept.where(F.col("_ingestion_timestamp") >= F.lit(bound))
    return kept.where(ingestion_instant() > _instant_literal(watermark))


def clean_raw_statistics(raw: DataFrame, watermark: _dt.datetime = EPOCH) -> DataFrame:
    """Raw statistics rows ready for curation, one per kept row (repeats stay).

    Drops rows at or before the watermark, with a null or empty video id, or
    with no parseable trending date; normalizes region, zero-fills counters
    and derives the like ratio and engagement rate.
    """
    kept = filter_after_watermark(raw, watermark).where(
        F.col("video_id").isNotNull() & (F.col("video_id") != "")
    )
    day = parse_trending_date(F.col("trending_date_raw"), F.col("source"))
    views, likes, comments = (zero_fill(F.col(c)) for c in ("views", "likes", "comment_count"))
    cleaned = (
        kept.withColumn("trending_date_parsed", day)
        .where(F.col("trending_date_parsed").isNotNull())
        .withColumn("region", normalize_region(F.col("region")))
        .withColumn("views", views)
        .withColumn("likes", likes)
        .withColumn("comment_count", comments)
        .withColumn("like_ratio", like_ratio(F.col("likes"), F.col("views")))
        .withColumn("engagement_rate", engagement_rate(F.col("likes"), F.col("comment_count"), F.col("views")))
    )
    return conform(cleaned, schemas.CURATED_STATISTICS)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``; columns are kept as they are."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


# Rows still tied after instant, source file and views are ordered by their
# remaining columns, so the winner is the same on every run.
STATISTICS_TIE_BREAK = (
    "title", "channel_title", "category_id", "publish_time", "source", "tags", "likes", "dislikes",
    "comment_count", "description",
)


def statistics_order() -> list[Column]:
    """Latest ingestion first, then the greatest source file, then the greatest views."""
    return [
        ingestion_instant().desc_nulls_last(),
        F.col("_source_file").desc_nulls_last(),
        F.col("views").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in STATISTICS_TIE_BREAK],
    ]


def reference_order() -> list[Column]:
    """Latest ingestion first, then the greatest source file."""
    return [ingestion_instant().desc_nulls_last(), F.col("_source_file").desc_nulls_last(),
            F.col("title").desc_nulls_last()]


def dedup_latest_statistics(cleaned: DataFrame) -> DataFrame:
    """Latest cleaned snapshot per video, region and trending day.

    Ties on the ingestion instant go to the greatest source file, then the
    greatest views.
    """
    return latest_per_key(cleaned, schemas.STATISTICS_KEY, statistics_order())


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str] = schemas.STATISTICS_KEY,
                  day: str | None = "trending_date_parsed") -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    A batch row replaces the matching target row in every column, whatever
    their timestamps; nothing is deleted.

    With ``day`` (a key column holding a date), target rows of days the
    batch doesn't touch pass straight through: the batch's distinct days are
    broadcast (at most one row per calendar day) and only the touched days
    are shuffled for the key anti-join, not the whole target.
    """
    columns = target.columns
    if day is None:
        return target.join(batch.select(*keys), list(keys), "left_anti").select(*columns).unionByName(batch)
    batch_keys = batch.select(*keys)
    days = F.broadcast(batch_keys.select(day).distinct())
    untouched = target.join(days, day, "left_anti").select(*columns)
    touched = target.join(days, day, "left_semi")
    kept = touched.join(batch_keys, list(keys), "left_anti").select(*columns)
    return untouched.unionByName(kept).unionByName(batch)


def curated_statistics_batch(raw: DataFrame, watermark: _dt.datetime = EPOCH) -> DataFrame:
    """The deduplicated batch of raw rows newer than the watermark."""
    return dedup_latest_statistics(clean_raw_statistics(raw, watermark))


def build_curated_statistics(curated: DataFrame, raw: DataFrame) -> DataFrame:
    """The new curated statistics table after one incremental build.

    The watermark is the curated high-water mark; only raw rows after it
    form the batch, which is then upserted by key.
    """
    batch = curated_statistics_batch(raw, watermark_value(curated))
    # The upsert uses the batch three times, so it is computed once and written.
    folder = new_run_dir(raw.sparkSession, "curated-batch")
    batch.write.parquet(folder)
    batch = raw.sparkSession.read.schema(batch.schema).parquet(folder)
    return upsert_by_key(conform(curated, schemas.CURATED_STATISTICS), batch)


def build_curated_reference_data(raw_categories: DataFrame, normalize_regions: bool = False) -> DataFrame:
    """Latest title per category id and region over all raw category history.

    By default region is taken exactly as written.  With
    ``normalize_regions`` it is first normalized as curated statistics are,
    so upper-case seed categories match statistics regions.
    """
    rows = raw_categories.where(F.col("id").isNotNull())
    if normalize_regions:
        rows = rows.withColumn("region", normalize_region(F.col("region")))
    latest = latest_per_key(rows, schemas.REFERENCE_KEY, reference_order())
    return conform(latest.withColumnRenamed("title", "category_name"), schemas.CURATED_REFERENCE_DATA)


def _clean_sql(watermark: str) -> str:
    from trendmart.functions import sql
    views, likes, comments = "coalesce(views, 0)", "coalesce(likes, 0)", "coalesce(comment_count, 0)"
    return f"""
    SELECT video_id, title, channel_title, category_id, publish_time,
           {sql.normalize_region('region')} AS region, source,
           {sql.trending_date('trending_date_raw', 'source')} AS trending_date_parsed,
           tags, {views} AS views, {likes} AS likes, dislikes, {comments} AS comment_count, description,
           {sql.ratio(likes, views)} AS like_ratio,
           {sql.ratio(f"{likes} + {comments}", views)} AS engagement_rate,
           _ingestion_timestamp, _source_file
    FROM raw_stats_log
    WHERE {sql.instant('_ingestion_timestamp')} > {watermark}
      AND video_id IS NOT NULL AND video_id <> ''
      AND {sql.trending_date('trending_date_raw', 'source')} IS NOT NULL"""


def _latest_sql(source: str, keys: str, order: str) -> str:
    return f"""
    SELECT * EXCLUDE (_rank) FROM (
      SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _rank FROM ({source})
    ) WHERE _rank = 1"""


def _statistics_order() -> str:
    from trendmart.functions import sql
    tail = "".join(f", {c} DESC NULLS LAST" for c in STATISTICS_TIE_BREAK)
    return f"{sql.instant('_ingestion_timestamp')} DESC NULLS LAST, _source_file DESC NULLS LAST, views DESC NULLS LAST{tail}"


def _reference_sql(normalize: bool) -> str:
    from trendmart.functions import sql
    region = sql.normalize_region("region") if normalize else "region"
    rows = f"SELECT id, title, {region} AS region, _ingestion_timestamp, _source_file FROM raw_category_log WHERE id IS NOT NULL"
    order = f"{sql.instant('_ingestion_timestamp')} DESC NULLS LAST, _source_file DESC NULLS LAST, title DESC NULLS LAST"
    latest = _latest_sql(rows, "id, region", order)
    return f"SELECT id, title AS category_name, region, _ingestion_timestamp, _source_file FROM ({latest})"


def _build_curated_sql() -> str:
    from trendmart.functions import sql
    mark = f"(SELECT coalesce(max({sql.instant('_ingestion_timestamp')}), {sql.EPOCH}) FROM curated_stats)"
    batch = _latest_sql(_clean_sql(mark), "video_id, region, trending_date_parsed", _statistics_order())
    return f"""
    WITH batch AS ({batch})
    SELECT t.* FROM curated_stats t
    WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.video_id = t.video_id AND b.region = t.region
                      AND b.trending_date_parsed = t.trending_date_parsed)
    UNION ALL SELECT * FROM batch"""


def _high_watermark_sql() -> str:
    from trendmart.functions import sql
    mark = f"coalesce(max({sql.instant('_ingestion_timestamp')}), {sql.EPOCH})"
    return f"SELECT timezone('UTC', {mark}) AS watermark FROM curated_stats"


# Reference SQL (DuckDB, over views named like the input tables).
CLEAN_RAW_STATISTICS_SQL = _clean_sql("TIMESTAMPTZ '1970-01-01 00:00:00+00'")
DEDUP_LATEST_STATISTICS_SQL = _latest_sql(CLEAN_RAW_STATISTICS_SQL, "video_id, region, trending_date_parsed",
                                          _statistics_order())
BUILD_CURATED_STATISTICS_SQL = _build_curated_sql()
HIGH_WATERMARK_SQL = _high_watermark_sql()
CURATED_REFERENCE_DATA_SQL = _reference_sql(normalize=False)
CURATED_REFERENCE_DATA_NORMALIZED_SQL = _reference_sql(normalize=True)


def category_name_history(raw_categories: DataFrame) -> DataFrame:
    """Per category id, region and title: the first and last ingestion that carried the title, and how often.

    Shows renamed and localized categories over time.  Ids and regions are
    taken as written; rows with a null id are left out.  Re-appended copies
    collapse in the partial aggregate before the shuffle.
    """
    rows = raw_categories.where(F.col("id").isNotNull()).withColumn("_at", ingestion_instant())
    return rows.groupBy("id", "region", "title").agg(
        F.min("_at").alias("first_seen"), F.max("_at").alias("last_seen"),
        F.count(F.lit(1)).cast("bigint").alias("loads"),
    )


def _category_name_history_sql() -> str:
    from trendmart.functions import sql
    at = sql.instant("_ingestion_timestamp")
    return f"""
    SELECT id, region, title, timezone('UTC', min({at})) AS first_seen, timezone('UTC', max({at})) AS last_seen,
           count(*) AS loads
    FROM raw_category_log WHERE id IS NOT NULL GROUP BY id, region, title"""


# Reference SQL (DuckDB) of the category name history.
CATEGORY_NAME_HISTORY_SQL = _category_name_history_sql()
