"""Declared schemas of every table the pipeline reads or writes.

Nothing is inferred: each reader passes one of these schemas, and each
writer selects the columns in the order given here.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, DT, TS, B = StringType(), LongType(), DoubleType(), DateType(), TimestampType(), BooleanType()

# Fetched API responses, one row per request of the hourly run.
API_FETCHES = _schema(
    ("response_id", L), ("run_ts", TS), ("region", S), ("dataset", S), ("body", S), ("error", S)
)

# Files of the staging area: relative path, landing time and text content.
STAGED_DOCS = _schema(("path", S), ("landed_ts", TS), ("body", S))

SEED_CELLS = (
    "video_id", "trending_date", "title", "channel_title", "category_id", "publish_time", "tags",
    "views", "likes", "dislikes", "comment_count", "thumbnail_link", "comments_disabled",
    "ratings_disabled", "video_error_or_removed", "description",
)
# Cells of the historical CSV seed, one row per data line of a file.
SEED_ROWS = _schema(("source_file", S), ("row_no", L), *[(c, S) for c in SEED_CELLS])

RAW_STATISTICS = _schema(
    ("video_id", S), ("title", S), ("channel_title", S), ("category_id", S), ("publish_time", S),
    ("trending_date_raw", S), ("tags", S), ("views", L), ("likes", L), ("dislikes", L),
    ("comment_count", L), ("description", S), ("region", S), ("source", S),
    ("_ingestion_timestamp", S), ("_source_file", S),
)

RAW_REFERENCE_DATA = _schema(
    ("id", S), ("title", S), ("region", S), ("source", S), ("_ingestion_timestamp", S), ("_source_file", S)
)

CURATED_STATISTICS = _schema(
    ("video_id", S), ("title", S), ("channel_title", S), ("category_id", S), ("publish_time", S),
    ("region", S), ("source", S), ("trending_date_parsed", DT), ("tags", S), ("views", L),
    ("likes", L), ("dislikes", L), ("comment_count", L), ("description", S), ("like_ratio", D),
    ("engagement_rate", D), ("_ingestion_timestamp", S), ("_source_file", S),
)

CURATED_REFERENCE_DATA = _schema(
    ("id", S), ("category_name", S), ("region", S), ("_ingestion_timestamp", S), ("_source_file", S)
)

TRENDING_ANALYTICS = _schema(
    ("region", S), ("trending_date_parsed", DT), ("total_videos", L), ("total_views", L),
    ("total_likes", L), ("total_comments", L), ("avg_engagement_rate", D), ("avg_like_ratio", D),
)

CATEGORY_ANALYTICS = _schema(
    ("region", S), ("trending_date_parsed", DT), ("category_id", S), ("category_name", S),
    ("total_videos", L), ("total_views", L), ("view_share_pct", D),
)

CHANNEL_ANALYTICS = _schema(
    ("channel_title", S), ("region", S), ("total_videos", L), ("total_views", L),
    ("avg_engagement_rate", D), ("categories", S), ("rank_in_region", L),
)

# Partial results that the marts are kept up to date from.
CATEGORY_DAYS = _schema(
    ("region", S), ("category_id", S), ("total_videos", L), ("total_views", L), ("trending_date_parsed", DT)
)
EXACT = DecimalType(38, 18)
CHANNEL_VIDEOS = _schema(
    ("region", S), ("channel_title", S), ("category_id", S), ("video_id", S), ("views", L), ("rate", EXACT),
    ("trending_date_parsed", DT),
)
CHANNEL_TOTALS = _schema(
    ("region", S), ("channel_title", S), ("category_id", S), ("days", L), ("views", L), ("rates", EXACT), ("videos", L)
)
SEEN_PARTS = _schema(("part", S), ("version", S))

# Every video's number, and per region and day the set of its videos' numbers.
VIDEO_NUMBERS = _schema(("video_id", S), ("number", L))
VIDEO_BITMAPS = _schema(("region", S), ("bucket", L), ("videos", BinaryType()), ("trending_date_parsed", DT))

VIDEO_METADATA_HISTORY = _schema(
    ("video_id", S), ("region", S), ("valid_from", TS), ("valid_to", TS), ("title", S), ("channel_title", S), ("category_id", S)
)

# What the watch over silent regions remembers of each region.
REGION_SILENCE = _schema(
    ("region", S), ("since", TS), ("run_ts", TS), ("trending_ok", B), ("categories_ok", B), ("clock", TS)
)

TAG_ANALYTICS = _schema(
    ("region", S), ("tag", S), ("total_videos", L), ("total_views", L), ("avg_engagement_rate", D)
)

STATISTICS_KEY = ("video_id", "region", "trending_date_parsed")
REFERENCE_KEY = ("id", "region")

TABLES = {
    "api_fetches": API_FETCHES,
    "fetch_log": API_FETCHES,
    "staged_docs": STAGED_DOCS,
    "seed_rows": SEED_ROWS,
    "seed_files": _schema(("path", S), ("content", BinaryType())),
    "raw_stats_log": RAW_STATISTICS,
    "raw_category_log": RAW_REFERENCE_DATA,
    "curated_stats": CURATED_STATISTICS,
}

