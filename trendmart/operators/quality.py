"""Data-quality checks and the two check suites.

Each check is an aggregate over one table; the suites fuse every check of a
table into one aggregate, so each table is scanned once, and turn the
result into one row per check.
"""

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.functions import parse_instant

DEFAULT_AS_OF = _dt.datetime(2024, 4, 1, tzinfo=_dt.timezone.utc)
VIEWS_MIN, VIEWS_MAX = 0, 50_000_000_000
NULL_PCT_THRESHOLD = 5.0
MIN_CURATED_ROWS = 10
WARN_HOURS, ERROR_HOURS = 24.0, 48.0


def _instant(value: _dt.datetime) -> Column:
    return F.to_timestamp(F.lit(value.astimezone(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows where it is null, and whether there are none."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows")) for c in columns])
    return counts.select(F.inline(rows)).withColumn("passed", F.col("null_rows") == 0)


def check_null_percentage(df: DataFrame, columns: Sequence[str], threshold: float = NULL_PCT_THRESHOLD) -> DataFrame:
    """Per column: total rows, null rows, null percentage, and pass unless strictly above the threshold."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_total").cast("bigint").alias("total_rows"),
                 F.col(c).cast("bigint").alias("null_rows"))
        for c in columns
    ])
    exploded = counts.select(F.inline(rows))
    pct = F.when(F.col("total_rows") != 0, F.col("null_rows") * 100.0 / F.col("total_rows"))
    return exploded.withColumn("null_percentage", pct.cast("double")).withColumn(
        "passed", F.coalesce(F.col("null_percentage") <= threshold, F.lit(True))
    )


def check_row_count(df: DataFrame, min_value: int = MIN_CURATED_ROWS, max_value: int | None = None) -> DataFrame:
    """The row count and whether it lies within the inclusive bounds."""
    n = F.count(F.lit(1)).cast("bigint")
    ok = n >= min_value
    if max_value is not None:
        ok = ok & (n <= max_value)
    return df.agg(n.alias("n"), ok.alias("passed"))


def _outside(c: Column, min_value, max_value) -> Column:
    if min_value is None and max_value is None:
        raise ValueError("a range check needs at least one bound")
    out = F.lit(False)
    if min_value is not None:
        out = out | (c < min_value)
    if max_value is not None:
        out = out | (c > max_value)
    return c.isNotNull() & out


def check_value_range(
    df: DataFrame, column: str = "views", min_value=VIEWS_MIN, max_value=VIEWS_MAX,
    keys: Sequence[str] = ("video_id", "region", "trending_date_parsed"),
) -> DataFrame:
    """Rows whose non-null value lies outside the inclusive bounds; the check passes when none is returned."""
    return df.where(_outside(F.col(column), min_value, max_value)).select(*keys, column)


def check_freshness(raw: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, column: str = "_ingestion_timestamp") -> DataFrame:
    """Latest ingestion instant, its age in hours at ``as_of``, and pass, warn or error."""
    latest = raw.agg(F.max(parse_instant(F.col(column))).alias("latest"))
    age = (F.unix_micros(_instant(as_of)) - F.unix_micros(F.col("latest"))) / F.lit(3_600_000_000.0)
    status = (
        F.when(F.col("latest").isNull() | (F.col("age_hours") > ERROR_HOURS), F.lit("error"))
        .when(F.col("age_hours") > WARN_HOURS, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return latest.withColumn("age_hours", age.cast("double")).withColumn("status", status)


def _no_nulls(c: str) -> Column:
    return F.count_if(F.col(c).isNull()) == 0


def _null_pct_ok(c: str) -> Column:
    total = F.count(F.lit(1))
    pct = F.when(total != 0, F.count_if(F.col(c).isNull()) * 100.0 / total)
    return F.coalesce(pct <= NULL_PCT_THRESHOLD, F.lit(True))


def _suite_tables(raw, curated, reference, trending, categories, channels, declared: bool, as_of):
    """Per table: a list of (check name, aggregate status column) pairs."""
    as_status = lambda ok: F.when(ok, F.lit("pass")).otherwise(F.lit("error"))
    if declared:
        latest = F.max(parse_instant(F.col("_ingestion_timestamp")))
        age = (F.unix_micros(_instant(as_of)) - F.unix_micros(latest)) / F.lit(3_600_000_000.0)
        freshness = (
            F.when(latest.isNull() | (age > ERROR_HOURS), F.lit("error"))
            .when(age > WARN_HOURS, F.lit("warn")).otherwise(F.lit("pass"))
        )
    else:
        freshness = as_status(F.max(parse_instant(F.col("_ingestion_timestamp"))).isNotNull())
    plan = [
        (raw, [("raw_freshness", freshness)]),
        (curated, [
            ("curated_min_rows", as_status(F.count(F.lit(1)) >= MIN_CURATED_ROWS)),
            ("curated_video_id", as_status(_no_nulls("video_id"))),
            ("curated_title_null_pct", as_status(_null_pct_ok("title"))),
            ("curated_channel_title_null_pct", as_status(_null_pct_ok("channel_title"))),
            ("curated_region", as_status(_no_nulls("region"))),
            ("curated_trending_date", as_status(_no_nulls("trending_date_parsed"))),
            ("curated_views_range", as_status(F.count_if(_outside(F.col("views"), VIEWS_MIN, VIEWS_MAX)) == 0)),
        ]),
        (reference, [
            ("reference_id", as_status(_no_nulls("id"))),
            ("reference_region", as_status(_no_nulls("region"))),
        ]),
        (trending, [
            ("trending_region", as_status(_no_nulls("region"))),
            ("trending_date", as_status(_no_nulls("trending_date_parsed"))),
        ]),
        (channels, [
            ("channel_title", as_status(_no_nulls("channel_title"))),
            ("channel_rank", as_status(_no_nulls("rank_in_region"))),
        ] + ([("channel_region", as_status(_no_nulls("region")))] if declared else [])),
        (categories, [("category_name", as_status(_no_nulls("category_name")))]
         + ([("category_region", as_status(_no_nulls("region")))] if declared else [])),
    ]
    return plan


def quality_checks(raw, curated, reference, trending, categories, channels,
                   declared: bool = False, as_of: _dt.datetime = DEFAULT_AS_OF) -> list[DataFrame]:
    """One DataFrame per checked table, each with rows ``(check_name, status)``."""
    per_table = []
    for table, checks in _suite_tables(raw, curated, reference, trending, categories, channels, declared, as_of):
        fused = table.agg(*[status.alias(f"c{i}") for i, (_, status) in enumerate(checks)])
        rows = F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").alias("status"))
            for i, (name, _) in enumerate(checks)
        ])
        per_table.append(fused.select(F.inline(rows)))
    return per_table


def run_quality_checks(raw, curated, reference, trending, categories, channels) -> DataFrame:
    """The executed suite: fifteen checks, one pass flag each."""
    parts = quality_checks(raw, curated, reference, trending, categories, channels)
    suite = parts[0]
    for part in parts[1:]:
        suite = suite.unionByName(part)
    return suite.select("check_name", (F.col("status") == "pass").alias("passed"))


def run_declared_quality_checks(raw, curated, reference, trending, categories, channels,
                                as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The declared suite: seventeen checks with freshness limits; a warning passes."""
    parts = quality_checks(raw, curated, reference, trending, categories, channels, declared=True, as_of=as_of)
    suite = parts[0]
    for part in parts[1:]:
        suite = suite.unionByName(part)
    return suite.select("check_name", "status", (F.col("status") != "error").alias("passed"))


def summarize_report(report_rows: list[dict]) -> dict:
    """Passed over total for an evaluated report; the run fails on any failed check."""
    total = len(report_rows)
    passed = sum(1 for r in report_rows if r["passed"])
    return {"passed": passed, "total": total, "failed": passed != total}


def _quality_sql():
    from trendmart.functions import sql
    from trendmart.operators.curate import CURATED_REFERENCE_DATA_SQL as R
    from trendmart.operators.marts import CATEGORY_ANALYTICS_SQL as C
    from trendmart.operators.marts import CHANNEL_ANALYTICS_SQL as H
    from trendmart.operators.marts import TRENDING_ANALYTICS_SQL as T
    latest = f"max({sql.instant('_ingestion_timestamp')})"
    as_of = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"
    age = f"(epoch_us({as_of}) - epoch_us({latest})) / 3600000000.0"
    pct_ok = lambda c: f"coalesce(count(*) FILTER (WHERE {c} IS NULL) * 100.0 / nullif(count(*), 0) <= 5, true)"
    no_null = lambda c: f"count(*) FILTER (WHERE {c} IS NULL) = 0"
    executed = f"""
        SELECT 'raw_freshness' AS check_name, {latest} IS NOT NULL AS passed FROM raw_stats_log
        UNION ALL SELECT 'curated_min_rows', count(*) >= 10 FROM curated_stats
        UNION ALL SELECT 'curated_video_id', {no_null('video_id')} FROM curated_stats
        UNION ALL SELECT 'curated_title_null_pct', {pct_ok('title')} FROM curated_stats
        UNION ALL SELECT 'curated_channel_title_null_pct', {pct_ok('channel_title')} FROM curated_stats
        UNION ALL SELECT 'curated_region', {no_null('region')} FROM curated_stats
        UNION ALL SELECT 'curated_trending_date', {no_null('trending_date_parsed')} FROM curated_stats
        UNION ALL SELECT 'curated_views_range',
            count(*) FILTER (WHERE views < 0 OR views > 50000000000) = 0 FROM curated_stats
        UNION ALL SELECT 'reference_id', {no_null('id')} FROM ({R})
        UNION ALL SELECT 'reference_region', {no_null('region')} FROM ({R})
        UNION ALL SELECT 'trending_region', {no_null('region')} FROM ({T})
        UNION ALL SELECT 'trending_date', {no_null('trending_date_parsed')} FROM ({T})
        UNION ALL SELECT 'channel_title', {no_null('channel_title')} FROM ({H})
        UNION ALL SELECT 'channel_rank', {no_null('rank_in_region')} FROM ({H})
        UNION ALL SELECT 'category_name', {no_null('category_name')} FROM ({C})"""
    freshness = (f"CASE WHEN {latest} IS NULL OR {age} > 48 THEN 'error' WHEN {age} > 24 THEN 'warn' "
                 f"ELSE 'pass' END")
    declared = f"""
        WITH e AS ({executed}
            UNION ALL SELECT 'channel_region', {no_null('region')} FROM ({H})
            UNION ALL SELECT 'category_region', {no_null('region')} FROM ({C})),
        s AS (SELECT check_name, CASE WHEN passed THEN 'pass' ELSE 'error' END AS status FROM e
              WHERE check_name <> 'raw_freshness'
              UNION ALL SELECT 'raw_freshness', {freshness} FROM raw_stats_log)
        SELECT check_name, status, status <> 'error' AS passed FROM s"""
    return {
        "check_not_null": """
            SELECT *, null_rows = 0 AS passed FROM (
            SELECT 'video_id' AS column_name, count(*) FILTER (WHERE video_id IS NULL) AS null_rows FROM curated_stats
            UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM curated_stats
            UNION ALL SELECT 'trending_date_parsed', count(*) FILTER (WHERE trending_date_parsed IS NULL)
            FROM curated_stats)""",
        "check_null_percentage": """
            SELECT *, CASE WHEN total_rows <> 0 THEN null_rows * 100.0 / total_rows END AS null_percentage,
                   coalesce(CASE WHEN total_rows <> 0 THEN null_rows * 100.0 / total_rows END <= 5, true) AS passed
            FROM (SELECT 'title' AS column_name, count(*) AS total_rows,
                         count(*) FILTER (WHERE title IS NULL) AS null_rows FROM curated_stats
                  UNION ALL SELECT 'channel_title', count(*), count(*) FILTER (WHERE channel_title IS NULL)
                  FROM curated_stats)""",
        "check_row_count": "SELECT count(*) AS n, count(*) >= 10 AS passed FROM curated_stats",
        "check_value_range": """
            SELECT video_id, region, trending_date_parsed, views FROM curated_stats
            WHERE views IS NOT NULL AND (views < 0 OR views > 50000000000)""",
        "check_freshness": f"""
            SELECT timezone('UTC', {latest}) AS latest, {age} AS age_hours, {freshness} AS status
            FROM raw_stats_log""",
        "run_quality_checks": executed,
        "run_declared_quality_checks": declared,
    }


# Reference SQL (DuckDB) of each check and of the two suites.
QUALITY_SQL = _quality_sql()


def seed_file_quality(seed_rows: DataFrame) -> DataFrame:
    """Per historical CSV file: rows, rows curation drops, and counters lost to coercion.

    ``bad_video_id`` counts rows with no usable id and ``bad_trending_date``
    rows whose ``yy.dd.MM`` date doesn't parse; ``null_counters`` counts
    counter cells that hold text but coerce to null (``12.5``, ``abc``).
    Files are grouped by their decoded path; partial aggregation keeps a
    very large file from landing in one task whole.
    """
    from trendmart.functions import coerce_count, decode_path, null_tokens_to_null
    from trendmart.functions import parse_seed_trending_date, region_from_path

    video = null_tokens_to_null(F.col("video_id"))
    counters = ("views", "likes", "dislikes", "comment_count")
    lost = sum(
        (F.when(null_tokens_to_null(F.col(c)).isNotNull() & coerce_count(null_tokens_to_null(F.col(c))).isNull(), 1)
         .otherwise(0) for c in counters),
        F.lit(0),
    )
    rows = seed_rows.select(
        decode_path(F.col("source_file")).alias("source_file"),
        (video.isNull()).alias("_bad_id"),
        parse_seed_trending_date(null_tokens_to_null(F.col("trending_date"))).isNull().alias("_bad_date"),
        lost.alias("_lost"),
    )
    per_file = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if("_bad_id").cast("bigint").alias("bad_video_id"),
        F.count_if("_bad_date").cast("bigint").alias("bad_trending_date"),
        F.sum("_lost").cast("bigint").alias("null_counters"),
    )
    return per_file.select("source_file", region_from_path(F.col("source_file")).alias("region"),
                           "rows", "bad_video_id", "bad_trending_date", "null_counters")


def _seed_file_quality_sql():
    from trendmart.functions import sql
    from trendmart.functions.text import NULL_TOKENS
    tokens = ", ".join(f"'{t}'" for t in NULL_TOKENS if t)
    cell = lambda c: f"(CASE WHEN {c} IS NULL OR {c} = '' OR {c} IN ({tokens}) THEN NULL ELSE {c} END)"
    lost = " + ".join(
        f"(CASE WHEN {cell(c)} IS NOT NULL AND {sql.coerce_count(cell(c))} IS NULL THEN 1 ELSE 0 END)"
        for c in ("views", "likes", "dislikes", "comment_count"))
    path = "url_decode(replace(source_file, '+', '%2B'))"
    return f"""
        SELECT source_file,
               CASE WHEN regexp_matches('/' || source_file, '/region=')
                    THEN regexp_extract('/' || source_file, '/region=([^/]*)', 1) ELSE 'unknown' END AS region,
               count(*) AS rows, count(*) FILTER (WHERE bad_id) AS bad_video_id,
               count(*) FILTER (WHERE bad_date) AS bad_trending_date, CAST(sum(lost) AS BIGINT) AS null_counters
        FROM (SELECT {path} AS source_file, {cell('video_id')} IS NULL AS bad_id,
                     {sql.seed_date(cell('trending_date'))} IS NULL AS bad_date, {lost} AS lost FROM seed_rows)
        GROUP BY source_file"""


# Reference SQL (DuckDB) of the seed file report.
SEED_FILE_QUALITY_SQL = _seed_file_quality_sql()
