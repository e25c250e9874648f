"""Normalization of staged documents and seed cells into raw rows.

Statistics JSON documents, seed CSV cells and category JSON documents are
flattened to the raw log schemas.  Each document is parsed once into a
VARIANT and its ``items`` exploded, so the work is a narrow,
per-partition projection with no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart import schemas
from trendmart.functions import coerce_count, null_tokens_to_null, region_from_path
from trendmart.functions import decode_path
from trendmart.sources.staging import loadable_documents, variant_field
from trendmart.sources.tables import conform

DEFAULT_RUN_TS = "2024-04-01T00:00:00.000000+00:00"
API_SOURCE = "youtube_api_v3"
SEED_SOURCE = "kaggle_historical"


def _envelope_fields(doc: Column, run_ts: str) -> tuple[Column, Column, Column]:
    """Envelope presence, region (unless null or empty) and timestamp, with their fallbacks.

    A ``_pipeline_metadata`` that is JSON null counts as absent.
    """
    meta = variant_field(doc, "$._pipeline_metadata", "variant")
    present = meta.isNotNull() & ~F.is_variant_null(meta)
    meta_region = variant_field(doc, "$._pipeline_metadata.region", "string")
    region = F.when(meta_region.isNotNull() & (meta_region != ""), meta_region).otherwise(F.col("path_region"))
    ts = F.coalesce(variant_field(doc, "$._pipeline_metadata.ingestion_timestamp", "string"), F.lit(run_ts))
    return present, region, ts


def _items(good: DataFrame, run_ts: str) -> DataFrame:
    """One row per element of each document's ``items`` list, with its envelope fields."""
    doc = F.col("doc")
    present, region, ts = _envelope_fields(doc, run_ts)
    return good.select(
        F.explode(variant_field(doc, "$.items", "array<variant>")).alias("item"),
        present.alias("has_envelope"), region.alias("region"), ts.alias("ts"),
        F.col("decoded_path").alias("_source_file"),
    )


def normalize_api_statistics(docs: DataFrame, run_ts: str = DEFAULT_RUN_TS,
                             routed: DataFrame | None = None) -> DataFrame:
    """One raw statistics row per listed item of every loadable statistics JSON document.

    Each document is parsed once, into a VARIANT, and fields are read from it.
    """
    items = _items(loadable_documents(docs, "statistics_json", routed), run_ts)
    field = lambda path, kind="string": variant_field(F.col("item"), path, kind)
    tags = field("$.snippet.tags", "array<string>")
    rows = items.select(
        field("$.id").alias("video_id"),
        field("$.snippet.title").alias("title"),
        field("$.snippet.channelTitle").alias("channel_title"),
        field("$.snippet.categoryId").alias("category_id"),
        field("$.snippet.publishedAt").alias("publish_time"),
        F.col("ts").alias("trending_date_raw"),
        F.when(F.size(tags) > 0, F.array_join(tags, ",")).alias("tags"),
        coerce_count(field("$.statistics.viewCount")).alias("views"),
        coerce_count(field("$.statistics.likeCount")).alias("likes"),
        F.lit(None).cast("bigint").alias("dislikes"),
        coerce_count(field("$.statistics.commentCount")).alias("comment_count"),
        field("$.snippet.description").alias("description"),
        F.col("region"),
        F.lit(API_SOURCE).alias("source"),
        F.col("ts").alias("_ingestion_timestamp"),
        F.col("_source_file"),
    )
    return conform(rows, schemas.RAW_STATISTICS)


def normalize_seed_statistics(seed_rows: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Seed CSV cells as raw statistics rows, bound by column name.

    Null tokens become null, counters are coerced, other text stays as
    written, and the region comes from the file's path.
    """
    cell = lambda name: null_tokens_to_null(F.col(name))
    source_file = decode_path(F.col("source_file"))
    rows = seed_rows.select(
        cell("video_id").alias("video_id"),
        cell("title").alias("title"),
        cell("channel_title").alias("channel_title"),
        cell("category_id").alias("category_id"),
        cell("publish_time").alias("publish_time"),
        cell("trending_date").alias("trending_date_raw"),
        cell("tags").alias("tags"),
        coerce_count(cell("views")).alias("views"),
        coerce_count(cell("likes")).alias("likes"),
        coerce_count(cell("dislikes")).alias("dislikes"),
        coerce_count(cell("comment_count")).alias("comment_count"),
        cell("description").alias("description"),
        region_from_path(source_file).alias("region"),
        F.lit(SEED_SOURCE).alias("source"),
        F.lit(run_ts).alias("_ingestion_timestamp"),
        source_file.alias("_source_file"),
    )
    return conform(rows, schemas.RAW_STATISTICS)


def normalize_categories(docs: DataFrame, run_ts: str = DEFAULT_RUN_TS,
                         routed: DataFrame | None = None) -> DataFrame:
    """One raw category row per listed item of every loadable category JSON document.

    Documents with an envelope come from the API; seed files have none.
    """
    items = _items(loadable_documents(docs, "categories_json", routed), run_ts)
    source = F.when(F.col("has_envelope"), F.lit(API_SOURCE)).otherwise(F.lit(SEED_SOURCE))
    rows = items.select(
        variant_field(F.col("item"), "$.id", "string").alias("id"),
        variant_field(F.col("item"), "$.snippet.title", "string").alias("title"),
        "region", source.alias("source"), F.col("ts").alias("_ingestion_timestamp"), "_source_file",
    )
    return conform(rows, schemas.RAW_REFERENCE_DATA)


def build_raw_statistics(docs: DataFrame, seed_rows: DataFrame, run_ts: str = DEFAULT_RUN_TS,
                         routed: DataFrame | None = None) -> DataFrame:
    """The raw statistics rows of one load: every statistics document and seed row, as a bag."""
    api = normalize_api_statistics(docs, run_ts, routed)
    return api.unionByName(normalize_seed_statistics(seed_rows, run_ts))


def build_raw_reference_data(docs: DataFrame, run_ts: str = DEFAULT_RUN_TS,
                             routed: DataFrame | None = None) -> DataFrame:
    """The raw category rows of one load, live and seed files alike, as a bag."""
    return normalize_categories(docs, run_ts, routed)


def raw_load_summary(docs: DataFrame, seed_rows: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """One row for a raw load: rows per dataset, files loaded and failed, and the verdict.

    The load fails only when no file of either kind was readable.  Each
    document is parsed once: it gives as many rows as it lists items.
    """
    from trendmart.sources.staging import routed_json_documents

    good = F.col("problem").isNull()
    items = F.coalesce(F.size(variant_field(F.col("doc"), "$.items", "array<variant>")), F.lit(0))
    documents = routed_json_documents(docs).agg(
        F.sum(F.when(good & (F.col("route") == "statistics_json"), items)).alias("statistics_rows"),
        F.sum(F.when(good & (F.col("route") == "categories_json"), items)).alias("category_rows"),
        F.count_if(~good).alias("failed_files"),
        F.count_if(good & (F.col("piece") == 0)).alias("loaded_files"),
    )
    seeds = seed_rows.agg(
        F.count("*").alias("statistics_rows"), F.lit(0).alias("category_rows"),
        F.lit(0).alias("failed_files"), F.count_distinct("source_file").alias("loaded_files"),
    )
    totals = documents.unionByName(seeds).agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in documents.columns
    ])
    return totals.withColumn("load_failed", F.col("loaded_files") == 0)


def _normalize_sql():
    from trendmart.functions import sql
    decoded = "url_decode(replace(path, '+', '%2B'))"
    region_of = lambda p: (f"(CASE WHEN regexp_matches('/' || {p}, '/region=') "
                           f"THEN regexp_extract('/' || {p}, '/region=([^/]*)', 1) ELSE 'unknown' END)")
    route = lambda p: (f"(CASE WHEN starts_with({p}, 'youtube/raw_statistics/') AND ends_with({p}, '.json') "
                       f"THEN 'statistics_json' WHEN starts_with({p}, 'youtube/raw_statistics/') "
                       f"AND ends_with({p}, '.csv') THEN 'statistics_csv' "
                       f"WHEN starts_with({p}, 'youtube/raw_statistics_reference_data/') AND ends_with({p}, '.json') "
                       f"THEN 'categories_json' ELSE 'ignored' END)")
    tokens = ", ".join(f"'{t}'" for t in _null_tokens() if t)
    cell = lambda c: f"(CASE WHEN {c} IS NULL OR {c} = '' OR {c} IN ({tokens}) THEN NULL ELSE {c} END)"
    run_ts = f"'{DEFAULT_RUN_TS}'"
    bad = ("(CASE WHEN NOT coalesce(json_valid(body), false) THEN true "
           "WHEN json_type(body) <> 'OBJECT' THEN true "
           "WHEN coalesce(json_type(body, '$.items'), 'NULL') NOT IN ('NULL', 'ARRAY') THEN true "
           "WHEN json_type(body, '$.items') = 'ARRAY' THEN coalesce(list_bool_or("
           "[json_type(x) NOT IN ('OBJECT', 'NULL') FOR x IN json_extract(body, '$.items[*]')]), false) "
           "ELSE false END)")
    docs = f"SELECT path, {decoded} AS p, body FROM staged_docs"
    good = lambda r: (f"SELECT * FROM (SELECT *, {bad} AS is_bad FROM ({docs}) WHERE {route('p')} = '{r}') "
                      f"WHERE NOT is_bad")
    meta_region = ("CASE WHEN json_type(body, '$._pipeline_metadata') = 'OBJECT' "
                   "AND coalesce(body ->> '$._pipeline_metadata.region', '') <> '' "
                   f"THEN body ->> '$._pipeline_metadata.region' ELSE {region_of('p')} END")
    meta_ts = f"coalesce(body ->> '$._pipeline_metadata.ingestion_timestamp', {run_ts})"
    item = lambda f: f"(item ->> '$.{f}')"
    tags = ("CASE WHEN len(json_extract_string(item, '$.snippet.tags[*]')) > 0 "
            "THEN array_to_string(json_extract_string(item, '$.snippet.tags[*]'), ',') END")
    api = f"""
        SELECT {item('id')} AS video_id, {item('snippet.title')} AS title,
               {item('snippet.channelTitle')} AS channel_title, {item('snippet.categoryId')} AS category_id,
               {item('snippet.publishedAt')} AS publish_time, ts AS trending_date_raw, {tags} AS tags,
               {sql.coerce_count(item('statistics.viewCount'))} AS views,
               {sql.coerce_count(item('statistics.likeCount'))} AS likes, CAST(NULL AS BIGINT) AS dislikes,
               {sql.coerce_count(item('statistics.commentCount'))} AS comment_count,
               {item('snippet.description')} AS description, region, 'youtube_api_v3' AS source,
               ts AS _ingestion_timestamp, p AS _source_file
        FROM (SELECT unnest(json_extract(body, '$.items[*]')) AS item, {meta_region} AS region, {meta_ts} AS ts, p
              FROM ({good('statistics_json')}))"""
    seed_file = "url_decode(replace(source_file, '+', '%2B'))"
    seed = f"""
        SELECT {cell('video_id')} AS video_id, {cell('title')} AS title, {cell('channel_title')} AS channel_title,
               {cell('category_id')} AS category_id, {cell('publish_time')} AS publish_time,
               {cell('trending_date')} AS trending_date_raw, {cell('tags')} AS tags,
               {sql.coerce_count(cell('views'))} AS views, {sql.coerce_count(cell('likes'))} AS likes,
               {sql.coerce_count(cell('dislikes'))} AS dislikes,
               {sql.coerce_count(cell('comment_count'))} AS comment_count, {cell('description')} AS description,
               {region_of(seed_file)} AS region, 'kaggle_historical' AS source, {run_ts} AS _ingestion_timestamp,
               {seed_file} AS _source_file
        FROM seed_rows"""
    categories = f"""
        SELECT item ->> '$.id' AS id, item ->> '$.snippet.title' AS title, region,
               CASE WHEN has_meta THEN 'youtube_api_v3' ELSE 'kaggle_historical' END AS source,
               ts AS _ingestion_timestamp, p AS _source_file
        FROM (SELECT unnest(json_extract(body, '$.items[*]')) AS item, {meta_region} AS region, {meta_ts} AS ts, p,
                     json_type(body, '$._pipeline_metadata') = 'OBJECT' AS has_meta
              FROM ({good('categories_json')}))"""
    routed = (f"SELECT *, {bad} AS is_bad FROM (SELECT *, {route('p')} AS route FROM ({docs})) "
              f"WHERE route IN ('statistics_json', 'categories_json')")
    return {
        "staging_file_manifest": f"""
            SELECT DISTINCT p AS path, {route('p')} AS route, {region_of('p')} AS region FROM (
              SELECT {decoded} AS p FROM staged_docs UNION ALL SELECT {seed_file} FROM seed_rows)""",
        "normalize_api_statistics": api,
        "normalize_seed_statistics": seed,
        "build_raw_statistics": f"{api} UNION ALL {seed}",
        "build_raw_reference_data": categories,
        "quarantine_bad_files": f"""
            SELECT p AS path, CASE WHEN route = 'statistics_json' THEN 'statistics' ELSE 'categories' END AS dataset
            FROM ({routed}) WHERE is_bad""",
        "raw_load_summary": f"""
            SELECT *, loaded_files = 0 AS load_failed FROM (
            SELECT (SELECT count(*) FROM ({api} UNION ALL {seed})) AS statistics_rows,
                   (SELECT count(*) FROM ({categories})) AS category_rows,
                   (SELECT count(*) FROM ({routed}) WHERE is_bad) AS failed_files,
                   (SELECT count(*) FROM ({routed}) WHERE NOT is_bad)
                     + (SELECT count(DISTINCT source_file) FROM seed_rows) AS loaded_files)""",
    }


def _null_tokens():
    from trendmart.functions.text import NULL_TOKENS
    return NULL_TOKENS


# Reference SQL (DuckDB) of the raw-load queries.
NORMALIZE_SQL = _normalize_sql()
