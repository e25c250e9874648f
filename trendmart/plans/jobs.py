"""Composed jobs: hourly ingest, raw load, curated build, mart rebuild and the full refresh.

A :class:`Layout` names where each layer table lives.  Every job reads its
inputs as DataFrames, writes its outputs to the layout and returns a small
report.  Large intermediate results are written under the cluster's shared
folder (``spark.checkpoint.dir``) before they are used twice, so a lost
executor costs a recomputation of one stage, never the whole lineage.
"""

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendmart import schemas
from trendmart.functions import decode_path
from trendmart.operators import curate, marts, normalize, quality, tags, upkeep
from trendmart.operators.normalize import DEFAULT_RUN_TS
from trendmart.plans.layout import CURATED_PARTITION, Layout, read_curated, read_reference
from trendmart.plans.mart_updates import update_marts
from trendmart.session import new_run_dir, use_utc
from trendmart.sources import landing, staging
from trendmart.sources.seed_csv import parse_seed_files, staged_csv_files
from trendmart.sources.seed_csv_folder import parse_seed_folder
from trendmart.sources.tables import (
    any_matches,
    append_table,
    conform,
    finish_replacements,
    overwrite_table,
    path_exists,
    read_table,
    read_table_or_empty,
    remove_own_folder,
    replace_partitions,
)

LAYER_TABLES = (
    ("raw", "raw_statistics", schemas.RAW_STATISTICS),
    ("raw", "raw_reference_data", schemas.RAW_REFERENCE_DATA),
    ("curated", "curated_statistics", schemas.CURATED_STATISTICS),
    ("curated", "curated_reference_data", schemas.CURATED_REFERENCE_DATA),
    ("enriched", "trending_analytics", schemas.TRENDING_ANALYTICS),
    ("enriched", "category_analytics", schemas.CATEGORY_ANALYTICS),
    ("enriched", "channel_analytics", schemas.CHANNEL_ANALYTICS),
)


def layer_locations(layout: Layout) -> dict[tuple[str, str], str]:
    """Where each of the seven layer tables lives in a layout."""
    return {
        ("raw", "raw_statistics"): layout.raw_statistics,
        ("raw", "raw_reference_data"): layout.raw_reference_data,
        ("curated", "curated_statistics"): layout.curated_statistics,
        ("curated", "curated_reference_data"): layout.curated_reference_data,
        ("enriched", "trending_analytics"): layout.mart("trending_analytics"),
        ("enriched", "category_analytics"): layout.mart("category_analytics"),
        ("enriched", "channel_analytics"): layout.mart("channel_analytics"),
    }


# Ingest.

def run_hourly_ingest(spark: SparkSession, fetches: DataFrame, layout: Layout) -> dict:
    """Stamp and land every successful response, record the run summary, and report the verdict.

    The job fails only when no region of one of its own runs succeeded;
    ``summary`` also holds the runs recorded earlier.
    """
    use_utc(spark)
    trending = landing.ingest_trending_snapshots(fetches)
    categories = landing.ingest_category_snapshots(fetches)
    landing.land_trending_snapshots(trending, layout.staging)
    landing.land_category_snapshots(categories, layout.staging)
    own, folder = _materialize(spark, landing.ingest_run_summary(fetches), "ingest-runs")
    append_table(own, layout.ingest_runs, own.schema)
    failed = not own.where("run_failed").isEmpty()
    summary = read_table_or_empty(spark, layout.ingest_runs, own.schema)
    remove_own_folder(spark, folder)
    return {"summary": summary, "failed": failed}


# Raw load.

def _observed_append(df: DataFrame, path: str, schema, observation: Observation) -> bool:
    """Append rows while counting them; an empty batch appends nothing.

    Only the write is observed: a look whether there are rows would count too.
    """
    rows = conform(df, schema)
    if rows.isEmpty():
        return False
    finish_replacements(rows.sparkSession, path, schema, [])
    rows.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return True


def run_raw_load(spark: SparkSession, docs: DataFrame, seed_rows: DataFrame, layout: Layout,
                 run_ts: str = DEFAULT_RUN_TS) -> dict:
    """Normalize staged files and seed rows, append both raw tables and report bad files.

    The staged JSON documents are routed and parsed once, into VARIANT
    values written under the shared folder; the statistics, categories and
    bad-file steps all read that copy.  Row and file counts are observed
    while the tables are written, so the summary costs no extra pass.  The load fails
    only when no file of either kind was readable; an empty batch appends
    nothing.
    """
    use_utc(spark)
    parsed, folder = _materialize(spark, staging.routed_json_documents(docs).drop("body"), "raw-load-documents")
    try:
        return _load_parsed(spark, docs, parsed, seed_rows, layout, run_ts)
    finally:
        remove_own_folder(spark, folder)


def _load_parsed(spark, docs, parsed, seed_rows, layout, run_ts) -> dict:
    """The raw load over documents already routed and parsed (written once, read three times)."""
    stats_seen, categories_seen, files_seen = Observation("statistics"), Observation("categories"), Observation("files")
    wrote_stats = _observed_append(normalize.build_raw_statistics(docs, seed_rows, run_ts, parsed),
                                   layout.raw_statistics, schemas.RAW_STATISTICS, stats_seen)
    wrote_categories = _observed_append(normalize.build_raw_reference_data(docs, run_ts, parsed),
                                        layout.raw_reference_data, schemas.RAW_REFERENCE_DATA, categories_seen)
    routed = parsed.observe(
        files_seen, F.count_if(F.col("problem").isNull() & (F.col("piece") == 0)).alias("loaded"),
        F.count_if(F.col("problem").isNotNull()).alias("failed"))
    dataset = F.when(F.col("route") == "statistics_json", F.lit("statistics")).otherwise(F.lit("categories"))
    bad = routed.where(F.col("problem").isNotNull()).select(
        F.col("decoded_path").alias("path"), dataset.alias("dataset"), F.col("problem").alias("error"),
        F.lit(run_ts).alias("run_ts"))
    bad.write.mode("append").parquet(layout.bad_files)
    seed_files = seed_rows.select("source_file").distinct().count()
    observed = lambda obs, key: int((obs.get or {}).get(key, 0) or 0) if obs is not None else 0
    summary = {
        "statistics_rows": observed(stats_seen, "rows") if wrote_stats else 0,
        "category_rows": observed(categories_seen, "rows") if wrote_categories else 0,
        "failed_files": observed(files_seen, "failed"),
        "loaded_files": observed(files_seen, "loaded") + seed_files,
    }
    summary["load_failed"] = summary["loaded_files"] == 0
    return {"statistics_written": wrote_stats, "categories_written": wrote_categories,
            "summary": summary, "failed": summary["load_failed"]}


def run_raw_load_from_files(spark: SparkSession, staging_root: str, layout: Layout,
                            run_ts: str = DEFAULT_RUN_TS, whole_file: bool = True) -> dict:
    """The raw load over the files of a staging folder: JSON documents and seed CSV files.

    ``whole_file`` reads each JSON file as one document (pretty-printed
    responses); without it each line is a document (JSON Lines, as the
    ingest job lands them).
    """
    use_utc(spark)
    docs = staging.scan_staging_files(spark, staging_root, whole_file=whole_file, json_only=True)
    statistics_root = f"{staging_root.rstrip('/')}/youtube/raw_statistics"
    if not path_exists(spark, statistics_root):
        return run_raw_load(spark, docs, spark.createDataFrame([], schemas.SEED_ROWS), layout, run_ts)
    scratch = new_run_dir(spark, "seed-csv")
    try:
        parsed = parse_seed_folder(spark, statistics_root, staging_root, scratch)
        result = run_raw_load(spark, docs, parsed.where("problem is null").drop("problem"), layout, run_ts)
        result["summary"]["failed_files"] += _report_bad_seed_files(parsed, layout, run_ts)
        return result
    finally:
        remove_own_folder(spark, scratch)


def _report_bad_seed_files(parsed: DataFrame, layout: Layout, run_ts: str) -> int:
    """Add the CSV files that couldn't be loaded to the log of bad files; returns their number."""
    bad = parsed.where("problem is not null").select(
        decode_path(F.col("source_file")).alias("path"), F.lit("statistics").alias("dataset"),
        F.col("problem").alias("error"), F.lit(run_ts).alias("run_ts"))
    bad.write.mode("append").parquet(layout.bad_files)
    return bad.count()


def load_seed_csv_files(spark: SparkSession, files: DataFrame, layout: Layout, run_ts: str = DEFAULT_RUN_TS) -> dict:
    """Append the rows of historical CSV files, given as ``path`` and ``content``, to the raw statistics log.

    Bad files are reported and give no rows; files of other kinds are passed over.
    """
    use_utc(spark)
    parsed, folder = _materialize(spark, parse_seed_files(staged_csv_files(files)), "seed-files")
    try:
        good = parsed.where("problem is null").drop("problem")
        written = append_table(normalize.normalize_seed_statistics(good, run_ts), layout.raw_statistics, schemas.RAW_STATISTICS)
        return {"statistics_written": written, "failed_files": _report_bad_seed_files(parsed, layout, run_ts)}
    finally:
        remove_own_folder(spark, folder)


# Curated build.

def compact_raw_log(spark: SparkSession, layout: Layout, raw: DataFrame | None = None) -> None:
    """Replace the raw statistics log by its compacted rows; no load may append meanwhile.

    ``raw`` is a log kept elsewhere, to be used instead of the layout's own.
    """
    use_utc(spark)
    path, schema = layout.raw_statistics, schemas.RAW_STATISTICS
    finish_replacements(spark, path, schema, [])
    raw = raw if raw is not None else read_table_or_empty(spark, path, schema)
    replace_partitions(upkeep.compact_raw_statistics(raw), path, schema, [])


def _materialize(spark: SparkSession, df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write a frame to a fresh folder under the shared folder and read it back, cutting its lineage.

    Returns the frame and the folder, which the caller removes once done.
    """
    folder = new_run_dir(spark, label)
    df.write.mode("overwrite").parquet(f"{folder}/data")
    return spark.read.schema(df.schema).parquet(f"{folder}/data"), folder


def upsert_curated_statistics(spark: SparkSession, layout: Layout, raw: DataFrame,
                              initial_curated: DataFrame | None = None) -> dict:
    """Upsert raw rows newer than the curated high-water mark into curated statistics.

    Only the trending days the batch touches are rewritten; the curated
    table is created on the first run, and nothing is written when raw or
    the batch is empty, so a rerun with no new raw rows changes nothing.
    """
    finish_replacements(spark, layout.curated_statistics, schemas.CURATED_STATISTICS, [CURATED_PARTITION])
    exists = path_exists(spark, layout.curated_statistics)
    if exists:
        target = read_table_or_empty(spark, layout.curated_statistics, schemas.CURATED_STATISTICS)
    elif initial_curated is not None:
        target = initial_curated
    else:
        target = spark.createDataFrame([], schemas.CURATED_STATISTICS)
    if raw.isEmpty():
        return {"written": False, "batch_rows": 0}
    watermark = stored_watermark(spark, layout) if exists else None
    watermark = watermark or curate.watermark_value(target)
    batch, folder = _materialize(spark, curate.curated_statistics_batch(raw, watermark), "curated-batch")
    try:
        return _upsert_batch(spark, layout, target, batch, exists, initial_curated, watermark)
    finally:
        remove_own_folder(spark, folder)


def stored_watermark(spark: SparkSession, layout: Layout):
    """The high-water mark recorded by the last build, or None when there is none."""
    if not path_exists(spark, layout.watermark):
        return None
    row = spark.read.schema("watermark string").parquet(layout.watermark).first()
    if row is None or row["watermark"] is None:
        return None
    return _dt.datetime.fromisoformat(row["watermark"])


def record_watermark(spark: SparkSession, layout: Layout, previous, batch: DataFrame) -> None:
    """Record max(previous mark, latest batch ingestion) so the next build needn't rescan curated."""
    latest = curate.watermark_value(batch)
    mark = max(previous, latest)
    spark.createDataFrame([(mark.isoformat(),)], "watermark string").write.mode("overwrite").parquet(layout.watermark)


def _upsert_batch(spark, layout, target, batch, exists, initial_curated, watermark) -> dict:
    batch_rows = batch.count()
    if batch_rows == 0:
        if not exists and initial_curated is not None:
            replace_partitions(target, layout.curated_statistics, schemas.CURATED_STATISTICS, [CURATED_PARTITION])
        return {"written": False, "batch_rows": 0}
    if exists:
        days = [r[0] for r in batch.select(CURATED_PARTITION).distinct().collect()]
        merged = curate.upsert_by_key(target.where(F.col(CURATED_PARTITION).isin(days)), batch, day=None)
    else:
        merged = curate.upsert_by_key(target, batch)
    replace_partitions(merged, layout.curated_statistics, schemas.CURATED_STATISTICS, [CURATED_PARTITION])
    record_watermark(spark, layout, watermark, batch)
    return {"written": True, "batch_rows": batch_rows, "watermark": watermark.isoformat()}


def refresh_curated_reference_data(spark: SparkSession, layout: Layout, raw_categories: DataFrame,
                                   normalize_regions: bool = False) -> None:
    """Overwrite curated categories with the latest title per id and region."""
    latest = curate.build_curated_reference_data(raw_categories, normalize_regions)
    overwrite_table(latest, layout.curated_reference_data, schemas.CURATED_REFERENCE_DATA)


def build_enriched(spark: SparkSession, layout: Layout, curated: DataFrame | None = None,
                   reference: DataFrame | None = None) -> dict:
    """Rebuild and overwrite the three marts from curated statistics and categories.

    By default both inputs are the layout's curated tables.
    """
    use_utc(spark)
    curated = curated if curated is not None else read_curated(spark, layout)
    reference = reference if reference is not None else read_reference(spark, layout)
    built = marts.build_marts(curated, reference)
    targets = {"trending_analytics": schemas.TRENDING_ANALYTICS, "category_analytics": schemas.CATEGORY_ANALYTICS,
               "channel_analytics": schemas.CHANNEL_ANALYTICS}
    for name, schema in targets.items():
        overwrite_table(built[name], layout.mart(name), schema)
    return {"marts": list(targets)}


def build_tag_mart(spark: SparkSession, layout: Layout, curated: DataFrame | None = None) -> None:
    """Rebuild and overwrite the tag mart, by default from the layout's curated statistics."""
    use_utc(spark)
    curated = curated if curated is not None else read_curated(spark, layout)
    overwrite_table(tags.tag_analytics(curated), layout.mart("tag_analytics"), schemas.TAG_ANALYTICS)


def run_curated_build(spark: SparkSession, layout: Layout, initial_curated: DataFrame | None = None,
                      raw: DataFrame | None = None, raw_categories: DataFrame | None = None,
                      normalize_category_regions: bool = False) -> dict:
    """Upsert curated statistics, refresh curated categories, then bring the three marts in line with them.

    With ``normalize_category_regions`` category regions are normalized as
    statistics regions are, so upper-case seed categories find their videos.
    """
    use_utc(spark)
    raw = raw if raw is not None else read_table_or_empty(spark, layout.raw_statistics, schemas.RAW_STATISTICS)
    raw_categories = raw_categories if raw_categories is not None else read_table_or_empty(
        spark, layout.raw_reference_data, schemas.RAW_REFERENCE_DATA)
    upsert = upsert_curated_statistics(spark, layout, raw, initial_curated)
    refresh_curated_reference_data(spark, layout, raw_categories, normalize_category_regions)
    return {"upsert": upsert, **update_marts(spark, layout)}


# Quality and the full refresh.

def layer_frames(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    frames = {}
    for (schema_name, table), path in layer_locations(layout).items():
        declared = dict((t, s) for _, t, s in LAYER_TABLES)[table]
        frames[table] = read_table_or_empty(spark, path, declared)
    return frames


def run_quality_report(spark: SparkSession, layout: Layout, raw: DataFrame | None = None) -> dict:
    """Run every executed check over the layout's tables; an error in one table fails its checks."""
    t = layer_frames(spark, layout)
    if raw is not None:
        t["raw_statistics"] = raw
    groups = quality.quality_checks(t["raw_statistics"], t["curated_statistics"], t["curated_reference_data"],
                                    t["trending_analytics"], t["category_analytics"], t["channel_analytics"])
    names = [[n for n, _ in checks] for _, checks in quality._suite_tables(
        *[t[k] for k in ("raw_statistics", "curated_statistics", "curated_reference_data", "trending_analytics",
                         "category_analytics", "channel_analytics")], False, quality.DEFAULT_AS_OF)]
    rows = []
    for group, group_names in zip(groups, names):
        try:
            rows += [{"check_name": r["check_name"], "passed": r["status"] == "pass"} for r in group.collect()]
        except Exception as error:
            rows += [{"check_name": n, "passed": False, "error": str(error)} for n in group_names]
    return {"checks": rows, **quality.summarize_report(rows)}


def run_full_refresh(spark: SparkSession, docs: DataFrame, seed_rows: DataFrame, layout: Layout,
                     run_ts: str = DEFAULT_RUN_TS, initial_curated: DataFrame | None = None,
                     prior_raw: DataFrame | None = None, prior_categories: DataFrame | None = None) -> list[dict]:
    """Raw load, curated upsert, category refresh, marts and checks, stopping at the first failed stage.

    ``prior_raw`` and ``prior_categories`` are raw logs kept elsewhere that
    the new load extends.  The checks run after the writes and undo nothing.
    """
    stages = []
    load = run_raw_load(spark, docs, seed_rows, layout, run_ts)
    stages.append({"stage": "raw_load", "failed": load["failed"]})
    if load["failed"]:
        return stages
    raw = read_table_or_empty(spark, layout.raw_statistics, schemas.RAW_STATISTICS)
    categories = read_table_or_empty(spark, layout.raw_reference_data, schemas.RAW_REFERENCE_DATA)
    if prior_raw is not None:
        raw = prior_raw.unionByName(raw)
    if prior_categories is not None:
        categories = prior_categories.unionByName(categories)
    build = run_curated_build(spark, layout, initial_curated, raw, categories)
    stages.append({"stage": "curated_build", "failed": False, "batch_rows": build["upsert"]["batch_rows"]})
    report = run_quality_report(spark, layout, raw)
    stages.append({"stage": "quality", "failed": report["failed"], "passed": report["passed"],
                   "total": report["total"]})
    return stages


# SQL catalog.

def register_layer_tables(spark: SparkSession, locations: dict[tuple[str, str], str],
                          schema_root: str) -> DataFrame:
    """Expose the layer tables to SQL as ``raw.*``, ``curated.*`` and ``enriched.*``.

    Each table is registered afresh by location, and partitions are
    recovered, so a rewrite is served after re-registering.  Dropping an
    external table leaves its files alone.  Returns what each table holds,
    read back through its registered name.
    """
    declared = {(s, t): sc for s, t, sc in LAYER_TABLES}
    report = None
    for (schema_name, table), path in locations.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema_name} LOCATION '{schema_root.rstrip('/')}/{schema_name}.db'")
        name = f"{schema_name}.{table}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in declared[(schema_name, table)].fields)
        by_day = any_matches(spark, f"{path}/{CURATED_PARTITION}=*")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet "
                  + (f"PARTITIONED BY ({CURATED_PARTITION}) " if by_day else "") + f"LOCATION '{path}'")
        if by_day:
            spark.catalog.recoverPartitions(name)
        registered = spark.table(name)
        one = registered.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(schema_name).alias("schema_name"), F.lit(table).alias("table_name"),
            F.lit(len(registered.columns)).cast("bigint").alias("column_count"), "row_count",
        )
        report = one if report is None else report.unionByName(one)
    return report


def scan_marts(spark: SparkSession) -> dict[str, DataFrame]:
    """The three registered marts, loaded whole for reporting, keyed as the measure surface expects."""
    return {
        "trending": spark.table("enriched.trending_analytics"),
        "categories": spark.table("enriched.category_analytics"),
        "channels": spark.table("enriched.channel_analytics"),
    }


# Queries over a folder of input tables: each job runs in a fresh folder under
# the shared folder and reports what it wrote, read back from its tables.

def _counts(spark: SparkSession, named_paths: dict[str, tuple[str, object]]) -> DataFrame:
    from trendmart.operators.reports import table_row_counts
    return table_row_counts({name: read_table_or_empty(spark, path, schema)
                             for name, (path, schema) in named_paths.items()})


def _layout(spark: SparkSession, label: str) -> Layout:
    use_utc(spark)
    return Layout(new_run_dir(spark, label))


def run_hourly_ingest_query(spark: SparkSession, folder: str) -> DataFrame:
    """Land the responses of the fetch table and return the recorded run summaries."""
    layout = _layout(spark, "ingest")
    return run_hourly_ingest(spark, read_table(spark, folder, "api_fetches"), layout)["summary"]


def run_raw_load_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged files and seed rows into fresh raw tables; rows per table written."""
    layout = _layout(spark, "raw-load")
    run_raw_load(spark, read_table(spark, folder, "staged_docs"), read_table(spark, folder, "seed_rows"), layout)
    return _counts(spark, {
        "raw_statistics": (layout.raw_statistics, schemas.RAW_STATISTICS),
        "raw_reference_data": (layout.raw_reference_data, schemas.RAW_REFERENCE_DATA),
    })


def load_seed_csv_files_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load the historical CSV files into a fresh raw statistics log and return its rows."""
    layout = _layout(spark, "seed-files")
    load_seed_csv_files(spark, read_table(spark, folder, "seed_files"), layout)
    return read_table_or_empty(spark, layout.raw_statistics, schemas.RAW_STATISTICS)


def compact_raw_log_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the compacted raw log to a fresh table and return its rows."""
    layout = _layout(spark, "compact")
    compact_raw_log(spark, layout, read_table(spark, folder, "raw_stats_log"))
    return read_table_or_empty(spark, layout.raw_statistics, schemas.RAW_STATISTICS)


def build_tag_mart_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tag mart of the curated table and return its rows."""
    layout = _layout(spark, "tags")
    build_tag_mart(spark, layout, read_table(spark, folder, "curated_stats"))
    return read_table_or_empty(spark, layout.mart("tag_analytics"), schemas.TAG_ANALYTICS)


def _mart_counts(spark: SparkSession, layout: Layout, with_curated: bool) -> DataFrame:
    tables = {}
    if with_curated:
        tables["curated_statistics"] = (layout.curated_statistics, schemas.CURATED_STATISTICS)
        tables["curated_reference_data"] = (layout.curated_reference_data, schemas.CURATED_REFERENCE_DATA)
    for _, name, schema in LAYER_TABLES[4:]:
        tables[name] = (layout.mart(name), schema)
    return _counts(spark, tables)


def run_curated_build_query(spark: SparkSession, folder: str) -> DataFrame:
    """One curated build over the raw logs, starting from the curated table as it stands."""
    layout = _layout(spark, "curated-build")
    run_curated_build(spark, layout, initial_curated=read_table(spark, folder, "curated_stats"),
                      raw=read_table(spark, folder, "raw_stats_log"),
                      raw_categories=read_table(spark, folder, "raw_category_log"))
    return _mart_counts(spark, layout, with_curated=True)


def update_marts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Marts of the curated table as it stands, brought in line with one curated build; all rows of the three."""
    layout = _layout(spark, "mart-updates")
    replace_partitions(read_table(spark, folder, "curated_stats"), layout.curated_statistics, schemas.CURATED_STATISTICS,
                       [CURATED_PARTITION])
    refresh_curated_reference_data(spark, layout, read_table(spark, folder, "raw_category_log"))
    update_marts(spark, layout)
    upsert_curated_statistics(spark, layout, read_table(spark, folder, "raw_stats_log"))
    update_marts(spark, layout)
    return marts.all_marts({name: read_table_or_empty(spark, layout.mart(name), schema) for _, name, schema in LAYER_TABLES[4:]})


def build_enriched_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three marts from the curated table and the category history."""
    layout = _layout(spark, "enriched")
    reference = curate.build_curated_reference_data(read_table(spark, folder, "raw_category_log"))
    build_enriched(spark, layout, curated=read_table(spark, folder, "curated_stats"), reference=reference)
    return _mart_counts(spark, layout, with_curated=False)


def run_full_refresh_query(spark: SparkSession, folder: str) -> DataFrame:
    """The whole hourly job over the staged files, extending the raw logs and curated table."""
    layout = _layout(spark, "full-refresh")
    stages = run_full_refresh(
        spark, read_table(spark, folder, "staged_docs"), read_table(spark, folder, "seed_rows"), layout,
        initial_curated=read_table(spark, folder, "curated_stats"),
        prior_raw=read_table(spark, folder, "raw_stats_log"),
        prior_categories=read_table(spark, folder, "raw_category_log"),
    )
    counts = _mart_counts(spark, layout, with_curated=True)
    failed = next((s["stage"] for s in stages if s["failed"]), None)
    return counts.withColumn("failed_stage", F.lit(failed).cast("string"))


def register_layer_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    """Register the seven layer tables: inputs where they lie, derived tables written first."""
    from trendmart.sources.tables import table_path
    layout = _layout(spark, "catalog")
    reference = curate.build_curated_reference_data(read_table(spark, folder, "raw_category_log"))
    overwrite_table(reference, layout.curated_reference_data, schemas.CURATED_REFERENCE_DATA)
    build_enriched(spark, layout, curated=read_table(spark, folder, "curated_stats"))
    locations = layer_locations(layout)
    locations[("raw", "raw_statistics")] = table_path(folder, "raw_stats_log")
    locations[("raw", "raw_reference_data")] = table_path(folder, "raw_category_log")
    locations[("curated", "curated_statistics")] = table_path(folder, "curated_stats")
    return register_layer_tables(spark, locations, layout.path("catalog"))
