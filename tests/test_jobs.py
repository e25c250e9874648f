"""Jobs that write tables: rerun safety, incremental equals one-shot, landing and the SQL catalog."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import bag
from trendmart import schemas
from trendmart.operators import curate, quality
from trendmart.plans import jobs
from trendmart.sources import landing
from trendmart.sources.tables import read_table


def curated_rows(spark, layout):
    return bag(tuple(r) for r in jobs.read_curated(spark, layout).collect())


def test_rerun_with_no_new_rows_changes_nothing(spark, sf0001, scratch_dir):
    layout = jobs.Layout(scratch_dir)
    raw = read_table(spark, sf0001, "raw_stats_log")
    initial = read_table(spark, sf0001, "curated_stats")
    first = jobs.upsert_curated_statistics(spark, layout, raw, initial)
    assert first["written"]
    before = curated_rows(spark, layout)
    again = jobs.upsert_curated_statistics(spark, layout, raw)
    assert not again["written"] and curated_rows(spark, layout) == before


def test_first_build_equals_the_pure_upsert(spark, sf0001, scratch_dir):
    layout = jobs.Layout(scratch_dir)
    raw, initial = read_table(spark, sf0001, "raw_stats_log"), read_table(spark, sf0001, "curated_stats")
    jobs.upsert_curated_statistics(spark, layout, raw, initial)
    expected = bag(tuple(r) for r in curate.build_curated_statistics(initial, raw).collect())
    assert curated_rows(spark, layout) == expected


def test_two_batches_in_order_equal_one(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "raw_stats_log")
    instant = curate.ingestion_instant()
    cut = F.to_timestamp(F.lit("2024-02-15T00:00:00Z"))
    early, late = raw.where(instant <= cut), raw.where(instant > cut)
    empty = spark.createDataFrame([], schemas.CURATED_STATISTICS)
    one = jobs.Layout(os.path.join(scratch_dir, "one"))
    jobs.upsert_curated_statistics(spark, one, raw, empty)
    two = jobs.Layout(os.path.join(scratch_dir, "two"))
    jobs.upsert_curated_statistics(spark, two, early, empty)
    jobs.upsert_curated_statistics(spark, two, late)
    assert curated_rows(spark, one) == curated_rows(spark, two)
    assert jobs.stored_watermark(spark, two) == curate.watermark_value(jobs.read_curated(spark, two))


def test_raw_load_appends_and_skips_empty_batches(spark, sf0001, scratch_dir):
    layout = jobs.Layout(scratch_dir)
    docs, seeds = read_table(spark, sf0001, "staged_docs"), read_table(spark, sf0001, "seed_rows")
    first = jobs.run_raw_load(spark, docs, seeds, layout)
    n = spark.read.parquet(layout.raw_statistics).count()
    assert n == first["summary"]["statistics_rows"] and not first["failed"]
    from trendmart.plans import queries
    assert first["summary"] == queries.raw_load_summary(spark, sf0001).first().asDict()
    jobs.run_raw_load(spark, docs, seeds, layout)
    assert spark.read.parquet(layout.raw_statistics).count() == 2 * n
    empty = jobs.run_raw_load(spark, docs.limit(0), seeds.limit(0), jobs.Layout(os.path.join(scratch_dir, "e")))
    assert empty["failed"] and not empty["statistics_written"]


def test_register_serves_new_data_after_a_rewrite(spark, sf0001, scratch_dir):
    layout = jobs.Layout(scratch_dir)
    jobs.upsert_curated_statistics(spark, layout, read_table(spark, sf0001, "raw_stats_log"),
                                   read_table(spark, sf0001, "curated_stats"))
    jobs.build_enriched(spark, layout)
    report = {(r["schema_name"], r["table_name"]): r for r in
              jobs.register_layer_tables(spark, jobs.layer_locations(layout), layout.path("catalog")).collect()}
    assert report[("curated", "curated_statistics")]["column_count"] == 18
    before = spark.sql("SELECT count(*) FROM curated.curated_statistics").first()[0]
    assert before == jobs.read_curated(spark, layout).count()
    extra = jobs.read_curated(spark, layout).limit(3).withColumn(
        "trending_date_parsed", F.lit("2030-01-01").cast("date"))
    extra.write.mode("append").partitionBy("trending_date_parsed").parquet(layout.curated_statistics)
    jobs.register_layer_tables(spark, jobs.layer_locations(layout), layout.path("catalog"))
    assert spark.sql("SELECT count(*) FROM curated.curated_statistics").first()[0] == before + 3
    counts = [report[k]["column_count"] for k in [(s, t) for s, t, _ in jobs.LAYER_TABLES]]
    assert counts == [16, 6, 18, 5, 8, 7, 7]
    from trendmart.operators.measure_surface import evaluate
    loaded = jobs.scan_marts(spark)
    assert evaluate(loaded, "total_trending_views").first()[0] == spark.read.parquet(
        layout.mart("trending_analytics")).agg(F.sum("total_views")).first()[0]


def test_raw_load_reads_landed_files(spark, sf001, scratch_dir):
    from tests.test_seed_csv import FIRST, write

    fetches = read_table(spark, sf001, "api_fetches")
    layout = jobs.Layout(scratch_dir)
    jobs.run_hourly_ingest(spark, fetches, layout)
    write(layout.staging, "youtube/raw_statistics/region=US/historical/USvideos.csv", FIRST)
    result = jobs.run_raw_load_from_files(spark, layout.staging, layout)
    items = sum(r["video_count"] for r in landing.ingest_trending_snapshots(fetches).collect())
    assert result["summary"]["statistics_rows"] == items + 2
    assert result["summary"]["category_rows"] > 0 and not result["failed"]
    seeded = spark.read.parquet(layout.raw_statistics).where("source = 'kaggle_historical'")
    assert sorted(r["video_id"] for r in seeded.collect()) == ["a1", "a2"]


def test_full_refresh_stops_at_the_first_failed_stage(spark, sf0001, scratch_dir):
    docs, seeds = read_table(spark, sf0001, "staged_docs"), read_table(spark, sf0001, "seed_rows")
    stopped = jobs.run_full_refresh(spark, docs.limit(0), seeds.limit(0), jobs.Layout(os.path.join(scratch_dir, "a")))
    assert [s["stage"] for s in stopped] == ["raw_load"] and stopped[0]["failed"]
    full = jobs.run_full_refresh(spark, docs, seeds, jobs.Layout(os.path.join(scratch_dir, "b")),
                                 initial_curated=read_table(spark, sf0001, "curated_stats"),
                                 prior_raw=read_table(spark, sf0001, "raw_stats_log"),
                                 prior_categories=read_table(spark, sf0001, "raw_category_log"))
    assert [s["stage"] for s in full] == ["raw_load", "curated_build", "quality"]
    assert full[-1]["total"] == 15


def test_compaction_leaves_curation_as_it_is(spark, odd, scratch_dir):
    layout = jobs.Layout(scratch_dir)
    raw = read_table(spark, odd, "raw_stats_log")
    raw.union(raw).write.parquet(layout.raw_statistics)
    read = lambda: jobs.read_table_or_empty(spark, layout.raw_statistics, schemas.RAW_STATISTICS)
    latest = lambda: bag(map(tuple, curate.dedup_latest_statistics(curate.clean_raw_statistics(read())).collect()))
    before = latest()
    jobs.compact_raw_log(spark, layout)
    once = bag(map(tuple, read().collect()))
    assert latest() == before and 0 < sum(once.values()) <= raw.distinct().count()
    jobs.compact_raw_log(spark, layout)
    assert bag(map(tuple, read().collect())) == once


def test_tag_mart_is_overwritten(spark, odd, scratch_dir):
    layout = jobs.Layout(scratch_dir)
    curated = read_table(spark, odd, "curated_stats")
    for rows in (curated, curated.limit(0)):
        jobs.build_tag_mart(spark, layout, rows)
        written = spark.read.parquet(layout.mart("tag_analytics")).count()
        assert (written > 0) == (rows is curated)


def test_stored_channel_ranks_are_checked_for_nulls(spark, sf0001, scratch_dir):
    layout = jobs.Layout(scratch_dir)
    raw, curated = read_table(spark, sf0001, "raw_stats_log"), read_table(spark, sf0001, "curated_stats")
    reference = curate.build_curated_reference_data(read_table(spark, sf0001, "raw_category_log"))
    jobs.build_enriched(spark, layout, curated, reference)
    trending, categories, channels = (
        spark.read.parquet(layout.mart(name)) for name in ("trending_analytics", "category_analytics", "channel_analytics")
    )
    assert channels.count() > 0
    without_first = channels.withColumn("rank_in_region", F.nullif("rank_in_region", F.lit(1)))
    for ranks, status in ((channels, "pass"), (without_first, "error")):
        groups = quality.quality_checks(raw, curated, reference, trending, categories, ranks)
        group = next(g for g in groups if g.where("check_name = 'channel_rank'").count())
        assert {r["check_name"]: r["status"] for r in group.collect()}["channel_rank"] == status


def cut_short(*args, **kwargs):
    """Stands for a run that dies."""
    raise RuntimeError("cut short")


def test_a_csv_load_survives_a_compaction_cut_short(spark, odd, scratch_dir, monkeypatch):
    from trendmart.sources import tables

    layout = jobs.Layout(scratch_dir)
    raw = read_table(spark, odd, "raw_stats_log")
    raw.write.parquet(layout.raw_statistics)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(tables, "overwrite_partitions", cut_short)
        jobs.compact_raw_log(spark, layout)
    jobs.load_seed_csv_files(spark, read_table(spark, odd, "seed_files"), layout)
    seeded = lambda: spark.read.parquet(layout.raw_statistics).where(f"_ingestion_timestamp = '{jobs.DEFAULT_RUN_TS}'").count()
    loaded = seeded()
    assert loaded > 0
    jobs.run_raw_load(spark, read_table(spark, odd, "staged_docs"), spark.createDataFrame([], schemas.SEED_ROWS), layout)
    assert seeded() >= loaded


def test_a_first_build_cut_short_is_completed(spark, sf0001, scratch_dir, monkeypatch):
    from trendmart.sources import tables

    layout = jobs.Layout(scratch_dir)
    raw = read_table(spark, sf0001, "raw_stats_log")
    whole = tables.overwrite_partitions

    def half(df, path, schema, partition_by):
        days = sorted(r[0] for r in df.select("trending_date_parsed").distinct().collect())
        whole(df.where(F.col("trending_date_parsed") >= days[len(days) // 2]), path, schema, partition_by)
        cut_short()

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(tables, "overwrite_partitions", half)
        jobs.upsert_curated_statistics(spark, layout, raw)
    jobs.upsert_curated_statistics(spark, layout, raw)
    assert jobs.read_curated(spark, layout).count() == curate.curated_statistics_batch(raw).count()


def test_a_watermark_folder_without_a_file_is_no_mark(spark, sf0001, scratch_dir):
    layout = jobs.Layout(scratch_dir)
    raw = read_table(spark, sf0001, "raw_stats_log")
    jobs.upsert_curated_statistics(spark, layout, raw)
    os.makedirs(os.path.join(scratch_dir, "other", "ops", "curated_watermark"))
    assert jobs.stored_watermark(spark, jobs.Layout(os.path.join(scratch_dir, "other"))) is None


def test_an_empty_curated_table_can_be_registered(spark, scratch_dir):
    layout = jobs.Layout(scratch_dir)
    jobs.upsert_curated_statistics(spark, layout, spark.createDataFrame([], schemas.RAW_STATISTICS))
    spark.createDataFrame([], schemas.CURATED_STATISTICS).write.partitionBy("trending_date_parsed").parquet(layout.curated_statistics)
    report = jobs.register_layer_tables(spark, jobs.layer_locations(layout), layout.path("catalog"))
    assert {r["row_count"] for r in report.collect()} == {0}
