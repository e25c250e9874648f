"""Physical plans: no Python in the hot path, pushed-down filters, map-side dedup, broadcast lookup."""

from trendmart.operators import curate, marts
from trendmart.plans import queries as q
from trendmart.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_query_plans(spark, sf0001):
    for name in ("build_raw_statistics", "build_curated_statistics", "build_category_analytics",
                 "build_channel_analytics", "run_quality_checks", "raw_load_summary"):
        text = plan_text(getattr(q, name)(spark, sf0001))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_dedup_limits_each_key_before_the_shuffle(spark, sf0001):
    text = plan_text(q.dedup_latest_statistics(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_watermark_bound_reaches_the_scan(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_stats_log")
    batch = curate.clean_raw_statistics(raw, curate.watermark_value(read_table(spark, sf0001, "curated_stats")))
    text = plan_text(batch)
    assert "PushedFilters: [IsNotNull(_ingestion_timestamp), GreaterThanOrEqual(_ingestion_timestamp" in text


def test_category_lookup_is_broadcast(spark, sf0001):
    df = marts.category_analytics(read_table(spark, sf0001, "curated_stats"),
                                  q.Inputs(spark, sf0001).lookup())
    df.collect()
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_marts_read_only_the_columns_they_use(spark, sf0001):
    text = plan_text(q.build_category_analytics(spark, sf0001))
    assert "description" not in text.split("ReadSchema")[1].split("\n")[0]


def test_upsert_reads_only_the_touched_days(spark, sf0001, scratch_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    from trendmart import schemas
    from trendmart.plans import jobs
    from trendmart.sources.tables import read_table_or_empty

    layout = jobs.Layout(scratch_dir)
    jobs.upsert_curated_statistics(spark, layout, read_table(spark, sf0001, "raw_stats_log"),
                                   read_table(spark, sf0001, "curated_stats"))
    target = read_table_or_empty(spark, layout.curated_statistics, schemas.CURATED_STATISTICS)
    touched = target.where(F.col("trending_date_parsed").isin([dt.date(2024, 2, 1)]))
    text = plan_text(touched)
    assert "PartitionFilters: [isnotnull(trending_date_parsed" in text
    assert "2024-02-01" in text.split("PartitionFilters:")[1].split("]")[0] or "19754" in text


def test_top_channels_limit_each_region_before_the_shuffle(spark, sf0001):
    text = plan_text(q.serve_top_channels(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text and "rangepartitioning" not in text


def test_rank_free_measures_skip_the_ranking(spark, sf0001):
    for name in ("total_active_channels", "kpi_overview", "channel_views_per_video"):
        assert "rangepartitioning" not in plan_text(getattr(q, name)(spark, sf0001)), name


def test_compaction_sorts_no_rows_before_its_only_shuffle(spark, sf0001):
    text = plan_text(q.compact_raw_statistics(spark, sf0001))
    assert text.count("Exchange hashpartitioning(_video") == text.count("Exchange") == 1
    assert "Sort" not in text.split("Exchange")[1]
