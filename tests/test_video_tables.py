"""Stored bitmaps and the metadata history against plain counts and lookups."""

import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tests.test_mart_updates import DAYS, change_days
from trendmart.operators.video_counts import DISTINCT_VIDEOS_BY_PERIOD_SQL, count_videos
from trendmart.operators.video_history import VIDEO_METADATA_HISTORY_SQL, metadata_at, video_metadata_history
from trendmart.plans import video_tables
from trendmart.plans.layout import Layout, read_curated
from trendmart.sources.tables import read_table


@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_queries_equal_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_matches(video_tables.distinct_videos_by_period_query(spark, folder), folder, DISTINCT_VIDEOS_BY_PERIOD_SQL)
    assert_matches(video_tables.video_metadata_history_query(spark, folder), folder, VIDEO_METADATA_HISTORY_SQL)


def test_any_period_after_any_changes(spark, scratch_dir):
    layout, chosen = Layout(scratch_dir), random.Random(4)
    for days in (DAYS[:4], DAYS[3:]):
        change_days(spark, layout, chosen, days)
        assert video_tables.update_video_bitmaps(spark, layout) == [str(day) for day in days]
    assert video_tables.update_video_bitmaps(spark, layout) == []
    bitmaps, rows = video_tables.read_video_bitmaps(spark, layout), read_curated(spark, layout).collect()
    for first, last, regions in ((None, None, None), (DAYS[1], DAYS[4], None), (DAYS[2], DAYS[2], ["us"]), (DAYS[5], None, ["de", "us"])):
        plain = {r.video_id for r in rows if (first or DAYS[0]) <= r.trending_date_parsed <= (last or DAYS[-1])
                 and (regions is None or r.region in regions)}
        assert count_videos(bitmaps, first, last, regions) == len(plain)


def test_versions_at_any_instant_equal_a_lookup_in_the_log(spark, odd):
    raw = read_table(spark, odd, "raw_stats_log")
    history = video_metadata_history(raw)
    instants = [row.valid_from for row in history.select("valid_from").distinct().orderBy("valid_from").collect()]
    moments = history.select("video_id", "region").distinct().limit(30).withColumn(
        "at", F.explode(F.array(*[F.lit(instant) for instant in instants[::max(len(instants) // 10, 1)]])))
    got = {(r.video_id, r.region, r.at): (r.title, r.channel_title, r.category_id) for r in metadata_at(history, moments).collect()}
    from trendmart.functions import normalize_region
    from trendmart.operators.curate import ingestion_instant
    log = raw.where("source = 'youtube_api_v3'").select(
        "video_id", normalize_region(F.col("region")).alias("region"), ingestion_instant().alias("t"), "_source_file", "title",
        "channel_title", "category_id").where("t is not null").collect()
    assert got
    for (video, region, at), values in got.items():
        rank = lambda r: (r.t, *[(v is not None, v or "") for v in r[3:]])
        upto = [r for r in log if r.video_id == video and r.region == region and r.t <= at]
        assert values == (tuple(max(upto, key=rank)[4:]) if upto else (None, None, None))
