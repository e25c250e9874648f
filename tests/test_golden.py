"""A hand-worked example: ten raw rows and four category rows through curation, marts,
measures and checks.  All names and values are made up for the test."""

import datetime as dt

import pytest

from trendmart import schemas
from trendmart.operators import curate, marts, measures, quality, reports

API, CSV = "youtube_api_v3", "kaggle_historical"


def ts(value):
    return f"2024-{value}:00:00+00:00"


RAW = [
    # video, channel, category, region, source, csv date, views, likes, comments, ingested
    ("a", "Alpha", "10", "us", API, None, 100, 10, 0, "01-01T01"),
    ("a", "Alpha", "10", " US ", API, None, 200, 20, 10, "01-01T02"),
    ("b", "Beta", "99", "us", CSV, "24.01.01", 600, 30, 30, "01-04T05"),
    ("c", None, None, "us", API, None, 200, None, None, "01-01T02"),
    ("d", "Alpha", "20", "us", CSV, "24.02.01", 400, 40, 0, "01-04T05"),
    ("e", "Gamma", "10", "gb", API, None, None, 5, 1, "01-02T02"),
    ("f", "Delta", "10", "us", API, None, 50, 5, 0, "01-04T02"),
    ("", "Alpha", "10", "us", API, None, 1, 1, 1, "01-01T02"),
    ("g", "Alpha", "10", "us", CSV, "junk", 1, 1, 1, "01-04T05"),
    ("h", "Alpha", "10", "us", "other", "24.01.01", 1, 1, 1, "01-04T05"),
]
CATEGORIES = [("10", "Old", "01-01T01"), ("10", "Music", "01-01T02"), ("20", "Gaming", "01-01T02"),
              (None, "Lost", "01-01T02")]


@pytest.fixture(scope="module")
def frames(spark):
    raw_rows = []
    for vid, channel, cat, region, source, csv_date, views, likes, comments, ingested in RAW:
        trending_raw = csv_date if source != API else ts(ingested)
        raw_rows.append((vid, f"title {vid}", channel, cat, ts(ingested), trending_raw, None, views, likes, None,
                         comments, None, region, source, ts(ingested), f"file-{vid}"))
    raw = spark.createDataFrame(raw_rows, schemas.RAW_STATISTICS)
    cats = spark.createDataFrame([(i, t, "us", API, ts(at), "cat-file") for i, t, at in CATEGORIES],
                                 schemas.RAW_REFERENCE_DATA)
    curated = curate.dedup_latest_statistics(curate.clean_raw_statistics(raw))
    reference = curate.build_curated_reference_data(cats)
    built = marts.build_marts(curated, reference)
    return {"raw": raw, "curated": curated, "reference": reference, **built}


def rows(df, *order):
    out = []
    for r in df.orderBy(*order).collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return out


def test_curated_counts(frames):
    assert frames["curated"].count() == 6
    assert frames["reference"].count() == 2


def test_trending_mart(frames):
    d = dt.date
    assert rows(frames["trending_analytics"], "region", "trending_date_parsed") == [
        ("gb", d(2024, 1, 2), 1, 0, 5, 1, 0.0, 0.0),
        ("us", d(2024, 1, 1), 3, 1000, 50, 40, 0.083333, 0.05),
        ("us", d(2024, 1, 2), 1, 400, 40, 0, 0.1, 0.1),
        ("us", d(2024, 1, 4), 1, 50, 5, 0, 0.1, 0.1),
    ]


def test_category_mart(frames):
    d = dt.date
    assert rows(frames["category_analytics"], "region", "trending_date_parsed", "category_id") == [
        ("gb", d(2024, 1, 2), "10", "Unknown", 1, 0, None),
        ("us", d(2024, 1, 1), "10", "Music", 1, 200, 25.0),
        ("us", d(2024, 1, 1), "99", "Unknown", 1, 600, 75.0),
        ("us", d(2024, 1, 2), "20", "Gaming", 1, 400, 100.0),
        ("us", d(2024, 1, 4), "10", "Music", 1, 50, 100.0),
    ]


def test_channel_mart(frames):
    assert rows(frames["channel_analytics"], "region", "rank_in_region") == [
        ("Gamma", "gb", 1, 0, 0.0, "Unknown", 1),
        ("Alpha", "us", 2, 600, 0.125, "Gaming,Music", 1),
        ("Beta", "us", 1, 600, 0.1, "Unknown", 2),
        ("Delta", "us", 1, 50, 0.1, "Music", 3),
    ]


def scalar(df):
    value = df.first()[0]
    return round(value, 6) if isinstance(value, float) else value


def test_measures_without_filter(frames):
    t, c, h = frames["trending_analytics"], frames["category_analytics"], frames["channel_analytics"]
    assert scalar(measures.total_trending_views(t)) == 1450
    assert scalar(measures.total_likes(t)) == 100
    assert scalar(measures.total_comments(t)) == 41
    assert scalar(measures.total_videos_tracked(t)) == 6
    assert scalar(measures.average_engagement_rate(t)) == 0.070833
    assert scalar(measures.average_like_ratio(t)) == 0.0625
    assert scalar(measures.total_active_channels(h)) == 4
    assert scalar(measures.total_active_categories(c)) == 3
    assert scalar(measures.total_regions_analyzed(t)) == 2
    assert scalar(measures.category_view_share_pct(c)) == 75.0
    assert scalar(measures.top_performing_category(c)) == "Unknown"
    assert scalar(measures.top_channel_in_region(h)) == "Gamma"
    assert scalar(measures.channel_views_per_video(t, h)) == 290.0
    assert scalar(measures.engagement_intensity_index(t)) == 44.270833


def test_day_shifted_measures(frames):
    t = frames["trending_analytics"]
    d = dt.date
    previous = rows(measures.views_previous_day(t), "trending_date_parsed")
    assert previous == [(d(2024, 1, 1), 1000, None), (d(2024, 1, 2), 400, 1000), (d(2024, 1, 4), 50, None)]
    growth = rows(measures.views_day_over_day_growth(t), "trending_date_parsed")
    assert growth == [(d(2024, 1, 1), None), (d(2024, 1, 2), -0.6), (d(2024, 1, 4), None)]
    ranking = {r["region"]: r["region_engagement_rank"] for r in measures.region_engagement_ranking(t).collect()}
    assert ranking == {"us": 1, "gb": 2}


def test_kpi_cards(frames):
    got = reports.kpi_overview(frames["trending_analytics"], frames["channel_analytics"]).first()
    assert (got[0], got[1], round(got[2], 6), got[3]) == (1450, 6, 0.070833, 4)


def test_executed_checks_fail_on_row_count_and_channel_nulls(frames):
    report = quality.run_quality_checks(frames["raw"], frames["curated"], frames["reference"],
                                        frames["trending_analytics"], frames["category_analytics"],
                                        frames["channel_analytics"])
    failed = sorted(r["check_name"] for r in report.collect() if not r["passed"])
    assert report.count() == 15
    assert failed == ["curated_channel_title_null_pct", "curated_min_rows"]


def test_declared_checks_add_two_region_checks(frames):
    report = quality.run_declared_quality_checks(frames["raw"], frames["curated"], frames["reference"],
                                                 frames["trending_analytics"], frames["category_analytics"],
                                                 frames["channel_analytics"])
    statuses = {r["check_name"]: r["status"] for r in report.collect()}
    assert len(statuses) == 17 and statuses["channel_region"] == "pass" and statuses["category_region"] == "pass"
    assert statuses["raw_freshness"] == "error"


def test_missing_category_table_names_everything_unknown(spark, frames):
    empty = spark.createDataFrame([], schemas.CURATED_REFERENCE_DATA)
    names = {r[0] for r in marts.category_analytics(frames["curated"], marts.category_lookup(empty))
             .select("category_name").collect()}
    assert names == {"Unknown"}
