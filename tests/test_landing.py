"""Stamped documents round-trip: body plus envelope, nothing else changed.

The responses below are made up for the test, including the failed and malformed ones.
"""

import datetime as dt
import json

from trendmart import schemas
from trendmart.plans import jobs
from trendmart.sources import landing

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 3, 5, 7, 0, 2, 123456, tzinfo=UTC)
LATER = dt.datetime(2024, 3, 5, 19, 0, 2, tzinfo=UTC)
PRETTY = '{\n  "items": [\n    {"id": "a", "statistics": {"viewCount": 12}}\n  ],\n  "etag": "x"\n}\n'


def fetches(spark):
    rows = [
        (1, RUN, " US ", "trending", PRETTY, None),
        (2, RUN, "us", "categories", '{"items": [{"id": "10", "snippet": {"title": "Music"}}]}', None),
        (3, RUN, "gb", "trending", "{}", None),
        (4, RUN, "gb", "trending", '{"items": []}', None),
        (5, RUN, "de", "trending", None, "HTTP Error 403: Forbidden"),
        (6, RUN, "fr", "trending", "<html><body>Service Unavailable</body></html>", None),
        (7, LATER, "us", "categories", '{"items": [{"id": "10", "snippet": {"title": "Musik"}}]}', None),
    ]
    return spark.createDataFrame(rows, schemas.API_FETCHES)


def test_trending_documents_are_the_body_plus_the_envelope(spark):
    got = {r["region"]: r for r in landing.ingest_trending_snapshots(fetches(spark)).collect()}
    assert sorted(got) == ["gb", "us"]
    us = got["us"]
    assert (us["ingestion_id"], us["date"], us["hour"], us["video_count"]) == ("20240305_070002", "2024-03-05", "07", 1)
    document = json.loads(us["document"])
    meta = document.pop("_pipeline_metadata")
    assert document == json.loads(PRETTY)
    assert meta == {"ingestion_id": "20240305_070002", "region": "us",
                    "ingestion_timestamp": "2024-03-05T07:00:02.123456+00:00", "video_count": 1,
                    "source": "youtube_data_api_v3"}
    gb = json.loads(got["gb"]["document"])
    assert gb["items"] == [] and gb["_pipeline_metadata"]["video_count"] == 0
    assert "\n" not in us["document"]


def test_category_documents_keep_the_latest_run_of_the_day(spark):
    got = landing.ingest_category_snapshots(fetches(spark)).collect()
    assert len(got) == 1
    row = got[0]
    assert row["path"] == "youtube/raw_statistics_reference_data/region=us/date=2024-03-05/us_category_id.json"
    document = json.loads(row["document"])
    meta = document.pop("_pipeline_metadata")
    assert document["items"][0]["snippet"]["title"] == "Musik"
    assert meta["ingestion_id"] == "20240305_190002" and "video_count" not in meta


def test_run_summary_counts_regions_needing_both_requests(spark):
    summary = landing.ingest_run_summary(fetches(spark)).collect()
    by_run = {r["run_ts"].replace(tzinfo=None): r for r in summary}
    first = by_run[RUN.replace(tzinfo=None)]
    assert (first["regions_total"], first["regions_succeeded"], first["failed_requests"]) == (4, 1, 2)
    assert not first["run_failed"]
    later = by_run[LATER.replace(tzinfo=None)]
    assert (later["regions_total"], later["regions_succeeded"], later["run_failed"]) == (1, 0, True)


def test_a_failed_run_does_not_mark_later_ones(spark, scratch_dir):
    layout = jobs.Layout(scratch_dir)
    rows = fetches(spark)
    assert jobs.run_hourly_ingest(spark, rows.where("response_id = 6"), layout)["failed"]
    good = jobs.run_hourly_ingest(spark, rows.where("response_id in (1, 2)"), layout)
    assert not good["failed"] and good["summary"].count() == 2
