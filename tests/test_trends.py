"""Trend views on small curated rows made up for the test, against a brute-force computation."""

import datetime as dt
import random

from trendmart import schemas
from trendmart.operators.trends import channel_view_increments, video_trending_streaks


def curated(spark, rows):
    full = []
    for video, region, day, channel, views in rows:
        full.append((video, None, channel, "10", None, region, "youtube_api_v3", day, None, views, 0, None, 0, None,
                     0.0, 0.0, "2024-01-01T00:00:00Z", "f"))
    return spark.createDataFrame(full, schemas.CURATED_STATISTICS)


def brute_streaks(days):
    days = sorted(set(days))
    best, run = 1, 1
    for a, b in zip(days, days[1:]):
        run = run + 1 if (b - a).days == 1 else 1
        best = max(best, run)
    return days[0], days[-1], len(days), best


def test_streaks_match_brute_force(spark):
    rng = random.Random(3)
    start = dt.date(2024, 1, 1)
    rows, expected = [], {}
    for v in range(40):
        for region in ("us", "gb"):
            days = [start + dt.timedelta(days=rng.randrange(30)) for _ in range(rng.randrange(1, 12))]
            rows += [(f"v{v}", region, d, "c", 1) for d in days]
            expected[(f"v{v}", region)] = brute_streaks(days)
    got = {(r["video_id"], r["region"]): (r["first_trending_date"], r["last_trending_date"], r["trending_days"],
                                          r["longest_streak"])
           for r in video_trending_streaks(curated(spark, rows)).collect()}
    assert got == expected


def test_channel_increments_follow_the_previous_trending_day(spark):
    d = lambda n: dt.date(2024, 1, n)
    rows = [("a", "us", d(1), "Alpha", 100), ("b", "us", d(1), "Alpha", 50), ("a", "us", d(3), "Alpha", 180),
            ("a", "gb", d(2), "Alpha", 10), ("c", "us", d(1), None, 5)]
    got = sorted(tuple(r) for r in channel_view_increments(curated(spark, rows)).collect())
    assert got == [("Alpha", "gb", d(2), 1, 10, None, None), ("Alpha", "us", d(1), 2, 150, None, None),
                   ("Alpha", "us", d(3), 1, 180, d(1), 30)]
