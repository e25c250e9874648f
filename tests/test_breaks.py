"""Segments of daily views against a search over all cuts."""

import itertools
import math
import random

import numpy as np

from trendmart.operators.breaks import best_segments, region_view_breaks


def plain_cost(x, starts, penalty):
    parts = [x[a:b] for a, b in zip(starts, [*starts[1:], len(x)])]
    return sum(float(((part - part.mean()) ** 2).sum()) + penalty for part in parts)


def test_split_is_the_cheapest_of_all():
    chosen = random.Random(1)
    for _ in range(60):
        n = chosen.randrange(1, 11)
        x = np.array([chosen.choice([0, 5, 5, 9]) + chosen.choice([0, chosen.random()]) for _ in range(n)])
        penalty = chosen.choice([0, 0.5, 3.0])
        splits = [[0, *cuts] for k in range(n) for cuts in itertools.combinations(range(1, n), k)]
        costs = {tuple(split): plain_cost(x, split, penalty) for split in splits}
        least = min(costs.values())
        fewest = min(len(split) for split, cost in costs.items() if cost <= least + 1e-9)
        got = best_segments(x, penalty)
        assert costs[tuple(got)] <= least + 1e-6 and len(got) == fewest


def test_planted_break_gaps_and_single_days(spark):
    rows = [("us", f"2024-01-{day:02}", 1000 + day if day < 15 else 90_000 + day) for day in range(1, 29) if day != 7]
    rows += [("de", "2024-01-05", -4), ("fr", "2024-01-01", 7), ("fr", "2024-01-09", 7)]
    frame = spark.createDataFrame(rows, "region string, d string, total_views long").selectExpr(
        "region", "cast(d as date) as trending_date_parsed", "total_views")
    got = sorted((r.region, str(r.segment_start), str(r.segment_end), r.days, r.mean_daily_views) for r in region_view_breaks(frame).collect())
    before = [views for region, _, views in rows if region == "us" and views < 5000]
    assert got == [
        ("de", "2024-01-05", "2024-01-05", 1, -4.0), ("fr", "2024-01-01", "2024-01-09", 2, 7.0),
        ("us", "2024-01-01", "2024-01-14", 13, sum(before) / 13), ("us", "2024-01-15", "2024-01-28", 14, 90_021.5),
    ]
    assert math.isclose(sum(before) / 13, 1007.538, abs_tol=0.01)
    assert region_view_breaks(frame.limit(0)).count() == 0
