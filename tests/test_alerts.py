"""Alerts over a made-up request log, cut into batches at any row, against a plain search."""

import datetime as dt
import random

import pytest

from trendmart import schemas
from trendmart.streaming.alerts import LEVELS, silence_alerts

START = dt.datetime(2024, 1, 1)
HOUR = dt.timedelta(hours=1)


def made_up_log(chosen):
    rows = []
    for hour in range(0, 150, 6):
        for region in ("us", "de", "fr"):
            if region == "fr" and hour > 40:  # no longer requested
                continue
            down = region == "de" and 30 <= hour < 90
            for dataset in ("trending", "categories"):
                failed = down or chosen.random() < 0.1
                rows.append((len(rows), START + hour * HOUR, region, dataset, None if failed else "{}", "down" if failed else None))
    return rows


def plain_alerts(rows):
    runs = {}
    for _, time, region, _, _, error in rows:
        runs[region, time] = runs.get((region, time), True) and error is None
    last, found = max(time for _, time in runs), set()
    for region in {region for region, _ in runs}:
        times = sorted(time for r, time in runs if r == region)
        good = [time for time in times if runs[region, time]]
        for since in {times[0], *good}:
            for level, hours in LEVELS.items():
                due = since + hours * HOUR
                if due < last and not any(since < time <= due for time in good):
                    found.add((region, since, level, due))
    return found


@pytest.mark.parametrize("seed, cuts", [(1, 0), (2, 3), (3, 4)])
def test_batches_cut_anywhere_give_each_alert_once(spark, seed, cuts):
    chosen = random.Random(seed)
    rows = made_up_log(chosen)
    ends = [0, *sorted(chosen.sample(range(1, len(rows)), cuts)), len(rows)]
    state, found = spark.createDataFrame([], schemas.REGION_SILENCE), []
    for start, end in zip(ends, ends[1:]):
        alerts, after = silence_alerts(spark.createDataFrame(rows[start:end], schemas.API_FETCHES), state)
        found += [tuple(row) for row in alerts.collect()]
        state = spark.createDataFrame(after.collect(), schemas.REGION_SILENCE)
    assert len(found) == len(set(found)) and set(found) == plain_alerts(rows) != set()
