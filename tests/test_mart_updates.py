"""Updated marts against a full rebuild, over series of changes made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, bag
from trendmart import schemas
from trendmart.operators import marts
from trendmart.plans import jobs, mart_updates
from trendmart.plans.layout import Layout, read_curated, read_reference
from trendmart.plans.mart_updates import update_marts
from trendmart.sources.tables import overwrite_table, read_table_or_empty, replace_partitions

DAYS = [dt.date(2024, 1, day) for day in range(1, 7)]


def curated_rows(spark, chosen, days):
    """Random curated rows of whole days; few videos, channels and categories, so that they meet often."""
    rows = []
    for day in days:
        for video in chosen.sample(range(12), chosen.randrange(1, 9)):
            views = chosen.randrange(1000)
            rows.append((f"v{video}", chosen.choice(["us", "de"]), day, chosen.choice(["one", "Two", None]),
                         chosen.choice(["1", "2", "", None]), views, chosen.randrange(50), chosen.random(), chosen.random()))
    frame = spark.createDataFrame(rows, "video_id string, region string, trending_date_parsed date, channel_title string,"
                                        " category_id string, views long, likes long, like_ratio double, engagement_rate double")
    missing = [f.name for f in schemas.CURATED_STATISTICS.fields if f.name not in frame.columns]
    return frame.dropDuplicates(["video_id", "region", "trending_date_parsed"]).select(
        "*", *[F.lit(None).alias(name) for name in missing])


def write_names(spark, layout, names):
    rows = [(id, name, region, None, None) for (id, region), name in names.items()]
    overwrite_table(spark.createDataFrame(rows, schemas.CURATED_REFERENCE_DATA), layout.curated_reference_data,
                    schemas.CURATED_REFERENCE_DATA)


def stored(spark, layout):
    return {name: bag(map(tuple, read_table_or_empty(spark, layout.mart(name), schema).collect()))
            for name, schema in mart_updates.MARTS.items()}


def rebuilt(spark, layout):
    built = marts.build_marts(read_curated(spark, layout), read_reference(spark, layout))
    return {name: bag(map(tuple, mart.collect())) for name, mart in built.items()}


def change_days(spark, layout, chosen, days):
    replace_partitions(curated_rows(spark, chosen, days), layout.curated_statistics, schemas.CURATED_STATISTICS,
                       ["trending_date_parsed"])


def test_any_series_of_changes_equals_a_rebuild(spark, scratch_dir):
    layout, chosen = Layout(scratch_dir), random.Random(11)
    names = {("1", "us"): "Music", ("2", "us"): "News", ("1", "de"): "Musik"}
    write_names(spark, layout, names)
    for days in (DAYS[:4], DAYS[3:5], DAYS[:1], [], DAYS[5:]):
        if days:
            change_days(spark, layout, chosen, days)
        else:
            write_names(spark, layout, names | {("2", "us"): "Nachrichten", ("", "de"): None})
        result = update_marts(spark, layout)
        assert result["changed_days"] == [str(day) for day in days]
        assert stored(spark, layout) == rebuilt(spark, layout)
    assert update_marts(spark, layout) == {"marts": [], "changed_days": []}


@pytest.mark.parametrize("step", ["overwrite_partitions", "overwrite_table", "_write_changes"])
def test_an_update_cut_short_is_made_up_for(spark, scratch_dir, monkeypatch, step):
    layout, chosen = Layout(scratch_dir), random.Random(5)
    write_names(spark, layout, {("1", "us"): "Music"})
    change_days(spark, layout, chosen, DAYS[:3])
    update_marts(spark, layout)
    change_days(spark, layout, chosen, DAYS[2:4])
    whole, calls = getattr(mart_updates, step), []

    def cut_short(*args):
        calls.append(1)
        if len(calls) == 3 or step != "overwrite_table":
            raise RuntimeError("cut short")
        whole(*args)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(mart_updates, step, cut_short)
        update_marts(spark, layout)
    change_days(spark, layout, chosen, DAYS[:1])
    update_marts(spark, layout)
    assert stored(spark, layout) == rebuilt(spark, layout)


def test_unchanged_days_are_not_read(spark, scratch_dir):
    layout, chosen = Layout(scratch_dir), random.Random(3)
    change_days(spark, layout, chosen, DAYS)
    update_marts(spark, layout)
    change_days(spark, layout, chosen, DAYS[:1])
    # Files that can't be read stand in for the other days.
    for name in read_curated(spark, layout).inputFiles():
        if "2024-01-01" not in name:
            with open(name.removeprefix("file://"), "w") as file:
                file.write("not a table")
    assert update_marts(spark, layout)["changed_days"] == ["2024-01-01"]


def test_update_after_a_curated_build_equals_sql(spark, sf0001):
    assert_matches(jobs.update_marts_query(spark, sf0001), sf0001, marts.UPDATED_MARTS_SQL)
