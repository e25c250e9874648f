"""Measures under a filter context agree with the per-region and whole-mart queries."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import bag
from trendmart.operators import measures
from trendmart.operators.measure_surface import MEASURES, evaluate
from trendmart.plans import queries as q


@pytest.fixture(scope="module")
def marts(spark, sf0001):
    t = q.Inputs(spark, sf0001)
    return {"trending": t.trending(), "categories": t.categories(), "channels": t.channels()}


def rounded(df):
    return bag(tuple(r) for r in df.collect())


def test_every_measure_evaluates_without_context(marts):
    for name in MEASURES:
        assert evaluate(marts, name).count() >= 1


def test_by_region_matches_the_per_region_query(marts):
    per_region = measures.measures_by_region(marts["trending"])
    for name in ("total_trending_views", "average_engagement_rate", "engagement_intensity_index"):
        assert rounded(evaluate(marts, name, by=["region"])) == rounded(per_region.select("region", name))


def test_top_category_ignores_a_category_filter(marts):
    unfiltered = evaluate(marts, "top_performing_category", by=["region"])
    filtered = evaluate(marts, "top_performing_category", by=["region"], where={"category_name": "category_name = 'Music'"})
    assert rounded(unfiltered) == rounded(filtered)
    assert rounded(unfiltered) == rounded(measures.top_category_by_region(marts["categories"])
                                          .select("region", F.col("top_category").alias("top_performing_category")))


def test_previous_day_shifts_before_the_date_filter(marts):
    day = marts["trending"].agg(F.max("trending_date_parsed")).first()[0]
    one_day = evaluate(marts, "views_previous_day", where={"trending_date_parsed": f"trending_date_parsed = DATE '{day}'"}).collect()
    full = {r[0]: r[2] for r in measures.views_previous_day(marts["trending"]).collect()}
    assert [(r[0], r[1]) for r in one_day] == [(day, full[day])]


def test_ranking_ranks_all_regions_before_the_region_filter(marts):
    full = {r["region"]: r["region_engagement_rank"] for r in measures.region_engagement_ranking(marts["trending"]).collect()}
    region = sorted(full)[0]
    got = evaluate(marts, "region_engagement_ranking", where={"region": f"region = '{region}'"}).collect()
    assert [(r[0], r[1]) for r in got] == [(region, full[region])]


def test_columns_missing_from_a_mart_are_refused(marts):
    with pytest.raises(ValueError):
        evaluate(marts, "channel_views_per_video", by=["trending_date_parsed"])
    with pytest.raises(ValueError):
        evaluate(marts, "total_likes", where={"category_name": "category_name = 'Music'"})


def test_two_mart_measure_matches_the_whole_mart_query(marts):
    got = evaluate(marts, "channel_views_per_video").first()[0]
    want = measures.channel_views_per_video(marts["trending"], marts["channels"]).first()[0]
    assert round(got, 6) == round(want, 6)


def test_top_category_keeps_the_other_filters(marts):
    region = marts["categories"].agg(F.min("region")).first()[0]
    where = {"region": F.col("region") == region, "category_name": F.col("category_name") == "none of them"}
    want = measures.top_category_by_region(marts["categories"]).where(F.col("region") == region).select("top_category")
    assert rounded(evaluate(marts, "top_performing_category", where=where)) == rounded(want)


def test_ranking_under_a_date_filter(marts):
    day = marts["trending"].agg(F.max("trending_date_parsed")).first()[0]
    one_day = marts["trending"].where(F.col("trending_date_parsed") == day)
    got = evaluate(marts, "region_engagement_ranking", where={"trending_date_parsed": F.col("trending_date_parsed") == day})
    assert rounded(got) == rounded(measures.region_engagement_ranking(one_day).select("region", "region_engagement_rank"))


def test_region_ranking_within_each_day(marts):
    got = evaluate(marts, "region_engagement_ranking", by=["trending_date_parsed"])
    daily = measures.region_engagement_ranking_by_day(marts["trending"])
    assert rounded(got) == rounded(daily.select("trending_date_parsed", "region", "region_engagement_rank"))
