"""Column functions on small rows built here, odd values included.

The paths, dates and counters below are made up for the test, the malformed ones on purpose.
"""

import datetime as dt

from pyspark.sql import functions as F

from trendmart.functions import (
    coerce_count,
    decode_path,
    normalize_region,
    null_tokens_to_null,
    parse_instant,
    parse_seed_trending_date,
    parse_trending_date,
    region_from_path,
    route_of_path,
    utc_date,
)


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_decode_path_keeps_plus_and_bad_escapes(spark):
    got = one_column(spark, ["a%20b+c", "GB%20videos", "bad%zz", "x%FF%20y", "caf%C3%A9", "100%", None], decode_path)
    assert got == ["a b+c", "GB videos", "bad%zz", "x%FF%20y", "café", "100%", None]


def test_region_from_path_takes_the_first_region_segment(spark):
    paths = ["youtube/raw_statistics/region=US/a.csv", "youtube/raw_statistics/historical/m.csv",
             "region=gb/x/region=us/y.json", "youtube/xregion=de/a.json", "youtube/region=/a.json"]
    assert one_column(spark, paths, region_from_path) == ["US", "unknown", "gb", "unknown", ""]


def test_route_of_path(spark):
    paths = ["youtube/raw_statistics/region=us/date=d/hour=01/x.json", "youtube/raw_statistics/r/x.csv",
             "youtube/raw_statistics_reference_data/region=us/us_category_id.json",
             "youtube/raw_statistics/region=ar/x.json.tmp", "youtube/raw_statistics/region=eg/_x.done", "other/x.json"]
    assert one_column(spark, paths, route_of_path) == [
        "statistics_json", "statistics_csv", "categories_json", "ignored", "ignored", "ignored"]


def test_normalize_region_strips_unicode_white_space(spark):
    got = one_column(spark, [" US ", "\tgb", "de　", " FR\n", "us"], normalize_region)
    assert got == ["us", "gb", "de", "fr", "us"]


def test_coerce_count(spark):
    got = one_column(spark, ["12", "12.0", "1e3", "12.5", "abc", "-3", "", None, "99999999999999999999"], coerce_count)
    assert got == [12, 12, 1000, None, None, -3, None, None, None]


def test_null_tokens(spark):
    got = one_column(spark, ["", "NA", "n/a", "#N/A", "nan", "x", " NA", None], null_tokens_to_null)
    assert got == [None, None, None, None, None, "x", " NA", None]


def test_seed_dates_are_year_day_month(spark):
    got = one_column(spark, ["17.14.11", "18.5.3", "17.31.02", "99.01.02", "2018-01-05", "17.4.1", "68.01.01"],
                     parse_seed_trending_date)
    assert got == [dt.date(2017, 11, 14), dt.date(2018, 3, 5), None, dt.date(1999, 2, 1), None,
                   dt.date(2017, 1, 4), dt.date(2068, 1, 1)]


def test_instants_compare_across_offsets(spark):
    values = ["2024-01-01T05:30:00+05:30", "2024-01-01T00:00:00Z", "2024-01-01T00:00:00.000000+00:00",
              "2024-01-01", "junk", None]
    got = one_column(spark, values, lambda c: F.unix_micros(parse_instant(c)))
    assert got[:3] == [1704067200000000] * 3
    assert got[3:] == [None, None, None]


def test_utc_date_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = one_column(spark, ["2024-01-01T23:30:00-05:00"], lambda c: utc_date(parse_instant(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2024, 1, 2)]


def test_trending_date_by_source(spark):
    df = spark.createDataFrame(
        [("2024-01-01T23:00:00-02:00", "youtube_api_v3"), ("24.02.01", "kaggle_historical"),
         ("24.02.01", "youtube_data_api_v3"), ("2024-01-01T23:00:00Z", "kaggle_historical")], "raw string, source string")
    got = [r[0] for r in df.select(parse_trending_date(F.col("raw"), F.col("source"))).collect()]
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 2), None, None]
