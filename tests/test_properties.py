"""Properties: column functions against Python models, and invariants of the marts and the upsert."""

from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.oracle import bag
from trendmart.functions import coerce_count, normalize_region
from trendmart.operators import curate, marts
from trendmart.plans import queries as q
from trendmart.sources.tables import read_table

BIGINT = (-(2**63), 2**63 - 1)


def model_count(text):
    if text is None:
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not value.is_finite() or value != value.to_integral_value():
        return None
    whole = int(value)
    return whole if BIGINT[0] <= whole <= BIGINT[1] and abs(value) < Decimal(10) ** 20 else None


numbers = st.one_of(
    st.integers(-(10**12), 10**12).map(str),
    st.tuples(st.integers(0, 10**6), st.integers(0, 3)).map(lambda t: f"{t[0]}." + "0" * t[1]),
    st.tuples(st.integers(0, 999), st.integers(1, 999)).map(lambda t: f"{t[0]}.{t[1]}"),
    st.tuples(st.integers(1, 9), st.integers(0, 6)).map(lambda t: f"{t[0]}e{t[1]}"),
    st.sampled_from(["", "abc", "NA", "-", "1e", ".5", "1.5e1", "12.0", "-3", "+7", "0x10"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=60))
def test_coerce_count_matches_a_decimal_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(coerce_count(F.col("v"))).collect()]
    assert got == [model_count(v) for v in values]


regions = st.text(alphabet=" \t\n　 usGBde", max_size=8)


@settings(max_examples=5, deadline=None)
@given(st.lists(regions, min_size=1, max_size=40))
def test_normalize_region_matches_strip_and_lower(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_region(F.col("v"))).collect()]
    assert got == [v.strip().lower() for v in values]


def test_marts_ignore_input_partitioning(spark, sf0001):
    curated = read_table(spark, sf0001, "curated_stats")
    lookup = q.Inputs(spark, sf0001).lookup()
    for build in (marts.trending_analytics, lambda c: marts.category_analytics(c, lookup),
                  lambda c: marts.channel_analytics(c, lookup)):
        a = bag(tuple(r) for r in build(curated).collect())
        b = bag(tuple(r) for r in build(curated.repartition(7, "video_id")).collect())
        assert a == b


def test_shares_sum_to_100_and_ranks_run_from_1(spark, sf001):
    categories = q.build_category_analytics(spark, sf001)
    sums = categories.groupBy("region", "trending_date_parsed").agg(
        F.sum("view_share_pct").alias("s"), F.sum("total_views").alias("v"))
    bad = sums.where((F.col("v") > 0) & (F.abs(F.col("s") - 100.0) > 1e-6)).count()
    assert bad == 0
    channels = q.build_channel_analytics(spark, sf001)
    ranks = channels.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.min("rank_in_region").alias("lo"),
                                           F.max("rank_in_region").alias("hi"),
                                           F.count_distinct("rank_in_region").alias("d"))
    assert ranks.where("lo != 1 OR hi != n OR d != n").count() == 0


def test_upsert_is_idempotent(spark, sf0001):
    target = read_table(spark, sf0001, "curated_stats")
    batch = curate.curated_statistics_batch(read_table(spark, sf0001, "raw_stats_log"))
    once = curate.upsert_by_key(target, batch)
    twice = curate.upsert_by_key(once, batch)
    assert bag(tuple(r) for r in once.collect()) == bag(tuple(r) for r in twice.collect())


def model_decode(path):
    import re

    def run(match):
        raw = bytes.fromhex(match.group(0).replace("%", ""))
        try:
            return raw.decode("utf-8")
        except UnicodeDecodeError:
            return match.group(0)

    return re.sub(r"(?:%[0-9A-Fa-f]{2})+", run, path)


path_parts = st.lists(st.sampled_from(["a", "/", "+", " ", "%20", "%2B", "%C3%A9", "%FF", "%", "%zz", "%e2%82%ac",
                                       "region=", "é"]), max_size=10).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(path_parts, min_size=1, max_size=50))
def test_decode_path_matches_a_per_run_model(spark, values):
    from trendmart.functions import decode_path

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(decode_path(F.col("v"))).collect()]
    assert got == [model_decode(v) for v in values]


def model_seed_date(text):
    import datetime as dt
    import re

    match = re.fullmatch(r"(\d{2})\.(\d{1,2})\.(\d{1,2})", text)
    if not match:
        return None
    yy, day, month = (int(g) for g in match.groups())
    try:
        return dt.date(1900 + yy if yy >= 69 else 2000 + yy, month, day)
    except ValueError:
        return None


seed_dates = st.one_of(
    st.tuples(st.integers(0, 99), st.integers(0, 35), st.integers(0, 14)).map(
        lambda t: f"{t[0]:02d}.{t[1]:02d}.{t[2]:02d}"),
    st.tuples(st.integers(0, 99), st.integers(1, 31), st.integers(1, 12)).map(lambda t: f"{t[0]:02d}.{t[1]}.{t[2]}"),
    st.sampled_from(["", "2018-01-05", "18.5", "1.2.3", "18.05.03 ", "x8.05.03", "180.5.3"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(seed_dates, min_size=1, max_size=60))
def test_seed_dates_match_a_calendar_model(spark, values):
    from trendmart.functions import parse_seed_trending_date

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_seed_trending_date(F.col("v"))).collect()]
    assert got == [model_seed_date(v) for v in values]
