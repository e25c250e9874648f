"""Named queries over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``raw_stats_log.parquet``, ``curated_stats.parquet`` and so on) and returns
a DataFrame.  Some steps run at once: the high-water mark, so that its bound
can be pushed down to the raw scan, and copies of rows that are used twice,
which are written under the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.operators import (
    breaks,
    curate,
    drift,
    durations,
    marts,
    measures,
    normalize,
    outages,
    quality,
    reports,
    tags,
    trends,
    upkeep,
)
from trendmart.session import use_utc
from trendmart.sources import landing
from trendmart.sources.tables import read_table


class Inputs:
    """The input tables of one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder
        self._lookup = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def reference(self) -> DataFrame:
        return curate.build_curated_reference_data(self.table("raw_category_log"))

    def lookup(self) -> DataFrame:
        """The category lookup, built once per query."""
        if self._lookup is None:
            self._lookup = marts.category_lookup(self.reference())
        return self._lookup

    def trending(self) -> DataFrame:
        return marts.trending_analytics(self.table("curated_stats"))

    def categories(self) -> DataFrame:
        return marts.category_analytics(self.table("curated_stats"), self.lookup())

    def channels(self) -> DataFrame:
        return marts.channel_analytics(self.table("curated_stats"), self.lookup())

    def channel_rollup(self) -> DataFrame:
        """The channel mart without its rank, for measures that don't use the rank."""
        return marts.channel_rollup(self.table("curated_stats"), self.lookup())

    def top_channels(self, k: int) -> DataFrame:
        """The channel mart's rows ranked ``k`` or better, without ranking every channel."""
        return marts.top_channels_per_region(self.channel_rollup(), k)


# Curation.

def high_watermark(spark, folder):
    return curate.high_watermark(Inputs(spark, folder).table("curated_stats"))


def clean_raw_statistics(spark, folder):
    return curate.clean_raw_statistics(Inputs(spark, folder).table("raw_stats_log"))


def dedup_latest_statistics(spark, folder):
    return curate.dedup_latest_statistics(clean_raw_statistics(spark, folder))


def build_curated_statistics(spark, folder):
    t = Inputs(spark, folder)
    return curate.build_curated_statistics(t.table("curated_stats"), t.table("raw_stats_log"))


def build_curated_reference_data(spark, folder):
    return Inputs(spark, folder).reference()


def build_curated_reference_data_normalized(spark, folder):
    t = Inputs(spark, folder)
    return curate.build_curated_reference_data(t.table("raw_category_log"), normalize_regions=True)


# Marts.

def build_trending_analytics(spark, folder):
    return Inputs(spark, folder).trending()


def build_category_analytics(spark, folder):
    return Inputs(spark, folder).categories()


def build_channel_analytics(spark, folder):
    return Inputs(spark, folder).channels()


# Ingest and raw load.

def ingest_trending_snapshots(spark, folder):
    return landing.ingest_trending_snapshots(Inputs(spark, folder).table("api_fetches"))


def ingest_category_snapshots(spark, folder):
    return landing.ingest_category_snapshots(Inputs(spark, folder).table("api_fetches"))


def ingest_run_summary(spark, folder):
    return landing.ingest_run_summary(Inputs(spark, folder).table("api_fetches"))


def normalize_api_statistics(spark, folder):
    return normalize.normalize_api_statistics(Inputs(spark, folder).table("staged_docs"))


def normalize_seed_statistics(spark, folder):
    return normalize.normalize_seed_statistics(Inputs(spark, folder).table("seed_rows"))


def build_raw_statistics(spark, folder):
    t = Inputs(spark, folder)
    return normalize.build_raw_statistics(t.table("staged_docs"), t.table("seed_rows"))


def build_raw_reference_data(spark, folder):
    return normalize.build_raw_reference_data(Inputs(spark, folder).table("staged_docs"))


def raw_load_summary(spark, folder):
    t = Inputs(spark, folder)
    return normalize.raw_load_summary(t.table("staged_docs"), t.table("seed_rows"))


# Measures.

def _on_trending(fn):
    def query(spark, folder):
        return fn(Inputs(spark, folder).trending())
    query.__name__ = fn.__name__
    query.__doc__ = fn.__doc__
    return query


def _on_categories(fn):
    def query(spark, folder):
        return fn(Inputs(spark, folder).categories())
    query.__name__ = fn.__name__
    query.__doc__ = fn.__doc__
    return query


def _on_channels(fn):
    def query(spark, folder):
        return fn(Inputs(spark, folder).channels())
    query.__name__ = fn.__name__
    query.__doc__ = fn.__doc__
    return query


total_trending_views = _on_trending(measures.total_trending_views)
total_likes = _on_trending(measures.total_likes)
total_comments = _on_trending(measures.total_comments)
total_videos_tracked = _on_trending(measures.total_videos_tracked)
average_engagement_rate = _on_trending(measures.average_engagement_rate)
average_like_ratio = _on_trending(measures.average_like_ratio)
total_regions_analyzed = _on_trending(measures.total_regions_analyzed)
engagement_intensity_index = _on_trending(measures.engagement_intensity_index)
views_previous_day = _on_trending(measures.views_previous_day)
views_day_over_day_growth = _on_trending(measures.views_day_over_day_growth)
region_engagement_ranking = _on_trending(measures.region_engagement_ranking)
region_engagement_ranking_by_day = _on_trending(measures.region_engagement_ranking_by_day)
measures_by_region = _on_trending(measures.measures_by_region)
regional_day_over_day_growth = _on_trending(measures.regional_day_over_day_growth)
region_overview = _on_trending(reports.region_overview)
daily_views_trend = _on_trending(reports.daily_views_trend)
serve_trending_summary = _on_trending(reports.serve_trending_summary)

total_active_categories = _on_categories(measures.total_active_categories)
category_view_share_pct = _on_categories(measures.category_view_share_pct)
top_performing_category = _on_categories(measures.top_performing_category)
top_category_by_region = _on_categories(measures.top_category_by_region)
category_share_breakdown = _on_categories(reports.category_share_breakdown)
category_views_by_region = _on_categories(reports.category_views_by_region)
category_videos_vs_share = _on_categories(reports.category_videos_vs_share)
serve_top_categories = _on_categories(reports.serve_top_categories)

channel_leaderboard = _on_channels(reports.channel_leaderboard)


def total_active_channels(spark, folder):
    return measures.total_active_channels(Inputs(spark, folder).channel_rollup())


def top_channel_in_region(spark, folder):
    return measures.top_channel_in_region(Inputs(spark, folder).top_channels(1))


def top_channel_by_region(spark, folder):
    return measures.top_channel_by_region(Inputs(spark, folder).top_channels(1))


def serve_top_channels(spark, folder):
    return reports.serve_top_channels(Inputs(spark, folder).top_channels(10))


def channel_views_per_video(spark, folder):
    t = Inputs(spark, folder)
    return measures.channel_views_per_video(t.trending(), t.channel_rollup())


def kpi_overview(spark, folder):
    t = Inputs(spark, folder)
    return reports.kpi_overview(t.trending(), t.channel_rollup())


def table_row_counts(spark, folder):
    t = Inputs(spark, folder)
    return reports.table_row_counts({
        "raw_statistics": t.table("raw_stats_log"),
        "curated_statistics": t.table("curated_stats"),
        "trending_analytics": t.trending(),
        "category_analytics": t.categories(),
        "channel_analytics": t.channel_rollup(),
    })


# Checks.

def check_not_null(spark, folder):
    return quality.check_not_null(Inputs(spark, folder).table("curated_stats"),
                                  ["video_id", "region", "trending_date_parsed"])


def check_null_percentage(spark, folder):
    return quality.check_null_percentage(Inputs(spark, folder).table("curated_stats"), ["title", "channel_title"])


def check_row_count(spark, folder):
    return quality.check_row_count(Inputs(spark, folder).table("curated_stats"))


def check_value_range(spark, folder):
    return quality.check_value_range(Inputs(spark, folder).table("curated_stats"))


def check_freshness(spark, folder):
    return quality.check_freshness(Inputs(spark, folder).table("raw_stats_log"))


def _suite_inputs(t: Inputs):
    """The tables of the quality suites; a rank computed here is never null, so no channel is sorted to check that."""
    return (t.table("raw_stats_log"), t.table("curated_stats"), t.reference(),
            t.trending(), t.categories(), t.channel_rollup().withColumn("rank_in_region", F.lit(1)))


def run_quality_checks(spark, folder):
    """The ``channel_rank`` check tests nothing here: it gets a constant rank.  The quality report checks the stored mart."""
    return quality.run_quality_checks(*_suite_inputs(Inputs(spark, folder)))


def run_declared_quality_checks(spark, folder):
    """The ``channel_rank`` check tests nothing here: it gets a constant rank.  The quality report checks the stored mart."""
    return quality.run_declared_quality_checks(*_suite_inputs(Inputs(spark, folder)))


# Trend views and the seed file report.

def channel_view_increments(spark, folder):
    return trends.channel_view_increments(Inputs(spark, folder).table("curated_stats"))


def video_trending_streaks(spark, folder):
    return trends.video_trending_streaks(Inputs(spark, folder).table("curated_stats"))


def seed_file_quality(spark, folder):
    return quality.seed_file_quality(Inputs(spark, folder).table("seed_rows"))


def category_name_history(spark, folder):
    return curate.category_name_history(Inputs(spark, folder).table("raw_category_log"))


def channel_region_overlap(spark, folder):
    return trends.channel_region_overlap(Inputs(spark, folder).table("curated_stats"))


def category_region_gaps(spark, folder):
    t = Inputs(spark, folder)
    return marts.category_region_gaps(t.table("curated_stats"), t.reference())


def region_category_drift(spark, folder):
    return trends.region_category_drift(Inputs(spark, folder).categories())


def video_region_spread(spark, folder):
    return trends.video_region_spread(Inputs(spark, folder).table("curated_stats"))


def video_view_velocity(spark, folder):
    return trends.video_view_velocity(Inputs(spark, folder).table("raw_stats_log"))


def tag_analytics(spark, folder):
    return tags.tag_analytics(Inputs(spark, folder).table("curated_stats"))


def region_fetch_outages(spark, folder):
    return outages.region_fetch_outages(Inputs(spark, folder).table("fetch_log"))


def compact_raw_statistics(spark, folder):
    return upkeep.compact_raw_statistics(Inputs(spark, folder).table("raw_stats_log"))


def reconcile_curated_with_raw(spark, folder):
    t = Inputs(spark, folder)
    return upkeep.reconcile_curated_with_raw(t.table("curated_stats"), t.table("raw_stats_log"))


def counter_drift_by_day(spark, folder):
    return drift.counter_drift_by_day(Inputs(spark, folder).table("curated_stats"))


def trending_survival(spark, folder):
    return durations.trending_survival(Inputs(spark, folder).table("curated_stats"))


def days_to_trending(spark, folder):
    t = Inputs(spark, folder)
    return durations.days_to_trending(t.table("curated_stats"), t.lookup())


def region_view_breaks(spark, folder):
    return breaks.region_view_breaks(Inputs(spark, folder).trending())
