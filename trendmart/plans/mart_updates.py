"""Marts that keep up with an hourly schedule: only changed days of curated statistics are read.

Beside the marts lie partial results: rows per region and day, rows per
category id and day, what each video adds to its channel on each day, and
totals per channel.  An update works out the days whose files changed since
the last one, replaces their partial results, and writes the marts from them.

Everything that an update changes is first written to a folder of its own.
From there it is put in place by overwrites that can be repeated, and the list
of files seen comes last.  So a run that was cut short either counts for
nothing, or is completed by the next one.
"""

import hashlib
import re
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart import schemas
from trendmart.operators import channel_totals, marts
from trendmart.plans.layout import CURATED_PARTITION, Layout, read_curated, read_reference
from trendmart.session import use_utc
from trendmart.sources.tables import (
    by_partition,
    conform,
    finish_replacements,
    mark_applied,
    overwrite_partitions,
    overwrite_table,
    path_exists,
    read_table_or_empty,
    remove_own_folder,
    unfinished_copies,
)

MARTS = {"trending_analytics": schemas.TRENDING_ANALYTICS, "category_analytics": schemas.CATEGORY_ANALYTICS,
         "channel_analytics": schemas.CHANNEL_ANALYTICS}
# Small partial results, which an update writes whole; of the videos of channels it replaces the changed days.
SMALL = {"region_days": schemas.TRENDING_ANALYTICS, "category_days": schemas.CATEGORY_DAYS,
         "channel_totals": schemas.CHANNEL_TOTALS}
NAMES = "category names"


def curated_versions(spark: SparkSession, layout: Layout) -> dict[str, str]:
    """Per trending day: a digest of the names of its files, which changes whenever the day is written."""
    files = defaultdict(list)
    if path_exists(spark, layout.curated_statistics):
        for name in read_curated(spark, layout).inputFiles():
            files[re.search(rf"/{CURATED_PARTITION}=([^/]+)/", name)[1]].append(name)
    return {day: hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest() for day, names in files.items()}


def names_version(reference: DataFrame) -> str:
    """A digest of the category names, whatever their order."""
    row = reference.agg(F.count("*"), F.sum(F.xxhash64("id", "region", "category_name").cast("decimal(38,0)"))).first()
    return f"{row[0]} {row[1]}"


def update_marts(spark: SparkSession, layout: Layout) -> dict:
    """Bring the three marts in line with the layout's curated tables; they are created when they don't exist yet.

    Days of curated statistics whose files are those of the last update are
    not read.  When no day and no category name changed, nothing is written.
    Days are expected to be rewritten, never removed.
    """
    use_utc(spark)
    finish_replacements(spark, layout.curated_statistics, schemas.CURATED_STATISTICS, [CURATED_PARTITION])
    for folder in unfinished_copies(spark, layout.partial("updates/*/seen/_SUCCESS")):
        _put_in_place(spark, layout, folder)
        mark_applied(spark, folder)
    seen = dict(map(tuple, read_table_or_empty(spark, layout.partial("seen"), schemas.SEEN_PARTS).collect()))
    days = curated_versions(spark, layout)
    now = days | {NAMES: names_version(read_reference(spark, layout))}
    if now == seen and all(path_exists(spark, layout.mart(name)) for name in MARTS):
        return {"marts": [], "changed_days": []}
    changed = sorted(day for day, version in days.items() if seen.get(day) != version)
    folder = layout.partial(f"updates/{uuid.uuid4().hex}")
    _write_changes(spark, layout, folder, changed)
    spark.createDataFrame(list(now.items()), schemas.SEEN_PARTS).coalesce(1).write.parquet(f"{folder}/seen")
    _put_in_place(spark, layout, folder)
    remove_own_folder(spark, folder)
    return {"marts": list(MARTS), "changed_days": changed}


def _write_changes(spark: SparkSession, layout: Layout, folder: str, changed: list[str]) -> None:
    """The new partial results of the changed days, and the channel totals that follow from them."""
    in_changed = F.col(CURATED_PARTITION).isin([F.lit(day).cast("date") for day in changed])
    curated = read_curated(spark, layout).where(in_changed)

    def written(rows: DataFrame, name: str, schema) -> DataFrame:
        conform(rows, schema).write.parquet(f"{folder}/{name}")
        return spark.read.schema(schema).parquet(f"{folder}/{name}")

    for name, rows in (("region_days", marts.trending_analytics(curated)), ("category_days", marts.category_days(curated))):
        others = read_table_or_empty(spark, layout.partial(name), SMALL[name]).where(~in_changed)
        written(others.unionByName(rows), name, SMALL[name])
    after = written(channel_totals.channel_videos(curated), "channel_videos", schemas.CHANNEL_VIDEOS)
    known = read_table_or_empty(spark, layout.partial("channel_videos"), schemas.CHANNEL_VIDEOS)
    before, other_days = known.where(in_changed), known.where(~in_changed)
    moved = channel_totals.moved_videos(before, after)
    moved = written(moved, "moved_videos", moved.schema)
    totals = read_table_or_empty(spark, layout.partial("channel_totals"), schemas.CHANNEL_TOTALS)
    changes = channel_totals.total_changes(before, after, moved, other_days)
    written(channel_totals.add_changes(totals, changes), "channel_totals", schemas.CHANNEL_TOTALS)


def _put_in_place(spark: SparkSession, layout: Layout, folder: str) -> None:
    """Take over the partial results of an update and write the marts from them; repeating it changes nothing."""
    staged = lambda name, schema: spark.read.schema(schema).parquet(f"{folder}/{name}")
    videos = by_partition(staged("channel_videos", schemas.CHANNEL_VIDEOS), [CURATED_PARTITION])
    overwrite_partitions(videos, layout.partial("channel_videos"), schemas.CHANNEL_VIDEOS, [CURATED_PARTITION])
    small = {name: staged(name, schema) for name, schema in SMALL.items()}
    for name, rows in small.items():
        overwrite_table(rows, layout.partial(name), SMALL[name])

    lookup = marts.category_lookup(read_reference(spark, layout))
    channels = channel_totals.channels_of_totals(small["channel_totals"])
    built = {
        "trending_analytics": small["region_days"],
        "category_analytics": marts.category_mart(small["category_days"], lookup),
        "channel_analytics": marts.rank_in_region(marts.with_category_list(channels, lookup)),
    }
    for name, mart in built.items():
        overwrite_table(mart, layout.mart(name), MARTS[name])
    overwrite_table(staged("seen", schemas.SEEN_PARTS), layout.partial("seen"), schemas.SEEN_PARTS)
