"""Measures under a report's filter context: ``evaluate(marts, name, by=..., where=...)``.

A report evaluates a measure for each cell of a visual (``by``, the
grouping columns) under the report's filters (``where``).  The marts have
no relationships between them, so ``by`` and ``where`` may only use
columns that every mart the measure reads has; anything else is refused
rather than silently ignored.  Measures that change the filter context
follow their definitions: the top category ignores a category filter, the
previous-day measures shift the day before filtering, and the engagement
ranking ranks all regions, under the other filters, before the region filter
applies.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

T, C, H = "trending", "categories", "channels"

# Measure name -> (the mart it reads, its aggregate).
_SIMPLE = {
    "total_trending_views": (T, lambda: F.sum("total_views").cast("bigint")),
    "total_likes": (T, lambda: F.sum("total_likes").cast("bigint")),
    "total_comments": (T, lambda: F.sum("total_comments").cast("bigint")),
    "total_videos_tracked": (T, lambda: F.sum("total_videos").cast("bigint")),
    "average_engagement_rate": (T, lambda: F.avg("avg_engagement_rate")),
    "average_like_ratio": (T, lambda: F.avg("avg_like_ratio")),
    "total_active_channels": (H, lambda: F.count_distinct("channel_title").cast("bigint")),
    "total_active_categories": (C, lambda: F.count_distinct("category_name").cast("bigint")),
    "total_regions_analyzed": (T, lambda: F.count_distinct("region").cast("bigint")),
    "category_view_share_pct": (C, lambda: F.avg("view_share_pct")),
    "top_channel_in_region": (H, lambda: F.max(F.when(F.col("rank_in_region") == 1, F.col("channel_title")))),
    "engagement_intensity_index": (T, lambda: (F.avg("avg_engagement_rate") * 100.0) * (F.avg("avg_like_ratio") * 100.0)),
}
MEASURES = tuple(_SIMPLE) + ("top_performing_category", "channel_views_per_video", "views_previous_day",
                             "views_day_over_day_growth", "region_engagement_ranking")


# A report's filters: a condition per column, as SQL text or a Column.
Filters = Mapping[str, "str | Column"]


def _check(marts: dict[str, DataFrame], read: Sequence[str], by: Sequence[str], where: Filters) -> None:
    for key in read:
        missing = [c for c in [*by, *where] if c not in marts[key].columns]
        if missing:
            raise ValueError(f"{key} mart has no column {missing[0]!r} to group or filter by")


def _filtered(df: DataFrame, where: Filters) -> DataFrame:
    for condition in where.values():
        df = df.where(condition)
    return df


def _grouped(df: DataFrame, by: Sequence[str], *aggs: Column) -> DataFrame:
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def evaluate(marts: dict[str, DataFrame], name: str, by: Sequence[str] = (), where: Filters | None = None) -> DataFrame:
    """One measure over the marts ``{"trending", "categories", "channels"}``, per ``by`` cell, under ``where``.

    ``where`` maps a column to the condition on it, such as
    ``{"region": "region in ('us', 'gb')"}``.  Every mart that the measure
    reads must have the column.
    """
    by, where = list(by), dict(where or {})
    if name in _SIMPLE:
        key, aggregate = _SIMPLE[name]
        _check(marts, [key], by, where)
        return _grouped(_filtered(marts[key], where), by, aggregate().alias(name))
    if name == "top_performing_category":
        _check(marts, [C], by, where)
        where.pop("category_name", None)
        summed = _grouped(_filtered(marts[C], where), by + ["category_name"], F.sum("total_views").alias("_v"))
        best = F.min_by(F.col("category_name"), F.struct((-F.col("_v")).alias("v"), F.col("category_name").alias("n")))
        return _grouped(summed, by, best.alias(name))
    if name == "channel_views_per_video":
        _check(marts, [T, H], by, where)
        views = _filtered(marts[T], where).select(*by, F.col("total_views").alias("_views"),
                                                  F.lit(None).cast("bigint").alias("_videos"))
        videos = _filtered(marts[H], where).select(*by, F.lit(None).cast("bigint").alias("_views"),
                                                   F.col("total_videos").alias("_videos"))
        joined = _grouped(views.unionByName(videos), by, F.sum("_views").alias("_views"),
                          F.sum("_videos").alias("_videos"))
        ratio = (F.when(F.col("_views").isNull(), F.lit(None).cast("double"))
                 .when(F.coalesce(F.col("_videos"), F.lit(0)) == 0, F.lit(0.0))
                 .otherwise(F.col("_views").cast("double") / F.col("_videos").cast("double")))
        return joined.select(*by, ratio.alias(name))
    if name in ("views_previous_day", "views_day_over_day_growth"):
        _check(marts, [T], by, where)
        keys = [c for c in by if c != "trending_date_parsed"]
        daily = marts[T].groupBy(*keys, "trending_date_parsed").agg(F.sum("total_views").alias("_v"))
        previous = daily.select(*keys, F.date_add("trending_date_parsed", 1).alias("trending_date_parsed"),
                                F.col("_v").alias("_p"))
        shifted = daily.join(previous, keys + ["trending_date_parsed"], "left").withColumnRenamed("_v", "total_views")
        shifted = _filtered(shifted, where)
        if name == "views_previous_day":
            value = F.col("_p").cast("bigint")
        else:
            value = F.when(F.col("_p") != 0, (F.col("total_views") - F.col("_p")).cast("double") / F.col("_p"))
        return shifted.select(*keys, "trending_date_parsed", value.alias(name))
    if name == "region_engagement_ranking":
        _check(marts, [T], by, where)
        of_region = {c: where.pop(c) for c in list(where) if c == "region"}
        cells = [c for c in by if c != "region"]  # regions are ranked within each of these
        per_region = _filtered(marts[T], where).groupBy(*cells, "region").agg(F.avg("avg_engagement_rate").alias("_e"))
        rank = F.dense_rank().over(Window.partitionBy(*cells).orderBy(F.desc_nulls_last("_e")))
        ranked = per_region.select(*cells, "region", rank.cast("bigint").alias(name))
        return _filtered(ranked, of_region)
    raise ValueError(f"unknown measure {name!r}; known: {', '.join(MEASURES)}")
