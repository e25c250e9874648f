"""Counter coercion and the ratios derived from counters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coerce_count(c: Column) -> Column:
    """Text or number of integral value ('12', '12.0', '1e3', '-3') as a bigint, else null."""
    text = c.cast("string")
    exact = text.try_cast("bigint")
    wide = text.try_cast("decimal(38,18)")
    integral = F.when(wide == F.floor(wide), wide.try_cast("bigint"))
    return F.coalesce(exact, integral)


def zero_fill(c: Column) -> Column:
    """A null counter becomes 0."""
    return F.coalesce(c, F.lit(0).cast("bigint"))


def like_ratio(likes: Column, views: Column) -> Column:
    """likes / views, or 0.0 unless views is positive."""
    return F.when(views > 0, likes.cast("double") / views.cast("double")).otherwise(F.lit(0.0))


def engagement_rate(likes: Column, comments: Column, views: Column) -> Column:
    """(likes + comments) / views, or 0.0 unless views is positive."""
    return F.when(views > 0, (likes + comments).cast("double") / views.cast("double")).otherwise(F.lit(0.0))
