"""Running totals within groups of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W


def running_total(rows: DataFrame, group: str, part: Column, order: list[str], size: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows before this one in its group.

    Rows are ordered by ``part``, then by ``order``.  ``part`` cuts each group
    into pieces that fit a task: the totals of the pieces give each piece's
    start, and a window inside the piece gives the rest.  No group meets in one
    task.  ``group`` and ``part`` must not be null.  The rows are read twice,
    so give a stored table.
    """
    rows = rows.withColumn("_part", part).withColumn("_size", size.cast("long"))
    totals = rows.groupBy(group, "_part").agg(F.sum("_size").alias("_total"))
    before = W.Window.partitionBy(group).orderBy("_part").rowsBetween(W.Window.unboundedPreceding, -1)
    starts = totals.select(group, "_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_part_start"))
    inside = W.Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(W.Window.unboundedPreceding, -1)
    placed = rows.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    return (
        placed.join(starts, [group, "_part"])
        .withColumn(name, F.col("_part_start") + F.col("_inside"))
        .drop("_part", "_size", "_part_start", "_inside")
    )
