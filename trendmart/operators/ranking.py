"""Exact ranks within groups without sending a whole group to one task.

``row_number()`` over ``partitionBy(group)`` sorts every row of a group in a
single task, so one large group becomes one straggler.  Here the rows are
sorted globally instead: a range-partitioned sort spreads even a single
group over many partitions.  The sorted rows are written once, each with its
partition and its position there.  The rows of a group in earlier partitions
are counted in a small aggregate with one row per partition and group.  The
rank is that count plus the position in the partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.session import new_run_dir


def rank_within_groups(df: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: 1..n within each ``group`` under ``order``, which must be a total order.

    Ties must be broken by ``order`` itself, so the ranks are the same on
    every run.  Rows and counts both come from the written copy: planned
    twice, the sort could cut its partitions at different rows.
    """
    folder = new_run_dir(df.sparkSession, "ranks")
    ordered = df.orderBy(F.col(group).asc_nulls_first(), *order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
    ordered.write.parquet(folder)
    positioned = df.sparkSession.read.schema(ordered.schema).parquet(folder)
    per_part = positioned.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        F.col("_part").alias("_o_part"), F.col(group).alias("_o_group"), "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    # One row per sort partition and group: each partition holds a contiguous range of the order, so
    # there are at most (partitions + groups) rows, bounded by the shuffle width and the group count.
    joined = positioned.join(
        F.broadcast(offsets),
        (positioned["_part"] == offsets["_o_part"]) & positioned[group].eqNullSafe(offsets["_o_group"]),
    )
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return joined.withColumn(name, rank).drop("_part", "_pos", "_o_part", "_o_group", "_first", "_offset")
