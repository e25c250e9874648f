"""Distributed ranks equal a per-group row_number, also when one group holds most rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendmart.operators.ranking import rank_within_groups


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_ranks_match_row_number_on_a_skewed_group(spark, coalesce):
    rows = [("hot", f"c{i:05d}", i % 37) for i in range(3000)]
    rows += [("cold", f"c{i}", 5) for i in range(7)] + [(None, "n1", 3), (None, "n0", 3), ("one", "x", None)]
    df = spark.createDataFrame(rows, "region string, title string, views long").repartition(16)
    df = df.withColumn("payload", F.sha2("title", 256))
    order = [F.col("views").desc_nulls_last(), F.col("title").asc_nulls_first()]
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = rank_within_groups(df, "region", order, "rank")
        window = Window.partitionBy("region").orderBy(*order)
        want = df.withColumn("rank", F.row_number().over(window).cast("bigint"))
        assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
