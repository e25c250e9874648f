"""Intermediate tables in the cluster's shared folder."""

from pyspark.sql import DataFrame

from trendmart.session import new_run_dir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` once under the shared folder and read them back.

    The copy cuts the lineage, so a lost executor costs a reread and not the
    work above it, and its size on disk tells Spark whether to broadcast it.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
