"""Outages of the hourly fetch, from its request log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions import normalize_region, sql
from trendmart.sources.landing import succeeded


def region_fetch_outages(requests: DataFrame) -> DataFrame:
    """Per region: each unbroken series of failed runs, the run that ended it, and the runs that failed everywhere.

    A region succeeds in a run when a request for each dataset did.  Runs that
    didn't ask for a region are passed over.  Bodies are judged and reduced to
    one row per run and region first; the windows hold one row per run of a
    region, or per region of a run.
    """
    answered = requests.select(
        normalize_region(F.col("region")).alias("region"), "run_ts", "dataset", succeeded(requests).alias("_ok")
    )
    runs = answered.groupBy("region", "run_ts").agg(
        (F.max(F.col("_ok") & (F.col("dataset") == "trending")) & F.max(F.col("_ok") & (F.col("dataset") == "categories")))
        .alias("_ok")
    )
    by_time = Window.partitionBy("region").orderBy("run_ts")
    placed = (
        runs.withColumn("_blackout", ~F.max("_ok").over(Window.partitionBy("run_ts")))
        .withColumn("_next", F.lead("run_ts").over(by_time))
        .withColumn("_series", F.count_if("_ok").over(by_time))
    )
    return placed.where(~F.col("_ok")).groupBy("region", "_series").agg(
        F.min("run_ts").alias("started"),
        F.max("run_ts").alias("last_failed"),
        F.max_by("_next", "run_ts").alias("recovered"),
        F.count("*").alias("failed_runs"),
        F.count_if("_blackout").alias("blackout_runs"),
    ).drop("_series")


# Reference SQL (DuckDB, over views named like the input tables).
REGION_RUNS_SQL = f"""
    SELECT run_ts, region, bool_or(dataset = 'trending' AND ok) AND bool_or(dataset = 'categories' AND ok) AS ok
    FROM (
      SELECT run_ts, {sql.normalize_region('region')} AS region, dataset,
             error IS NULL AND (CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END) AS ok
      FROM fetch_log)
    GROUP BY run_ts, region"""

REGION_FETCH_OUTAGES_SQL = f"""
    WITH r AS ({REGION_RUNS_SQL}),
    p AS (SELECT *, NOT bool_or(ok) OVER (PARTITION BY run_ts) AS blackout,
                 (SELECT min(n.run_ts) FROM r n WHERE n.region = r.region AND n.ok AND n.run_ts > r.run_ts) AS recovered,
                 (SELECT max(l.run_ts) FROM r l WHERE l.region = r.region AND l.ok AND l.run_ts < r.run_ts) AS before
          FROM r)
    SELECT region, timezone('UTC', min(run_ts)) AS started, timezone('UTC', max(run_ts)) AS last_failed,
           timezone('UTC', any_value(recovered)) AS recovered, count(*) AS failed_runs,
           count(*) FILTER (WHERE blackout) AS blackout_runs
    FROM p WHERE NOT ok GROUP BY region, before"""
