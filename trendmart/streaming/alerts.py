"""A watch over the hourly fetch that warns once when a region has been silent for too long.

The stream's clock is the latest run seen, of any region.  Between batches it
keeps one row per region: when its silence began, and what its last run has
delivered so far.  A batch raises the alerts that fell due since the clock of
the batch before.  State and alerts are written per batch id, so a replayed
batch writes the same again, and a restart neither loses nor repeats an alert.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmart import schemas
from trendmart.functions import normalize_region
from trendmart.operators.outages import REGION_RUNS_SQL
from trendmart.session import use_utc
from trendmart.sources.landing import succeeded
from trendmart.sources.tables import read_table_or_empty

LEVELS = {"warn": 24, "error": 48}


def silence_alerts(requests: DataFrame, state: DataFrame, levels: dict[str, int] = LEVELS) -> tuple[DataFrame, DataFrame]:
    """The alerts that a batch of requests makes due, and the state after it.

    A silence starts at each run in which the region succeeded, and at its
    first run.  It is reported for a level if no successful run follows within
    the level's hours.  Batches must come in the order of ``run_ts``; one run
    may be spread over several.
    """
    delivered = lambda dataset: (succeeded(requests) & (F.col("dataset") == dataset)).alias(f"{dataset}_ok")
    rows = requests.select(normalize_region(F.col("region")).alias("region"), "run_ts", delivered("trending"), delivered("categories"))
    parts = ("region", "run_ts", "trending_ok", "categories_ok")
    runs = rows.unionByName(state.select(*parts)).groupBy("region", "run_ts").agg(
        F.max("trending_ok").alias("trending_ok"), F.max("categories_ok").alias("categories_ok"))
    time_of = lambda rows, column: rows.agg(F.unix_micros(F.max(column))).first()[0]
    before, clock = time_of(state, "clock"), F.timestamp_micros(F.lit(time_of(runs, "run_ts")))

    by_time = Window.partitionBy("region").orderBy("since")
    first_runs = runs.groupBy("region").agg(F.min("run_ts").alias("since")).join(state.select("region"), "region", "left_anti")
    successes = runs.where("trending_ok and categories_ok").select("region", F.col("run_ts").alias("since"))
    silences = state.select("region", "since").unionByName(first_runs).unionByName(successes).distinct()
    level = F.explode(F.array(*[F.struct(F.lit(name).alias("level"), F.lit(hours).alias("hours")) for name, hours in levels.items()]))
    due = silences.withColumn("_next", F.lead("since").over(by_time)).withColumn("_level", level).select(
        "region", F.col("since").alias("silent_since"), "_level.level",
        (F.col("since") + F.make_dt_interval(hours=F.col("_level.hours"))).alias("due_at"), "_next")
    alerts = due.where((F.col("due_at") < clock) & (F.col("_next").isNull() | (F.col("_next") > F.col("due_at"))))
    if before is not None:
        alerts = alerts.where(F.col("due_at") >= F.timestamp_micros(F.lit(before)))
    latest = runs.groupBy("region").agg(F.max(F.struct("run_ts", "trending_ok", "categories_ok")).alias("_run"))
    after = latest.join(silences.groupBy("region").agg(F.max("since").alias("since")), "region").select(
        "region", "since", "_run.*", clock.alias("clock"))
    return alerts.drop("_next"), after


def stream_silent_region_alerts(spark: SparkSession, requests: DataFrame, alerts_path: str, checkpoint: str,
                                available_now: bool = True):
    """Append alerts to ``alerts_path`` as soon as the stream's clock passes their time."""
    use_utc(spark)
    state_path = f"{checkpoint.rstrip('/')}/region-state"

    def watch(batch: DataFrame, batch_id: int) -> None:
        state = read_table_or_empty(spark, f"{state_path}/batch={batch_id - 1}", schemas.REGION_SILENCE)
        alerts, after = silence_alerts(batch, state)
        after.write.mode("overwrite").parquet(f"{state_path}/batch={batch_id}")
        alerts.write.mode("overwrite").parquet(f"{alerts_path.rstrip('/')}/batch={batch_id}")

    writer = requests.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Reference SQL (DuckDB): the alerts of the whole request log.
SILENT_REGION_ALERTS_SQL = f"""
    WITH r AS ({REGION_RUNS_SQL}),
    s AS (SELECT region, run_ts AS since FROM r WHERE ok UNION SELECT region, min(run_ts) FROM r GROUP BY region),
    l AS (SELECT region, since, unnest(['warn', 'error']) AS level, unnest([24, 48]) AS hours FROM s),
    d AS (SELECT region, since, level, since + to_hours(hours) AS due FROM l)
    SELECT region, timezone('UTC', since) AS silent_since, level, timezone('UTC', due) AS due_at FROM d
    WHERE due < (SELECT max(run_ts) FROM r)
      AND NOT EXISTS (SELECT 1 FROM r WHERE r.region = d.region AND r.ok AND r.run_ts > d.since AND r.run_ts <= d.due)"""
