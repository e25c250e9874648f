"""Landing fetched API responses in the staging area.

The hourly fetch yields one response per region and dataset.  Successful
responses are stamped with a run envelope (``_pipeline_metadata``) and
written as JSON documents: statistics under ``region/date/hour`` (append),
categories under ``region/date`` (a later run that day replaces the file).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions import iso_micros_text, normalize_region, utc_format
from trendmart.sources.staging import as_object, is_json_object, parse_document, variant_field

API_ENVELOPE_SOURCE = "youtube_data_api_v3"


def succeeded(fetches: DataFrame) -> Column:
    """A request succeeded when no error was recorded and the body is a JSON object."""
    return F.col("error").isNull() & F.coalesce(is_json_object(F.col("body")), F.lit(False))


def add_envelope(body: Column, envelope: Column) -> Column:
    """Insert ``_pipeline_metadata`` into a JSON object's text, leaving the rest as received.

    Line breaks between tokens are folded to spaces so every document is one
    line, which JSON Lines files need; inside JSON strings they are escaped,
    so no content changes.
    """
    compact = F.regexp_replace(body, r"[\r\n]+", " ")
    meta = F.concat(F.lit('"_pipeline_metadata": '), F.to_json(envelope))
    empty = F.size(as_object(parse_document(body))) == 0
    with_keys = F.regexp_replace(compact, r"\}\s*$", "")
    return F.when(empty, F.concat(F.lit("{"), meta, F.lit("}"))).otherwise(
        F.concat(with_keys, F.lit(", "), meta, F.lit("}"))
    )


def _run_keys(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("region", normalize_region(F.col("region")))
        .withColumn("ingestion_id", utc_format(F.col("run_ts"), "yyyyMMdd_HHmmss"))
        .withColumn("date", utc_format(F.col("run_ts"), "yyyy-MM-dd"))
        .withColumn("hour", utc_format(F.col("run_ts"), "HH"))
        .withColumn("ingestion_timestamp", iso_micros_text(F.col("run_ts")))
    )


def ingest_trending_snapshots(fetches: DataFrame) -> DataFrame:
    """Stamped statistics documents: one per region and run, the greater response id winning."""
    ok = _run_keys(fetches.where((F.col("dataset") == "trending") & succeeded(fetches)))
    latest = Window.partitionBy("region", "run_ts").orderBy(F.desc("response_id"))
    one = ok.withColumn("_n", F.row_number().over(latest)).where("_n = 1")
    items = variant_field(parse_document(F.col("body")), "$.items", "array<variant>")
    video_count = F.coalesce(F.size(items), F.lit(0)).cast("bigint")
    envelope = F.struct(
        F.col("ingestion_id"), F.col("region"), F.col("ingestion_timestamp"),
        video_count.alias("video_count"), F.lit(API_ENVELOPE_SOURCE).alias("source"),
    )
    return one.select(
        "region", "ingestion_id", "date", "hour", video_count.alias("video_count"),
        add_envelope(F.col("body"), envelope).alias("document"),
    )


def ingest_category_snapshots(fetches: DataFrame) -> DataFrame:
    """Stamped category documents: one per region and UTC day, the day's latest run winning."""
    ok = _run_keys(fetches.where((F.col("dataset") == "categories") & succeeded(fetches)))
    latest = Window.partitionBy("region", "date").orderBy(F.desc("run_ts"), F.desc("response_id"))
    one = ok.withColumn("_n", F.row_number().over(latest)).where("_n = 1")
    envelope = F.struct(
        F.col("ingestion_id"), F.col("region"), F.col("ingestion_timestamp"),
        F.lit(API_ENVELOPE_SOURCE).alias("source"),
    )
    path = F.concat(
        F.lit("youtube/raw_statistics_reference_data/region="), F.col("region"), F.lit("/date="),
        F.col("date"), F.lit("/"), F.col("region"), F.lit("_category_id.json"),
    )
    return one.select(
        "region", "date", "ingestion_id", path.alias("path"),
        add_envelope(F.col("body"), envelope).alias("document"),
    )


def ingest_run_summary(fetches: DataFrame) -> DataFrame:
    """Per run: regions requested, succeeded and failed, failed requests, and the run verdict.

    A region succeeds only when both its trending and its categories request
    succeeded; the run fails only when no region succeeded.
    """
    per_region = (
        fetches.withColumn("region", normalize_region(F.col("region")))
        .withColumn("ok", succeeded(fetches))
        .groupBy("run_ts", "region")
        .agg(
            F.bool_or((F.col("dataset") == "trending") & F.col("ok")).alias("trending_ok"),
            F.bool_or((F.col("dataset") == "categories") & F.col("ok")).alias("categories_ok"),
            F.count_if(~F.col("ok")).alias("failed"),
        )
    )
    runs = per_region.groupBy("run_ts").agg(
        F.count("*").alias("regions_total"),
        F.count_if(F.col("trending_ok") & F.col("categories_ok")).alias("regions_succeeded"),
        F.sum("failed").alias("failed_requests"),
    )
    return runs.select(
        "run_ts",
        F.col("regions_total").cast("bigint"),
        F.col("regions_succeeded").cast("bigint"),
        (F.col("regions_total") - F.col("regions_succeeded")).cast("bigint").alias("regions_failed"),
        F.col("failed_requests").cast("bigint"),
        (F.col("regions_succeeded") == 0).alias("run_failed"),
    )


def _publish_as_json(snapshots: DataFrame, root: str, keys: list[str], name=None) -> None:
    """Give the files of these snapshots a ``.json`` name.

    The text writer names its files ``part-*.txt``; the raw load reads
    ``.json`` files only.  Only the folders that the snapshots were written to
    are listed, not the staging area's history.  ``keys`` are the folder levels
    below the region, and ``name`` makes a file's new name from its folder.
    """
    spark = snapshots.sparkSession
    jvm = spark.sparkContext._jvm
    for row in snapshots.select(*keys).distinct().collect():
        parts = jvm.org.apache.hadoop.fs.Path("/".join([root, "region=*", *(f"{key}={row[key]}" for key in keys), "part-*.txt"]))
        fs = parts.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.globStatus(parts) or []:
            source = status.getPath()
            target = name(source.getParent()) if name else source.getName()[: -len(".txt")] + ".json"
            fs.rename(source, jvm.org.apache.hadoop.fs.Path(source.getParent(), target))


def land_trending_snapshots(snapshots: DataFrame, staging_root: str) -> None:
    """Append statistics documents under ``youtube/raw_statistics/region=/date=/hour=``, each as a ``.json`` file."""
    root = f"{staging_root.rstrip('/')}/youtube/raw_statistics"
    (snapshots.select("document", "region", "date", "hour").write.mode("append").option("maxRecordsPerFile", 1)
     .partitionBy("region", "date", "hour").text(root))
    _publish_as_json(snapshots, root, ["date", "hour"])


def land_category_snapshots(snapshots: DataFrame, staging_root: str) -> None:
    """Write category documents under ``region=/date=``, replacing that day's document.

    Each day's document is named ``<region>_category_id.json``.
    """
    root = f"{staging_root.rstrip('/')}/youtube/raw_statistics_reference_data"
    (snapshots.select("document", "region", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("region", "date").text(root))
    region = lambda day: day.getParent().getName().removeprefix("region=")
    _publish_as_json(snapshots, root, ["date"], lambda day: f"{region(day)}_category_id.json")


# Reference SQL (DuckDB) of the run summary.
INGEST_RUN_SUMMARY_SQL = r"""
    WITH f AS (
      SELECT run_ts, lower(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region, dataset,
             error IS NULL AND (CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT'
                                     ELSE false END) AS ok
      FROM api_fetches),
    r AS (SELECT run_ts, region, bool_or(dataset = 'trending' AND ok) AS t, bool_or(dataset = 'categories' AND ok) AS c,
                 count(*) FILTER (WHERE NOT ok) AS failed FROM f GROUP BY run_ts, region)
    SELECT timezone('UTC', run_ts) AS run_ts, count(*) AS regions_total, count(*) FILTER (WHERE t AND c) AS regions_succeeded,
           count(*) - count(*) FILTER (WHERE t AND c) AS regions_failed, CAST(sum(failed) AS BIGINT) AS failed_requests,
           count(*) FILTER (WHERE t AND c) = 0 AS run_failed
    FROM r GROUP BY run_ts"""
