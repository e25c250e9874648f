"""Session helpers: the UTC clock and the shared folder for lineage cuts."""

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Evaluate timestamps in UTC, as the pipeline's dates and keys are UTC.

    JSON objects with a repeated key are valid, so parsing accepts them too.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints under it so that
    they survive the loss of an executor.  The setting is read from the
    session; a missing one is an error, because a machine-local folder would
    not be visible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/trendmart-{label}-{uuid.uuid4().hex[:12]}"


def scale_settings(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Session settings the jobs are designed for on a large cluster.

    AQE re-plans joins from runtime sizes, coalesces small shuffle
    partitions and splits skewed ones; the advisory size keeps partitions
    large enough for 100 TB inputs without spilling.  Apply them when the
    session is built; the library never changes them itself.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return settings
