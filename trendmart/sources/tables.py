"""Reading and writing the pipeline's Parquet tables.

Tables are folders of Parquet files.  Raw tables are append-only logs,
curated statistics are partitioned by trending day so that an upsert
rewrites only the days it touches, and marts are overwritten whole.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmart import schemas


def table_path(folder: str, name: str) -> str:
    """Location of a named table file or folder inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the pipeline's input tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def any_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether a file or folder matches a glob pattern."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop_path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created for its own intermediate data.

    Only call it on a fresh folder made by :func:`trendmart.session.new_run_dir`
    in the same run, never on a path that came from an argument or a setting.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame with a declared schema."""
    return spark.createDataFrame([], schema)


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table folder, or an empty frame of the declared schema when it is missing."""
    if not path_exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of a declared schema, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_table(df: DataFrame, path: str, schema: StructType) -> bool:
    """Append rows to a log table; an empty batch writes nothing.  Returns whether it wrote.

    A replacement of the log that was cut short is finished first, so that it
    can't undo this append later.
    """
    staged = conform(df, schema)
    if staged.isEmpty():
        return False
    finish_replacements(df.sparkSession, path, schema, [])
    staged.write.mode("append").parquet(path)
    return True


def overwrite_table(df: DataFrame, path: str, schema: StructType) -> None:
    """Replace a table's data and schema whole."""
    conform(df, schema).write.mode("overwrite").parquet(path)


def _staging_of(path: str) -> str:
    """Where the replacements of a table's partitions wait, beside the table."""
    return f"{path.rstrip('/')}_replacements"


def replace_partitions(df: DataFrame, path: str, schema: StructType, partition_by: Sequence[str],
                       gathered: bool = False) -> None:
    """:func:`overwrite_partitions` that a crash can't leave half done.

    An overwrite deletes a partition before the new one is in place.  So the
    rows are first written beside the table, and that copy goes only when the
    overwrite has succeeded.  :func:`finish_replacements` completes what a
    crash interrupted; call it before the table is read again.  The copy has
    the table's partitions, so its rows are not shuffled again.  Rows that are
    ``gathered`` lie together by partition already.
    """
    spark = df.sparkSession
    folder = f"{_staging_of(path)}/{uuid.uuid4().hex}"
    rows = conform(df if gathered else by_partition(df, partition_by), schema)
    rows.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
    overwrite_partitions(spark.read.schema(schema).parquet(f"{folder}/rows"), path, schema, partition_by)
    remove_own_folder(spark, folder)


def unfinished_copies(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that an earlier run completed but did not apply; ``pattern`` matches the file that marks them as complete."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [status.getPath().getParent().getParent() for status in fs.globStatus(marker) or []]
    return [str(folder.toString()) for folder in folders if not fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "applied"))]


def mark_applied(spark: SparkSession, folder: str) -> None:
    """Note in a folder of :func:`unfinished_copies` that its rows are in place."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "applied")
    done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(done).close()


def finish_replacements(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]) -> int:
    """Apply the complete copies that an earlier run left, and mark them as done; returns how many."""
    folders = unfinished_copies(spark, f"{_staging_of(path)}/*/rows/_SUCCESS")
    for folder in folders:
        overwrite_partitions(spark.read.schema(schema).parquet(f"{folder}/rows"), path, schema, partition_by)
        mark_applied(spark, folder)
    return len(folders)


def by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows brought together by partition, so that a partition gets few files, not one from every task.

    AQE splits large partitions over tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_partitions(df: DataFrame, path: str, schema: StructType, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are.

    Rows are written where they lie; see :func:`by_partition`.
    """
    writer = conform(df, schema).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
