"""Shared storage utilities: file system access, scratch directories and materialized results.

Intermediate data is written under ``spark.checkpoint.dir``, which all executors can access, so
jobs tolerate executor loss.
"""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from flowgauge.session import create_local_df, is_local_mode
from flowgauge.settings import SettingsError


def _locate(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark supports."""
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    file_system, path = _locate(spark, location)
    return file_system.isFile(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _locate(spark, location)
    file_system.mkdirs(path)


def move(spark: SparkSession, location: str, destination: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    file_system, path = _locate(spark, location)
    _, target = _locate(spark, destination)
    if file_system.exists(target) or not file_system.rename(path, target):
        raise OSError(f"cannot move {location} to {destination}")


def list_children(spark: SparkSession, location: str) -> Iterator[str]:
    """Lazily yield a directory's entry names, or a file's own name, skipping those Spark hides."""
    file_system, path = _locate(spark, location)
    if file_system.exists(path):
        for status in file_system.listStatus(path):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name


def list_partition_values(spark: SparkSession, location: str, column: str) -> list[int]:
    """Return the values of a table's top-level integer partition column in ascending order."""
    prefix = f"{column}="
    names = list_children(spark, location)
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="flowgauge-"))
    return f"{configured_dir or sc.getCheckpointDir()}/flowgauge-{sc.applicationId}"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, preserving partitioning."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def limit_partition_size(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """Checkpoint ``rows`` and repartition if any partition exceeds ``rows_per_task``.

    Spark sizes input splits by compressed bytes, which is a poor estimate of the parsed size.
    """
    checkpointed_df = checkpoint(rows)
    partition_sizes = checkpointed_df.groupBy(spark_partition_id()).count()
    n_rows, max_size = partition_sizes.agg(F.sum("count"), F.max("count")).first()
    if not n_rows or max_size <= rows_per_task:
        return checkpointed_df
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return checkpointed_df.repartition(max(n_cores, math.ceil(n_rows / rows_per_task)))


def spool(rows: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, by default in the shared directory, and read them back.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics and supports pruning.
    """
    spark = rows.sparkSession
    location = f"{base_dir or get_shared_dir(spark)}/spool-{uuid.uuid4().hex}"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def read_or_empty(spark: SparkSession, location: str, columns: str) -> DataFrame:
    """Read a Parquet table with the given schema, or return an empty DataFrame if it is missing."""
    if not exists(spark, location):
        return create_local_df(spark, [], columns)
    return spark.read.schema(columns).parquet(location)


def replace_partitions(rows: DataFrame, location: str, *partition_by: str) -> None:
    """Overwrite only the Parquet partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
