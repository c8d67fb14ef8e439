"""SparkSession setup tuned for these jobs, plus helpers that work with any session."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
R = TypeVar("R")

# Performance and housekeeping settings only. Results do not depend on them.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so time filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Lets AQE coalesce the small partitions of a cached micro-batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Micro-batches generate the same classes each time, but exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "flowgauge", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master and cluster sizing come from ``spark-submit`` or ``overrides``."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    if (
        is_local_mode(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        # With the default 200 shuffle partitions, one machine cannot sustain a 2-second trigger.
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with no separate executor processes."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model weights) via Arrow, which avoids a Python worker."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def parallel_map(
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Map ``func`` over ``items`` in threads so small, independent jobs keep the cluster busy."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each call separately so it gets its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, such as writes to different tables."""
    parallel_map(spark, operator.call, actions)
