"""Session settings that the jobs rely on."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# Days, months and quarters are UTC; timestamps are written in a type that has Parquet statistics;
# adaptive query execution splits skewed join keys and output partitions; a duplicate key nested
# inside one JSON field does not prevent parsing the other fields.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only if not already set on the session.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small write to many partition directories still benefits from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Streaming queries keep one state row per key, so store state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, shuffle files remain until the driver runs garbage collection, and the default codec
# compresses ids poorly.
_LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Spark's defaults for these task counts suit a cluster; in local mode, default to the core count.
_TASK_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single process)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. Every job does this before it reads."""
    defaults = dict(DEFAULT_SETTINGS)
    if is_local(spark):
        defaults |= dict.fromkeys(
            _TASK_COUNT_SETTINGS, str(spark.sparkContext.defaultParallelism)
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def low_disk_usage(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each step and compress output with zstd in a multi-step block.

    Settings already set on the session are not overridden.
    """
    with ExitStack() as stack:
        for name, value in _LOW_DISK_SETTINGS.items():
            if spark.conf.get(name, None) is None:
                stack.enter_context(override_setting(spark, name, value))
        yield
