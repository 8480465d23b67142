"""A versioned store of partitioned Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, so changes are copy-on-write: affected partitions are rewritten
to a new directory. A small numbered manifest points to the current directory of every partition::

    tasks/write=<id>/tenant=acme/year_month=2024-01/part-....parquet
    _versions/000000007/tables.json

Readers use the latest manifest. If a job stops before publishing, none of its changes are visible.
Published data is never overwritten or deleted.
"""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.files import WRITE_OPTIONS, Folder
from taskloom.operators.changes import apply_changes
from taskloom.operators.joins import build_key_filter, anti_join_null_safe
from taskloom.schemas import TEXT, schema
from taskloom.scratch import materialize, resolve_output_dir, scratch_scope
from taskloom.sources.inputs import Inputs
from taskloom.sources.layout import (
    PartitionFilter,
    RowFilter,
    Table,
    rebalance_and_sort,
    restore_empty_tenant,
)
from taskloom.sources.versions import Version, VersionLog

_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Store:
    """The latest published version of an output directory, plus this writer's unpublished changes."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.root = resolve_output_dir(spark, out_dir)
        self._versions = VersionLog(spark, self.root)
        self._move_to(self._versions.latest())

    def _move_to(self, version: Version) -> None:
        self.version = version
        self.marks = dict(version.marks)
        self._tables = dict(version.tables)

    def reload(self) -> None:
        """Load the latest published version, discarding unpublished changes."""
        self._move_to(self._versions.latest(self.version.number))

    def publish(self) -> None:
        """Atomically commit all changes and `marks`, or raise `ConcurrentUpdateError`."""
        version = Version(self.version.number + 1, self._tables, self.marks)
        self._versions.publish(version)
        self._move_to(version)

    def holds(self, table: Table) -> bool:
        """Return whether the table has been written."""
        return table.name in self._tables

    def folders(
        self, table: Table, partition_filter: PartitionFilter | None = None
    ) -> list[str]:
        """List a written table's directories. They contain exactly its rows, readable by any tool."""
        return [
            f"{self.root}/{table.name}/write={write_id}/{partition}"
            for partition, write_id in self._tables[table.name].items()
            if partition_filter is None
            or partition_filter(_parse_partition_values(partition))
        ]

    def read(
        self, table: Table, partition_filter: PartitionFilter | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, which is unaffected by versions published later.

        Partitions rejected by `partition_filter` are pruned before file listing. A table that has
        not been written has no partitions and is read in full.
        """
        if not self.holds(table):
            return self.inputs.read(table.seed) if table.seed else self.empty(table)
        paths = self.folders(table, partition_filter)
        if not paths:
            return self.empty(table)
        path_columns = [
            c for c in ("write", *table.partitioning.columns) if c not in table.columns
        ]
        reader = self.spark.read.schema(
            schema(table.schema, **dict.fromkeys(path_columns, TEXT))
        )
        df = reader.option("basePath", f"{self.root}/{table.name}").parquet(*paths)
        if "tenant" in table.partitioning.columns:
            df = restore_empty_tenant(df)
        return df.select(table.columns)

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
        return self.spark.createDataFrame([], table.schema).where(F.lit(False))

    def partitions_of(self, table: Table, df: DataFrame) -> PartitionFilter:
        """Build a filter for the partitions matching `df` on the partition columns it can supply.

        The distinct partition values are collected to the driver, at most one row per partition.
        """
        if table.partitioning.time_column in df.columns:
            df = table.partitioning.assign(df)
        columns_by_index = {
            i: c for i, c in enumerate(table.partitioning.columns) if c in df.columns
        }
        if not columns_by_index or not self._tables.get(table.name):
            return lambda partition: True
        partition_values = set(
            map(tuple, df.select(*columns_by_index.values()).distinct().collect())
        )
        return (
            lambda partition: tuple(partition[i] for i in columns_by_index)
            in partition_values
        )

    def read_matching(
        self, table: Table, df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Read the table's rows that match `df` on `key_columns`, pruning unrelated partitions."""
        if not self.holds(table) and not table.seed:
            return self.empty(table)
        key_filter = build_key_filter(df, key_columns)
        return key_filter(self.read(table, self.partitions_of(table, key_filter.keys)))

    def missing(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the table."""
        return anti_join_null_safe(
            df, self.read(table, self.partitions_of(table, df)), table.key
        )

    def initialize(self, *tables: Table) -> None:
        """Write and publish the seed rows of any tables that have not been written yet."""
        unwritten = [table for table in tables if not self.holds(table)]
        for table in unwritten:
            self.replace(table, self.read(table))
        if unwritten:
            self.publish()

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self._tables[table.name] = self._write(table, df)

    def replace_partitions(
        self, table: Table, affected_rows: DataFrame, transform: RowFilter
    ) -> None:
        """Rewrite the partitions of `affected_rows` using `transform`, leaving the rest untouched.

        Every row that `transform` returns must belong to one of those partitions.
        """
        is_affected = self.partitions_of(table, affected_rows)
        written = self._write(table, transform(self.read(table, is_affected)))
        existing = self._tables.get(table.name, {})
        unchanged = {
            path: write_id
            for path, write_id in existing.items()
            if not is_affected(_parse_partition_values(path))
        }
        self._tables[table.name] = unchanged | written

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows whose keys are known to be new."""
        with scratch_scope():
            df = self._computed_once(table, df.select(table.columns))
            self.replace_partitions(table, df, df.unionByName)

    def insert_missing(self, table: Table, df: DataFrame) -> None:
        """Idempotently insert the rows whose key is not already in the table."""
        with scratch_scope():
            df = self._computed_once(table, df.select(table.columns))
            self.replace_partitions(
                table,
                df,
                lambda existing: existing.unionByName(
                    anti_join_null_safe(df, existing, table.key)
                ),
            )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key."""
        self.merge(table, df.withColumn("operation", F.lit("U")))

    def merge(self, table: Table, changes: DataFrame) -> None:
        """Apply at most one change per key: `operation` D deletes a row, and I or U upserts it.

        A change must not move its row to a different partition.
        """
        with scratch_scope():
            changes = self._computed_once(
                table, changes.select("operation", *table.columns)
            )
            self.replace_partitions(
                table,
                changes,
                lambda existing: apply_changes(existing, changes, table.key),
            )

    def _computed_once(self, table: Table, df: DataFrame) -> DataFrame:
        """Materialize `df` if the table exists, as it is used twice: to find partitions and to write."""
        return materialize(df) if self.holds(table) else df

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        write_id = uuid.uuid4().hex
        partition_by = table.partitioning.columns
        write_dir = Folder(self.spark, f"{self.root}/{table.name}/write={write_id}")
        df = table.partitioning.assign(df.select(table.columns))
        writer = rebalance_and_sort(df, partition_by, table.key).write.options(
            **WRITE_OPTIONS
        )
        writer.partitionBy(*partition_by).parquet(write_dir.path)
        pattern = "/".join(f"{column}=*" for column in partition_by)
        return dict.fromkeys(write_dir.find(pattern) if pattern else [""], write_id)


def _parse_partition_values(partition_path: str) -> tuple[str, ...]:
    """The values in a path like `tenant=acme/year_month=2024-01`."""
    values = (
        segment.partition("=")[2] for segment in partition_path.split("/") if segment
    )
    return tuple(
        "" if value == _EMPTY_PARTITION_VALUE else unquote(value) for value in values
    )
