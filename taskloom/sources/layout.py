"""How a stored table is laid out in folders, and how to write and prune that layout."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taskloom.functions.times import as_utc, storage_tier, year_month

RowFilter = Callable[[DataFrame], DataFrame]
# Decides by the values of a partition's columns whether it is wanted.
PartitionFilter = Callable[[tuple[str, ...]], bool]


@dataclass(frozen=True)
class Partitioning:
    """Partition folders: by tenant, by a period that follows from `time_column`, or by both."""

    columns: tuple[str, ...] = ()
    time_column: str | None = None
    period: Callable[[str], Column] | None = None

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the period column."""
        if self.period is None:
            return rows
        return rows.withColumn(self.columns[-1], self.period(self.time_column))


UNPARTITIONED = Partitioning()
BY_TENANT = Partitioning(("tenant",))


def partition_by_month(time_column: str) -> Partitioning:
    """Folders like `tenant=acme/year_month=2023-12`."""
    return Partitioning(("tenant", "year_month"), time_column, year_month)


def partition_by_id_prefix(id_column: str) -> Partitioning:
    """Folders like `tenant=acme/id_prefix=018d`. A prefix covers the ids of about 50 days."""
    return Partitioning(
        ("tenant", "id_prefix"), id_column, lambda name: F.substring(name, 1, 4)
    )


def partition_by_day(time_column: str) -> Partitioning:
    """Folders like `day=2023-12-31`, for tables that are used by time across all tenants."""
    return Partitioning(
        ("day",), time_column, lambda name: F.date_format(name, "yyyy-MM-dd")
    )


def partition_by_tier(closed_column: str) -> Partitioning:
    """Folders like `tenant=acme/tier=active` and `tenant=acme/tier=2024Q1`."""
    return Partitioning(("tenant", "tier"), closed_column, storage_tier)


@dataclass(frozen=True)
class Table:
    """A table that jobs write.

    `key` identifies a row and orders the files. Until it is first written, the table holds the
    rows of the input named by `seed`, or none.
    """

    name: str
    schema: StructType
    key: Sequence[str]
    partitioning: Partitioning = UNPARTITIONED
    seed: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def rebalance_and_sort(
    rows: DataFrame, partition_by: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Distribute and sort rows for writing.

    Rebalancing gives a small partition one file and splits a hot one over many writers. Sorting by
    key makes Parquet's min/max statistics do the work of an index.
    """
    order = dict.fromkeys([*partition_by, *key])
    return rows.hint("rebalance", *(partition_by or key)).sortWithinPartitions(*order)


def restore_empty_tenant(rows: DataFrame) -> DataFrame:
    """Restore the empty tenant name, which a partition folder reads back as null."""
    return rows.withColumn("tenant", F.coalesce("tenant", F.lit("")))


def build_month_range_filter(
    tenant: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> PartitionFilter:
    """The partitions of a monthly table that hold a tenant's rows from `start` to before `end`."""
    first = as_utc(start or datetime.min).isoformat()[:7]
    last = (as_utc(end or datetime.max) - timedelta(microseconds=1)).isoformat()[:7]
    return (
        lambda partition: tenant in (None, partition[0])
        and first <= partition[1] <= last
    )
