"""Builders for small test tables. All rows built by the tests are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from taskloom.defaults import EXPORT_TIME
from taskloom.sources.inputs import INPUT_SCHEMAS

NOW = EXPORT_TIME
MICRO = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
CREATED_AT = NOW - 5 * DAY


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_id(number: int) -> str:
    """Return a UUID string that sorts in the same order as `number`."""
    return f"018d0000-abcd-0000-0000-{number:012x}"


def task(number: int, **columns) -> dict:
    return {
        "tenant": "acme",
        "id": make_id(number),
        "typ": "type_a",
        "created_at": CREATED_AT,
    } | columns


def make_queue_row(number: int, **columns) -> dict:
    return {
        "tenant": "acme",
        "task_id": make_id(number),
        "task_created_at": CREATED_AT,
        "not_before": CREATED_AT,
        "queued_at": CREATED_AT,
        "is_running": False,
        "retries": 0,
    } | columns


def run(run_id: int, number: int, started_at: datetime, **columns) -> dict:
    return {
        "tenant": "acme",
        "id": run_id,
        "task": make_id(number),
        "started_at": started_at,
    } | columns


def call(key: object, **columns) -> dict:
    return {"request_key": str(key), "tenant": "acme", "received_at": NOW} | columns


def create_call(key: object, typ: str = "type_a", **columns) -> dict:
    return call(key, body=json.dumps({"task_type": typ})) | columns


def id_call(key: object, method: str, number: int, **columns) -> dict:
    return call(key, http_method=method, raw_id=make_id(number)) | columns


def make_audit_entry(
    operation: str, executed_at: datetime, row: dict, **columns
) -> dict:
    """Build an audit entry containing a JSON row image of the task."""
    row_image = {name: value for name, value in row.items() if name != "tenant"}
    return {
        "tenant": row["tenant"],
        "id": row["id"],
        "operation": operation,
        "executed_at": executed_at,
        "userid": "tester",
        "row_data": json.dumps(row_image, default=datetime.isoformat),
    } | columns


def make_tenant_rows(*names: str) -> list[dict]:
    return [{"tenant": name, "created_at": utc("2023-01-01")} for name in names]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))


class DataFolder:
    """A directory of initially empty input tables, appended to one Parquet file per batch."""

    def __init__(self, root: Path):
        self.path = str(root)
        self._deliveries = 0
        for name in INPUT_SCHEMAS:
            (root / f"{name}.parquet").mkdir(parents=True)

    def add(self, **tables: list[dict]) -> str:
        """Append a batch of rows to the given tables and return the directory path."""
        self._deliveries += 1
        for name, rows in tables.items():
            file_path = (
                f"{self.path}/{name}.parquet/part-{self._deliveries:03d}.parquet"
            )
            pq.write_table(make_arrow_table(name, rows), file_path)
        return self.path

    def add_empty_files(self) -> str:
        """Append an empty Parquet file to every table."""
        return self.add(**{name: [] for name in INPUT_SCHEMAS})
