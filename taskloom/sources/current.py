"""The current state of the input tables, including changes published to an output directory."""

from pyspark.sql import DataFrame, SparkSession

from taskloom.sources.store import Store
from taskloom.sources.tables import (
    AUDIT_LOG,
    CAPTURED_AUDIT,
    QUEUE,
    RUNS,
    TASKS,
    TENANTS,
)

_SERVICE_TABLES = {
    table.seed: table for table in (TENANTS, TASKS, QUEUE, RUNS, AUDIT_LOG)
}


class CurrentTables:
    """Reads from one published version of an output directory, falling back to `Inputs`."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self._store = Store(spark, data_dir, out_dir)

    def read(self, name: str, spread: bool = False) -> DataFrame:
        store = self._store
        table = _SERVICE_TABLES.get(name)
        is_stored = table is not None and store.holds(table)
        df = store.read(table) if is_stored else store.inputs.read(name, spread)
        if table is AUDIT_LOG and store.holds(CAPTURED_AUDIT):
            return df.unionByName(store.read(CAPTURED_AUDIT).select(table.columns))
        return df
