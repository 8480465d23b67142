"""Batch and streaming readers for the exported input tables."""

from pyspark.sql import DataFrame, SparkSession

from taskloom import schemas
from taskloom.files import Folder
from taskloom.session import configure

INPUT_SCHEMAS = {
    "tenants": schemas.TENANT_SCHEMA,
    "tasks": schemas.TASK_SCHEMA,
    "task_backup": schemas.TASK_SCHEMA,
    "task_queue": schemas.QUEUE_SCHEMA,
    "job_runs": schemas.RUN_SCHEMA,
    "task_audit": schemas.AUDIT_ENTRY_SCHEMA,
    "legacy_tasks": schemas.LEGACY_TASK_SCHEMA,
    "create_requests": schemas.CREATE_CALL_SCHEMA,
    "id_requests": schemas.ID_CALL_SCHEMA,
    "list_requests": schemas.LIST_CALL_SCHEMA,
    "service_log": schemas.LOG_LINE_SCHEMA,
    "dump_lines": schemas.DUMP_LINE_SCHEMA,
}


class Inputs:
    """An input directory with each table at `<name>.parquet`, as a single file or a directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.folder = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table. Set `spread` to repartition if expensive per-row work precedes any shuffle."""
        df = self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))
        return self._spread(name, df) if spread else df

    def stream(
        self, name: str, files_per_batch: int, spread: bool = False
    ) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        if not Folder(self.spark, self.folder).has(f"{name}.parquet"):
            raise FileNotFoundError(self.path(name))
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path would have to be a directory; a glob can also match a single file.
        df = reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        return self._spread(name, df) if spread else df

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition across all cores if the table has fewer input partitions than cores."""
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(num_cores)
            if self.read(name).rdd.getNumPartitions() < num_cores
            else df
        )
