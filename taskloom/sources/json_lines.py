"""Read and write JSON Lines partitioned by tenant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taskloom.functions.json_text import LOSSLESS_JSON
from taskloom.sources.layout import rebalance_and_sort, restore_empty_tenant


def write_json_lines(df: DataFrame, path: str, sort_key: Sequence[str]) -> None:
    """Write JSON Lines to a new directory. `tenant` is a partition column, not a JSON field."""
    writer = rebalance_and_sort(df, ["tenant"], sort_key).write.partitionBy("tenant")
    writer.options(**LOSSLESS_JSON).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read tenant-partitioned JSON Lines using `schema`, keeping each raw line as `doc`."""
    lines = spark.read.schema("doc string, tenant string").text(path)
    if not lines.inputFiles():
        # With no partition directories to discover, Spark would treat `tenant` as a data column.
        lines = spark.createDataFrame([], lines.schema)
    json_schema = StructType([field for field in schema if field.name != "tenant"])
    parsed = F.from_json("doc", json_schema, LOSSLESS_JSON | {"mode": "FAILFAST"})
    return (
        restore_empty_tenant(lines)
        .withColumn("row", parsed)
        .select("tenant", "row.*", "doc")
    )
