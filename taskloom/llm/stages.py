"""Run a corpus through pipeline stages, checkpointing each stage's output as Parquet."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from taskloom.files import Folder, unique_name
from taskloom.llm.corpus import read_table
from taskloom.scratch import resolve_output_dir, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply named stages to the `documents` table in order and return the final result.

    Each result is committed to `<name>.parquet` in the output directory once fully written. Stages
    whose output already exists are skipped, so use a new directory for new input.
    """
    docs = read_table(spark, data_dir, "documents")
    folder = Folder(spark, resolve_output_dir(spark, out_dir))
    for name, stage in stages:
        if not folder.has(f"{name}.parquet"):
            temp_name = unique_name(f"draft-{name}")
            with scratch_scope():
                stage(spark, docs, data_dir).write.parquet(f"{folder.path}/{temp_name}")
            folder.rename(temp_name, f"{name}.parquet")
        docs = read_table(spark, folder.path, name)
    return docs
