"""Run Python functions on the executors over size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import taskloom
from taskloom.files import ScratchFolder, unique_name
from taskloom.llm.corpus import text_or_empty
from taskloom.scratch import get_shared_dir
from taskloom.session import configure

# Text lengths span three orders of magnitude, so limit batches by bytes rather than by rows.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this library to the executors once per application."""
    if configure(spark).conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    folder = ScratchFolder(spark, get_shared_dir(spark))
    archive_name = f"{unique_name('taskloom')}.zip"
    folder.remove_at_exit()
    folder.write(archive_name, _build_library_archive())
    spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")
    _prepared_contexts.add(spark.sparkContext)


def _build_library_archive() -> bytes:
    package_dir = Path(taskloom.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[list[bytes]], Mapping[str, Sequence]],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Replace a text column with the columns in `schema`, computed per batch by `batch_fn`.

    `batch_fn` receives the texts as UTF-8 bytes, with nulls as empty values, and returns one value
    per text for each output column. The other columns of `df` pass through unchanged.
    """
    prepare_workers(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    added_arrow_schema = to_arrow_schema(added_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            new_columns = batch_fn(batch[text_col].to_pylist())
            result = batch.drop_columns(text_col)
            for field in added_arrow_schema:
                result = result.append_column(
                    field, pa.array(new_columns[field.name], field.type)
                )
            yield result

    encoded_df = df.withColumn(text_col, text_or_empty(text_col).cast("binary"))
    return encoded_df.mapInArrow(
        process_batches, StructType([*df.drop(text_col).schema, *added_schema])
    )
