"""Corpus table reader and column helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.files import Folder
from taskloom.session import configure

# Spark's minimum input split size. Tables with less than this per core leave cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning it if it is too small to use all cores."""
    df = configure(spark).read.parquet(f"{data_dir}/{name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, str(data_dir)).size(f"{name}.parquet")
        < n_cores * _MIN_SPLIT_BYTES
    )
    return df.repartition(n_cores) if is_small else df


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a join key from `doc_id` and a text hash, since ids may be null or duplicated."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def cv_fold(n_folds: int = 5) -> Column:
    """Assign a cross-validation fold by hashing `doc_id`. Null ids get a null fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def pack_extra_columns(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `text` and `columns`, and pack all input columns but `text` into an `others` struct.

    This lets an operator add columns without name collisions with the caller's columns.
    """
    quoted_names = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    return docs.select(
        F.col("text").cast("string"), *columns, F.struct(*quoted_names).alias("others")
    )


def unpack_extra_columns(
    packed_df: DataFrame, docs: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Reverse `pack_extra_columns(docs)`, using `text_col` as the output text.

    If `docs` has an `n_chars` column, it is recomputed for rows whose text has changed.
    """
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col(text_col)
    }
    if "n_chars" in columns:
        length = F.length(text_col).cast(docs.schema["n_chars"].dataType)
        is_unchanged = F.isnull(text_col) | (F.col(text_col) == text_or_empty())
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(length)
    return packed_df.select(*(column.alias(name) for name, column in columns.items()))
