"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from taskloom.files import ScratchFolder, unique_name
from taskloom.session import is_local

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    Only a local-mode session may leave the checkpoint directory unset. It then gets a temporary
    directory that is removed on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = ScratchFolder(spark, tempfile.gettempdir())
        temp_dir.remove_at_exit()
        sc.setCheckpointDir(temp_dir.path)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/taskloom"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a unique path under the shared directory."""
    if out_dir is None:
        return f"{get_shared_dir(spark)}/{unique_name('output')}"
    return str(out_dir).rstrip("/")


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read them back (using `spark`, if given).

    The copy is computed once, survives executor loss and gives the planner accurate size
    statistics, so it is broadcast in joins only if it is small. It is removed when the enclosing
    `scratch_scope` ends or, outside a scope, when the application exits.
    """
    spark = spark or rows.sparkSession
    scratch_dir = ScratchFolder(spark, get_shared_dir(spark))
    if scope := _current_scope.get():
        scope.callback(scratch_dir.remove)
    else:
        scratch_dir.remove_at_exit()
    rows.write.mode("append").parquet(scratch_dir.path)
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch tables created in the block. Long-running streams need this."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions, then unpersist. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
