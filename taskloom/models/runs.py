"""Models that predict run failure and duration from features available at start time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.domain import RUN_KEY, RUN_TASK_KEY
from taskloom.functions.times import (
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
)
from taskloom.functions.values import map_value
from taskloom.operators.ordering import OrderedGroups, sum_before
from taskloom.operators.run_checks import with_task_columns
from taskloom.scratch import cached, materialize

_FAILURE_FEATURES = ("tenant", "typ", "failures_before")
_DURATION_FEATURES = ("tenant", "typ")
_MAX_PRIOR_FAILURES = 4

# Ridge penalties, in units of one run's loss. They shrink rare tenants towards the global baseline.
_FAILURE_PENALTY = 4.0
_DURATION_PENALTY = 2.0
_CELLS_PER_TASK = 200_000


def _with_task_type(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    return with_task_columns(runs, tasks, "typ").withColumn(
        "typ", F.coalesce("task_typ", F.lit("unknown"))
    )


def _fit_additive_model(
    training: DataFrame, features: Sequence[str], estimator: Estimator, penalty: float
) -> PipelineModel | None:
    """Fit a model on one-hot encoded features, or return None if there is no training data.

    `training` holds pre-aggregated rows (cells), each with a `label` and a `weight`.
    """
    name_cols, index_cols, encoded_cols = (
        [f"{feature}_{suffix}" for feature in features]
        for suffix in ("name", "index", "code")
    )
    # The encoder rejects empty strings, so prefix every value.
    prefix_sql = ", ".join(
        f"concat('=', {feature}) AS {feature}_name" for feature in features
    )
    encoding_stages = [
        SQLTransformer(statement=f"SELECT *, {prefix_sql} FROM __THIS__"),
        StringIndexer(
            inputCols=name_cols,
            outputCols=index_cols,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=encoded_cols),
        VectorAssembler(inputCols=encoded_cols, outputCol="features"),
    ]
    with cached(training):
        n_cells, n_runs = training.agg(F.count("*"), F.sum("weight")).first()
        if not n_cells:
            return None
        estimator.setParams(
            weightCol="weight", standardization=False, regParam=penalty / n_runs
        )
        # Deterministic partitioning and sorting keep floating-point sums reproducible.
        partition_cols = [*features, "label"]
        partitioned = training.repartition(
            n_cells // _CELLS_PER_TASK + 1, *partition_cols
        )
        return Pipeline(stages=[*encoding_stages, estimator]).fit(
            partitioned.sortWithinPartitions(partition_cols)
        )


def with_failures_before(runs: DataFrame) -> DataFrame:
    """Add `failures_before`, the number of failures of the same task known when the run started.

    If clock skew puts `finished_at` before `started_at`, the failure is dated at `started_at`, so
    a run's own result never leaks into its features.
    """
    has_failed = (F.col("state") == "failed") & F.col("finished_at").isNotNull()
    failures = runs.where(has_failed).select(
        *RUN_TASK_KEY,
        F.greatest("started_at", "finished_at").alias("moment"),
        F.lit(1).alias("failures"),
    )
    starts = runs.withColumns({"moment": F.col("started_at"), "failures": F.lit(0)})
    events = starts.unionByName(failures, allowMissingColumns=True)
    events_by_task = OrderedGroups.of(
        events, RUN_TASK_KEY, ["moment", "failures", "id"]
    )
    with_counts = events_by_task.scan(failures_before=sum_before("failures")).rows
    return with_counts.where(F.col("failures") == 0).select(
        *runs.columns, "failures_before"
    )


def predict_failure(runs: DataFrame, tasks: DataFrame, cutoff: datetime) -> DataFrame:
    """Return `p_fail` and the true `label`, if known, for runs started at or after `cutoff`.

    The model is a logistic regression on tenant, task type and the task's prior failure count,
    trained on runs that finished before `cutoff`.
    """
    capped_failures = F.least("failures_before", F.lit(_MAX_PRIOR_FAILURES)).cast(
        "string"
    )
    run_features = materialize(
        _with_task_type(with_failures_before(runs), tasks).select(
            *RUN_KEY,
            "finished_at",
            "typ",
            capped_failures.alias("failures_before"),
            map_value(F.col("state"), {"failed": 1, "done": 0}).alias("label"),
        )
    )
    started_before_cutoff = F.col("started_at") < timestamp_literal(cutoff)
    training = (
        run_features.where(
            started_before_cutoff & (F.col("finished_at") < timestamp_literal(cutoff))
        )
        .dropna(subset="label")
        .groupBy(*_FAILURE_FEATURES, "label")
        .agg(F.count("*").alias("weight"))
    )
    estimator = LogisticRegression(family="binomial", maxIter=25)
    model = _fit_additive_model(
        training, _FAILURE_FEATURES, estimator, _FAILURE_PENALTY
    )

    scored = run_features.where(~started_before_cutoff)
    p_fail = F.lit(0.5)
    if model:
        scored = model.transform(scored)
        p_fail = vector_to_array(F.col("probability"))[1]
    return scored.select(*RUN_KEY, "label", p_fail.alias("p_fail"))


def predict_duration(runs: DataFrame, tasks: DataFrame, cutoff: datetime) -> DataFrame:
    """Return `predicted_seconds` and `actual_seconds` for runs started at or after `cutoff`.

    `actual_seconds` is set only for successful runs. Durations vary multiplicatively, so the model
    is a linear regression of log duration on tenant and task type, trained on successful runs that
    finished before `cutoff`.
    """
    duration = micros_between("started_at", "finished_at")
    actual = F.when(
        (F.col("state") == "done") & (duration > 0), duration / MICROS_PER_SECOND
    )
    run_features = _with_task_type(runs, tasks).withColumn("actual_seconds", actual)
    # Cast to decimal so that the sum does not depend on row order.
    log_seconds = F.log("actual_seconds").cast("decimal(8, 6)")
    training = (
        run_features.where(
            actual.isNotNull() & (F.col("finished_at") < timestamp_literal(cutoff))
        )
        .groupBy(*_DURATION_FEATURES)
        .agg(
            F.sum(log_seconds).cast("double").alias("total"),
            F.count("*").alias("weight"),
        )
        .withColumn("label", F.col("total") / F.col("weight"))
    )
    model = _fit_additive_model(
        training, _DURATION_FEATURES, LinearRegression(), _DURATION_PENALTY
    )

    scored = run_features.where(F.col("started_at") >= timestamp_literal(cutoff))
    predicted = F.lit(1.0)
    if model:
        scored = model.transform(scored)
        predicted = F.exp("prediction")
    return scored.select(
        *RUN_KEY, "actual_seconds", predicted.alias("predicted_seconds")
    )
