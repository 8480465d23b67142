"""Activity summaries and samples of the audit log for auditors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.functions.times import month_start
from taskloom.operators.audit_log import with_row_image
from taskloom.operators.joins import join_null_safe
from taskloom.operators.ordering import top_k


def actor_activity(audit: DataFrame) -> DataFrame:
    """Summarize monthly activity per database user and application, ignoring duplicate rows.

    The two distinct counts are computed by rolling up by task and then by tenant. Computing both in
    one aggregation would triple the rows before the shuffle.
    """
    operation = F.col("operation")
    count_conditions = {
        "n_entries": F.lit(True),
        "n_inserts": operation == "I",
        "n_updates": operation == "U",
        "n_removals": operation == "D",
        "n_marked_deleted": F.col("image.state") == "deleted",
    }
    sums = [F.sum(name).alias(name) for name in count_conditions]
    group_keys = ["month_start", "userid", "app"]

    entries = audit.distinct().withColumns(
        {
            "month_start": month_start("executed_at"),
            "row_data": F.when(operation == "U", F.col("row_data")),
        }
    )
    per_task = with_row_image(entries, ["state"]).groupBy(*group_keys, "tenant", "id")
    per_task = per_task.agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    per_tenant = per_task.groupBy(*group_keys, "tenant").agg(
        *sums, F.count("*").alias("n_tasks")
    )
    return per_tenant.groupBy(group_keys).agg(
        *sums, F.count("*").alias("n_tenants"), F.sum("n_tasks").alias("n_tasks")
    )


def stratified_sample(
    df: DataFrame, strata: list[str], sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to `sample_size` distinct rows per stratum, with sampling weights.

    Rows are ranked by a seeded hash of all columns, so the sample does not depend on row order or
    partitioning.
    """
    deduplicated = df.distinct()
    value_cols = [name for name in df.columns if name not in strata]
    stratum_sizes = deduplicated.groupBy(strata).agg(F.count("*").alias("stratum_size"))
    sampled = top_k(
        deduplicated.withColumn("draw", F.xxhash64(F.lit(seed), *df.columns)),
        strata,
        ["draw", *value_cols],
        sample_size,
    )
    return join_null_safe(sampled, stratum_sizes, strata, "inner").select(
        *strata,
        F.col("pos").alias("sample_no"),
        "stratum_size",
        (F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))).alias(
            "sample_weight"
        ),
        *value_cols,
    )
