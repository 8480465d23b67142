"""Validate and classify decoded dump lines as if they were inserted sequentially in file order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.operators.constraints import Rules, check_rows
from taskloom.operators.joins import join_lookup


def classify_lines(
    decoded: DataFrame, rules: Rules, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add `violations` and `outcome` columns. The first matching outcome takes precedence:

    rejected   the line is malformed or violates a rule
    exists     its key is already in `existing`
    repeated   an earlier valid line has the same key
    inserted   none of the above
    """
    malformed_violation = F.when(F.col("is_malformed"), F.array(F.lit("malformed")))
    validated = check_rows(decoded, rules)
    validated = validated.withColumn(
        "violations", malformed_violation.otherwise(F.col("violations"))
    )
    is_valid = F.size("violations") == 0

    first_valid_line = F.min(F.when(is_valid, F.col("line_id"))).alias("first_line")
    existing_keys = existing.select(*key_cols, F.lit(True).alias("is_stored"))
    key_lookup = (
        validated.groupBy(*key_cols)
        .agg(first_valid_line)
        .join(existing_keys, list(key_cols), "left")
    )
    outcome = (
        F.when(~is_valid, "rejected")
        .when(F.col("is_stored"), "exists")
        .when(F.col("line_id") > F.col("first_line"), "repeated")
        .otherwise("inserted")
    )
    return join_lookup(validated, key_lookup, key_cols).select(
        *validated.columns, outcome.alias("outcome")
    )
