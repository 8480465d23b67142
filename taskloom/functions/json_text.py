"""Strict parsing and lossless serialization of JSON objects."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.times import RFC3339_FORMAT
from taskloom.functions.values import evaluate_once

# By default, Spark omits null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": RFC3339_FORMAT,
    "timeZone": "UTC",
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_NONCE = f"_{uuid.uuid4().hex[:12]}"


def with_json_object(df: DataFrame, name: str, text: Column, fields: str) -> DataFrame:
    """Parse `text` into a struct column, which is null unless `text` is exactly one JSON object.

    `fields` is a DDL schema of the top-level fields, such as `a string, b variant`. Spark's parser
    is lenient in two ways. It continues after an error within a field, so we check the corrupt
    record column. It also ignores trailing content, so we wrap the input in an array followed by a
    sentinel object, which is parsed as the second element only if there is no trailing content.
    A random nonce prevents the input from spoofing the sentinel or the wrapper.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_NONCE}":['), text, F.lit(f',{{"{_NONCE}":true}}]}}')
    )
    wrapper_schema = (
        f"{_NONCE} array<struct<{fields}, {_NONCE} boolean>>, corrupt string"
    )
    parsed_df = evaluate_once(
        df, name, F.from_json(wrapped, wrapper_schema, _STRICT_JSON)
    )
    elements = F.col(name)[_NONCE]
    corrupt_record = F.col(name)["corrupt"]
    is_valid = corrupt_record.isNull() & F.get(elements, 1)[_NONCE]
    return parsed_df.withColumn(name, F.when(is_valid, F.get(elements, 0)))


def string_value(value: Column) -> Column:
    """Extract the string from a variant, or return null if it holds any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_object(*columns: Column | str, time_format: str = RFC3339_FORMAT) -> Column:
    """Serialize columns as a JSON object, preserving nulls and microsecond precision."""
    return F.to_json(
        F.struct(*columns), LOSSLESS_JSON | {"timestampFormat": time_format}
    )
