"""Helpers for task ids: UUID strings whose first 48 bits are the creation time in epoch millis."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_NORMAL_FORM = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_HYPHENATED = f"(?i:{_NORMAL_FORM})"
_ANY_ID_FORMAT = (
    rf"(?:{_HYPHENATED}|[0-9a-fA-F]{{32}}|\{{{_HYPHENATED}\}}|urn:uuid:{_HYPHENATED})"
)
_NON_HEX_TOKENS = "urn:uuid:|[{}-]"
_DIGIT_GROUPS = "(.{8})(.{4})(.{4})(.{4})(.{12})"


def _hyphenate(hex_digits: Column) -> Column:
    return F.regexp_replace(hex_digits, _DIGIT_GROUPS, "$1-$2-$3-$4-$5")


def is_valid_id(raw: Column) -> Column:
    """Check whether a string is a UUID in plain hex, hyphenated, braced or `urn:uuid:` format."""
    return raw.rlike(rf"\A{_ANY_ID_FORMAT}\z")


def normalize_id(raw: Column) -> Column:
    """Normalize an id to lowercase hyphenated format, or return null if it is invalid."""
    hex_digits = F.lower(F.regexp_replace(raw, _NON_HEX_TOKENS, ""))
    return F.when(is_valid_id(raw), _hyphenate(hex_digits))


def normalize_id_argument(raw: str) -> str:
    """Normalize a job argument like `normalize_id`, but raise `ValueError` if it is invalid."""
    if not re.fullmatch(_ANY_ID_FORMAT, raw):
        raise ValueError(f"not a task id: {raw!r}")
    return re.sub(
        _DIGIT_GROUPS, r"\1-\2-\3-\4-\5", re.sub(_NON_HEX_TOKENS, "", raw).lower()
    )


def normalize_hyphenated_id(raw: Column) -> Column:
    """Lowercase a hyphenated id, or return null for any other format."""
    return F.when(raw.rlike(rf"\A{_HYPHENATED}\z"), F.lower(raw))


def time_prefix(timestamp: Column) -> Column:
    """Encode epoch milliseconds as 12 hex digits, clamping timestamps before 1970 to zero."""
    return F.lower(
        F.lpad(F.hex(F.greatest(F.unix_millis(timestamp), F.lit(0))), 12, "0")
    )


def sortable_id(timestamp: Column, tenant: Column, key: Column) -> Column:
    """Generate a deterministic id that sorts by `timestamp`.

    The remaining 80 bits are a hash of the tenant and key rather than random bits, so Spark task
    retries, replayed batches and reruns all produce the same id.
    """
    digest = F.sha2(F.concat_ws("/", tenant, key), 256)
    return _hyphenate(F.concat(time_prefix(timestamp), F.substring(digest, 1, 20)))


def id_millis(task_id: Column) -> Column:
    """Extract the epoch milliseconds from an id, or return null if the id is not normalized."""
    hex_digits = F.concat(F.substring(task_id, 1, 8), F.substring(task_id, 10, 4))
    return F.when(
        task_id.rlike(rf"\A{_NORMAL_FORM}\z"), F.conv(hex_digits, 16, 10).cast("long")
    )
