"""Shared reference implementations and assertions for the text operator tests."""

import hashlib
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def summarize_spans(spans: list[tuple[str, int, int]], kinds: Iterable[str]) -> tuple:
    """Return the span count for each kind, followed by a SHA-256 digest of all spans."""
    counts = Counter(kind for kind, _, _ in spans)
    return *(counts[kind] for kind in kinds), sha256(
        ",".join("%s:%d:%d" % s for s in spans)
    )


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    got = Counter(map(tuple, actual.collect()))
    want = Counter(expected)
    assert (
        got == want
    ), f"extra: {str(got - want)[:600]}; missing: {str(want - got)[:600]}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
