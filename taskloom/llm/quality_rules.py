"""Rule-based quality filtering for repetition within a text and boilerplate across a host's texts.

Lines are normalised and hashed, and the distinct documents containing each line are counted per
host. Lines that exceed the limits are removed, and documents with too little remaining text are
rejected. Boilerplate detection shuffles only hashes, and all steps use built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.values import evaluate_once
from taskloom.llm.corpus import unpack_extra_columns, pack_extra_columns, text_or_empty
from taskloom.llm.spans import let
from taskloom.operators.joins import join_lookup
from taskloom.scratch import materialize
from taskloom.session import configure

_WINDOW_WORDS = 5
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_OTHER_SPACE = r"[\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the document-level and line-level quality rules.

    A document needs at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated n-grams. A line is boilerplate if it occurs in more than `max_line_documents` of a
    host's documents, or in more than both `max_line_share` of them and `harmless_line_documents`.
    After boilerplate removal, a document must retain at least `min_words` words and
    `min_remaining_share` of its original word count.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 100
    max_line_share: float = 0.01
    harmless_line_documents: int = 5
    min_remaining_share: float = 0.2


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, _OTHER_SPACE, " "), " "), "")


def _normalise_line(line: Column) -> Column:
    """Lowercase a line, remove whitespace and replace numbers with 0, so its variants match."""
    without_whitespace = F.regexp_replace(F.replace(line, F.lit(" ")), _OTHER_SPACE, "")
    return F.lower(F.regexp_replace(without_whitespace, "[0-9]+", "0"))


def _content_key(host: Column | str) -> Column:
    """Build a key from host and text hashes, so exact duplicates do not inflate line counts."""
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    return F.struct(F.xxhash64(host).alias("host"), text_hash).alias("content")


def _find_boilerplate_lines(df: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return the 0-based indices and total word count of boilerplate lines per `content` key."""
    exploded_df = df.select(
        "content", F.posexplode(F.split(text_or_empty(), "\n")).alias("place", "line")
    )
    occurrence = F.struct("place", F.size(_split_words(F.col("line"))).alias("n_words"))
    lines = materialize(
        exploded_df.where(F.col("line").rlike(_WORD_CHARACTER))
        .groupBy(
            "content", F.xxhash64(_normalise_line(F.col("line"))).alias("line_hash")
        )
        .agg(F.collect_set(occurrence).alias("occurrences"))
        .withColumn("host", F.col("content.host"))
    )
    distinct_docs = lines.select("host", "content").distinct()
    host_counts = distinct_docs.groupBy("host").agg(
        F.count("*").alias("n_host_documents")
    )
    n_documents = F.col("n_documents")
    line_counts = lines.groupBy("host", "line_hash").agg(
        F.count("*").alias("n_documents")
    )
    min_threshold = min(limits.harmless_line_documents, limits.max_line_documents)
    frequent_lines = join_lookup(
        line_counts.where(n_documents > min_threshold), host_counts, ["host"], "inner"
    ).where(
        (n_documents > limits.max_line_documents)
        | (n_documents > limits.max_line_share * F.col("n_host_documents"))
    )
    matched_lines = join_lookup(
        lines, materialize(frequent_lines), ["host", "line_hash"], "inner"
    )
    by_content = matched_lines.select("content", F.inline("occurrences")).groupBy(
        "content"
    )
    return by_content.agg(
        F.collect_list("place").alias("removed"),
        F.sum("n_words").alias("n_removed_words"),
    )


def _with_statistics(df: DataFrame) -> DataFrame:
    """Add a `statistics` struct. Each step is a separate projection so it is evaluated once."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
    working_df = df.withColumns({"words": _split_words(text), "lines": lines})

    # Sort the n-grams so that duplicates are adjacent.
    n_ngrams = F.greatest(F.size("words") - (_WINDOW_WORDS - 1), F.lit(0))
    shifted = (
        F.slice("words", offset + 1, n_ngrams) for offset in range(_WINDOW_WORDS)
    )
    starts = F.slice(F.sequence(F.lit(0), n_ngrams), 1, n_ngrams)
    ngrams = F.arrays_zip(F.arrays_zip(*shifted).alias("words"), starts.alias("start"))
    working_df = working_df.withColumn("windows", F.sort_array(ngrams))

    def is_repeated(ngram: Column, i: Column) -> Column:
        prev_ngram = F.get("windows", i - 1)
        next_ngram = F.get("windows", i + 1)
        return (ngram["words"] == prev_ngram["words"]) | (
            ngram["words"] == next_ngram["words"]
        )

    repeat_starts = F.transform(
        F.filter("windows", is_repeated), lambda ngram: ngram["start"]
    )
    working_df = working_df.withColumn("repeats", F.sort_array(repeat_starts))

    def count_non_overlapping_words(start: Column, i: Column) -> Column:
        return F.least(F.get("repeats", i + 1) - start, F.lit(_WINDOW_WORDS))

    repeat_word_counts = F.transform("repeats", count_non_overlapping_words)
    statistics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.aggregate(
            repeat_word_counts, F.lit(0), lambda acc, x: acc + x
        ),
    }
    stats_struct = F.struct(
        *(value.cast("long").alias(name) for name, value in statistics.items())
    )
    return evaluate_once(working_df, "statistics", stats_struct).select(
        *df.columns, "statistics"
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(line_indices.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def _apply_quality_rules(df: DataFrame, limits: QualityLimits) -> DataFrame:
    """Add statistics, rule results and `cleaned` text. Requires `text` and `content` columns."""
    configure(df.sparkSession)
    # Never broadcast this table: it grows with the corpus and is far larger in memory than on disk.
    boilerplate_df = materialize(_find_boilerplate_lines(df, limits)).hint("merge")
    joined_df = join_lookup(_with_statistics(df), boilerplate_df, ["content"])
    n_words = F.col("statistics.n_words")
    n_repeated = F.col("statistics.n_repeat_words")
    n_removed = F.coalesce("n_removed_words", F.lit(0))
    n_required = F.greatest(
        F.lit(limits.min_words), limits.min_remaining_share * n_words
    )
    is_repetitive = 100 * n_repeated > limits.max_repeat_percent * n_words
    result_columns = {
        "base_failed": (n_words < limits.min_words) | is_repetitive,
        "depleted": (n_removed > 0) & (n_words - n_removed < n_required),
        "n_removed_lines": F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
        "n_removed_words": n_removed,
        "cleaned": _remove_lines(F.col("text"), F.col("removed")),
    }
    passes_rules = ~F.col("base_failed") & ~F.col("depleted")
    return joined_df.withColumns(result_columns).withColumn("kept", passes_rules)


def assess_quality(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Evaluate each document against the quality rules and remove its boilerplate lines.

    Words are delimited by ASCII whitespace. In addition to `doc_id`, the result contains:

    - `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines
      that duplicate an earlier line) and `n_repeat_words` (words in repeated 5-grams);
    - `base_failed` (too short or too repetitive), `kept` (passes all rules) and `depleted` (too
      little text remains after boilerplate removal);
    - `n_removed_lines`, `n_removed_words` and the `cleaned` text. Text is shuffled only if
      `cleaned` is selected.

    Returns one row per input row, including duplicates and null ids; empty input gives empty
    output. Identical texts from the same host count as one document, and null hosts form their own
    group. Limits are inclusive. Null and empty texts have no words and fail. Texts are never
    truncated. Other columns are ignored.
    """
    assessed_df = _apply_quality_rules(
        docs.select("doc_id", F.col("text").cast("string"), _content_key(host)), limits
    )
    result_columns = (
        "base_failed",
        "kept",
        "depleted",
        "n_removed_lines",
        "n_removed_words",
        "cleaned",
    )
    return assessed_df.select("doc_id", "statistics.*", *result_columns)


def filter_by_quality(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Return the documents that pass `assess_quality`, with boilerplate lines removed.

    All columns are preserved, regardless of their names. If an `n_chars` column exists, it is
    updated for texts that change.
    """
    assessed_df = _apply_quality_rules(
        pack_extra_columns(docs, _content_key(host)), limits
    )
    return unpack_extra_columns(assessed_df.where("kept"), docs, "cleaned")
