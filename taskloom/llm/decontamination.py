"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum of every w consecutive k-gram
hashes. Two texts that share k + w - 1 consecutive words therefore share a fingerprint within those
words. Documents and benchmark items are joined on fingerprint, and each match is extended word by
word in both directions. The extension compares words rather than hashes, so the result is exact.

Each fingerprint is stored with just enough context words to verify any window that contains it, so
full texts are read once and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from taskloom.llm.corpus import unpack_extra_columns, row_key, pack_extra_columns
from taskloom.llm.spans import let
from taskloom.llm.workers import map_texts
from taskloom.operators.joins import join_lookup
from taskloom.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_WORD_BYTES = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()

# The Bloom filter is sized at this many bits per benchmark fingerprint, capped at 16 MB.
_FILTER_BITS_PER_FINGERPRINT = 1024
_MAX_FILTER_ADDRESS_BITS = 27

_WINNOWED_SCHEMA = """n_words long, anchors array<
    struct<fingerprint: long, guarantee: int, position: int, before: string, after: string>>"""


@dataclass(frozen=True)
class _Scheme:
    """Winnowing parameters for matching windows of `guarantee` to `longest` words."""

    guarantee: int
    longest: int

    @classmethod
    def for_item(cls, n_words: int, window_words: int) -> "_Scheme":
        """Choose an item's scheme. Items shorter than a window use power-of-two length buckets."""
        if n_words >= window_words:
            return cls(window_words, window_words)
        guarantee = 1 << (n_words.bit_length() - 1)
        return cls(guarantee, min(2 * guarantee, window_words) - 1)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd hash multipliers, one per word position in a k-gram."""
        positions = range(self.guarantee // 2 + 1)
        return np.array(
            [xxh3_64_intdigest(b"", pos) | 1 for pos in positions], np.uint64
        )

    def winnow(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of k-grams that are the leftmost minimum of a window."""
        kgram_hashes = np.correlate(word_hashes, self._multipliers)
        window_size = self.guarantee - len(self._multipliers) + 1
        windows = np.lib.stride_tricks.sliding_window_view(kgram_hashes, window_size)
        is_selected = np.zeros(len(kgram_hashes), bool)
        is_selected[windows.argmin(axis=1) + np.arange(len(windows))] = True
        return np.flatnonzero(is_selected), kgram_hashes[is_selected]

    def anchor(self, words: list[bytes], position: int, fingerprint: int) -> tuple:
        """Build an anchor: a fingerprint with its left context (reversed) and right context."""
        lookback = self.longest - len(self._multipliers)
        before = b" ".join(reversed(words[max(0, position - lookback) : position]))
        after = b" ".join(words[position : position + self.longest])
        return fingerprint, self.guarantee, position, before, after


@dataclass(frozen=True)
class _Sieve:
    """Single-hash Bloom filter of benchmark fingerprints, used to prune rows before the join."""

    address_bits: int
    bitmap: np.ndarray

    @classmethod
    def of(cls, anchors_df: DataFrame) -> "_Sieve":
        target_bits = (anchors_df.count() + 1) * _FILTER_BITS_PER_FINGERPRINT
        address_bits = min(target_bits.bit_length(), _MAX_FILTER_ADDRESS_BITS)
        cells = (
            anchors_df.select(
                F.shiftrightunsigned("fingerprint", 64 - address_bits).alias("address")
            )
            .groupBy(F.shiftright("address", 6).alias("cell"))
            .agg(F.expr("bit_or(shiftleft(1L, int(address % 64)))").alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(1 << (address_bits - 6), np.int64)
        bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        return cls(address_bits, bitmap.view(np.uint64))

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        addresses = fingerprints >> (64 - self.address_bits)
        return (self.bitmap[addresses >> 6] >> (addresses & 63)) & 1 == 1


def _select_anchors(
    words: list[bytes], schemes: Sequence[_Scheme], sieve: _Sieve | None
) -> list[tuple]:
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    anchors = []
    for scheme in (scheme for scheme in schemes if scheme.guarantee <= len(words)):
        positions, fingerprints = scheme.winnow(hashes)
        mask = sieve.may_hold(fingerprints) if sieve else slice(None)
        signed = fingerprints[mask].view(np.int64)
        anchors += map(
            partial(scheme.anchor, words), positions[mask].tolist(), signed.tolist()
        )
    return anchors


def _winnow_items(window_words: int, texts: list[bytes]) -> dict[str, list]:
    n_words, anchors = [], []
    for words in (text.translate(_WORD_BYTES).split() for text in texts):
        schemes = [_Scheme.for_item(len(words), window_words)] if words else []
        n_words.append(len(words))
        anchors.append(_select_anchors(words, schemes, None))
    return {"n_words": n_words, "anchors": anchors}


def _winnow_documents(
    schemes: Sequence[_Scheme], sieve: Broadcast, texts: list[bytes]
) -> dict[str, list]:
    n_words, anchors = [], []
    for words in (text.translate(_WORD_BYTES).split() for text in texts):
        n_words.append(len(words))
        anchors.append(_select_anchors(words, schemes, sieve.value))
    return {"n_words": n_words, "anchors": anchors}


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Count the leading words that two space-separated string columns have in common."""
    matches = F.zip_with(
        F.split(left_col, " "),
        F.split(right_col, " "),
        lambda a, b: a.eqNullSafe(b) & (a != ""),
    )
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent word spans."""

    def to_spans(positions: Column) -> Column:
        starts = F.filter(
            positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
        )
        ends = F.filter(
            positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return F.zip_with(
            starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))
        )

    covered = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    return let(F.sort_array(F.array_distinct(covered)), to_spans)


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_hit_percent: int
) -> DataFrame:
    items_df = benchmark.select(F.col("item_id").cast("string"), "text")
    winnowed_items_df = map_texts(
        items_df, partial(_winnow_items, window_words), _WINNOWED_SCHEMA
    )
    min_match_words = F.least("n_words", F.lit(window_words)).alias("n_needed")
    item_anchors_df = materialize(
        winnowed_items_df.select("item_id", min_match_words, F.inline("anchors"))
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        .drop("position")
        .distinct()
    )
    guarantees = item_anchors_df.agg(F.collect_set("guarantee")).first()[0]
    schemes = [_Scheme.for_item(guarantee, window_words) for guarantee in guarantees]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_Sieve.of(item_anchors_df))
    winnow = partial(_winnow_documents, schemes, bloom_filter)
    winnowed_docs_df = materialize(
        map_texts(docs.select(row_key(), "text"), winnow, _WINNOWED_SCHEMA)
    )

    start = F.col("position") - _common_prefix_length("before", "item_before")
    end = F.col("position") + _common_prefix_length("after", "item_after")
    matches_df = (
        winnowed_docs_df.select("row_key", F.inline("anchors"))
        .join(item_anchors_df, ["fingerprint", "guarantee"])
        .select(
            "row_key", "item_id", "n_needed", start.alias("start"), end.alias("end")
        )
        .where(F.col("end") - F.col("start") >= F.col("n_needed"))
        .groupBy("row_key")
        .agg(
            _merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    is_below_threshold = 100 * F.col("n_hit") < min_hit_percent * F.col("n_words")
    return (
        join_lookup(winnowed_docs_df.drop("anchors"), matches_df, ["row_key"])
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & ~is_below_threshold)
    )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Compute each document's overlap with a benchmark that has `item_id` and `text` columns.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. A document word
    is a hit if it falls within an occurrence of a window. The result has `doc_id`, `n_words`,
    `n_hit`, the `spans` of hits (zero-based, end-exclusive), the sorted `item_ids` as strings, and
    `contaminated`, which is true if there are hits and they make up at least `min_hit_percent`
    percent of the words.

    Returns one row per input row, including duplicates and null ids, so empty input gives empty
    output. Null and empty texts in either input have no words, and an empty benchmark matches
    nothing. `item_ids` is deduplicated; items with a null id produce hits but are not listed. Texts
    are never truncated. Other columns are ignored.
    """
    overlaps_df = _compute_overlaps(docs, benchmark, window_words, min_hit_percent)
    return overlaps_df.select(
        "row_key.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that `benchmark_overlap` flags as contaminated, preserving all columns."""
    overlaps_df = _compute_overlaps(docs, benchmark, window_words, min_hit_percent)
    contaminated_df = materialize(
        overlaps_df.where("contaminated").select("row_key").distinct()
    )
    return unpack_extra_columns(
        pack_extra_columns(docs, row_key()).join(
            contaminated_df, "row_key", "left_anti"
        ),
        docs,
    )
