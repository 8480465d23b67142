"""Near-duplicate detection using SimHash fingerprints.

Documents are first grouped by fingerprint, so any number of exact duplicates becomes one graph
node. `hamming_trie` finds the edges between nodes, and each connected component forms a group.
"""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from taskloom.llm.components import connected_components
from taskloom.llm.corpus import unpack_extra_columns, row_key, pack_extra_columns
from taskloom.llm.hamming_trie import trie_self_join
from taskloom.llm.workers import map_texts
from taskloom.operators.joins import join_lookup
from taskloom.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Matches the seed of Spark's `xxhash64`, so fingerprints can be verified in SQL.
_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority_bits = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(np.packbits(majority_bits), "little", signed=True)


def _fingerprint_batch(shingle_words: int, texts: list[bytes]) -> dict[str, list]:
    return {
        "fingerprint": [_compute_fingerprint(text, shingle_words) for text in texts]
    }


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `fingerprint`, and each fingerprint's representative row key (`leader`)."""
    batch_fn = partial(_fingerprint_batch, shingle_words)
    fingerprints = materialize(
        map_texts(docs.select(row_key(), "text"), batch_fn, "fingerprint long")
    )
    nulls_last_key = F.struct(F.isnull("row_key.doc_id").alias("has_no_id"), "row_key")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first"))
    )
    components = connected_components(
        trie_self_join(nodes.select("fingerprint"), max_distance)
    )
    nodes = nodes.join(components.toDF("fingerprint", "root"), "fingerprint", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = nodes.groupBy("root").agg(
        F.min("first")["row_key"].alias("leader")
    )
    return fingerprints, join_lookup(nodes, representatives, ["root"]).select(
        "fingerprint", "leader"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (its group's minimum id).

    Text is split on ASCII whitespace, and only A to Z are lowercased. A fingerprint bit is set if
    it is set in more than half of the shingles' XXH64 hashes, so a tie gives 0. Groups are the
    connected components formed by linking fingerprints within Hamming distance `max_distance`.

    A text shorter than `shingle_words` forms a single shingle. Null and blank texts have
    fingerprint 0, which is matched like any other. Texts are never truncated. Returns one row per
    input row, including duplicates, and empty input gives empty output. `component_id` is null only
    if every id in the group is null. Other columns are ignored.
    """
    fingerprints, groups = _group_by_fingerprint(docs, shingle_words, max_distance)
    return join_lookup(fingerprints, groups, ["fingerprint"]).select(
        "row_key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each of the `near_duplicate_groups`.

    All input columns are preserved, regardless of their names.
    """
    _, groups = _group_by_fingerprint(docs, shingle_words, max_distance)
    representatives = materialize(
        groups.select(F.col("leader").alias("row_key")).distinct()
    )
    # Match the join key types exactly so that dropDuplicates reuses the join's partitioning.
    join_key = (
        row_key().cast(representatives.schema["row_key"].dataType).alias("row_key")
    )
    matched_df = pack_extra_columns(docs, join_key).join(representatives, "row_key")
    return unpack_extra_columns(matched_df.dropDuplicates(["row_key"]), docs)
