"""Sequence packing that places similar documents next to each other.

Each document's hashed bag of tokens is randomly projected to a few dimensions and mapped to a
Hilbert curve index. Documents are range-partitioned and sorted by that key, concatenated, and split
into fixed-length training sequences, so only the last sequence needs padding.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskloom.llm.hilbert import hilbert_keys
from taskloom.llm.spans import let
from taskloom.llm.tokenization import Vocabulary
from taskloom.llm.workers import map_texts
from taskloom.scratch import materialize

SEQUENCE_LENGTH = 2048

_FEATURE_BITS = 16
_DIMENSIONS = 8
_BITS_PER_DIMENSION = 7


@cache
def _projection_matrix() -> np.ndarray:
    """Return the random projection matrix, identical across processes and NumPy versions."""
    return np.random.RandomState(0).standard_normal((1 << _FEATURE_BITS, _DIMENSIONS))


def _project(token_ids: np.ndarray) -> np.ndarray:
    """Project the unit vector of square-rooted token frequencies. Each output axis is N(0, 1)."""
    hashed = (token_ids.astype(np.uint32) * np.uint32(0x9E3779B1)) >> (
        32 - _FEATURE_BITS
    )
    features, counts = np.unique(hashed, return_counts=True)
    return np.einsum(
        "f,fd->d",
        np.sqrt(counts / len(token_ids)),
        _projection_matrix().take(features, axis=0),
    )


def _tokenize_with_curve_keys(
    vocabulary: Broadcast, texts: list[bytes]
) -> dict[str, list]:
    packed = vocabulary.value.encode(texts)
    token_ids = [np.frombuffer(buffer, vocabulary.value.id_type) for buffer in packed]
    # This logistic function approximates the normal CDF, so points fill the grid evenly.
    points = 1 / (1 + np.exp(-1.7 * np.array([_project(ids) for ids in token_ids])))
    cells = np.rint(points * (2**_BITS_PER_DIMENSION - 1))
    keys = hilbert_keys(cells, _BITS_PER_DIMENSION)
    return {"ids": packed, "doc_tokens": list(map(len, token_ids)), "curve_key": keys}


def _compute_token_offsets(documents: DataFrame) -> DataFrame:
    """Return each `serial` with its global token offset in curve order, as `first`.

    Range partitioning uses the full sort key, so duplicates of one text can span many partitions.
    The partitioned data is materialized before use, because resampling after an executor failure
    could change the partition boundaries.
    """
    sort_keys = ["curve_key", "doc_id", "checksum", "serial"]
    partitioned = documents.select(*sort_keys, "doc_tokens").repartitionByRange(
        *sort_keys
    )
    partitioned = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    # One row per shuffle partition.
    ranges = partitioned.groupBy("range").agg(F.sum("doc_tokens").alias("n_tokens"))
    range_start = F.sum("n_tokens").over(Window.orderBy("range")) - F.col("n_tokens")
    ranges = ranges.select("range", range_start.alias("range_start"))
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("range").orderBy(*sort_keys)
    )
    doc_start = F.col("range_start") + running_total - F.col("doc_tokens")
    return partitioned.join(F.broadcast(ranges), "range").select(
        "serial", doc_start.alias("first")
    )


def _split_into_pieces(
    token_ids: Column, id_bytes: int, sequence_length: int
) -> Column:
    """Split a document at sequence boundaries into an array of pieces.

    The ids are sliced before the array is exploded. Otherwise every row would temporarily carry all
    of the document's ids, at a cost quadratic in its length.
    """
    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("doc_tokens")

    def build_piece(sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length
        piece_start = F.greatest(doc_start, sequence_start)
        start = piece_start - doc_start
        length = F.least(doc_end, sequence_start + sequence_length) - piece_start
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            F.substring(token_ids, start * id_bytes + 1, length * id_bytes).alias(
                "ids"
            ),
            sequence_id.alias("sequence_id"),
            (piece_start - sequence_start).alias("offset"),
        )

    sequence_id_bounds = (
        F.call_function("div", offset, F.lit(sequence_length))
        for offset in (doc_start, doc_end - 1)
    )
    return F.transform(F.sequence(*sequence_id_bounds), build_piece)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Split documents into pieces that fill sequences without gaps. Sequence ids start at 0.

    Each piece has its `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens,
    its token `ids` in the vocabulary's binary format, its target `sequence_id` and `offset`, and
    the document's `curve_key`. The result does not depend on partitioning.

    Every row is packed, including duplicates and rows with a null id; empty input gives empty
    output. Ties on `curve_key` are broken by `doc_id`. Null and empty texts consist of the end
    token only, and long texts span as many sequences as needed. Other columns are ignored.
    """
    tokenize = partial(
        _tokenize_with_curve_keys, docs.sparkSession.sparkContext.broadcast(vocabulary)
    )
    schema = "ids binary, doc_tokens long, curve_key long"
    documents = materialize(
        map_texts(docs.select("doc_id", "text"), tokenize, schema).withColumns(
            {"checksum": F.xxhash64("ids"), "serial": F.monotonically_increasing_id()}
        )
    )
    with_offsets = documents.join(_compute_token_offsets(documents), "serial")
    pieces = let(
        F.col("ids"),
        lambda ids: _split_into_pieces(ids, vocabulary.id_bytes, sequence_length),
    )
    return with_offsets.select(
        "doc_id", "doc_tokens", "curve_key", F.inline(pieces)
    ).select(
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def assemble_sequences(
    pieces: DataFrame, vocabulary: Vocabulary, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one row per training sequence.

    Each row has a `sequence_id`, `input_ids` padded with the end token, and the `doc_ids` and
    `lengths` of its pieces, from which attention masks and position ids can be derived.
    """
    id_type = vocabulary.id_type
    pad_id = vocabulary.end_id

    @F.arrow_udf("array<int>")
    def concat_and_pad(packed: pa.Array) -> pa.Array:
        sequences = np.full((len(packed), sequence_length), pad_id, np.int32)
        for sequence, parts in zip(sequences, packed.to_pylist(), strict=True):
            ids = np.frombuffer(b"".join(parts), id_type)
            sequence[: len(ids)] = ids
        return pa.array(list(sequences), pa.list_(pa.int32()))

    piece = F.struct("offset", "doc_id", "length", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    return sequences.select(
        "sequence_id",
        concat_and_pad("all.ids").alias("input_ids"),
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.length").alias("lengths"),
    )
