"""Exact corpus counts for the n-grams at every position of every document.

Shuffling one row per n-gram would move many times the size of the corpus. Instead, documents are
grouped into blocks of a few megabytes, and each block requests the counts of its distinct n-grams
in packed arrays:

1. Each block range-partitions its hashes into shards and sends them with their local counts.
2. Each shard aggregates the counts across blocks and responds to each block with the totals.
3. Each block is cogrouped with its responses, and the totals are mapped back to token positions.

N-grams are deduplicated within each block, so frequent words cause no skew. Blocks and shards have
bounded size, and their number grows with the corpus. No counts are pruned. N-grams are identified
by 64-bit hashes.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType
from xxhash import xxh3_64_intdigest

from taskloom.llm.corpus import text_or_empty
from taskloom.llm.workers import prepare_workers
from taskloom.scratch import materialize
from taskloom.session import override_setting

BLOCK_BYTES = 6 << 20
SHARD_TOKENS = 1_000_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_START_HASH = xxh3_64_intdigest(b" ")
# Short matches in numeric data are coincidental and cost more as back-references than as literals.
_ZSTD_PARAMS = zstandard.ZstdCompressionParameters.from_level(
    1, min_match=7, hash_log=6
)

_BLOCK_SCHEMA = """role long, n_documents long, n_tokens long, starts binary, vocabulary binary,
    tokens binary"""
_COUNT_REQUEST_SCHEMA = (
    "order long, shard long, block long, role long, hashes binary, counts binary"
)
_COUNT_RESPONSE_SCHEMA = (
    "order long, shard long, block long, up_to long, counts binary, n_types long"
)


class DocumentRole(IntEnum):
    """The split a document belongs to. Counts `up_to` a role include it and all lower roles."""

    RETAINED = 0
    DELETED = 1
    UNSEEN = 2


@dataclass(frozen=True)
class CorpusTotals:
    """Totals for the counted part of a corpus. `n_types` is the number of distinct tokens."""

    n_documents: int
    n_tokens: int
    n_types: int


@dataclass(frozen=True)
class CountedBlock:
    """A block of concatenated documents with their n-gram counts.

    `counts[n - 1]` holds the corpus count of the n-gram that ends at each position.
    """

    documents: pa.StructArray
    starts: np.ndarray
    counts: list[np.ndarray]


def _pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, entropy-coding each byte plane separately."""
    downcast = values.astype(np.min_scalar_type(values.max()).newbyteorder("<"))
    stream = zstandard.ZstdCompressor(compression_params=_ZSTD_PARAMS).compressobj(
        downcast.nbytes
    )
    parts = [bytes([downcast.itemsize])]
    for plane in downcast.view(np.uint8).reshape(-1, downcast.itemsize).T:
        parts += stream.compress(plane.copy()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.flush()])


def _unpack(packed: pa.Scalar) -> np.ndarray:
    content = packed.as_py()
    planes = np.frombuffer(zstandard.decompress(content[1:]), np.uint8).reshape(
        content[0], -1
    )
    return np.stack(planes, axis=1).view(f"<u{content[0]}").ravel()


def _encode_block(
    batches: Sequence[pa.RecordBatch], role: DocumentRole
) -> pa.RecordBatch:
    rows = pa.concat_batches(batches)
    # Append a space so that splitting yields a trailing empty string, which is the end token.
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(rows["text"].cast(pa.string())), "", " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    frequency_order = np.argsort(-np.bincount(encoded.indices), kind="stable")
    vocabulary = b" ".join(
        encoded.dictionary.take(frequency_order).to_numpy(zero_copy_only=False)
    )
    return pa.record_batch(
        {
            "role": [int(role)],
            "n_documents": [len(rows)],
            "n_tokens": [len(encoded)],
            "starts": [_pack(tokens.offsets.to_numpy()[:-1])],
            "vocabulary": [zstandard.compress(vocabulary)],
            "tokens": [_pack(frequency_order.argsort()[encoded.indices.to_numpy()])],
            "documents": pa.ListArray.from_arrays([0, len(rows)], rows["document"]),
        }
    )


def _build_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and group them into blocks, each with a single role."""
    buffers: dict[DocumentRole, list[pa.RecordBatch]] = {}
    for batch in batches:
        for role in map(DocumentRole, batch["role"].unique().to_pylist()):
            buffers.setdefault(role, []).append(
                batch.filter(pc.equal(batch["role"], int(role)))
            )
            if sum(part.nbytes for part in buffers[role]) >= block_bytes:
                yield _encode_block(buffers.pop(role), role)
    for role, parts in buffers.items():
        yield _encode_block(parts, role)
    pa.default_memory_pool().release_unused()


def _ngram_hashes(block: pa.StructScalar, max_order: int) -> Iterator[np.ndarray]:
    """Yield the hash of the n-gram that ends at each position, one order at a time."""
    vocabulary_hashes = map(
        xxh3_64_intdigest, zstandard.decompress(block["vocabulary"]).split(b" ")
    )
    token_hashes = np.fromiter(vocabulary_hashes, np.uint64)[_unpack(block["tokens"])]
    hashes = token_hashes
    yield hashes
    for _ in range(1, max_order):
        context_hashes = np.roll(hashes, 1)
        context_hashes[_unpack(block["starts"])] = _START_HASH
        hashes = context_hashes * _HASH_MULTIPLIER + token_hashes
        yield hashes


def _build_count_requests(
    max_order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Range-partition each block's sorted hashes into shards, delta-encoded to reduce size."""
    shard_starts = np.arange(n_shards, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // n_shards
    )
    for block in (block for batch in batches for block in batch.to_struct_array()):
        for order, hashes in enumerate(_ngram_hashes(block, max_order), start=1):
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            bounds = np.append(
                unique_hashes.searchsorted(shard_starts), len(unique_hashes)
            )
            parts = {
                s: slice(bounds[s], bounds[s + 1])
                for s in np.flatnonzero(np.diff(bounds))
            }
            deltas = (
                np.diff(unique_hashes[part], prepend=shard_starts[shard])
                for shard, part in parts.items()
            )
            yield pa.record_batch(
                {
                    "order": pa.repeat(order, len(parts)),
                    "shard": list(parts),
                    "block": pa.repeat(block["block"], len(parts)),
                    "role": pa.repeat(block["role"], len(parts)),
                    "hashes": list(map(_pack, deltas)),
                    "counts": [_pack(counts[part]) for part in parts.values()],
                }
            )


def _aggregate_shard(schema: pa.Schema, requests: pa.Table) -> pa.Table:
    """Aggregate one shard's counts. Rows with a null `block` hold its distinct n-gram count."""
    request_hashes = [
        _unpack(deltas).cumsum(dtype=np.uint64) for deltas in requests["hashes"]
    ]
    sizes = np.array([len(hashes) for hashes in request_hashes])
    _, inverse = np.unique(np.concatenate(request_hashes), return_inverse=True)
    counts = np.concatenate([_unpack(packed) for packed in requests["counts"]])
    roles = np.repeat(requests["role"].to_numpy().astype(np.int8), sizes)
    request_keys = requests.select(["order", "shard", "block", "role"]).to_pylist()
    responses = []
    for up_to, recipient_roles in (
        (DocumentRole.RETAINED, {DocumentRole.DELETED}),
        (DocumentRole.DELETED, set(DocumentRole)),
    ):
        totals = np.bincount(inverse, counts * (roles <= up_to)).astype(np.int64)
        n_types = np.count_nonzero(totals)
        responses.append(
            {"order": request_keys[0]["order"], "up_to": up_to, "n_types": n_types}
        )
        for key, indices in zip(
            request_keys, np.split(inverse, sizes.cumsum()[:-1]), strict=True
        ):
            if key["role"] in recipient_roles:
                responses.append(
                    key | {"up_to": up_to, "counts": _pack(totals[indices])}
                )
    return pa.Table.from_pylist(responses, schema)


def _spread(blocks: pa.Table, responses: pa.Table, max_order: int) -> CountedBlock:
    block = blocks.to_struct_array()[0]
    responses = responses.sort_by("shard")
    counts = []
    for order, hashes in enumerate(_ngram_hashes(block, max_order), start=1):
        packed = responses["counts"].filter(pc.equal(responses["order"], order))
        totals = np.concatenate([_unpack(part) for part in packed]).astype(np.int64)
        counts.append(totals[np.unique(hashes, return_inverse=True)[1]])
    return CountedBlock(
        block["documents"].values, _unpack(block["starts"]).astype(int), counts
    )


class NgramCounts:
    """A tokenized corpus and its n-gram counts, materialized in scratch tables.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and one end token is appended.
    `document` is a struct of passthrough columns for each text, and `role` is its `DocumentRole`.
    """

    def __init__(
        self,
        docs: DataFrame,
        document: Column,
        role: Column,
        max_order: int,
        block_bytes: int = BLOCK_BYTES,
        shard_tokens: int = SHARD_TOKENS,
    ):
        prepare_workers(docs.sparkSession)
        rows = docs.select(
            document.alias("document"),
            role.alias("role"),
            text_or_empty().alias("text"),
        )
        self.max_order = max_order
        self.document_type = rows.schema["document"].dataType
        block_schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
            "documents", ArrayType(self.document_type)
        )
        blocks = rows.mapInArrow(partial(_build_blocks, block_bytes), block_schema)
        self._blocks = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )

        n_shards = (
            self._blocks.agg(F.sum("n_tokens")).first()[0] or 0
        ) // shard_tokens + 1
        build_requests = partial(_build_count_requests, max_order, n_shards)
        requests = self._blocks.drop("documents").mapInArrow(
            build_requests, _COUNT_REQUEST_SCHEMA
        )
        response_schema = to_arrow_schema(StructType.fromDDL(_COUNT_RESPONSE_SCHEMA))
        responses = requests.groupBy("order", "shard").applyInArrow(
            lambda shard: _aggregate_shard(response_schema, shard),
            _COUNT_RESPONSE_SCHEMA,
        )
        # The request shuffle files are most of the data written and aren't needed after this step.
        cleanup_setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        with override_setting(docs.sparkSession, cleanup_setting, "true"):
            self._answers = materialize(responses)

    def totals(self, up_to: DocumentRole) -> CorpusTotals:
        counted_blocks = self._blocks.where(F.col("role") <= int(up_to))
        sizes = counted_blocks.agg(F.sum("n_documents"), F.sum("n_tokens")).first()
        shards = self._answers.where(
            (F.col("order") == 1) & (F.col("up_to") == int(up_to))
        )
        return CorpusTotals(
            *(n or 0 for n in (*sizes, shards.agg(F.sum("n_types")).first()[0]))
        )

    def map_blocks(
        self,
        function: Callable[[CountedBlock], pa.Table],
        schema: StructType | str,
        up_to: DocumentRole,
        max_order: int,
    ) -> DataFrame:
        """Apply `function` to each block with its n-gram counts.

        If `up_to` is `DocumentRole.DELETED`, all blocks are processed. If it is
        `DocumentRole.RETAINED`, only blocks in the deleted split are processed.
        """
        blocks = self._blocks
        if up_to == DocumentRole.RETAINED:
            blocks = blocks.where(F.col("role") == int(DocumentRole.DELETED))
        responses = self._answers.where(
            F.isnotnull("block")
            & (F.col("up_to") == int(up_to))
            & (F.col("order") <= max_order)
        )
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, block_responses: function(
                _spread(block, block_responses, max_order)
            ),
            schema,
        )
