"""Document scoring with an n-gram language model smoothed by deleted interpolation.

The model follows Jelinek and Mercer (1980). Starting from a uniform distribution over the
vocabulary plus one unknown token, each order interpolates its maximum-likelihood estimate::

    p[n](word | context) = w * count(context, word) / count(context) + (1 - w) * p[n - 1](word)

The weight w depends on the order and on the context's bucket, which is the bit length of its count.
Weights are fitted one order at a time with expectation-maximisation (EM): a fraction of the
training documents (the deleted split) is excluded from the counts, and the weights maximise its
likelihood. The final model includes the deleted split in its counts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taskloom.llm.corpus import text_or_empty
from taskloom.llm.ngram_counts import (
    CountedBlock,
    NgramCounts,
    DocumentRole,
    CorpusTotals,
)

ORDER = 3
HELD_OUT_PERCENT = 10

_N_BUCKETS = 65

# For each token in the deleted split, EM only needs its bucket and the likelihood ratio of the
# higher order to the lower. Spark aggregates these ratios into a fixed-size log-scale histogram.
_STEPS_PER_OCTAVE = 32
_MAX_OCTAVES = 64
_N_STEPS = 2 * _MAX_OCTAVES * _STEPS_PER_OCTAVE + 1

_EM_ITERATIONS = 1000
_EM_TOLERANCE = 1e-7

_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


def _ml_estimates(
    block: CountedBlock, totals: CorpusTotals
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucket and maximum-likelihood estimate of every position, one order at a time."""
    context_counts = np.full(len(block.counts[0]), totals.n_tokens)
    for counts in block.counts:
        yield np.frexp(context_counts)[1], counts / np.maximum(context_counts, 1)
        # An n-gram's context is the (n-1)-gram that ends one position earlier.
        context_counts = np.roll(counts, 1)
        context_counts[block.starts] = totals.n_documents


def _interpolate(
    estimates: Iterator, weights: Sequence[np.ndarray], totals: CorpusTotals
) -> np.ndarray | float:
    """Return probabilities interpolated over the first `len(weights)` orders."""
    probs = 1 / (totals.n_types + 1)
    for bucket_weights, (buckets, estimate) in zip(weights, estimates, strict=False):
        probs = probs + bucket_weights[buckets] * (estimate - probs)
    return probs


def _count_ratios(
    weights: Sequence[np.ndarray], totals: CorpusTotals, block: CountedBlock
) -> pa.Table:
    """Count a deleted-split block's tokens by bucket and likelihood ratio for the next order."""
    estimates = _ml_estimates(block, totals)
    lower_order_probs = _interpolate(estimates, weights, totals)
    buckets, estimate = next(estimates)
    log_ratios = np.log2(
        np.clip(estimate / lower_order_probs, 2.0**-_MAX_OCTAVES, 2.0**_MAX_OCTAVES)
    )
    steps = np.rint((log_ratios + _MAX_OCTAVES) * _STEPS_PER_OCTAVE).astype(np.int64)
    cells, n_tokens = np.unique(buckets * _N_STEPS + steps, return_counts=True)
    return pa.table({"cell": cells, "n_tokens": n_tokens})


def _fit_weights_em(histogram: pa.Table) -> np.ndarray:
    """Fit the interpolation weight of each bucket by expectation-maximisation.

    Add-0.5 smoothing keeps the weights strictly between 0 and 1. Empty buckets are interpolated
    from their neighbours. Unseen contexts (bucket 0) have no estimate, so their weight is 0.
    """
    buckets, steps = np.divmod(histogram["cell"].to_numpy(), _N_STEPS)
    ratios = 2.0 ** (steps / _STEPS_PER_OCTAVE - _MAX_OCTAVES)
    n_tokens = histogram["n_tokens"].to_numpy()
    bucket_sizes = np.bincount(buckets, n_tokens, _N_BUCKETS)
    weights = np.full(_N_BUCKETS, 0.5)
    for _ in range(_EM_ITERATIONS):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = (
            n_tokens * weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        )
        prev_weights = weights
        weights = (np.bincount(buckets, expected_counts, _N_BUCKETS) + 0.5) / (
            bucket_sizes + 1
        )
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    fitted_buckets = np.flatnonzero(bucket_sizes[1:]) + 1
    if len(fitted_buckets):
        weights = np.interp(
            np.arange(_N_BUCKETS), fitted_buckets, weights[fitted_buckets]
        )
    weights[0] = 0
    return weights


def _score_block(
    weights: Sequence[np.ndarray], totals: CorpusTotals, block: CountedBlock
) -> pa.Table:
    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, block.starts)

    unigram_counts = block.counts[0]
    denominator = totals.n_tokens + 0.5 * (totals.n_types + 1)
    scores = {
        "n_tokens": np.diff(block.starts, append=len(unigram_counts)),
        "n_known": sum_per_document(np.sign(unigram_counts)),
        "base_score": sum_per_document(np.log10((unigram_counts + 0.5) / denominator)),
        "score": sum_per_document(
            np.log10(_interpolate(_ml_estimates(block, totals), weights, totals))
        ),
    }
    doc_columns = {
        field.name: block.documents.field(field.name) for field in block.documents.type
    }
    return pa.table(doc_columns | scores)


@dataclass(frozen=True)
class InterpolatedModel:
    """An interpolated n-gram model and the corpus it scores.

    `weights[n - 1][bucket]` is the interpolation weight for order n.
    """

    counts: NgramCounts
    weights: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        held_out: Column,
        order: int = ORDER,
        deleted_percent: int = HELD_OUT_PERCENT,
        **size_options: int,
    ) -> "InterpolatedModel":
        """Fit the model on documents where `held_out` is false. Null is treated as true.

        The deleted split is chosen by text hash, so duplicates cannot leak across splits. If it is
        empty, all weights for seen contexts are 0.5. `size_options` are passed to `NgramCounts`.
        """
        held_out = F.coalesce(held_out, F.lit(True))
        is_deleted = F.crc32(text_or_empty().cast("binary")) % 100 < deleted_percent
        role = F.when(held_out, int(DocumentRole.UNSEEN)).when(
            is_deleted, int(DocumentRole.DELETED)
        )
        document = F.struct("doc_id", held_out.alias("held_out"))
        counts = NgramCounts(
            docs,
            document,
            role.otherwise(int(DocumentRole.RETAINED)),
            order,
            **size_options,
        )

        retained_totals = counts.totals(DocumentRole.RETAINED)
        weights = ()
        for n in range(1, order + 1):
            count_ratios = partial(_count_ratios, weights, retained_totals)
            block_histograms = counts.map_blocks(
                count_ratios, "cell long, n_tokens long", DocumentRole.RETAINED, n
            )
            histogram = block_histograms.groupBy("cell").agg(
                F.sum("n_tokens").alias("n_tokens")
            )
            weights = (*weights, _fit_weights_em(histogram.toArrow().sort_by("cell")))
        return cls(counts, weights)

    def scores(self) -> DataFrame:
        """Score every document in the corpus.

        The result has `doc_id`, `held_out`, `n_tokens` (including the end token), `n_known` (tokens
        seen in training), `train_tokens`, and two log10 probabilities of the text: `base_score`
        under a unigram model with add-0.5 smoothing, and `score` under this model. Training
        documents contribute to the counts, so only compare scores between held-out documents.

        Returns one row per input row, including rows with a null id; empty input gives empty
        output. Duplicate rows are counted once per occurrence. Null and empty texts consist of the
        end token only. With no training data, both scores are 0. Texts are never truncated. Other
        columns are ignored.
        """
        totals = self.counts.totals(DocumentRole.DELETED)
        schema = StructType(
            [*self.counts.document_type, *StructType.fromDDL(_SCORES_SCHEMA)]
        )
        score_block = partial(_score_block, self.weights, totals)
        scored = self.counts.map_blocks(
            score_block, schema, DocumentRole.DELETED, self.counts.max_order
        )
        train_tokens = F.lit(totals.n_tokens).cast("long").alias("train_tokens")
        return scored.select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            train_tokens,
            "base_score",
            "score",
        )
