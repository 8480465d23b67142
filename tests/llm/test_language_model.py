import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from taskloom.llm.corpus import cv_fold
from taskloom.llm.language_model import InterpolatedModel
from taskloom.llm.queries import language_model_scores
from tests.llm.expect import ascii_lower, extract_words


def trigrams(text: str | None) -> list[tuple]:
    tokens = [" ", " ", *extract_words(ascii_lower(text)), ""]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


class ReferenceModel:
    """Pure-Python reference implementation of the interpolated n-gram model."""

    def __init__(self, texts: list[str | None]):
        ngrams = [
            ngram[-n:] for text in texts for ngram in trigrams(text) for n in (1, 2, 3)
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def estimate(self, ngram: tuple) -> tuple[int, float]:
        context_count = self.contexts[ngram[:-1]]
        return context_count.bit_length(), self.counts[ngram] / max(context_count, 1)

    def probability(self, ngram: tuple, weights) -> float:
        prob = 1 / (len(self.vocabulary) + 1)
        for n, bucket_weights in enumerate(weights, start=1):
            bucket, estimate = self.estimate(ngram[-n:])
            prob = (
                bucket_weights[bucket] * estimate + (1 - bucket_weights[bucket]) * prob
            )
        return prob


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 1


@pytest.fixture(scope="module")
def rows(sample_rows, odd_rows) -> list[tuple]:
    return [*sample_rows, *odd_rows]


@pytest.fixture(scope="module")
def model(documents, rows) -> InterpolatedModel:
    return InterpolatedModel.fit(
        documents(*rows), cv_fold() == 1, block_bytes=1, shard_tokens=30_000
    )


def test_scores_match_brute_force(model, rows):
    reference = ReferenceModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)]
    )
    total, expected = reference.contexts[()], []
    for doc_id, text in rows:
        counts = [reference.counts[ngram[-1:]] for ngram in trigrams(text)]
        base_score = sum(
            log10((c + 0.5) / (total + 0.5 * (len(reference.vocabulary) + 1)))
            for c in counts
        )
        score = sum(
            log10(reference.probability(ngram, model.weights))
            for ngram in trigrams(text)
        )
        n_known = sum(map(bool, counts))
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(counts),
                n_known,
                total,
                base_score,
                score,
            )
        )
    actual = sorted(map(tuple, model.scores().collect()), key=repr)
    for actual_row, expected_row in zip(
        actual, sorted(expected, key=repr), strict=True
    ):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9)

    for *context, _ in [*trigrams(rows[0][1])[:4], ("never", "seen", "")]:
        outcomes = [
            (*context, word) for word in [*reference.vocabulary, "an unknown word"]
        ]
        assert sum(
            reference.probability(ngram, model.weights) for ngram in outcomes
        ) == pytest.approx(1)


def test_weights_maximize_validation_likelihood(model, rows):
    texts = [text or "" for doc_id, text in rows if not is_held_out(doc_id)]
    validation_texts = [text for text in texts if zlib.crc32(text.encode()) % 100 < 10]
    reference = ReferenceModel([text for text in texts if text not in validation_texts])
    ngrams = [ngram for text in validation_texts for ngram in trigrams(text)]
    grid = np.linspace(0.001, 0.999, 500)[:, None]
    n_checked = 0
    for n, bucket_weights in enumerate(model.weights, start=1):
        buckets, higher_order = np.array(
            [reference.estimate(ngram[-n:]) for ngram in ngrams]
        ).T
        lower_order = np.array(
            [reference.probability(ngram, model.weights[: n - 1]) for ngram in ngrams]
        )
        for bucket in range(1, len(bucket_weights)):
            if (mask := buckets == bucket).sum() >= 200:
                log_likelihood = np.log(
                    grid * higher_order[mask] + (1 - grid) * lower_order[mask]
                ).sum(axis=1)
                assert bucket_weights[bucket] == pytest.approx(
                    grid[log_likelihood.argmax(), 0], abs=0.02
                )
                n_checked += 1
    assert n_checked > 8


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, larger_dir):
    held_out = language_model_scores(spark, larger_dir).where("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base_score


def test_word_order_affects_score(documents):
    rng = random.Random(0)
    phrases = ["the cat sat down", "a dog ran off", "we saw the dog"]
    texts = [" ".join(rng.choices(phrases, k=8)) for _ in range(100)]
    docs = documents("the cat sat down", "sat the down cat", *texts)
    scores = InterpolatedModel.fit(docs, F.col("doc_id") < 2).scores().where("held_out")
    fluent, shuffled = sorted(scores.collect())
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert fluent.score > shuffled.score + 5


def test_empty_training_set_and_empty_input(documents):
    [row] = InterpolatedModel.fit(documents("a b"), F.lit(True)).scores().collect()
    assert tuple(row) == (0, True, 3, 0, 0, 0.0, 0.0)
    assert InterpolatedModel.fit(documents(), F.lit(False)).scores().collect() == []
