"""Score document quality as the length-weighted mean of conditional random field line scores.

Features describe the structure of a line and its neighbours rather than its vocabulary, so one
model works for all languages. Scores depend only on the text.
"""

import string
from functools import partial
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskloom.llm.chain_crf import ChainCrf, Chains
from taskloom.llm.workers import map_texts
from taskloom.scratch import materialize

# The training sample is capped by whichever limit is reached first, which bounds it at 15 MB.
MAX_TRAINING_DOCUMENTS = 5_000
MAX_TRAINING_LINES = 200_000

# Training concatenates documents so the model also sees transitions between good and bad text.
_DOCUMENTS_PER_CHAIN = 3

# Each class yields one feature, based on the fraction of a line's bytes in that class.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&@^~=_+\\",
    b"|<>[]{}/",
    b" \t",
)
_BYTE_TO_CLASS = bytes(
    next((n for n, members in enumerate(_BYTE_CLASSES) if byte in members), 255)
    for byte in range(256)
)
_N_COLUMNS = 10 + len(_BYTE_CLASSES)


def _extract_line_features(text: bytes) -> np.ndarray:
    """Return one row per non-blank line: its length in characters, followed by its features."""
    rows, seen = [], set()
    for line in filter(None, map(bytes.strip, text.split(b"\n"))):
        words, classes = line.split(), line.translate(_BYTE_TO_CLASS)
        characters = line.decode(errors="replace")
        sizes = len(characters), len(words), len(characters) / len(words)
        repetition = (
            len(set(words)) / len(words),
            sum(map(eq, words, words[1:])) / len(words),
            sum(map(eq, words, words[2:])) / len(words),
            line in seen,
        )
        sentence_shape = characters[0].isupper(), characters[-1] in ".?!\"'。"
        class_ratios = [
            (classes.count(n) / len(line)) ** 0.5 for n in range(len(_BYTE_CLASSES))
        ]
        rows.append(
            (len(characters), *sizes, *repetition, *sentence_shape, *class_ratios)
        )
        seen.add(line)
    features = np.array(rows, np.float32).reshape(-1, _N_COLUMNS)
    features[:, 1:4] = np.log(features[:, 1:4])
    return features


def _extract_features(texts: list[bytes]) -> dict[str, list]:
    features = [_extract_line_features(text) for text in texts]
    return {
        "n_lines": list(map(len, features)),
        "lines": [matrix.tobytes() for matrix in features],
    }


def _score_batch(model: ChainCrf | None, texts: list[bytes]) -> dict[str, list]:
    features = [_extract_line_features(text) for text in texts]
    n_lines = np.array([len(matrix) for matrix in features])
    scores = np.zeros(len(texts))
    line_scores = np.zeros(0)
    if n_lines.any():
        chains = Chains.of([matrix for matrix in features if len(matrix)])
        line_scores = model.marginals(chains) if model else np.full(n_lines.sum(), 0.5)
        scores[n_lines > 0] = np.clip(chains.average(line_scores), 0, 1)
    return {
        "score": scores,
        "line_scores": np.split(line_scores.astype("f4"), n_lines.cumsum()[:-1]),
    }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> ChainCrf | None:
    """Train a model on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Whole documents are sampled in order of their hashed id, up to `max_documents` and `max_lines`.
    Line features, not texts, are collected to the driver. Null ids and labels are skipped,
    conflicting labels are averaged, and duplicate rows count once. Returns None if there are no
    labelled lines.
    """
    id_hash = F.xxhash64("doc_id")
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(id_hash, "doc_id")
        .limit(max_documents)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    features_df = materialize(
        map_texts(texts, _extract_features, "n_lines long, lines binary")
    )
    line_counts = features_df.groupBy("doc_id").agg(F.sum("n_lines").alias("n_lines"))
    cumulative_lines = F.sum("n_lines").over(Window.orderBy(id_hash, "doc_id"))
    eligible_df = line_counts.where(F.col("n_lines") <= max_lines).withColumn(
        "so_far", cumulative_lines
    )
    sample_df = features_df.where("n_lines > 0").join(
        F.broadcast(eligible_df.where(F.col("so_far") <= max_lines)),
        "doc_id",
        "left_semi",
    )
    rows = sorted(sample_df.select("doc_id", "lines", "quality").collect())
    if not rows:
        return None
    features = [
        np.frombuffer(row.lines, np.float32).reshape(-1, _N_COLUMNS) for row in rows
    ]
    chains = Chains.of(features, _DOCUMENTS_PER_CHAIN)
    return ChainCrf.fit(chains, np.array([row.quality for row in rows]))


def score_quality(docs: DataFrame, model: ChainCrf | None) -> DataFrame:
    """Return each document's `doc_id`, quality `score` from 0 to 1, and `line_scores`.

    A line's score is the probability that it is good. `score` averages the line scores, weighted by
    trimmed line length; blank lines are skipped. Null and blank texts score 0. If `model` is None,
    every line scores 0.5. Returns one row per input row, including duplicates and null ids; empty
    input gives empty output. Texts are never truncated. Other columns are ignored.
    """
    schema = "score double, line_scores array<float>"
    return map_texts(
        docs.select("doc_id", "text"), partial(_score_batch, model), schema
    )
