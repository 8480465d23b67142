from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from taskloom.llm.chain_crf import ChainCrf, forward_backward
from taskloom.llm.corpus import cv_fold, read_table
from taskloom.llm.quality_classifier import fit_quality_model, score_quality
from taskloom.llm.queries import quality_predictions
from tests.compare import assert_same_rows


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    doc_index = np.repeat(np.arange(5), [1, 8, 2, 5, 1])
    log_odds = rng.normal(0, 3, len(doc_index))
    transitions = rng.normal(0, 2, (2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    for doc_log_odds in (log_odds[doc_index == n] for n in range(5)):
        label_sequences = np.array(list(product((0, 1), repeat=len(doc_log_odds))))
        label_pairs = label_sequences[:, :-1], label_sequences[:, 1:]
        probs = np.exp(
            label_sequences @ doc_log_odds + transitions[label_pairs].sum(axis=1)
        )
        probs /= probs.sum()
        marginals += list(probs @ label_sequences)
        np.add.at(transition_counts, label_pairs, probs[:, None])
    actual = forward_backward(log_odds, transitions, doc_index)
    assert actual[0] == pytest.approx(marginals)
    assert actual[1] == pytest.approx(transition_counts)


def test_held_out_recall_is_high_for_both_classes(spark, larger_dir):
    labels = read_table(spark, larger_dir, "labels")
    rows = (
        quality_predictions(spark, larger_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            > 0.9
        )


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, sample_dir, folder
):
    flipped_labels = F.when(cv_fold() == 0, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    modified_dir = folder(
        documents=read_table(spark, sample_dir, "documents").select("doc_id", "text"),
        labels=read_table(spark, sample_dir, "labels").withColumn(
            "quality", flipped_labels
        ),
    )
    assert_same_rows(
        quality_predictions(spark, modified_dir), quality_predictions(spark, sample_dir)
    )


def test_document_score_is_length_weighted_mean_of_line_scores(
    spark, larger_dir, documents, odd_rows
):
    docs, labels = (
        read_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    good_docs = (
        docs.join(labels.where("quality = 1"), "doc_id").orderBy("doc_id").head(5)
    )
    prose = max((line for row in good_docs for line in row.text.split("\n")), key=len)
    lines = [prose, "BUY!! NOW!! " * 30]
    model = fit_quality_model(docs, labels)
    scored = score_quality(documents("\n\n".join(lines), *odd_rows), model).collect()
    rows_by_id = {row.doc_id: row for row in scored}

    prose_score, spam_score = rows_by_id[0].line_scores
    assert prose_score > 0.5 > spam_score
    lengths = [len(line.strip()) for line in lines]
    assert rows_by_id[0].score == pytest.approx(
        np.average([prose_score, spam_score], weights=lengths)
    )
    assert len(scored) == len(odd_rows) + 1
    assert all(0 <= row.score <= 1 for row in scored)
    assert [rows_by_id[n].score for n in (-1, -2, -3)] == [0, 0, 0]
    assert len(rows_by_id[-5].line_scores) == 1500


def test_training_sample_respects_size_limits(spark, documents, odd_rows, monkeypatch):
    monkeypatch.setattr(
        ChainCrf, "fit", lambda chains, labels: (len(labels), len(chains.share))
    )
    docs = documents(*["one\ntwo\nthree"] * 20, *odd_rows)
    label_rows = [*((n, n % 2) for n in range(30)), (None, 1), (-4, None), (0, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    assert fit_quality_model(docs, labels, max_documents=5) == (5, 15)
    assert fit_quality_model(docs, labels, max_lines=10) == (3, 9)


def test_empty_tables(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality_model(documents("Text."), labels)
    assert [
        row.score for row in score_quality(documents("Text."), model).collect()
    ] == [0.5]
    assert score_quality(documents(), model).collect() == []
