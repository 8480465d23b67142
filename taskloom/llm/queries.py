"""Queries that run each operator on a directory of tables and summarise results as flat columns."""

import os
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.llm.corpus import cv_fold, read_table
from taskloom.llm.decontamination import benchmark_overlap
from taskloom.llm.language_model import InterpolatedModel
from taskloom.llm.main_text import extract_main_text
from taskloom.llm.packing import pack_documents
from taskloom.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from taskloom.llm.quality_classifier import fit_quality_model, score_quality
from taskloom.llm.quality_rules import assess_quality
from taskloom.llm.secret_scan import BASE_RULES, ScanLedger, scan_history
from taskloom.llm.simhash import near_duplicate_groups
from taskloom.llm.spans import format_spans
from taskloom.llm.tokenization import Vocabulary

GOOD_QUALITY_SCORE = 0.3


def _span_report(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Build columns for the count per base kind, a hash of those spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    ]


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report the credentials in each document, scanning incrementally if `ledger_dir` is set."""
    findings_df = scan_history(
        read_table(spark, data_dir, "documents"), ScanLedger(spark, ledger_dir)
    )
    return findings_df.select(
        "doc_id", *_span_report("secrets", [rule.kind for rule in BASE_RULES])
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the email and IP addresses and phone, card and account numbers in each document."""
    findings_df = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return findings_df.select("doc_id", *_span_report("personal_data", kinds))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return benchmark_overlap(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


# Equivalent DuckDB query, which compares every n-gram of every document by brute force.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
), items AS (
    SELECT item_id, words, least(len(words), 13) AS width FROM texts WHERE is_item AND words != []
), item_windows AS (
    SELECT DISTINCT item_id, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM items
), document_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
          FROM document_windows JOIN item_windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
"""


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition and boilerplate, and whether it passes the rules."""
    return assess_quality(read_table(spark, data_dir, "documents")).drop("cleaned")


def language_model_scores(
    spark: SparkSession, data_dir: str, held_out_fold: int = 1
) -> DataFrame:
    """Score all documents with a trigram model trained on four of the five folds."""
    docs = read_table(spark, data_dir, "documents")
    return InterpolatedModel.fit(docs, held_out=cv_fold() == held_out_fold).scores()


def quality_predictions(
    spark: SparkSession, data_dir: str, held_out_fold: int = 0
) -> DataFrame:
    """Predict every document's quality with a model trained on four of the five label folds."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where(cv_fold() != held_out_fold))
    return score_quality(docs, model).select(
        "doc_id",
        F.coalesce(cv_fold() == held_out_fold, F.lit(True)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the word-end BPE vocabulary and list the pieces with their checksums.

    Each piece's token ids are replaced by their CRC-32, computed over little-endian 32-bit
    integers. `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    vocabulary = Vocabulary.load(path, end_id=1, ignores_spacing=True)
    id_type = vocabulary.id_type

    @F.arrow_udf("long")
    def checksum(packed_ids: pa.Array) -> pa.Array:
        id_arrays = (
            np.frombuffer(ids, id_type).astype("<u4") for ids in packed_ids.to_pylist()
        )
        return pa.array(map(zlib.crc32, id_arrays), pa.int64())

    pieces = pack_documents(docs, vocabulary)
    return pieces.withColumn("ids", checksum("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and report the position of each piece."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)
