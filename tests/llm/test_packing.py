import os
import random
import string
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from taskloom.llm import tokenization
from taskloom.llm.hilbert import hilbert_keys
from taskloom.llm.packing import assemble_sequences, pack_documents
from taskloom.llm.queries import packed_pieces, packing_manifest
from taskloom.llm.tokenization import Vocabulary
from tests.compare import assert_same_rows


def tokenizer_file(name: str = "word_bpe_49k") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(tokenizer_file(), end_id=1, ignores_spacing=True)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1)) == {1}


def test_per_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_REMEMBERED_WORDS", 50)
    parts = [
        "It",
        "'s",
        "'",
        "ΟΔΟΣ",
        "İ",
        "e",
        "́",
        "12",
        "?!",
        "😀",
        "<|endoftext|>",
        "\x00",
    ]
    parts += [" ", " ", "\n", "\x0b", "\x1c", " ", " "]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=40)).encode() for _ in range(300)]
    batched_ids = [
        ids for n in range(0, 300, 10) for ids in vocabulary.encode(texts[n : n + 10])
    ]
    assert batched_ids == Vocabulary.load(tokenizer_file(), end_id=1).encode(texts)


@pytest.mark.parametrize(
    "unusual", [[], ["\x00", "\x1c", "É", "J\u030c", "I\u0307", "a.", "B,"]]
)
def test_case_folding_and_punctuation_splitting_preserve_token_ids(vocabulary, unusual):
    parts = [
        *string.printable,
        *" " * 20,
        "</w>",
        "<|endoftext|>",
        "<|EndOfText|>",
        "The",
        "'ll",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts + unusual, k=30)).encode() for _ in range(1000)]
    texts.append(
        "".join(rng.choices(string.ascii_letters + "     .,'", k=30_000)).encode()
    )
    assert vocabulary.encode(texts) == Vocabulary.load(
        tokenizer_file(), end_id=1
    ).encode(texts)


def test_pieces_cover_every_token_once_without_gaps(
    spark, documents, folder, sample_rows, odd_rows, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [*sample_rows, *odd_rows]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoded = [
        (n, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])
        for n, t in rows
    ]
    ids_by_doc = {(doc_id, len(ids)): np.array(ids, "<u4") for doc_id, ids in encoded}
    pieces = packed_pieces(spark, folder(documents=documents(*rows))).collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))

    position, start, completed_docs = 0, 0, Counter()
    for piece in pieces:
        ids = ids_by_doc[piece.doc_id, piece.doc_tokens][start : start + piece.length]
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert (piece.start, piece.ids_crc32) == (start, zlib.crc32(ids))
        assert 0 < piece.length <= 2048 - piece.offset
        position = position + piece.length
        start = (start + piece.length) % piece.doc_tokens
        completed_docs[piece.doc_id, piece.doc_tokens] += start == 0
    assert completed_docs == Counter((doc_id, len(ids)) for doc_id, ids in encoded)
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(pieces))


def test_very_long_document_fits_in_memory(spark):
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "repeat('a b ', int(id) + 2000000) AS text"
    )
    pieces = sorted(packing_manifest(docs).select("start", "length").collect())
    assert pieces == [(n, min(2048, 4_000_001 - n)) for n in range(0, 4_000_001, 2048)]


def test_packing_clusters_by_topic_regardless_of_partitioning(documents, vocabulary):
    rng = random.Random(0)
    vocab_tokens = sorted(Tokenizer.from_file(tokenizer_file()).get_vocab())
    words = [
        token[:-4]
        for token in vocab_tokens
        if token.endswith("</w>") and token[:-4].isalpha()
    ]
    topics = [rng.sample(words, 80) for _ in range(8)]
    docs = documents(*(" ".join(rng.choices(topics[n % 8], k=200)) for n in range(240)))
    pieces = pack_documents(docs, vocabulary, 512)
    order = (
        pieces.where("start = 0")
        .orderBy("sequence_id", "offset")
        .select("doc_id")
        .collect()
    )
    assert np.mean([a.doc_id % 8 == b.doc_id % 8 for a, b in pairwise(order)]) > 0.7
    assert_same_rows(pack_documents(docs.repartition(5), vocabulary, 512), pieces)


def test_assembled_sequences_decode_to_original_texts(documents):
    path = tokenizer_file("byte_bpe_50k")
    texts = ["Spaces  matter\nhere. " * 9, "😀", "short"]
    vocabulary = Vocabulary.load(path, end_id=70_000)
    pieces = pack_documents(documents(*texts), vocabulary, 16)
    sequences = sorted(assemble_sequences(pieces, vocabulary, 16).collect())
    assert {len(row.input_ids) for row in sequences} == {16}
    token_ids = np.array(
        [n for row in sequences for n in row.input_ids[: sum(row.lengths)]]
    )
    parts = np.split(token_ids, np.flatnonzero(token_ids == 70_000)[:-1] + 1)
    decoded = Tokenizer.from_file(path).decode_batch(
        [part[:-1].tolist() for part in parts]
    )
    assert sorted(decoded) == sorted(texts)


def test_empty_input_returns_no_pieces(documents, vocabulary):
    assert pack_documents(documents(), vocabulary).collect() == []
