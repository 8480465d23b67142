import random
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest

from taskloom.llm.decontamination import benchmark_overlap, drop_contaminated
from taskloom.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from tests.compare import assert_same_rows
from tests.llm.expect import assert_rows, ascii_lower, sha256, extract_words

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id long, text string"


def expected_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := extract_words(ascii_lower(text), WORD_PATTERN):
            for start in range(max(1, len(words) - 12)):
                ngram_index[tuple(words[start : start + 13])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for doc_id, text in rows:
        words = extract_words(ascii_lower(text), WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                is_contaminated,
            )
        )
    return results


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgÄäB"])
def test_overlaps_match_brute_force(spark, documents, folder, odd_rows, alphabet):
    rng = random.Random(0)

    def random_words(n_words: int) -> list[str]:
        return rng.choices(alphabet, k=n_words)

    item_words = [
        random_words(n)
        for n in (*range(8 if len(alphabet) == 2 else 2, 16), 30, 60, 200)
    ]
    items = [(n, " ".join(words)) for n, words in enumerate(item_words)]
    items += [
        items[0],
        (1, "a " * 40),
        (90, None),
        (91, "?!"),
        (92, "TWICE"),
        (None, "no id"),
    ]
    doc_texts = []
    for words in item_words * 20:
        start = rng.choice([0, rng.randrange(len(words))])
        doc_words = [
            *random_words(rng.randrange(3) * 9),
            *words[start : start + rng.randint(11, 30)],
        ]
        doc_texts.append(
            rng.choice([" ", ",\n", "_"]).join(
                doc_words + random_words(rng.randrange(3) * 9)
            )
        )
    rows = [*odd_rows, *enumerate([*doc_texts, "a " * 5_000])]
    data_dir = folder(
        documents=documents(*rows), benchmark=spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert_rows(
        benchmark_contamination(spark, data_dir), expected_contamination(rows, items)
    )


def test_sample_data_matches_plain_sql(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = pa.table(connection.sql(BENCHMARK_CONTAMINATION_SQL))
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)


def test_drops_documents_at_five_percent_overlap(spark, documents, odd_rows):
    benchmark = spark.createDataFrame([(1, "the answer")], ITEM_SCHEMA)
    at_threshold = "The answer" + " x" * 38
    below_threshold = "The answer" + " x" * 39
    clean_df = drop_contaminated(
        documents(below_threshold, (None, at_threshold), *odd_rows), benchmark
    )
    assert_rows(clean_df, map(tuple, documents(below_threshold, *odd_rows).collect()))


def test_hits_are_merged_into_spans(spark, documents):
    benchmark = spark.createDataFrame([(10, "a b c"), (9, "c d")], ITEM_SCHEMA)
    [row] = benchmark_overlap(documents("x a b c d c d x a b c"), benchmark).collect()
    assert (list(map(tuple, row.spans)), row.item_ids) == (
        [(1, 7), (8, 11)],
        ["10", "9"],
    )


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
    assert benchmark_overlap(documents(), benchmark).collect() == []
    [row] = benchmark_overlap(documents("a b"), benchmark.limit(0)).collect()
    assert tuple(row) == (0, 2, 0, [], [], False)
