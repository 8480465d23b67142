import random
import re
import string
from collections import Counter

from taskloom.llm.quality_rules import QualityLimits, assess_quality, filter_by_quality
from taskloom.llm.queries import quality_verdicts
from tests.llm.expect import assert_rows, get_executed_plan, extract_words


def expected_statistics(text: str | None) -> tuple:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def random_text(seed: int, n_words: int = 20) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(n_words)
    )


def test_statistics_match_brute_force(spark, documents, folder, sample_rows, odd_rows):
    at_threshold = f"a b c d e {random_text(0, 40)} a b c d e"
    edge_cases = [
        "a a a a a",
        "a a a a a a",
        "x\nx\r\nx\n \n \n<#>",
        at_threshold,
        at_threshold[:-16],
    ]
    rows = [*sample_rows, *odd_rows, *enumerate(edge_cases, start=10_000)]
    quality_df = quality_verdicts(spark, folder(documents=documents(*rows)))
    assert_rows(
        quality_df.select(quality_df.columns[:7]),
        [(n, *expected_statistics(t)) for n, t in rows],
    )
    assert not re.search("Python|Arrow", get_executed_plan(quality_df))


def test_removes_boilerplate_per_host_and_drops_documents_left_too_short(documents):
    def make_banner(n: int) -> str:
        return (
            f"Copyright {2000 + n} by  the OWNERS of this very site\t".swapcase()
            + " " * n
        )

    with_banner = [
        f"{make_banner(n)}\n{random_text(n)}\n\n{random_text(-n - 1)}" for n in range(3)
    ]
    mostly_banner = f"{random_text(7, 9)}\n{make_banner(7).lower()}"
    other_host_texts = [f"{make_banner(n)}\n{random_text(n + 10)}" for n in range(3)]
    duplicates = [random_text(20)] * 5
    hosts = [None] * 4 + ["b"] * 8
    docs = documents(
        *with_banner, mostly_banner, *other_host_texts, *duplicates, source=hosts
    )

    filtered_df = filter_by_quality(docs, limits=QualityLimits(max_line_documents=3))
    cleaned = [(n, text.partition("\n")[2]) for n, text in enumerate(with_banner)]
    expected = documents(
        *cleaned,
        *enumerate([*other_host_texts, *duplicates], start=4),
        source=hosts[1:],
    )
    assert filtered_df.columns == expected.columns
    assert_rows(filtered_df, map(tuple, expected.collect()))


def test_removes_lines_exceeding_max_share_of_host_documents(documents):
    small_host = [f"menu\n{random_text(n)}" for n in range(6)]
    large_host = [*small_host, *(random_text(n) for n in range(6, 12))]
    docs = documents(*small_host, *large_host, source=["small"] * 6 + ["large"] * 12)
    quality_df = assess_quality(docs, limits=QualityLimits(max_line_share=0.5))
    actual = quality_df.select("doc_id", "n_removed_lines", "kept")
    assert_rows(actual, [(n, int(n < 6), True) for n in range(18)])


def test_nearly_all_good_documents_pass_line_rules(spark, larger_dir):
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet").where("quality = 1")
    good_docs = (
        quality_verdicts(spark, larger_dir)
        .join(labels, "doc_id")
        .where("NOT base_failed")
    )
    kept_flags = [row.kept for row in good_docs.collect()]
    assert sum(kept_flags) >= 0.98 * len(kept_flags) > 0


def test_empty_input_returns_no_rows(documents):
    assert assess_quality(documents()).collect() == []
