import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from taskloom.llm.components import connected_components
from taskloom.llm.hamming_trie import subtree_pairs, trie_self_join
from taskloom.llm.queries import simhash_components
from taskloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from taskloom.scratch import materialize
from tests.llm.expect import assert_rows, ascii_lower, get_executed_plan, extract_words


def reference_simhash(text: str | None) -> int:
    words = extract_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_close_pairs(values: set[int], distance: int) -> list[tuple[int, int]]:
    pairs = combinations(sorted(values), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]


def find_connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, set[int]]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return groups


def test_groups_match_brute_force(spark, documents, folder, sample_rows, odd_rows):
    words = extract_words(max((text for _, text in sample_rows), key=len))[:900]
    shifted_texts = [" ".join(words[start : start + 800]) for start in range(0, 80, 2)]
    rows = [
        *sample_rows,
        *odd_rows,
        *enumerate([*shifted_texts, "One", "one  two"], start=10_000),
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    groups = find_connected_components(values, find_close_pairs(values, 2))
    assert max(map(len, groups.values())) > 3

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (n for n, v in fingerprints if v in groups[value] and n is not None),
            default=None,
        )

    actual = simhash_components(spark, folder(documents=documents(*rows)))
    assert_rows(
        actual,
        [
            (doc_id, f"{value:016x}", get_min_doc_id(value))
            for doc_id, value in fingerprints
        ],
    )


@pytest.mark.parametrize(("distance", "subtree_size"), [(2, 10_000), (3, 60)])
def test_trie_join_finds_each_close_pair_once(spark, distance, subtree_size):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(100)} | {
        rng.getrandbits(54) for _ in range(60)
    }
    for value in [0, 2**64 - 1, *values] * 3:
        values |= {
            value,
            value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))),
        }
    signed = {value - 2**64 * (value >> 63) for value in values}
    df = materialize(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    pairs = trie_self_join(df, distance, subtree_size)
    ordered = pairs.selectExpr("least(left, right)", "greatest(left, right)")
    assert_rows(ordered, find_close_pairs(signed, distance))


def test_trie_join_finds_two_bit_differences_at_all_positions(spark):
    rng, values = random.Random(0), set()
    for a, b in combinations(range(64), 2):
        value = rng.getrandbits(64)
        values |= {value, value ^ 1 << a ^ 1 << b}
    # These values share a 22-bit prefix, so their subtree is still oversized at the second block.
    values |= {rng.getrandbits(7) << 35 for _ in range(200)}
    signed = {value - 2**64 * (value >> 63) for value in values}
    df = materialize(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    assert_rows(trie_self_join(df, 2, subtree_size=80), find_close_pairs(signed, 2))


def test_uniform_fingerprints_map_to_one_subtree_pair_per_trie(spark):
    df = spark.range(20_000).selectExpr("xxhash64(id) AS fingerprint")
    pairs = subtree_pairs(df, 2, subtree_size=200)
    assert pairs.selectExpr("sum(size(left_leaves))").first()[0] == 3 * 20_000


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = random.Random(1).sample(range(-50, 50), 40)
    star = [(199, n) for n in range(100, 130)]
    cycle = [(201, 202), (202, 203), (203, 201)]
    edges = [*zip(chain, chain[1:], strict=False), *star, *cycle, *cycle, (300, 300)]
    groups = find_connected_components({node for edge in edges for node in edge}, edges)
    roots = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_rows(
        roots, [(n, min(group)) for n, group in groups.items() if n != min(group)]
    )


def test_deduplication_keeps_one_row_per_group(documents, odd_rows, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated = drop_near_duplicates(
        documents(*odd_rows, (None, "ONE\tid,"), (5, "no id at all."))
    )
    # Expect one shuffle for the texts and one for the retained keys.
    assert get_executed_plan(deduplicated).count("Exchange hashpartitioning") == 2
    retained_rows = [odd_rows[n] for n in (2, 3, 4, 5, 7, 8)]
    assert_rows(
        deduplicated,
        map(tuple, documents(*retained_rows, (5, "no id at all.")).collect()),
    )


def test_empty_input_returns_no_rows(documents):
    assert near_duplicate_groups(documents()).collect() == []
