"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

The join traverses pairs of trie nodes. Each pair tracks the Hamming distance between its prefixes
and is pruned, along with its descendants, once that distance exceeds the budget. Spark expands the
top levels as a DataFrame of node pairs until both subtrees of a pair are small; a single task then
traverses them to the leaves. Dense regions are expanded further, which bounds the subtree size per
task.

Near the root almost every node exists, so allowing the full budget there would pair each subtree
with hundreds of others. The budget therefore grows with depth. For a maximum distance d, the bits
are split into d + 1 cyclic blocks. By the cycle lemma, every matching pair has a starting block
from which it differs in no bits of the first block, at most one bit of the first two, and so on.
One trie is built per starting block, so no match is missed, and within the first block a subtree is
paired only with itself.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.llm.workers import prepare_workers
from taskloom.operators.joins import join_lookup
from taskloom.scratch import materialize

SUBTREE_SIZE = 32_768

_BITS = 64
_LEVELS_PER_JOIN = 4
_PAIR_BATCH_SIZE = 65_536


def trie_self_join(
    fingerprints: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return the distinct (`left`, `right`) fingerprint pairs within Hamming `max_distance`.

    `fingerprints` must have a `fingerprint` column of distinct values and is scanned several times.
    `subtree_size` only controls how much work a task handles at a time, not the result.
    """
    prepare_workers(fingerprints.sparkSession)
    pairs = subtree_pairs(fingerprints, max_distance, subtree_size)
    repartitioned = pairs.repartition("shift", "left", "right")
    return repartitioned.mapInArrow(
        partial(_walk_pairs, max_distance), "left long, right long"
    ).distinct()


def subtree_pairs(
    fingerprints: DataFrame, max_distance: int, subtree_size: int
) -> DataFrame:
    """Return candidate pairs of small subtrees that may contain matches, with the leaves of both.

    A leaf is a fingerprint rotated left by the `shift` of its trie.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must lie between 0 and {_BITS - 1}")
    shifts = F.explode(
        F.lit([n * _block_bits(max_distance) for n in range(max_distance + 1)])
    )
    rotated = f"shiftleft(fingerprint, shift) | shiftrightunsigned(fingerprint, {_BITS} - shift)"
    tries = fingerprints.withColumn("shift", shifts).select(
        "shift", F.expr(rotated).alias("leaf")
    )
    roots = fingerprints.sparkSession.range(0, 1, 1, 1).withColumn("shift", shifts)
    frontier = roots.selectExpr("shift", "id AS left", "id AS right", "0 AS errors")
    is_small = F.greatest("left_size", "right_size") <= subtree_size
    candidate_dfs = []
    for depth in range(_LEVELS_PER_JOIN, _BITS + 1, _LEVELS_PER_JOIN):
        leaves = tries.withColumn("node", F.shiftrightunsigned("leaf", _BITS - depth))
        nodes = leaves.groupBy("shift", "node").count()
        pairs = materialize(
            _descend(frontier, nodes, _distance_budget(depth, max_distance))
        )
        small_pairs = pairs.where(is_small).withColumn("depth", F.lit(depth))
        candidate_dfs.append(_with_leaves(small_pairs, leaves))
        frontier = pairs.where(~is_small)
        if frontier.isEmpty():
            break
    return reduce(DataFrame.unionByName, candidate_dfs)


def _block_bits(max_distance: int) -> int:
    return _BITS // (max_distance + 1)


def _distance_budget(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed between two nodes at `depth`."""
    return min((depth - 1) // _block_bits(max_distance), max_distance)


def _descend(pairs: DataFrame, nodes: DataFrame, budget: int) -> DataFrame:
    """Expand pairs by `_LEVELS_PER_JOIN` levels, keeping existing nodes within the budget."""
    branches = F.explode(F.sequence(F.lit(0), F.lit(2**_LEVELS_PER_JOIN - 1)))
    left = F.shiftleft("left", _LEVELS_PER_JOIN).bitwiseOR(F.col("branch"))
    right = F.shiftleft("right", _LEVELS_PER_JOIN).bitwiseOR(F.expr("branch ^ flipped"))
    return (
        pairs.withColumn("flipped", branches)
        .withColumn("errors", F.col("errors") + F.bit_count("flipped"))
        .where(F.col("errors") <= budget)
        .withColumn("branch", branches)
        .where("left != right OR branch <= (branch ^ flipped)")
        .select("shift", left.alias("left"), right.alias("right"), "errors")
        .join(nodes.toDF("shift", "left", "left_size"), ["shift", "left"])
        .join(nodes.toDF("shift", "right", "right_size"), ["shift", "right"])
    )


def _with_leaves(pairs: DataFrame, leaves: DataFrame) -> DataFrame:
    """Add the leaves of both nodes to each pair. Both subtrees must be small enough to collect."""
    node_keys = pairs.select(
        "shift", F.explode(F.array("left", "right")).alias("node")
    ).distinct()
    leaves_by_node = join_lookup(leaves, node_keys, ["shift", "node"], "inner").groupBy(
        "shift", "node"
    )
    subtrees = leaves_by_node.agg(F.collect_list("leaf"))
    for side in ("left", "right"):
        pairs = pairs.join(
            subtrees.toDF("shift", side, f"{side}_leaves"), ["shift", side]
        )
    return pairs


def _walk_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    budgets = np.array(
        [_distance_budget(depth, max_distance) for depth in range(1, _BITS + 1)]
    )
    for batch in batches:
        for pair in batch.to_struct_array():
            left, right = (
                np.sort(pair[side].values.to_numpy().view(np.uint64))
                for side in ("left_leaves", "right_leaves")
            )
            shift, depth, distance = (
                pair[name].as_py() for name in ("shift", "depth", "errors")
            )
            for leaves in map(np.array, _walk(left, right, budgets[depth:] - distance)):
                fingerprints = (leaves >> shift | leaves << (-shift % _BITS)).view(
                    np.int64
                )
                yield pa.record_batch(
                    [fingerprints.min(axis=0), fingerprints.max(axis=0)],
                    ["left", "right"],
                )


def _build_trie(leaves: np.ndarray, n_levels: int) -> list[np.ndarray]:
    """Build a trie from sorted leaves. `trie[level][bit, node]` is the child index, or -1."""
    levels, nodes = [], leaves
    for _ in range(n_levels):
        parents = nodes >> 1
        is_first_child = np.r_[True, parents[1:] != parents[:-1]]
        children = np.full((2, is_first_child.sum()), -1, np.int32)
        children[nodes & 1, is_first_child.cumsum() - 1] = np.arange(len(nodes))
        levels.append(children)
        nodes = parents[is_first_child]
    return levels[::-1]


def _walk(
    left: np.ndarray, right: np.ndarray, budgets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of two subtrees' sorted leaves that stay within the budget at every level.

    The traversal is depth-first and processes node pairs in batches.
    """
    is_same_subtree = left[0] == right[0]
    n_levels = len(budgets)
    left_trie = _build_trie(left, n_levels)
    right_trie = _build_trie(right, n_levels)
    stack = [(0, np.zeros((3, 1), np.int32))]
    while stack:
        level, (left_nodes, right_nodes, distances) = stack.pop()
        if level == n_levels:
            is_distinct = left[left_nodes] != right[right_nodes]
            yield left[left_nodes[is_distinct]], right[right_nodes[is_distinct]]
            continue
        left_children = left_trie[level].take(left_nodes, axis=1)
        right_children = right_trie[level].take(right_nodes, axis=1)
        candidates, budget = [], budgets[level]
        for left_bit, right_bit in product((0, 1), repeat=2):
            a = left_children[left_bit]
            b = right_children[right_bit]
            child_distances = distances + (left_bit ^ right_bit)
            valid = np.flatnonzero(
                (a >= 0)
                & (b >= (a if is_same_subtree else 0))
                & (child_distances <= budget)
            )
            candidates.append([a[valid], b[valid], child_distances[valid]])
        child_pairs = np.hstack(candidates)
        for start in range(0, child_pairs.shape[1], _PAIR_BATCH_SIZE):
            stack.append((level + 1, child_pairs[:, start : start + _PAIR_BATCH_SIZE]))
