"""Hard negatives against a full comparison."""

import numpy as np
import pytest

from tests.llm.helpers import work
from tidemark.llm import hard_negatives
from tidemark.llm.hard_negatives import HyperplaneTree, mine_hard_negatives, scores

KIND = "vec_id long, embedding array<float>, label int"


def plain(rows, anchors, k=5, percent=80):
    """The rule itself, over all pairs."""
    whole = {i: np.floor(np.array(v, np.float64) * 256).astype(int).tolist() for i, v, _ in rows}
    label = {i: y for i, _, y in rows}
    out = set()
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(whole[a], whole[i])) for i in whole if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if label[i] == label[a]][:k]:
            fits = [i for i in ranked if label[i] != label[a] and percent * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, n, i, score[p], score[i]) for n, i in enumerate(fits[:k], 1)}
    return out


@pytest.mark.parametrize("leaf_rows,block_rows", [(40, 8192), (100, 30), (2000, 8192)])
def test_equals_a_full_comparison(spark, scratch, monkeypatch, leaf_rows, block_rows):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(leaf_rows)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] * (1 + i % 2) + 0.4 * rng.normal(size=8)).tolist(), int(rng.integers(3))) for i in range(1500)]
    rows += [(2000 + i, rows[7][1], i % 3) for i in range(200)]  # one vector many times
    rows = [(i, np.array(v, np.float32).tolist(), y) for i, v, y in rows]
    found = mine_hard_negatives(spark.createDataFrame(rows, KIND), hard_negatives.F.col("id") % 40 == 0, work(scratch)).collect()
    want = plain(rows, [i for i, _, _ in rows if i % 40 == 0])
    assert set(map(tuple, found)) == want and len(found) == len(want)


def test_distant_subtrees_are_left_out():
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(size=(300, 6)) * 3 + 200 * c for c in np.eye(6)]).round()
    tree = HyperplaneTree(x, 36, float(np.sqrt((x * x).sum(1)).max()))
    tree.ranges = tree.empty_ranges()
    leaf = tree.place(tree.level(x), tree.ranges)
    score = scores(x[:1].astype(int), x.astype(int))[0]
    low, high = np.sort(score)[[-50, -1]]
    reached = tree.reach(x[:1], np.array([low]), np.array([high]))[0]
    assert set(leaf[(score >= low) & (score <= high)]) <= set(reached.tolist())
    assert len(reached) < tree.leaves / 2


def test_odd_rows(spark, scratch):
    good = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [0.9, 0.5], 2), (3, [-1.0, 0.0], 2), (4, [0.0, 0.0], 1), (5, [0.0, 0.0], 3)]
    bad = [(6, None, 1), (7, [1.0, None], 1), (8, [float("nan"), 1.0], 1), (9, [1.0], 1), (10, [1.0, 1.0], None), (None, [1.0, 1.0], 1), (11, [], 1)]
    table = spark.createDataFrame([*good, *bad, good[2]], KIND).selectExpr("*", "1 AS id", "2 AS v", "3 AS leaf")
    every = hard_negatives.F.lit(True)
    assert set(map(tuple, mine_hard_negatives(table, every, work(scratch)).collect())) == plain(good, range(6))
    assert mine_hard_negatives(table.limit(0), every, work(scratch)).count() == 0


def test_large_components_are_multiplied_exactly():
    x = np.array([[3_000_000_019, -7], [1, 2]])
    assert scores(x[:1], x).tolist() == [[3_000_000_019**2 + 49, 3_000_000_019 - 14]]
