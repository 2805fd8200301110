"""M-tree search against a full comparison of made-up integer vectors."""

import numpy as np
import pytest

from tidewise.llm.mtree import MTree, TreeConfig, top_inner_products


def brute(ids, vectors, k):
    result = {}
    for i, q in zip(ids, vectors):
        others = sorted((-int(v @ q), int(j)) for j, v in zip(ids, vectors) if j != i)[:k]
        result[int(i)] = [(j, -s) for s, j in others]
    return result


@pytest.mark.parametrize("spread", [0, 3, 40])
def test_tree_finds_the_best(spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-50, 50, (6, 8))
    vectors = (centres[rng.integers(0, 6, 700)] + rng.integers(-spread, spread + 1, (700, 8))).astype(float)
    ids = rng.permutation(700)
    found, scores = MTree(ids, vectors, TreeConfig(page_rows=16)).search(ids, vectors, 9)
    want = brute(ids, vectors, 9)
    assert all([(int(a), int(b)) for a, b in zip(f, s)] == want[int(i)] for i, f, s in zip(ids, found, scores))


def test_outsized_components(spark):
    """Scores stay exact beyond what doubles hold, and stop at the limits of a long."""
    rng = np.random.default_rng(2)
    rows = [(i, [int(x) for x in rng.integers(-60, 60, 4)]) for i in range(200)]
    rows += [(200 + i, [32_000_000_000 + i, 3, -1, int(x)]) for i, x in enumerate(rng.integers(-9, 9, 5))]
    rows += [(300 + i, [2 ** 28 + i, 2 ** 30 - i, 1, i]) for i in range(9)] + [(400, [2 ** 62, 0, 0, 1]), (401, [-2 ** 62, 5, 0, 0])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = top_inner_products(table, table, 7, TreeConfig(block_rows=50, query_rows=40, page_rows=8)).collect()
    want = []
    for i, q in rows:
        scores = sorted((-min(2 ** 63 - 1, max(1 - 2 ** 63, sum(a * b for a, b in zip(q, v)))), j) for j, v in rows if j != i)
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:7], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_search_over_blocks_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [int(x) for x in rng.integers(-9, 9, 4)]) for i in range(300)]
    odd = [(None, [1, 2, 3, 4]), (900, None), (901, [1, None, 3, 4]), (902, [5, 5]), (903, [])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<long>")
    got = top_inner_products(table, table.where("id % 7 = 0 OR id = 902"), 5, TreeConfig(block_rows=70, query_rows=20, page_rows=8)).collect()
    want = brute([i for i, _ in rows], [np.array(v) for _, v in rows], 5)
    assert sorted(map(tuple, got)) == sorted((i, r, j, s) for i in range(0, 300, 7) for r, (j, s) in enumerate(want[i], 1))
    assert top_inner_products(table.limit(0), table, 5).collect() == []


def test_repeated_query_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [int(x) for x in rng.integers(-9, 9, 4)]) for i in range(60)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    asked = [rows[3], rows[3], rows[3], rows[8], (8, [1, 2, 3, 4])]
    got = top_inner_products(table, spark.createDataFrame(asked, table.schema), 6, TreeConfig(block_rows=25, page_rows=8)).collect()
    best = lambda i, q: [(i, r, j, -s) for r, (s, j) in enumerate(sorted((-int(np.dot(v, q)), j) for j, v in rows if j != i)[:6], 1)]
    assert sorted(map(tuple, got)) == sorted(best(*rows[3]) + best(*rows[8]) + best(8, [1, 2, 3, 4]))
