"""Links between vectors equal those of all cosines; the vectors are made up."""

import numpy as np
import pytest

from tidewise.llm.covertree import CoverConfig, CoverTree, distance, link_vectors, scaled


def _expected(rows, cosine):
    usable = [k for k, (i, v) in enumerate(rows) if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = {k: set() for k in range(len(rows))}
    for n in {len(rows[k][1]) for k in usable}:
        mine = [k for k in usable if len(rows[k][1]) == n]
        points = scaled(np.array([rows[k][1] for k in mine], float))
        for a, b in np.argwhere(points @ points.T >= cosine):
            if a != b:
                links[mine[a]].add(mine[b])
    group = {}
    for k in sorted(links, key=lambda k: (rows[k][0] is None, rows[k][0])):
        stack = [k]
        while stack:
            at = stack.pop()
            if at not in group:
                group[at] = rows[k][0]
                stack += links[at]
    return sorted(((rows[k][0], len(links[k]), group[k]) for k in links), key=str)


def _clustered(rng, n, width, spread):
    centres = rng.normal(size=(12, width))
    return centres[rng.integers(0, 12, n)] + rng.normal(size=(n, width)) * spread[rng.integers(0, len(spread), n)][:, None]


@pytest.mark.parametrize("width,spread,config", [
    (16, np.array([0.01, 0.15, 0.3]), CoverConfig(block_rows=150)),
    (3, np.array([0.3, 1.0]), CoverConfig(block_rows=100)),
    (8, np.array([0.001]), CoverConfig(cosine=0.8)),
])
def test_links_equal_brute_force(spark, width, spread, config):
    rng = np.random.default_rng(width)
    vectors = _clustered(rng, 600, width, spread).tolist()
    rows = list(enumerate(vectors)) + [(1000 + k, vectors[7]) for k in range(300)]  # a common vector
    rows += [(2000, None), (2001, []), (2002, [0.0] * width), (2003, [float("nan")] * width), (2004, [None] * width), (2005, [1.0] * (width + 1)),
             (2006, [2.0] * (width + 1)), (None, vectors[3]), (5, vectors[5]), (5, vectors[9]), (2007, [1e300 * x for x in vectors[7]]), (2008, [1e-300 * x for x in vectors[7]])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), config=config)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _expected(rows, config.cosine)


def test_tree_covers_its_rows():
    points = scaled(_clustered(np.random.default_rng(1), 700, 6, np.array([0.02, 0.5])))
    tree = CoverTree.build(points, 0.3)
    assert sorted(tree.order) == list(range(len(points)))
    for node in range(len(tree.start)):
        rows = tree.order[tree.start[node]:tree.stop[node]]
        assert tree.centre[node] in rows and distance(points[rows] @ points[tree.centre[node]]).max() <= tree.radius[node] + 1e-3
        if tree.many[node]:
            below = tree.children(node)
            assert tree.centre[node] in tree.centre[below]
            assert sorted(np.concatenate([tree.order[tree.start[c]:tree.stop[c]] for c in below])) == sorted(rows)


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
