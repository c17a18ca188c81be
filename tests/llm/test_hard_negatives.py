"""Hard negatives against a search of all pairs."""

import numpy as np

from quotestream.llm import hard_negatives
from quotestream.llm.split_tree import SplitTree, distances


def plain(rows, every, positives=5, negatives=10):
    good = sorted({(i, label, tuple(int(np.floor(256 * float(x))) for x in v)) for i, v, label in rows
                   if None not in (i, v, label) and None not in v and np.isfinite(np.array(v, float)).all()})
    width = max(len(v) for _, _, v in good)
    points = [v + (0,) * (width - len(v)) for _, _, v in good]
    out = []
    for (anchor, own, _), a in zip(good, points):
        if anchor % every:
            continue
        scored = [(-sum(x * y for x, y in zip(a, b)), i, label) for (i, label, _), b in zip(good, points) if i != anchor]
        for p, positive, _ in sorted(s for s in scored if s[2] == own)[:positives]:
            fit = sorted(s for s in scored if s[2] != own and 30 * -p <= 100 * -s[0] <= 90 * -p)[:negatives]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return out


def test_equal_to_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 40)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(12, 8))
    rows = [(i, (centre[i % 12] + rng.normal(size=8) * 0.3).astype(np.float32).tolist(), int(rng.integers(0, 4)))
            for i in range(600)]
    rows += [(1000 + i, rows[10][1], i % 3) for i in range(120)]
    rows += [(2000, None, 1), (2010, [float("nan")] * 8, 1), (2020, [None] + [1.0] * 7, 1), (2030, [1.0] * 8, None),
             (None, [1.0] * 8, 1), (2040, [], 1), (2050, [0.0] * 8, 2), (2060, [5.0, -3.0], 3), rows[20], rows[20],
             (-10, [1e3] * 8, 2)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, point int")
    got = hard_negatives.mine(table.repartition(3), every=10)
    assert sorted(map(tuple, got.collect())) == sorted(plain(rows, 10))
    assert hard_negatives.mine(table.limit(0)).collect() == []


def test_far_parts_are_skipped():
    rng = np.random.default_rng(5)
    points = np.concatenate([c + rng.normal(size=(200, 5)) * 0.1 for c in rng.normal(size=(10, 5)) * 9])
    tree = SplitTree(points[::7], 40)
    tree.learn(tree.spans(points))
    leaf = tree.leaf_of(points)
    near, far = np.full((len(points), 1), 0.1), np.full((len(points), 1), 0.5)
    rows, leaves = tree.between(points, near, far, 1e-9)
    found = set(zip(rows.tolist(), leaves.tolist()))
    away = distances(points, points)
    assert all((i, leaf[j]) in found for i, j in np.argwhere((away >= 0.1) & (away <= 0.5)))
    assert len(found) < 0.5 * len(points) * tree.leaves
