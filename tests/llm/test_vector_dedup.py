"""Vector links against all cosines: none wrong, at least nine in ten found."""

import numpy as np

from quotestream.llm import vector_dedup


def test_links_are_right_and_few_are_missed(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 64))
    near = base[rng.integers(0, 150, 500)] + rng.normal(size=(500, 64)) * rng.uniform(0.05, 0.5, (500, 1))
    rows = np.concatenate([base, near, base[:1].repeat(40, axis=0)]).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    true = unit @ unit.T >= 0.9
    table = [(i, v.tolist(), 1) for i, v in enumerate(rows)]
    odd = [(1000, None), (1001, [0.0] * 64), (1002, [float("nan")] * 64), (1003, [None] + [1.0] * 63), (1004, []),
           (1005, [1.0, 2.0]), (1006, [2.0, 4.0]), (None, [1.0, 2.0])]
    vectors = spark.createDataFrame(table + [(*r, 1) for r in odd], "vec_id long, embedding array<float>, copies int")
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(vectors).collect()}
    assert len(got) == len(rows) + 7
    found = sum(got[i].n_links for i in range(len(rows)))
    assert all(got[i].n_links <= true[i].sum() - 1 for i in range(len(rows)))
    assert found >= 0.9 * (true.sum() - len(rows))
    assert [got[i].n_links for i in range(1000, 1007)] == [0, 0, 0, 0, 0, 1, 1]
    assert got[1006].component_id == 1005 and not got[1006].kept and got[1000].kept
    group = {i: r.component_id for i, r in got.items()}
    reach = {i: set(np.flatnonzero(true[i])) for i in range(len(rows))}
    for i in range(len(rows)):
        assert got[i].kept == (group[i] == i) and (group[i] == i or got[i].n_links)
        todo, seen = [i], {i}
        while todo:
            more = reach[todo.pop()] - seen
            seen |= more
            todo += more
        assert group[i] in seen
    assert vector_dedup.near_duplicates(vectors.limit(0)).collect() == []
