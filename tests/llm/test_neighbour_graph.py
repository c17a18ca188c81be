"""Neighbours found through the graph against all distances."""

import numpy as np

from quotestream.llm import neighbour_graph


def test_nine_in_ten_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "GROUP", 300)
    rng = np.random.default_rng(8)
    points = rng.normal(size=(3000, 24)).astype(np.float32)
    points[2000:2400] = points[50]
    points[2400:2600] = points[60] + rng.normal(size=(200, 24)) * 0.01
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    odd = [(5000, None), (5050, [0.0] * 24), (5100, [float("inf")] * 24), (5150, [None] * 24), (5200, []), (None, [1.0] * 24),
           rows[50], rows[50]]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, node int")
    got = neighbour_graph.nearest(table.repartition(3), every=50).collect()
    wide, hits = points.astype(float), 0
    for i in range(0, 3000, 50):
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == i)
        away = np.sqrt(((wide - wide[i]) ** 2).sum(1))
        away[i] = np.inf
        true = np.lexsort((np.arange(3000), away))[:10]
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert np.allclose([s for _, _, s in own], away[[v for _, v, _ in own]], rtol=1e-12, atol=0)
        assert [v for _, v, _ in own] == sorted((v for _, v, _ in own), key=lambda v: (away[v], v))
        hits += len({v for _, v, _ in own} & set(true.tolist()))
    assert len(got) == 600 and hits >= 0.95 * 600


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (100, [1.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    got = sorted(map(tuple, neighbour_graph.nearest(table).collect()))
    assert got == [(0, 1, 100, 0.0), (0, 2, 3, 2 ** 0.5), (100, 1, 0, 0.0), (100, 2, 3, 2 ** 0.5)]
    assert neighbour_graph.nearest(table.limit(1)).collect() == []
    assert neighbour_graph.nearest(table.limit(0)).collect() == []


def test_few_jobs_and_few_cells_for_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "GROUP", 100)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16)) * 10
    points = centres[np.arange(4000) % 40] + rng.normal(size=(4000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, vector array<double>")
    assert neighbour_graph.CellIndex(table, 10).reach <= 10
    spark.sparkContext.setJobGroup("neighbours", "")
    try:
        got = neighbour_graph.nearest(table.withColumnRenamed("vector", "embedding")).collect()
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("neighbours"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # The driver keeps something of every job, so their number must not depend on the table.
    assert jobs <= 40
    hits = 0
    for i in range(0, 4000, 100):
        away = ((points - points[i]) ** 2).sum(1)
        away[i] = np.inf
        hits += len({r.vec_id for r in got if r.query_id == i} & set(np.argsort(away)[:10].tolist()))
    assert hits >= 0.9 * 400
