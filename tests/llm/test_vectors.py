import numpy as np
import pytest
from pyspark.sql import functions as F

from kilowatt.llm import embedding_duplicates, neighbours

NAN, INF = float("nan"), float("inf")
ODD = [(9001, None), (9002, [0.0] * 16), (9003, [NAN] * 16), (9004, [INF] + [1.0] * 15), (9005, [None] + [1.0] * 15), (None, [1.0] * 16)]


@pytest.fixture(scope="module")
def vectors():
    """Groups of close vectors of different lengths, some of them equal, and single ones."""
    draw = np.random.default_rng(8)
    rows = []
    for size in (1, 1, 1, 40, 7, 3, 90):
        centre = draw.normal(size=16)
        rows += [(centre + draw.normal(size=16) * 0.22) * draw.uniform(0.5, 2) for _ in range(size)]
    rows += [rows[5]] * 30 + list(draw.normal(size=(60, 16)))
    return np.array(rows).astype(np.float32).astype(float)


def table(spark, vectors):
    rows = [(i * 3, v.tolist(), "x") for i, v in enumerate(vectors)] + [(i, v, "x") for i, v in ODD]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")


@pytest.mark.parametrize("block", [4096, 20])
def test_links_equal_the_comparison_of_all_pairs(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "HOME_ROWS", block)
    monkeypatch.setattr(embedding_duplicates, "VISITOR_ROWS", 2 * block)
    monkeypatch.setattr(embedding_duplicates, "CELL_ROWS", 60)
    got = {r.vec_id: r for r in embedding_duplicates.duplicate_vectors(table(spark, vectors)).collect()}
    x = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    reach = np.linalg.matrix_power(linked.astype(float), 1)
    for _ in range(8):
        reach = (reach @ reach > 0).astype(float)
    for i in range(len(vectors)):
        assert got[3 * i].n_links == linked[i].sum() - 1
        assert got[3 * i].component_id == 3 * np.flatnonzero(reach[i])[0]
    for i, _ in ODD[:-1]:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert len(got) == len(vectors) + len(ODD) - 1


def test_links_across_a_cell_border_are_found(spark, monkeypatch):
    """Cells around 0 and 90 degrees; the vectors at 33 and 58 degrees have a cosine of 0.906."""
    at = lambda *degrees: np.array([[np.cos(np.radians(d)), np.sin(np.radians(d))] for d in degrees])
    monkeypatch.setattr(embedding_duplicates, "CELL_ROWS", 2)
    monkeypatch.setattr(embedding_duplicates, "spherical_kmeans", lambda x, cells: at(0, 90))
    got = {r.vec_id: r for r in embedding_duplicates.duplicate_vectors(table(spark, at(33, 58, 180, 270))).collect()}
    assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in (0, 3, 6, 9)] == [(1, 0, True), (1, 0, False), (0, 6, True), (0, 9, True)]


def test_neighbours_are_nearly_those_of_a_full_search(spark, vectors):
    out = neighbours.nearest_neighbours(table(spark, vectors), F.col("vec_id") % 5 == 0, neighbours=10).collect()
    found = {}
    for r in sorted(out, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    right = 0
    for query, near in found.items():
        scores = vectors @ vectors[query // 3]
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if 3 * i != query][:10]
        right += len({3 * i for i in order} & {i for i, _ in near})
        assert near == sorted(near, key=lambda p: (-p[1], p[0]))
        assert all(s == pytest.approx(scores[i // 3]) for i, s in near)
    assert len(found) == len([i for i in range(len(vectors)) if 3 * i % 5 == 0])
    assert right >= 0.9 * 10 * len(found)


def test_few_or_no_vectors(spark, vectors):
    three = table(spark, vectors[:3])
    assert neighbours.nearest_neighbours(three, F.col("vec_id") == 0).count() == 2
    empty = three.limit(0)
    assert neighbours.nearest_neighbours(empty, F.col("vec_id") == 0).count() == 0
    assert embedding_duplicates.duplicate_vectors(empty).count() == 0
    assert embedding_duplicates.duplicate_vectors(three.where("vec_id > 9000")).count() == 5
