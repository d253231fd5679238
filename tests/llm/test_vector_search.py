import numpy as np
import pytest
from pyspark.sql import functions as F

from starhouse.llm import vector_search
from starhouse.llm.jobs import similar_vectors


def expected(vectors: dict, queries, k=5, scale=256):
    usable = {i: np.floor(np.asarray(v, dtype=float) * scale).astype(int) for i, v in vectors.items()
              if v and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for q in usable:
        if queries(q):
            best = sorted((-int(usable[q] @ usable[i]), i) for i in usable if i != q)[:k]
            out |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    return out


def search(spark, vectors, tmp_path, **kwargs):
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    found = vector_search.nearest_neighbours(frame, F.col("vec_id") % 3 == 0, str(tmp_path), **kwargs)
    return {tuple(r) for r in found.collect()}


@pytest.mark.parametrize("kind", ["unit", "lengths", "clusters"])
def test_matches_brute_force(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 60)
    monkeypatch.setattr(vector_search, "LONGEST", 20)
    draw = np.random.default_rng(5)
    x = draw.normal(size=(300, 8))
    if kind == "clusters":
        x = x[draw.integers(0, 12, 300)] + 0.05 * x
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    if kind == "lengths":
        x *= draw.lognormal(size=(300, 1))
    vectors = {i: [float(np.float32(v)) for v in row] for i, row in enumerate(x)}
    assert search(spark, vectors, tmp_path) == expected(vectors, lambda q: q % 3 == 0)


def test_odd_vectors(spark, tmp_path):
    vectors = {0: [1.0, 0.0], 1: None, 2: [None, 1.0], 3: [1.0, 0.0], 4: [float("nan"), 0.0], 5: [0.0, 0.0], 6: [], 9: [-1.0, 0.5]}
    assert search(spark, vectors, tmp_path) == expected(vectors, lambda q: q % 3 == 0)
    assert search(spark, {1: None}, tmp_path / "none") == set()


def test_whole_table(spark, small_dir):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()}
    assert {tuple(r) for r in similar_vectors(spark, small_dir).collect()} == expected(vectors, lambda q: q % 50 == 0)
