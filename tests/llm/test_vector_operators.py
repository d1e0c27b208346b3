"""Whitening and vector search against plain numpy over small, partly odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ownerlens.llm import nearest_vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label string, row long, score double"


def table(spark, rows):
    """Rows of (id, vector), with columns whose names the operators use too."""
    full = [(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1, 0.5) for i, v in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    """Invented clusters with repeated vectors; every number fits a float."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 10))
    found = (centres[draw.integers(0, 6, 400)] + draw.normal(size=(400, 10)) * 0.4).astype(np.float32)
    found[100:220] = found[7]
    return found


ODD = [
    (900, None),
    (901, [None] + [0.1] * 9),
    (902, [float("nan")] * 10),
    (903, [float("inf")] + [0.0] * 9),
    (904, [1.0, 2.0]),
    (905, []),
]


def test_whitening_matches_numpy(spark, vectors):
    rows = [*enumerate(vectors.tolist()), *ODD, (None, vectors[3].tolist()), (5, vectors[5].tolist())]
    found = whitening.whiten(table(spark, rows)).toPandas()
    assert len(found) == 4 * (len(vectors) + 2)
    assert found.vec_id.isna().sum() == 4 and (found.vec_id == 5).sum() == 8

    x = np.floor(256 * vectors.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    variances, directions = variances[::-1], directions[:, ::-1]
    sums = fit.sum(axis=0)
    plain = (x - sums / len(fit)) @ directions / np.sqrt(variances)
    deviation = ((len(fit) * x - sums) ** 2).sum(axis=1)
    first = found.dropna().drop_duplicates(["vec_id", "component"]).set_index(["vec_id", "component"])
    assert set(found.n) == {len(fit)} and found.identity_error.max() < 1e-9
    for i in range(len(vectors)):
        for k in range(4):
            row = first.loc[(i, k + 1)]
            assert int(row.deviation) == deviation[i]
            assert abs(row.whitened) == pytest.approx(abs(plain[i, k]), abs=1e-9)
            assert row.explained == pytest.approx(variances[k] / variances.sum(), rel=1e-9)


def test_components_end_where_vectors_do_not_vary(spark):
    """The third number repeats the first, and the last is always the same."""
    rows = [(i, [i % 5, i % 3, i % 5, 2.0]) for i in range(40)]
    found = whitening.whiten(table(spark, rows)).toPandas()
    assert sorted(set(found.component)) == [1, 2]
    assert found.identity_error.max() < 1e-9
    assert found.drop_duplicates("component").explained.sum() == pytest.approx(1)


def test_fewer_vectors_than_dimensions(spark):
    draw = np.random.default_rng(1).normal(size=(3, 12))
    found = whitening.whiten(table(spark, list(enumerate(draw.tolist())))).toPandas()
    assert sorted(set(found.component)) == [1, 2] and found.identity_error.max() < 1e-9


def test_deviations_of_huge_vectors_are_exact(spark):
    rows = [(1, [2.0**40, 0.0]), (2, [0.0, 1.0]), (3, [2.0**60, 0.0])]
    found = whitening.whiten(table(spark, rows)).toPandas()
    x = [(2**48, 0), (0, 256)]
    sums = [sum(v) for v in zip(*x)]
    expected = {i + 1: sum((2 * a - s) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(x)}
    assert {r.vec_id: int(r.deviation) for r in found.itertuples()} == expected


@pytest.mark.parametrize("rows", [[], ODD[:4], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(table(spark, rows)).collect() == []


def neighbours(rows, query, k):
    """Brute force over (id, vector): scores and ids, best first."""
    own = rows[query][1].astype(float)
    scored = [(-float((own * v).sum()), i) for at, (i, v) in enumerate(rows) if at != query]
    return [(i, -s) for s, i in sorted(scored)[:k]]


def test_search_finds_true_neighbours(spark, vectors):
    rows = [*enumerate(vectors)]
    odd = [*ODD, (960, [0.0] * 10), (None, vectors[0].tolist())]
    df = table(spark, [*((i, v.tolist()) for i, v in rows), *odd])
    found: dict[int, list] = {}
    for r in nearest_vectors.nearest_vectors(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 400, 20))
    hits = 0
    for query, got in found.items():
        true = neighbours(rows, query, 20)
        assert [g[0] for g in got] == list(range(1, 21))
        assert all(s == pytest.approx(float((vectors[query].astype(float) * vectors[i]).sum())) for _, i, s in got)
        hits += len({g[1] for g in got} & {i for i, _ in true})
    assert hits >= 0.9 * 20 * len(found)


def test_equal_vectors_go_by_id(spark, vectors):
    """Row 120 is one of many copies: its neighbours are the copies with the smallest ids."""
    df = table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)])
    found = nearest_vectors.nearest_vectors(df, F.col("vec_id") == 120).orderBy("rank").collect()
    plain = neighbours([*enumerate(vectors)], 120, 20)
    assert [r.vec_id for r in found] == [i for i, _ in plain]


def test_cells_are_visited_by_summed_distance():
    draw = np.random.default_rng(2)
    first, second, sizes = draw.normal(size=5), draw.normal(size=7), draw.integers(0, 4, 35)
    cells = nearest_vectors.visited_cells(first, second, sizes, int(sizes.sum()))
    far = (first[:, None] + second).ravel()
    assert cells == [c for c in np.argsort(far).tolist() if sizes[c]]
    few = nearest_vectors.visited_cells(first, second, sizes, 10)
    assert few == cells[: len(few)] and sizes[few].sum() >= 10 > sizes[few[:-1]].sum()


@pytest.mark.parametrize("segment", [7, 1 << 18])
def test_repeated_ids_and_few_rows(spark, monkeypatch, segment):
    monkeypatch.setattr(nearest_vectors, "SEGMENT", segment)
    rows = [(20, [1.0, 0.0]), (20, [0.0, 1.0]), (3, [0.5, 0.25]), *((i, [0.0, 0.01]) for i in range(40, 50))]
    found = nearest_vectors.nearest_vectors(table(spark, rows), F.col("vec_id") == 20).collect()
    assert len(found) == 24 and sorted(r.rank for r in found) == sorted([*range(1, 13)] * 2)
    assert {(r.vec_id, r.score) for r in found if r.rank == 1} == {(3, 0.5), (3, 0.25)}


@pytest.mark.parametrize("rows", [[], ODD, [(20, [1.0])]])
def test_nothing_to_search(spark, rows):
    found = nearest_vectors.nearest_vectors(table(spark, rows), F.col("vec_id") == 20)
    assert found.collect() == [] and found.columns == ["query_id", "rank", "vec_id", "score"]
