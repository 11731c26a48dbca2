"""Vector operators against brute force; URL rules and terms; connected components."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import embedding_dedup, url_filter, vector_search
from cartwheel.llm.components import components

SCHEMA = "vec_id long, embedding array<float>, label int, tile int"
ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf"), 1.0], [None, 1.0]]


def frame(spark, matrix):
    rows = [(i, [float(x) for x in v], 0, 1) for i, v in enumerate(matrix)]
    return spark.createDataFrame(rows + [(len(rows) + i, v, None, None) for i, v in enumerate(ODD)], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def matrix():
    """Random vectors, pairs close to a cosine of 0.9, a dense group and exact copies."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(700, 16)).astype(np.float32)
    near = base[:200] + rng.normal(size=(200, 16)).astype(np.float32) * rng.uniform(0.1, 0.6, (200, 1)).astype(np.float32)
    group = base[300] + 0.05 * rng.normal(size=(100, 16)).astype(np.float32)
    return np.concatenate([base, near, group, np.repeat(base[5:6], 30, 0)]).astype(np.float32)


def test_duplicates_against_all_pairs(spark, matrix, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 40)
    unit = matrix.astype(float) / np.linalg.norm(matrix.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(frame(spark, matrix), cell=50).collect()}
    assert len(found) == len(matrix) + len(ODD)
    links = np.array([found[i].n_links for i in range(len(matrix))])
    assert links.tolist() == linked.sum(1).tolist()
    for i in range(len(matrix), len(found)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert all(r.kept == (r.component_id == r.vec_id) and r.component_id <= r.vec_id for r in found.values())
    one_cell = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(frame(spark, matrix)).collect()}
    assert [one_cell[i] for i in range(len(matrix))] == linked.sum(1).tolist()


def test_no_link_is_missed_among_many_cells(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(800, 64))
    near = (base + 0.46 * rng.normal(size=base.shape)).astype(np.float32).astype(float)
    unit = np.concatenate([base.astype(np.float32).astype(float), near])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    found = embedding_dedup.near_duplicates(frame(spark, np.concatenate([base, near]).astype(np.float32)), cell=4).collect()
    assert sum(r.n_links for r in found) == (unit @ unit.T >= 0.9).sum() - len(unit) > 800


def test_quantisation_bound_holds(matrix):
    unit = matrix.astype(float) / np.linalg.norm(matrix.astype(float), axis=1)[:, None]
    small, scale, lost = embedding_dedup.quantise(unit)
    error = np.abs(unit @ unit.T - (small * scale[:, None]) @ (small * scale[:, None]).T)
    assert (error <= lost[:, None] + lost[None, :] + lost[:, None] * lost[None, :] + 1e-12).all()


def test_search_against_all_products(spark, matrix, monkeypatch):
    monkeypatch.setattr(vector_search, "ANNULUS", 60)
    monkeypatch.setattr(vector_search, "PACK", 16)
    monkeypatch.setattr(vector_search, "PACKS_A_TASK", 2)
    rows = vector_search.top_inner_products(frame(spark, matrix), F.col("vec_id") % 7 == 0, k=9).collect()
    whole = np.floor(64 * np.concatenate([matrix.astype(float), np.zeros((2, 16))])).astype(int)
    ids = np.array([*range(len(matrix)), len(matrix) + 1, len(matrix) + 2])  # the empty and the zero vector take part
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == {i for i in ids.tolist() if i % 7 == 0}
    for i, query in enumerate(ids.tolist()):
        if query in found:
            scores = whole @ whole[i]
            order = [j for j in np.lexsort((ids, -scores)) if j != i][:9]
            assert found[query] == [(k + 1, ids[j], scores[j]) for k, j in enumerate(order)]


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_search.top_inner_products(none, F.lit(True)).count() == 0
    assert embedding_dedup.near_duplicates(none).count() == 0
    two = spark.createDataFrame([(1, [1.0], 0, 0), (2, [2.0], 0, 0)], SCHEMA)
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in vector_search.top_inner_products(
        two, F.lit(True)).collect()) == [(1, 1, 2, 64 * 128), (2, 1, 1, 64 * 128)]


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(60, 50), (60, 55), (70, 70), (55, 60)]
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 55: 50, 60: 50}


def test_url_verdicts(spark):
    cases = {
        "http://Www.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/casino?x": ("a.example.com", "/en/casino", "example.com/en/", "block"),
        "https://notexample.com/en/#a": ("notexample.com", "/en/", "com/", "allow"),
        "https://a.net/fr/x": ("a.net", "/fr/x", "net/fr/", "block"),
        "https://a.com": ("a.com", "", None, "allow"),
        "https://casino-x.org/": ("casino-x.org", "/", None, "block"),
        "https://casinos.org/free": ("casinos.org", "/free", None, "allow"),
        "https://free-prize.org?b=/com/": ("free-prize.org", "", None, "block"),
        "https://free.org/free": ("free.org", "/free", None, "allow"),
        "free.com/x": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, host string")
    for r in url_filter.filter_urls(pages).collect():
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url], r.url
