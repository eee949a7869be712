"""Near-duplicate vectors, compared with all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from basketry.llm.near_vectors import COSINE, TABLES, bucket_codes, near_vectors, rotated

SCHEMA = "vec_id long, embedding array<double>, component long"


def near(rng, vector, cosine):
    """A vector with this cosine to ``vector``, which has length one."""
    other = rng.standard_normal(len(vector))
    other -= other @ vector * vector
    return cosine * vector + np.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((700, 48))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    close = [near(rng, rows[k], c) for k, c in enumerate(np.linspace(0.86, 0.999, 200))]
    # One text embedded again and again, a looser cloud beside it, and a chain.
    copies = [rows[0] * scale for scale in range(1, 60)] + [near(rng, rows[0], 0.99) for _ in range(150)]
    cloud = [near(rng, rows[0], 0.955) for _ in range(60)]
    chain = [rows[1]]
    for _ in range(8):
        chain.append(near(rng, chain[-1], 0.95))
    return np.vstack([rows, close, copies, cloud, chain])


def test_links_match_all_pairs(spark, vectors):
    order = np.random.default_rng(2).permutation(len(vectors))
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame([(int(i), vectors[k].tolist(), 5) for i, k in enumerate(order)], SCHEMA)).collect()}
    unit = vectors[order] / np.linalg.norm(vectors[order], axis=1, keepdims=True)
    links = unit @ unit.T >= COSINE
    np.fill_diagonal(links, False)
    wanted, found = links.sum(1), np.array([got[i].n_links for i in range(len(vectors))])
    assert len(got) == len(vectors) and (found <= wanted).all()
    assert found.sum() >= 0.97 * wanted.sum()
    groups = np.arange(len(vectors))
    for _ in range(30):
        groups = np.array([min(groups[i], *groups[links[i]]) if wanted[i] else i for i in range(len(groups))])
    component = np.array([got[i].component_id for i in range(len(vectors))])
    assert (component >= groups).all() and (component == groups).mean() > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_vectors_link_with_nothing(spark):
    one, nan = [1.0, 2.0, 3.0], float("nan")
    rows = [(1, one), (2, [2.0, 4.0, 6.0]), (2, [2.0, 4.0, 6.0]), (3, None), (4, []), (5, [0.0] * 3), (6, [1.0, None, 3.0]), (7, [1.0, nan, 3.0]),
            (8, [1.0, float("inf"), 3.0]), (9, [1.0, 2.0]), (10, [*one, 0.0]), (None, one), (11, [-1.0, -2.0, -3.0]), (12, [1e-200, 2e-200, 3e-200])]
    table = spark.createDataFrame([(*row, 0) for row in rows], SCHEMA)
    got = sorted((str(r.vec_id), r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect())
    linked = {1: (2, 1, True), 2: (2, 1, False), 12: (2, 1, False)}
    assert got == sorted((str(i), *linked.get(i, (0, i, True))) for i, _ in rows)
    assert near_vectors(table.limit(0)).count() == 0


def test_rotations_keep_lengths_and_angles():
    rows = np.random.default_rng(3).standard_normal((50, 64))
    turned = rotated(rows, 7)
    assert np.allclose(turned @ turned.T, rows @ rows.T) and not np.allclose(turned, rows)


@pytest.mark.parametrize("hashes", [2, 3, 4])
def test_tables_find_distant_links(hashes):
    rng, (tables, further) = np.random.default_rng(4), TABLES[hashes]
    a = rng.standard_normal((800, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b, met = np.array([near(rng, v, COSINE) for v in a]), np.zeros(800, bool)
    for table in range(tables):
        x, y = (bucket_codes(v, table, hashes, further) for v in (a, b))
        met |= (x == y[:, :1]).any(1) | (y == x[:, :1]).any(1)
    assert met.mean() > 0.96
