"""Near-duplicate documents and vectors against brute force."""

import numpy as np
import pytest
import xxhash

from blotter.llm import lattice, simhash
from blotter.llm.components import connected_components
from tests.conftest import sf_dir


def components_of(n, pairs):
    root = list(range(n))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return [top(i) for i in range(n)]


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("task_links", [1000, 20])  # without and with hubs
def test_components_of_chains_stars_and_loops(spark, task_links):
    rng = np.random.default_rng(3)
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(300, 300), (301, None)]
    pairs += [tuple(map(int, p)) for p in rng.integers(400, 600, (90, 2))]
    got = dict(connected_components(spark.createDataFrame(pairs, "a long, b long"), task_links).collect())
    want = components_of(600, [p for p in pairs if None not in p])
    touched = {x for p in pairs if None not in p and p[0] != p[1] for x in p}
    assert got == {x: want[x] for x in touched}


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_of_odd_texts():
    for text in (None, "", " \n", "one", "Two words", "ÀB c\x0bd É", "a b c " * 50, "x y z w"):
        assert simhash.fingerprint(text) == plain_fingerprint(text), text


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_close_pairs_equal_brute_force(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 1 << 63, 8, dtype=np.uint64)[rng.integers(0, 8, 400)]
    for _ in range(4):
        prints ^= np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)
    run = np.repeat(np.arange(5), [200, 100, 70, 29, 1])
    got = {(int(a), int(b)) for left, right in simhash.close_pairs(prints, run, radius) for a, b in zip(left, right)}
    want = {(i, j) for i in range(400) for j in range(i + 1, 400)
            if run[i] == run[j] and int(prints[i] ^ prints[j]).bit_count() <= radius}
    assert got == want


@pytest.mark.parametrize("chunk", [4096, 25])
def test_links_connect_what_brute_force_connects(spark, chunk):
    """With small chunks the crowded buckets are split again."""
    rng = np.random.default_rng(9)
    seeds = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    prints = seeds[rng.integers(0, 6, 600)]
    for _ in range(3):
        prints ^= np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64)
    prints = np.unique(prints.view(np.int64))
    frame = spark.createDataFrame([(int(p),) for p in prints], "print long")
    links = simhash.fingerprint_links(frame, 2, chunk).collect()
    at = {int(p): i for i, p in enumerate(prints)}
    n = len(prints)
    unsigned = [int(p) & (1 << 64) - 1 for p in prints]
    near = [(i, j) for i in range(n) for j in range(i + 1, n) if (unsigned[i] ^ unsigned[j]).bit_count() <= 2]
    assert near and components_of(n, [(at[r.a], at[r.b]) for r in links]) == components_of(n, near)


def test_near_duplicates_of_a_table(spark):
    docs = spark.read.parquet(f"{sf_dir('odd')}/documents.parquet").limit(400).unionByName(
        spark.createDataFrame([(900001, None), (900002, ""), (900003, " \t")], "doc_id long, text string"),
        allowMissingColumns=True).cache()
    rows = sorted((r.doc_id, r.text) for r in docs.collect())
    prints = [plain_fingerprint(t) for _, t in rows]
    root = components_of(len(rows), [(i, j) for i in range(len(rows)) for j in range(i + 1, len(rows))
                                     if (prints[i] ^ prints[j]).bit_count() <= 2])
    got = sorted(tuple(r) for r in simhash.near_duplicates(docs).collect())
    assert got == [(rows[i][0], f"{prints[i]:016x}", rows[root[i]][0]) for i in range(len(rows))]


def test_near_duplicates_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, fingerprint string, component_id long")
    assert simhash.near_duplicates(empty).columns == ["doc_id", "fingerprint", "component_id"]
    assert simhash.near_duplicates(empty).count() == 0


def test_nearest_lattice_point():
    x = np.random.default_rng(2).standard_normal((500, 8)) * 2
    point = lattice.nearest_e8(x)
    around = lattice.e8_neighbours()
    assert around.shape == (240, 8) and set((around ** 2).sum(axis=1)) == {2.0} and len(np.unique(around, axis=0)) == 240
    off = ((x - point) ** 2).sum(axis=1)
    assert all((((x - point - step) ** 2).sum(axis=1) >= off - 1e-9).all() for step in around)


@pytest.mark.parametrize("chunk", [1024, 7])
def test_vectors_equal_brute_force(spark, monkeypatch, chunk):
    """Also with vectors of several lengths and vectors that can't be compared."""
    monkeypatch.setattr(lattice, "CHUNK", chunk)
    rng = np.random.default_rng(8)
    base = rng.standard_normal((12, 64))
    rows = []
    for i in range(160):
        v = base[i % 12] + rng.standard_normal(64) * 0.09 * (i % 3)
        rows.append((i, v.astype(np.float32).tolist(), i % 12 // 6))
    nan, inf = float("nan"), float("inf")
    rows += [(200, None, 1), (201, [0.0] * 64, 1), (202, [nan] * 64, 1), (203, [inf] * 64, 1), (204, rows[0][1], None),
             (205, [None] + rows[0][1][1:], 0), (206, [], 0), (207, [1.0, 2.0], 0), (208, [2.0, 4.0], 0), (209, [1.0, 2.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in lattice.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = [r for r in rows if r[0] < 200 or r[0] in (207, 208, 209)]
    near = []
    for i, (_, v, l) in enumerate(good):
        for j in range(i):
            _, w, m = good[j]
            if l == m and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                near.append((j, i))
    root = components_of(len(good), near)
    want = {r[0]: (0, r[0], True) for r in rows}
    for i, (vec, _, _) in enumerate(good):
        want[vec] = (sum(i in p for p in near), good[root[i]][0], root[i] == i)
    assert len(near) > 100 and got == want


def test_vectors_with_a_repeated_id(spark):
    """Different vectors under one id are not taken for one another."""
    up, side = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(5, up), (5, side), (7, side), (3, up), (3, up), (None, up)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, label int")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in lattice.near_duplicate_vectors(frame).collect())
    assert got == [(0, 0, None, True), (3, 2, 3, True), (3, 2, 3, True), (5, 1, 5, True), (5, 2, 3, False), (7, 1, 5, False)]
