"""Ranked search against scoring every text, on made-up texts and the tables."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from blotter.llm import lexical_search, queries
from tests.conftest import sf_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_search(docs, items, k=10):
    """``(item, rank, doc, score)`` from the score of every text."""
    found = [(doc_id, Counter(words), len(words)) for doc_id, text in docs if (words := plain_terms(text))]
    total = sum(n for _, _, n in found)
    df = Counter(term for _, words, _ in found for term in words)
    out = []
    for item, text in items:
        asked = Counter(plain_terms(text))
        scores = []
        for doc_id, words, n in found:
            m = 25 + 75 * n * len(found) // total
            score = sum(times * math.floor(1000 * math.log((2 * len(found) + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * words[t] // (1000 * words[t] + 8 * m)) for t, times in asked.items() if t in words)
            scores.append((-score, doc_id is None, doc_id))
        out += [(item, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k]) if score]
    return sorted(out, key=repr)


def searched(spark, docs, items, **options):
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                  spark.createDataFrame(items, "item_id string, text string"), **options)
    return sorted(map(tuple, found.collect()), key=repr)


def test_terms():
    text = "Ab1-\u00e9\u6f22,X_y\u00a0Z\x00 \u00c0B~"
    want = ["ab1", "\u00e9\u6f22", "x", "y\u00a0z", "\u00c0b"]  # a no-break space is no ASCII separator
    assert [t.decode() for t in lexical_search.terms(text)] == plain_terms(text) == want
    assert lexical_search.terms(None) == lexical_search.terms(" .") == []


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(3)

    def text(n):
        return " ".join(f"w{int(w)}" for w in rng.zipf(1.3, n) % 500)

    docs = [(i, text(int(rng.integers(1, 90)))) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "... !"), (None, docs[9][1])]
    items = [(str(i), text(12)) for i in range(12)] + [("copy", docs[7][1]), ("copy", docs[9][1]), (None, "w1 w1 w2"),
                                                       ("none", None), ("unknown", "nothing like it")]
    return docs, items


def test_equals_scoring_every_text(spark, made_up):
    assert searched(spark, *made_up) == plain_search(*made_up)


def test_small_trees_blocks_and_passes(spark, made_up, monkeypatch):
    """More passes over the texts change nothing."""
    assert searched(spark, *made_up, k=3, pass_terms=50) == plain_search(*made_up, k=3)


def test_tree_bounds_hold_and_prune(made_up):
    """No row exceeds its node's bound, and close copies are skipped as one."""
    rng = np.random.default_rng(1)
    rows = [np.unique(rng.integers(0, 60, rng.integers(0, 9))) for _ in range(700)]
    rows += [rows[5]] * 400
    starts = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate(rows)
    vectors = lexical_search.Vectors(starts, flat, rng.integers(1, 10 ** 6, len(flat)))
    scale = np.sqrt(rng.integers(1, 9000, 60).astype(float))
    tree = lexical_search.BallTree(vectors, scale)
    query = np.where(rng.random(60) < 0.1, (scale ** 2).round(), 0).astype(np.int64)
    bounds, scores = tree.bounds(query[None] / scale)[:, 0], tree.vectors.products(query)
    assert sorted(tree.order) == list(range(1100)) and (scores == vectors.products(query)[tree.order]).all()
    assert all(scores[low:high].max(initial=0) <= bound for (low, high), bound in zip(tree.runs, bounds))
    leaves = [b for i, b in enumerate(bounds) if 2 * i + 1 >= len(tree.runs)]
    assert min(leaves) < np.sort(scores)[-10]


def test_documents_of_the_tables(spark):
    for name in ("sf0.001", "odd"):
        docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf_dir(name)}/{table}.parquet").select(key, "text").collect()]
                       for table, key in (("documents", "doc_id"), ("benchmark", "item_id")))
        assert sorted(map(tuple, queries.ranked_documents(spark, sf_dir(name)).collect()), key=repr) == plain_search(docs, items)


def test_empty_tables(spark):
    assert searched(spark, [], [("a", "b")]) == searched(spark, [(1, "b")], []) == []
