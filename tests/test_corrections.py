"""Address corrections against a comparison of every pair of made-up addresses."""

import random

from blotter.plans import corrections
from tests.conftest import sf_dir


def one_slip(a, b):
    """Whether a slip turns ``a`` into ``b``, by making every slip."""
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    letters = set(b)
    made = {l + r[1:] for l, r in cuts if r} | {l + r[1] + r[0] + r[2:] for l, r in cuts if len(r) > 1}
    made |= {l + c + r for l, r in cuts for c in letters} | {l + c + r[1:] for l, r in cuts if r for c in letters}
    return b in made


def clean(address):
    return " ".join(w[:1].upper() + w[1:].lower() for w in address.split())


def test_equals_all_pairs(spark):
    rng = random.Random(4)
    names = ["".join(rng.choice("abé𝄞1") for _ in range(rng.randint(1, 6))) for _ in range(700)]
    # Made-up addresses with slips, other digits, copies, blanks and a long one.
    old = [(a, i % 90) for i, a in enumerate(names[:350])] * 2 + [("100 Main St", 1), (None, 2), ("", 3), ("x" * 3000, 4)]
    new = names[350:] + ["100  mian st", "100 MAIN ST", "101 Main St", "10 Main St", None, " ", "x" * 2999, "100 mian st"]
    known, counts = {}, {}
    for address, report in old:
        if address:
            known.setdefault(clean(address), set()).add(report)
    for address in new:
        if address and clean(address) and clean(address) not in known:
            counts[clean(address)] = counts.get(clean(address), 0) + 1
    digits = {a: [c for c in a if c in "0123456789"] for a in (*known, *counts)}
    want = {(a, m, counts[a], len(known[m])) for a in counts for m in known
            if abs(len(a) - len(m)) < 2 and digits[a] == digits[m] and one_slip(a, m)}
    got = corrections.misspelt_addresses(spark.createDataFrame([(a,) for a in new], "address string"),
                                         spark.createDataFrame(old, "address string, report_id long")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert ("100 Mian St", "100 Main St", 2, 1) in want and ("X" + "x" * 2998, "X" + "x" * 2999, 1, 1) in want


def test_tables(spark):
    rows = corrections.address_match(spark, sf_dir("odd")).collect()
    assert all(one_slip(r.address, r.match) and r.lines and r.reports for r in rows)
