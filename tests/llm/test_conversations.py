"""Conversation repair against a search over all edits.  All turns are made up."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from blotter.llm import conversations as c

TURNS = "conv_id long, turn int, role string, text string"


def all_repairs(rows):
    """Every useful list of edits of ``(role, text, fault)`` rows with its cost and
    outcome.  Two insertions in a row before each edit suffice."""
    found = []
    for edits in product(("D", "K", "Ru", "Ra"), repeat=len(rows)):
        for inserts in product(("", "u", "a", "ua", "au"), repeat=len(rows) + 1):
            cost, audit, out = 0, "", []
            for added, edit, row in zip(inserts, (*edits, None), (*rows, None)):
                out += [({"u": "user", "a": "assistant"}[r], "") for r in added]
                audit, cost = audit + "I" * len(added), cost + 2 * len(added)
                if edit is None:
                    break
                audit += edit[0]
                if edit == "D":
                    cost += 3
                    continue
                cost += 2 * (edit[0] == "R") + (row[2] == c.TRUNCATED)
                cost += 99 * (row[2] in (c.BLANK, c.DUPLICATE))
                out.append(({"K": row[0], "Ru": "user", "Ra": "assistant"}[edit], row[1]))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in out)):
                found.append((cost, audit, out))
    return min(found)


def faults_of(rows):
    seen, out = set(), []
    for role, text in rows:
        fault = (c.BLANK if not text.strip(c.SPACES) else c.DUPLICATE if (role, text) in seen
                 else c.TRUNCATED if text.strip(c.SPACES)[-1] not in ".!?" else c.SOUND)
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def kinds_of(rows):
    return "".join(c._kind(r[:1] if r[:1] in ("s", "u", "a") else "?", fault) for r, _, fault in rows)


def random_rows(rng, n):
    return [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]),
             rng.choice(["Yes.", "No!", "cut off", " \n", "Why? ", "Fine."])) for _ in range(n)]


def test_least_audit_equals_search():
    rng = random.Random(5)
    for _ in range(60):
        rows = faults_of(random_rows(rng, rng.choice((1, 2, 2, 3))))
        assert c.least_audit(kinds_of(rows)) == all_repairs(rows)[:2]


def test_halves_agree_with_one_pass_over_long_conversations():
    """A greedy walk along the costs to the end gives the least audit, too."""
    rng = random.Random(6)
    for n in (5, 17, 64, 333):
        kinds = "".join(rng.choice("0123456789abcdef") for _ in range(n))
        cost, audit = c.least_audit(kinds)
        after = [{s: 2 * k for s, k in c.MISSING.items()}]
        for kind in reversed(kinds):
            after.append({s: min(w[0] + after[-1][t] for (a, t), w in c.WAYS[kind].items() if a == s) for s in c.STATES})
        state, walked = c.START, ""
        for i, kind in enumerate(kinds):
            left = after[n - i][state]
            edits, state = min((w[1], t) for (a, t), w in c.WAYS[kind].items()
                               if a == state and w[0] + after[n - i - 1][t] == left)
            walked += edits
        assert (cost, audit) == (after[n][c.START], walked + "I" * c.MISSING[state])


@pytest.fixture(scope="module")
def made_up(spark):
    rng, rows = random.Random(7), []
    for conv in range(50):
        turns = sorted(rng.sample(range(9), rng.randint(1, 3)))
        rows += [(conv, t, *r) for t, r in zip(turns, random_rows(rng, len(turns)))]
    return rows


def expected(rows):
    """The report of one conversation's ``(turn, role, text)`` rows in order."""
    judged = faults_of([(role or "", text or "") for _, role, text in rows])
    turns = [t for t, _, _ in rows if t is not None]
    cost, audit, out = all_repairs(judged)
    initials = [r[:1] for r, _, _ in judged]
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *(sum(f == k for _, _, f in judged) for k in (c.BLANK, c.DUPLICATE, c.TRUNCATED)),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, digest)


def test_report_equals_search(spark, made_up):
    got = {r[0]: tuple(r[1:]) for r in c.repair_report(spark.createDataFrame(made_up, TURNS).repartition(5)).collect()}
    want = {conv: expected([r[1:] for r in made_up if r[0] == conv]) for conv in {r[0] for r in made_up}}
    assert got == want


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (7, 1, "user", "Hi."), (7, 1, "user", "Hi."),
            (7, None, "assistant", "Well."), (8, 2, "user", " ")]
    frame = spark.createDataFrame(rows, TURNS).withColumns({"audit": F.lit(1), "kinds": F.lit(2), "digest": F.lit("x")})
    got = {r[0]: tuple(r[1:]) for r in c.repair_report(frame).collect()}
    assert got == {None: expected([(None, None, None), (3, "user", "Hi.")]),
                   7: expected([(None, "assistant", "Well."), (1, "user", "Hi."), (1, "user", "Hi.")]),
                   8: expected([(2, "user", " ")])}
    assert c.repair_report(frame.limit(0)).collect() == []


def test_long_conversation_in_several_ranges(spark):
    """One conversation over all partitions reads like a whole."""
    n = 6000
    frame = spark.range(n).select(F.lit("c").alias("conv_id"), F.col("id").alias("turn"), F.when(
        F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.lit("No. "), "id", F.lit(".")).alias("text"))
    [row] = c.repair_report(frame.where("id != 5").repartition(7)).collect()
    lines = "\n".join(f"{'ua'[i % 2] == 'u' and 'user' or 'assistant'}:" + ("" if i == 5 else f"No. {i}.") for i in range(n))
    assert (row.gaps, row.duplicate, row.illegal, row.cost, row.audit) == (1, 0, 1, 2, "K" * 5 + "I" + "K" * (n - 6))
    assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
