"""Conversation repair against all possible edits.  All turns are made up for the test."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from orderlens.llm import conversations
from orderlens.llm.conversations import repair, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?").fullmatch
ROLES = ["user", "assistant", "system", "tool", None, ""]
TEXTS = ["Hello.", "Yes!", "It goes on", " \n", "", None, "Why? \t", "So "]


def cheapest(turns):
    """Try every edit of every turn, with up to three insertions in each place."""
    seen, options = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")
        must_go = not end or (role, text) in seen
        seen.add((role, text))
        extra = 0 if end[-1:] in (".", "!", "?") and end else 3
        keep = [] if must_go else [(extra, "K", f"{role}:{text}"), (3 + extra, "R", f"user:{text}"), (3 + extra, "R", f"assistant:{text}")]
        options.append([(4, "D", None), *keep])
    inserts = [[(3 * n, "I" * n, [f"{r}:" for r in x]) for n in range(3) for x in itertools.product(["user", "assistant"], repeat=n)]] * (len(turns) + 1)
    best = None
    for edits in itertools.product(*options):
        for more in itertools.product(*inserts):
            cost = sum(e[0] for e in edits) + sum(m[0] for m in more)
            if best and cost > best[0]:
                continue
            lines = list(more[0][2])
            for e, m in zip(edits, more[1:]):
                lines += [e[2]] * (e[2] is not None) + m[2]
            if SOUND("".join(x.split(":")[0][:1] or "-" for x in lines)):
                found = cost, more[0][1] + "".join(e[1] + m[1] for e, m in zip(edits, more[1:])), "\n".join(lines)
                best = min(best or found, found)
    return best


@pytest.fixture(scope="module")
def made():
    rng = random.Random(8)
    return {i: [(rng.choice([None, 1, 2, 3, 7]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 3))] for i in range(250)}


def in_order(turns):
    filled = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    return sorted(filled, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))


def test_edits_are_the_cheapest(spark, made):
    rows = [(i, *t, "own") for i, turns in made.items() for t in turns]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost string").repartition(5)
    repairs = repair(table)
    results = {r.conv_id: r for r in repairs.collect()}
    assert len(results) == len(made)
    done = defaultdict(list)
    for r in repaired_turns(table, repairs).orderBy("conv_id", "place").collect():
        done[r.conv_id].append(f"{r.role}:{r.text}")
    for i, turns in made.items():
        turns, r = in_order(turns), results[i]
        cost, audit, text = cheapest([t[1:] for t in turns])
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(done[i]) == text
        numbers = {t[0] for t in turns} - {None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        blank = [not t[2].strip(" \t\n\v\f\r") for t in turns]
        again = [not b and t[1:] in [u[1:] for u in turns[:k]] for k, (b, t) in enumerate(zip(blank, turns))]
        cut = [not b and not a and t[2].rstrip(" \t\n\v\f\r")[-1] not in ".!?" for a, b, t in zip(again, blank, turns)]
        initials = [t[1][:1] for t in turns]
        assert (r.blank, r.duplicate, r.truncated) == (sum(blank), sum(again), sum(cut))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_giant_conversation_spills(spark, monkeypatch):
    turns = 70_001
    monkeypatch.setattr(conversations, "MEMORY", 1000)
    transcript = conversations.Transcript()
    for i in range(turns):
        transcript.add(2 * i, ("user", "assistant")[i % 2], f"Turn {i}.", False)
    gaps, *faults, cost, audit, _ = transcript.result()
    assert (gaps, faults, cost, audit) == (turns - 1, [0] * 4, 3, "K" * turns + "I")
    table = spark.range(turns).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    assert repair(table).first().audit == audit


def test_large_ids_and_no_rows(spark):
    ids = [2**62 + 1, 2**62 + 2, None]
    table = spark.createDataFrame([(i, 2**60 + 1, "user", "Hi.") for i in ids], "conv_id bigint, turn bigint, role string, text string")
    assert {r.conv_id for r in repair(table).collect()} == set(ids)
    assert repair(table.limit(0)).count() == repaired_turns(table.limit(0), repair(table.limit(0))).count() == 0
