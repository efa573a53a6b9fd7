"""Conversation repair against a search over all edits, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np

from claimflow.llm import conversation_repair as repair

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def cheapest(turns: list[tuple[str, str, bool, bool]]) -> tuple[int, str, str]:
    """(cost, edits, repaired text) by trying edits in order of cost and letters; turns are (role, text, must go, cut off)."""
    heap = [(0, "", 0, "", "")]
    seen = set()
    while heap:
        cost, audit, i, roles, out = heapq.heappop(heap)
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out.removeprefix("\n")
        state = (i, roles[-1:] if roles else "")
        if state in seen:
            continue
        seen.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", i, roles + role[0], f"{out}\n{role}:"))
        if i < len(turns):
            role, text, must_go, cut_off = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, out))
            if not must_go:
                more = 5 * cut_off
                if role[:1] in ("s", "u", "a"):
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, roles + role[0], f"{out}\n{role}:{text}"))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + more, audit + "R", i + 1, roles + new[0], f"{out}\n{new}:{text}"))
    raise AssertionError


def by_hand(rows: list[tuple]) -> tuple:
    """The report of one conversation's (turn, role, text) rows, in order."""
    seen, turns, counts = set(), [], [0, 0, 0]
    for _, role, text in rows:
        blank, repeated = not text.strip(SPACE), (role, text) in seen
        cut_off = not blank and not repeated and text.strip(SPACE)[-1] not in ".!?"
        seen.add((role, text))
        counts = [c + f for c, f in zip(counts, (blank, repeated and not blank, cut_off))]
        turns.append((role, text, blank or repeated, cut_off))
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, text = cheapest(turns)
    return gaps, *counts, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def test_repairs_are_the_cheapest_and_first_by_letter(spark):
    rng = random.Random(11)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", " ", "", "cut off", "Why? \n", "é.", "a, b"]
    conversations = {}
    for conv in range(250):
        turns, at = [], rng.randint(0, 3)
        for _ in range(rng.randint(1, 14)):
            turns.append((at, rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"{rng.random()}."))
            at += rng.choice([1, 1, 1, 2])
        conversations[conv] = turns
    conversations[900] = [(None, "user", "Only one.")]
    rows = [(c, t, r, x) for c, turns in conversations.items() for t, r, x in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = repair.check_conversations(turns.selectExpr("*", "1 as mark", "2 as part", "3 as position")).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {c: by_hand(t) for c, t in conversations.items()}
    assert len(found) == len(conversations)


def test_long_conversations_equal_one_step_at_a_time():
    """Blocks of turns give the same costs as single turns, for every length."""
    tables, rng = repair.repair_tables(), np.random.default_rng(2)
    for n in [*range(12), 1001]:
        kinds = rng.integers(0, repair.KINDS, n)
        at = cost = 0
        for kind in kinds[::-1]:
            cost, at = cost + tables.added[at, kind], tables.step[at, kind]
        found, audit = tables.repair(kinds)
        assert found == cost + tables.vectors[at][repair.START] and len(audit.replace("I", "")) == n


def test_nulls_and_repeated_rows_have_a_place(spark):
    rows = [(1, None, None, None), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (None, 1, "user", "Ho?"),
            (None, 2, "assistant", "Ha.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: tuple(r)[1:8] for r in repair.check_conversations(turns).collect()}
    assert found == {1: (0, 1, 1, 0, 2, 6, "DDD"), None: (0, 0, 0, 0, 0, 0, "KK")}


def test_no_conversations_no_reports(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.check_conversations(empty).collect() == []
