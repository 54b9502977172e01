"""Repaired conversations against trying out every combination of edits."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from crema.llm import conversation_repair as C

SPACES = " \t\n\x0b\f\r"


def key(value):
    return (value is not None, value)


def plain_repair(rows: list[tuple]) -> dict:
    """The same by brute force: every way to edit each turn, with up to two turns put in before it."""
    rows = sorted(((turn, role or " ", " " if text is None else text) for turn, role, text in rows), key=lambda r: (key(r[0]), r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        visible = text.strip(SPACES)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    added = [("", 0, []), *(("I" * len(r), 2 * len(r), [(x, "") for x in r]) for r in ([["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]))]
    ways = [("", 0, [])]
    for (_, role, text), fault in zip(rows, faults):
        own = [("D", 3, [])]
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            own += [("K", extra, [(role, text)])] + [("R", 2 + extra, [(r, text)]) for r in ("user", "assistant")]
        ways = [(a + i + o, b + j + p, c + k + q) for a, b, c in ways for i, j, k in added for o, p, q in own if b + j + p <= 3 * len(rows)]
    ends = [(b + j, a + i, c + k) for a, b, c in ways for i, j, k in added]
    cost, audit, repaired = min(e for e in ends if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in e[2])))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    first = [role[:1] for _, role, _ in rows]
    return dict(
        gaps=max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        illegal=sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:])),
        cost=cost, audit=audit, repaired=repaired,
    )


@pytest.mark.parametrize("sent", [C.SENT_CHARACTERS, -1])
def test_every_way_of_editing_was_considered(spark, monkeypatch, sent):
    monkeypatch.setattr(C, "SENT_CHARACTERS", sent)
    rnd = random.Random(11)
    # Made-up turns: odd roles, blanks of several kinds, missing full stops, repeats and NULLs.
    texts = ["Yes.", "No", "Why? ", "", " \t\n", None, "Well\x0b", "é!", "\x1c"]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, "System"]
    rows = [(conv, rnd.choice([None, *range(6)]), rnd.choice(roles), rnd.choice(texts)) for conv in range(150) for _ in range(rnd.randint(1, 4))]
    rows += [(None, 0, "user", "Hi."), (900, 3, "user", "Hi."), (900, 3, "user", "Hi."), (900, 3, "assistant", "Yo.")]
    expected = defaultdict(list)
    for conv, *turn in rows:
        expected[conv].append(turn)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS cost", "'x' AS signature")
    got = {r.conv_id: r.asDict(recursive=True) for r in C.repair_conversations(turns.repartition(5)).collect()}
    assert set(got) == set(expected)
    for conv, mine in expected.items():
        want = plain_repair(mine)
        assert {**got[conv], "repaired": [tuple(t.values()) for t in got[conv]["repaired"]]} == {"conv_id": conv, **want}, (conv, mine)


def test_conversations_without_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 1, "user", "Hi."), (1, 2, "assistant", "Yo.")], "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in C.repair_conversations(turns, ids).collect()}
    assert got[2] == (0, 0, 0, 0, 0, 0, "", []) and got[1][:7] == (0, 0, 0, 0, 0, 0, "KK")
    assert C.repair_conversations(turns.limit(0)).count() == 0


def test_long_conversations(spark):
    n = 30_000
    turns = spark.range(n).selectExpr("7 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, if(id % 5 = 0, '', '.')) AS text")
    row = C.repair_conversations(turns).first()
    assert (row.cost, row.audit, len(row.repaired)) == (n // 5, "K" * n, n)
