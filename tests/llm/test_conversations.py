"""Repairs of conversations against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from tessera.llm import conversations

INITIALS = re.compile("(s?(ua)+)?")


def plain_repair(turns):
    """The cheapest edits in ASCII order, by trying them from the cheapest on."""
    seen, kinds = set(), []
    for role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        kinds.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    queue = [(0, "", 0, ())]
    while True:
        cost, edits, at, out = heapq.heappop(queue)
        roles = "".join(role[:1] or "-" for role, _ in out)
        if at == len(turns) and INITIALS.fullmatch(roles):
            return kinds, cost, edits, out
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        if edits[-3:] != "III":
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 2, edits + "I", at, (*out, (role, ""))))
        if at < len(turns):
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, out))
            if kinds[at] not in ("blank", "duplicate"):
                more = kinds[at] == "truncated"
                heapq.heappush(queue, (cost + more, edits + "K", at + 1, (*out, turns[at])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 2, edits + "R", at + 1, (*out, (role, turns[at][1]))))


def expected(turns):
    turns = sorted(turns, key=lambda turn: (turn[0] is not None, turn[0] or 0))
    kinds, cost, edits, out = plain_repair([(role or "", text or "") for _, role, text in turns])
    numbers = {turn for turn, _, _ in turns if turn is not None}
    initials = [(role or "")[:1] for _, role, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(kinds.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest())


@pytest.mark.parametrize("piece_rows", [4096, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(conversations, "PIECE_ROWS", piece_rows)
    rng = random.Random(7)
    made = {None: [(0, "user", "Hi."), (1, "assistant", "Hello.")], 500: [(None, None, None), (None, "system", " \t")], 501: [(3, "tool", "x.")]}
    for conv_id in range(150):
        turns, turn = [], 0
        for _ in range(rng.randint(1, 7)):
            turn += rng.choice([1, 1, 1, 3])
            turns.append((turn, rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(["A.", "B!", "C", "", "D?", "E,", "F."])))
            turns += turns[-1:] * (rng.random() < 0.1)
        made[conv_id] = turns
    rows = [(conv_id, *turn, 1) for conv_id, turns in made.items() for turn in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece int").repartition(5)
    found = {row["conv_id"]: tuple(row)[1:] for row in conversations.conversation_report(frame).collect()}
    assert found == {conv_id: expected(turns) for conv_id, turns in made.items()}
    assert conversations.conversation_report(frame.limit(0)).count() == 0


def test_a_long_conversation_is_shared_by_tasks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_ROWS", 50)
    rows = [(1, i, "user" if i % 2 == 0 or i % 97 == 0 else "assistant", f"Turn {i % 1990}.") for i in range(2000)]
    report, = conversations.conversation_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert report["duplicate"] == 10 and report["gaps"] == 0 and len(report["audit"].replace("I", "")) == 2000
    _, cut = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    roles = [role for row in cut.orderBy("part", "piece").collect() for role in row["roles"]]
    assert cut.count() >= 40 and roles == ["user", "assistant"] * (len(roles) // 2)
