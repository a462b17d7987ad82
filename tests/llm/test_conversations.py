"""Conversation repair against a search of all edits. All turns are made up for the test."""

import hashlib
import random
import re

import pytest

from eventide.llm import conversations
from eventide.llm.conversations import repair_report, repaired_turns

SCHEMA = "conv_id int, turn long, role string, text string, conv string, seen int"


def table(spark, talks):
    return spark.createDataFrame([(i, *turn, "x", 1) for i, talk in enumerate(talks) for turn in talk], SCHEMA)


def cheapest(talk):
    """Faults, cost, edits and repaired turns of a conversation by trying every sequence of edits."""
    talk = sorted(((t, r or " ", x or " ") if x != "" else (t, r or " ", x) for t, r, x in talk),
                  key=lambda turn: (turn[0] is not None, turn[0] or 0, turn[1], turn[2]))
    faults, seen = [], set()
    for _, role, text in talk:
        said = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    best = []

    def search(at, cost, audit, turns, inserts):
        roles = "".join(r[0] for r, _ in turns)
        if not re.fullmatch("s?(ua)*u?", roles) or best and cost > best[0][0]:
            return
        if at == len(talk) and re.fullmatch("(s?(ua)+)?", roles):
            best[:] = [min(best + [(cost, audit, turns)], key=lambda b: b[:2])]
        if inserts < 3:
            for role in ("user", "assistant"):
                search(at, cost + 5, audit + "I", turns + [(role, "")], inserts + 1)
        if at < len(talk):
            _, role, text = talk[at]
            search(at + 1, cost + 2, audit + "D", turns, 0)
            if faults[at] not in ("blank", "duplicate"):
                more = 5 if faults[at] else 0
                search(at + 1, cost + more, audit + "K", turns + [(role, text)], 0)
                for new in ("user", "assistant"):
                    search(at + 1, cost + more + 1, audit + "R", turns + [(new, text)], 0)

    search(0, 0, "", [], 0)
    numbers = {t for t, _, _ in talk if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(talk, talk[1:])]
    cost, audit, turns = best[0]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit), turns


@pytest.mark.parametrize("settle_after", [1, 64])
def test_report_and_turns_equal_a_search_of_all_edits(spark, monkeypatch, settle_after):
    rng = random.Random(8)
    talks = [[(0, "user", "Hi."), (1, "assistant", "Yes.")], [(0, "system", "Be short.")], [(None, None, None)], [(5, "user", "a.")] * 3]
    for _ in range(120):
        talks.append([(rng.choice([None, *range(6)]), rng.choice(["system", "user", "assistant", "user", "assistant", None, "tool"]),
                       rng.choice(["One.", "Two!", "Three?", "Four. \n", "cut", "", " \t", None, "ünd."])) for _ in range(rng.randrange(1, 6))])
    monkeypatch.setattr(conversations, "SETTLE_AFTER", settle_after)
    for talk in talks:
        found, want = conversations.Conversation(), cheapest(talk)
        rows, seen, out = sorted(((t, r or " ", " " if x is None else x) for t, r, x in talk), key=lambda u: (u[0] is not None, u[0] or 0, *u[1:])), set(), []
        for turn, role, text in rows:
            out += found.add(turn, role, text, (role, text) in seen)
            seen.add((role, text))
        cost, audit, rest = found.stacks.finish()
        assert ((found.gaps(), *found.faults.values(), cost, audit), out + rest) == want
    if settle_after == 64:
        turns = table(spark, talks)
        report = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns).collect()}
        repaired = {i: [] for i in range(len(talks))}
        for r in repaired_turns(turns).orderBy("conv_id", "turn").collect():
            repaired[r["conv_id"]].append((r["role"], r["text"]))
        for i, talk in enumerate(talks):
            want, left = cheapest(talk)
            digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
            assert report[i] == (*want, digest) and repaired[i] == left


def test_long_conversation_is_given_out_while_it_is_read():
    """Of a long conversation only the latest turns wait, whatever faults it has."""
    rng = random.Random(3)
    talk = conversations.Conversation()
    waiting = []
    for i in range(20_000):
        talk.add(i, rng.choice(["user", "assistant"]), rng.choice([f"Turn {i}.", "", f"cut {i}"]), False)
        waiting.append(len(talk.stacks.waiting))
    assert max(waiting) < 500
    for i in range(200_000):
        talk.add(i, "user", "", False)
    assert "D" * 200_000 in talk.stacks.finish()[1]


def test_conversations_without_turns_and_empty_tables(spark):
    turns = table(spark, [[(0, "user", "a.")], [(0, "user", "b."), (1, "assistant", "c.")]])
    report = repair_report(turns.where("conv_id = 1"), turns).orderBy("conv_id").collect()
    assert tuple(report[0]) == (0, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert report[1]["audit"] == "KK"
    assert repair_report(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0
