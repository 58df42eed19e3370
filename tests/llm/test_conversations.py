"""Conversation repair against the best of all possible edits; all turns are made up for the tests."""

from __future__ import annotations

import random
import re
from functools import cache

from orderlake.llm import conversations
from orderlake.llm.conversations import cheapest_edits, repair_conversations, repair_reports

COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}


def plain_edits(turns) -> tuple[int, str]:
    """The least (cost, letters) over all edits, with up to two inserted turns in a row."""

    @cache
    def best(place: int, roles: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles) else []
        steps = [("I", role, place) for role in "ua"] if inserted < 4 else []
        if place < len(turns):
            initial, fault = turns[place]
            steps.append(("D", "", place + 1))
            if fault not in ("blank", "duplicate"):
                steps += [("K", initial, place + 1), ("R", "u", place + 1), ("R", "a", place + 1)]
        for letter, role, after in steps:
            joined = roles + role
            if not re.fullmatch("s?(ua)*u?", joined):
                continue
            short = re.sub("(ua)+", "ua", joined)  # more pairs change nothing
            cost, rest = best(after, short, inserted + 1 if letter == "I" else 0)
            extra = letter in "KR" and turns[place][1] == "truncated"
            found.append((cost + COSTS[letter] + extra, letter + rest))
        return min(found, default=(10**6, ""))

    return best(0, "", 0)


def random_turns(draw: random.Random, length: int) -> list[tuple[str, str | None]]:
    faults = [None, None, None, None, "blank", "duplicate", "truncated"]
    return [(draw.choice("uuuaaasx"), draw.choice(faults)) for _ in range(length)]


def test_edits_are_the_cheapest_and_first_in_order():
    draw = random.Random(5)
    for _ in range(3000):
        turns = random_turns(draw, draw.randint(0, 9))
        assert cheapest_edits(turns) == plain_edits(turns)[1], turns


def table(spark, turns):
    rows = [(c, n, role, text, 1) for c, n, role, text in turns]
    return spark.createDataFrame(rows, "id string, n long, role string, text string, position int")


def reports(spark, turns) -> dict:
    return {r.conversation: r for r in repair_reports(table(spark, turns), "id", "n", "role", "text").collect()}


def test_long_conversations_are_repaired_in_pieces(spark, monkeypatch):
    draw = random.Random(8)
    names = {"u": "user", "a": "assistant", "s": "system", "x": "tool"}
    turns = []
    for c in range(40):
        for n in range(120):
            role = names["ua"[n % 2]] if draw.random() < 0.8 else names[draw.choice("uasx")]
            text = f"Turn {n}." if draw.random() < 0.9 else draw.choice(["", "Turn 1.", "Turn without end"])
            turns.append((str(c), n, role, text))
    whole = reports(spark, turns)
    for size in (3, 10):
        monkeypatch.setattr(conversations, "PIECE_TURNS", size)
        assert reports(spark, turns) == whole
    monkeypatch.setattr(conversations, "PIECE_TURNS", 10**6)
    assert reports(spark, turns) == whole and len(whole) == 40


def test_a_stretch_without_healthy_turns(spark):
    found = reports(spark, [("c", n, "user", f"Question {n}?") for n in range(20_000)])["c"]
    assert (found.cost, found.audit) == (20_000, "KR" * 10_000)


def test_edits_of_a_small_conversation(spark):
    turns = [("c", 1, "system", "Be kind."), ("c", 2, "user", "Hello there"), ("c", 2, "user", "Hello there")]
    turns += [("c", 5, "tool", "Yes."), ("c", 6, "user", " \n"), ("c", None, None, None), (None, 1, "assistant", "Hm?")]
    rows = repair_conversations(table(spark, turns), "id", "n", "role", "text").collect()
    found = [(r.turn, r.edit, r.role, r.text, r.fault, r.cost) for r in rows if r.conversation]
    assert found == [
        (None, "D", "", "", "blank", 3),
        (1, "K", "system", "Be kind.", None, 0),
        (2, "K", "user", "Hello there", "truncated", 1),
        (2, "D", "user", "Hello there", "duplicate", 3),
        (5, "R", "assistant", "Yes.", None, 2),
        (6, "D", "user", " \n", "blank", 3),
    ]
    assert [(r.edit, r.role) for r in rows if r.conversation is None] == [("I", "user"), ("K", "assistant")]
    report = reports(spark, turns)["c"]
    assert (report.gaps, report.blank, report.duplicate, report.truncated, report.illegal) == (2, 2, 1, 1, 4)
    assert reports(spark, []) == {}
