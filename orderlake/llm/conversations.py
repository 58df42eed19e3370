"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is empty, or a possible system turn followed by pairs of
a user and an assistant turn.  Every turn is kept, given another role or deleted,
and empty turns may be inserted.  The cheapest such edits are found by iterative
deepening: a depth-first search that tries edits in the order of their letters,
under a bound on the cost that grows until a path fits.  So the first path found
is the cheapest, and the first in ASCII order among equally cheap ones.

Conversations stream through their task in order of their turns.  Of three
healthy turns in a row that alternate, the middle one is kept by every cheapest
repair (changing it costs more than fitting in its neighbours), so a long
conversation is repaired piece by piece and never held whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

DELETE, INSERT, KEEP, REROLE = "DIKR"
#: What a repaired conversation has come to: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: Turns that are gathered before a long conversation is cut between healthy turns.
PIECE_TURNS = 64
#: Rows in a batch that a task hands on.
BATCH_ROWS = 4096

_SPACE = r"\x20\x09-\x0D"
_REPORT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _kept(initial: str, state: int) -> int | None:
    """The state after keeping a turn with this initial, or None where it may not stand."""
    if initial == "s" and state == START:
        return SYSTEM
    if initial == "u" and state != USER:
        return USER
    return ASSISTANT if initial == "a" and state == USER else None


def _steps(turns: Sequence[tuple[str, str | None]], place: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible at a turn in ASCII order: letter, cost, next turn and next state."""
    added = ASSISTANT if state == USER else USER
    if place == len(turns):
        yield INSERT, INSERT_COST, place, added
        return
    initial, fault = turns[place]
    yield DELETE, DELETE_COST, place + 1, state
    yield INSERT, INSERT_COST, place, added
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        kept = _kept(initial, state)
        if kept is not None:
            yield KEEP, extra, place + 1, kept
        yield REROLE, REROLE_COST + extra, place + 1, added


def _least_costs(turns: Sequence[tuple[str, str | None]], goal: int | None) -> tuple[list[int], list[int]]:
    """What the turns from each place on cost at least, after a user turn and otherwise.

    Exact but for a system turn at the start, which may save one deletion.
    """
    user, other = (0, INSERT_COST) if goal == USER else (INSERT_COST, 0)
    after_user, after_other = [user], [other]
    for initial, fault in reversed(turns):
        next_user, next_other = DELETE_COST + user, DELETE_COST + other
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            next_user = min(next_user, extra + other + (0 if initial == "a" else REROLE_COST))
            next_other = min(next_other, extra + user + (0 if initial == "u" else REROLE_COST))
        user, other = min(next_user, INSERT_COST + next_other), min(next_other, INSERT_COST + next_user)
        after_user.append(user)
        after_other.append(other)
    return after_user[::-1], after_other[::-1]


def cheapest_edits(turns: Sequence[tuple[str, str | None]], state: int = START, goal: int | None = None) -> str:
    """The letters of the cheapest edits for ``turns``, the first in ASCII order among equals.

    Each turn is its role's initial and its fault.  ``state`` is what stands before
    them.  They must end in ``goal``, or, without one, as a whole conversation.
    """
    after_user, after_other = _least_costs(turns, goal)
    goals = (START, ASSISTANT) if goal is None else (goal,)

    def least(place: int, state: int) -> int:
        if state == START:
            return max(after_other[place] - DELETE_COST, 0)
        return after_user[place] if state == USER else after_other[place]

    bound = least(0, state)
    while True:
        failed: dict[tuple[int, int], int] = {}  # the most cost that was left at a place and state without success
        beyond = []
        path: list[str] = []
        open_steps = [(0, state, bound, _steps(turns, 0, state))]
        while open_steps:
            place, now, left, steps = open_steps[-1]
            if place == len(turns) and now in goals:
                return "".join(path)
            for letter, cost, next_place, next_state in steps:
                rest = left - cost
                missing = least(next_place, next_state) - rest
                if missing > 0:
                    beyond.append(missing)
                elif rest > failed.get((next_place, next_state), -1):
                    path.append(letter)
                    open_steps.append((next_place, next_state, rest, _steps(turns, next_place, next_state)))
                    break
            else:
                failed[place, now] = left
                open_steps.pop()
                if path:
                    path.pop()
        bound += min(beyond)


def _apply(turns: list[dict], state: int, goal: int | None) -> tuple[list[dict], int]:
    """Edited turns in order, and the state they end in."""
    edits = cheapest_edits([(turn["role"][:1], turn["fault"]) for turn in turns], state, goal)
    waiting, edited = iter(turns), []
    for edit in edits:
        turn = {"turn": None, "text": "", "fault": None, "illegal": False} if edit == INSERT else next(waiting)
        cost = {DELETE: DELETE_COST, INSERT: INSERT_COST, KEEP: 0, REROLE: REROLE_COST}[edit]
        if edit in (KEEP, REROLE) and turn["fault"] == TRUNCATED:
            cost += TRUNCATED_COST
        if edit == KEEP:
            state = _kept(turn["role"][:1], state)
        elif edit != DELETE:
            state = ASSISTANT if state == USER else USER
            turn = turn | {"role": ROLES[state]}
        edited.append(turn | {"edit": edit, "cost": cost})
    return edited, state


def _repair_turns(turns: Iterator[dict]) -> Iterator[dict]:
    """The edited turns of one conversation, from its turns in order."""
    state, waiting, before = START, [], None
    for turn in turns:
        initial = turn["role"][:1]
        turn["illegal"] = before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        waiting.append(turn)
        if len(waiting) >= PIECE_TURNS:
            last = waiting[-3:]
            roles = "".join([turn["role"][:1] for turn in last])
            if roles in ("uau", "aua") and not any(turn["fault"] for turn in last):
                edited, state = _apply(waiting[:-1], state, USER if roles[1] == "u" else ASSISTANT)
                yield from edited
                waiting = waiting[-1:]
    yield from _apply(waiting, state, None)[0]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield from batch.slice(start, BATCH_ROWS).to_pylist()


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded length and, but for single long rows, bounded size."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row.get("text") or "")
        if len(waiting) == BATCH_ROWS or size > 8 << 20:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting, size = [], 0
    yield pa.RecordBatch.from_pylist(waiting, schema)


def _edited(turns: DataFrame) -> DataFrame:
    """Edited turns, those of a conversation together and in order."""
    schema = T.StructType(
        [turns.schema["conversation"], T.StructField("position", T.LongType()), turns.schema["turn"]]
    )
    for name in ("edit", "role", "text", "fault"):
        schema.add(name, "string")
    schema.add("illegal", "boolean").add("cost", "long")
    names = schema.names

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edited() -> Iterator[dict]:
            for conversation, found in groupby(_rows(batches), key=lambda row: row["conversation"]):
                for position, turn in enumerate(_repair_turns(found)):
                    row = turn | {"conversation": conversation, "position": position}
                    yield {name: row[name] for name in names}

        yield from _in_batches(edited(), to_arrow_schema(schema))

    same = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ending = f"regexp_extract(text, '([^{_SPACE}])[{_SPACE}]*$', 1)".replace("\\", "\\\\")
    fault = (
        F.when(F.expr(ending) == "", BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.expr(ending).isin(".", "!", "?"), TRUNCATED)
    )
    return (
        turns.withColumn("fault", fault)
        .repartition("conversation")
        .sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text")
        .mapInArrow(repair, schema)
    )


def _turns(table: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    return table.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        *[F.coalesce(F.col(name), F.lit("")).alias(alias) for name, alias in ((role, "role"), (text, "text"))],
    )


def repair_conversations(table: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn with its edit, and inserted turns, in the order of the repaired conversation.

    Rows have ``conversation``, ``position`` (from 0, deleted turns included),
    ``turn``, ``edit`` (``K`` keep, ``R`` other role, ``D`` delete, ``I`` insert),
    ``role`` and ``text`` after the edit, ``fault`` (``blank``, ``duplicate`` of an
    earlier turn, ``truncated`` or null), ``illegal`` (its role may not follow the
    one before) and ``cost``.

    Turns are taken by number, nulls first, and turns of the same number by role
    and text.  A null role or text counts as empty, rows without a conversation id
    are one conversation, repeated rows are duplicates, an empty table gives no
    rows, and other columns are left out.  Memory holds the turns since the last
    three healthy ones in a row, so only a long stretch without these needs much.
    """
    return _edited(_turns(table, conversation, turn, role, text))


def repair_reports(table: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation on what :func:`repair_conversations` finds and does.

    ``gaps`` counts turn numbers that are missing between the first and the last,
    ``audit`` has the edits' letters and ``repaired_sha256`` is the hash of the
    repaired ``role:text`` lines.  Odd rows count as described there.
    """
    turns = _turns(table, conversation, turn, role, text)
    schema = T.StructType([turns.schema["conversation"]]).add("gaps", "long")
    schema = T.StructType(schema.fields + T.StructType.fromDDL(_REPORT).fields)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[dict]:
            for conversation, found in groupby(_rows(batches), key=lambda row: row["conversation"]):
                row = dict.fromkeys([BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"], 0)
                lines, edits, numbers = hashlib.sha256(), [], [None, None, 0]
                separator = ""
                for turn in found:
                    edits.append(turn["edit"])
                    row["illegal"] += turn["illegal"]
                    row["cost"] += turn["cost"]
                    if turn["fault"]:
                        row[turn["fault"]] += 1
                    if turn["edit"] != DELETE:
                        lines.update(f"{separator}{turn['role']}:{turn['text']}".encode())
                        separator = "\n"
                    if turn["turn"] is not None and turn["turn"] != numbers[1]:
                        first = turn["turn"] if numbers[0] is None else numbers[0]
                        numbers = [first, turn["turn"], numbers[2] + 1]
                first, last, distinct = numbers
                row["gaps"] = 0 if first is None else last - first + 1 - distinct
                yield row | {"conversation": conversation, "audit": "".join(edits), "repaired_sha256": lines.hexdigest()}

        yield from _in_batches(reports(), to_arrow_schema(schema))

    return _edited(turns).mapInArrow(report, schema)
