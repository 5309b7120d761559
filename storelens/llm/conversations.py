"""Repair of damaged conversations at the least cost.

A sound conversation is nothing, or an optional system turn and then pairs of a user's and an
assistant's turn. Repair may keep, rerole or delete a turn, or insert an empty one, each at a price.

The cheapest repair is found by interval parsing. A nonterminal stands for a stretch of turns that takes the
conversation from one state to another. A rule joins two neighbouring stretches that meet in a state,
and a single turn is a stretch for each edit that it allows, with insertions on both sides. The cell of a span holds,
for each nonterminal, the least cost and, of equal costs, the least string of edits. Cells are combined bottom-up by
span length. Any cut of a span gives the same cell, because a repair passes through some state at
every cut, so a span is only cut in the middle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.tables import saved, ship_code

#: The characters that do not count as text.
BLANK = " \t\n\x0b\x0c\r"
REROLED, DELETED, INSERTED, TRUNCATED = 3, 4, 3, 3
#: State after a turn: 0 at the start, 1 after the system turn, 2 after a user's, 3 after an assistant's.
NEXT_STATE = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
STATES = range(4)
#: Turns that are parsed with others in one remembered piece.
PIECE = 8

Cell = dict[tuple[int, int], tuple[int, str]]


def _least(options: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for span, found in options:
        if span not in cell or found < cell[span]:
            cell[span] = found
    return cell


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    return _least(
        ((p, r), (cost + more, edits + others)) for (p, q), (cost, edits) in left.items() for (s, r), (more, others) in right.items() if q == s
    )


def _inserted() -> Cell:
    """The cell of no turns: whatever insertions alone can do."""
    one = {(p, q): (INSERTED, "I") for (p, role), q in NEXT_STATE.items() if role != "s"}
    cell: Cell = {(p, p): (0, "") for p in STATES}
    for _ in STATES:
        cell = _least(iter([*cell.items(), *joined(cell, one).items()]))
    return cell


INSERTIONS = _inserted()


def _turn_cell(sign: str) -> Cell:
    """The cell of one turn. Its sign is its role's initial, upper case if truncated, or `-` if it must go."""
    options = [((p, p), (DELETED, "D")) for p in STATES]
    if sign != "-":
        extra = TRUNCATED if sign.isupper() else 0
        options += [((p, q), (REROLED + extra, "R")) for (p, role), q in NEXT_STATE.items() if role != "s"]
        options += [((p, q), (extra, "K")) for (p, role), q in NEXT_STATE.items() if role == sign.lower()]
    return joined(joined(INSERTIONS, _least(iter(options))), INSERTIONS)


@lru_cache(maxsize=1 << 14)
def _piece_cell(signs: str) -> Cell:
    if len(signs) == 1:
        return _turn_cell(signs)
    middle = len(signs) // 2
    return joined(_piece_cell(signs[:middle]), _piece_cell(signs[middle:]))


def cheapest_repair(signs: str) -> tuple[int, str]:
    """Cost and edits of the best repair of turns with these signs (see `_turn_cell`).

    The edits are K (keep), R (rerole), D (delete) and I (insert), in order.
    """
    cells = [_piece_cell(signs[k : k + PIECE]) for k in range(0, len(signs), PIECE)] or [INSERTIONS]
    while len(cells) > 1:
        pairs = [joined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(cells) - len(cells) % 2 :]
    return min(cells[0][0, state] for state in COMPLETE if (0, state) in cells[0])


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns dealt by conversation and sorted by turn (nulls first), ties by role and text."""
    return turns.repartition("conv_id").sortWithinPartitions(
        F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text_md5"
    )


def _normal(turns: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    role = F.coalesce(F.col("role").cast("string"), F.lit(" "))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"), F.md5(text).alias("text_md5"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation, from turns with conv_id, turn, role and text.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated (turns by their first fault),
    illegal (neighbours whose roles may not follow each other), cost and audit (the edits, see `cheapest_repair`).

    A turn is blank without a character other than ASCII white space, a duplicate if its role and text came earlier, and
    truncated if its last such character is none of `.!?`. Blank and duplicate turns are always deleted.
    A null role or text counts as one space. Turns without a number come first. Texts stay out of this
    step, so a long conversation takes a few bytes a turn.
    """

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns_of() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*[column.to_pylist() for column in batch.columns])

        done: list[dict] = []
        for conv_id, rows in groupby(turns_of(), key=lambda row: row[0]):
            faults = {"blank": 0, "duplicate": 0, "truncated": 0}
            signs, illegal, before = [], 0, None
            numbers, first, last = 0, None, None
            for _, turn, initial, end, repeated in rows:
                fault = "blank" if not end else "duplicate" if repeated else "truncated" if end not in ".!?" else None
                if fault:
                    faults[fault] += 1
                known = initial if initial in ("s", "u", "a") else "x"
                signs.append("-" if fault in ("blank", "duplicate") else known.upper() if fault else known)
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if turn is not None and turn != last:
                    numbers, first, last = numbers + 1, turn if first is None else first, turn
            cost, audit = cheapest_repair("".join(signs))
            gaps = last - first + 1 - numbers if numbers else 0
            done.append({"conv_id": conv_id, "gaps": gaps, **faults, "illegal": illegal, "cost": cost, "audit": audit})
            if len(done) == 1000:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema=schema)

    ship_code()
    longs = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in longs], ("audit", pa.string())])
    end = F.right(F.rtrim("text", F.lit(BLANK)), F.lit(1))
    marked = _normal(turns).select("conv_id", "turn", "role", "text_md5", end.alias("end"))
    same = Window.partitionBy("conv_id", "role", "text_md5").orderBy(F.col("turn").asc_nulls_first())
    marked = marked.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    ordered = marked.sortWithinPartitions(F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text_md5", "repeated")
    signs = ordered.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "end", "repeated")
    return signs.mapInArrow(plan, "conv_id long, " + ", ".join(f"{name} long" for name in longs) + ", audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of repaired conversations: conv_id, place (from 0), edit, role, text.

    `plans` is what `plan_repairs` found for the same turns. A conversation's rows stay side by
    side, in order. Tasks read them one after another and hold none back.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state = "", 0, 0, 0
        for batch in batches:
            out: list[dict] = []

            def add(conv_id: int, edit: str, role: str, text: str) -> None:
                nonlocal place, state
                out.append({"conv_id": conv_id, "place": place, "edit": edit, "role": role, "text": text})
                place, state = place + 1, NEXT_STATE[state, role[0]]

            for conv_id, role, text, plan in zip(*[column.to_pylist() for column in batch.columns]):
                if plan is not None:
                    audit, at, place, state = plan, 0, 0, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit == "K":
                        add(conv_id, edit, role, text)
                    elif edit == "R":
                        add(conv_id, edit, "assistant" if state == 2 else "user", text)
                while at < len(audit) and audit[at] == "I":
                    add(conv_id, "I", "assistant" if state == 2 else "user", "")
                    at += 1
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    ship_code()
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    leading = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"),
                           F.lit(None).cast("string").alias("text_md5"), F.col("audit").alias("plan"))  # nulls sort before every turn
    rows = _in_order(leading.unionByName(_normal(turns).withColumn("plan", F.lit(None).cast("string"))))
    return rows.select("conv_id", "role", "text", "plan").mapInArrow(repair, "conv_id long, place long, edit string, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines: conv_id, repaired_sha256.

    Rows must come as `repaired_turns` gives them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation = None, None
        for batch in batches:
            done: list[tuple] = []
            for conv_id, place, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if place == 0:
                    if current:
                        done.append((conversation, current.hexdigest()))
                    conversation, current = conv_id, hashlib.sha256()
                current.update(("\n" if place else "").encode() + f"{role}:{text}".encode())
            yield _digest_rows(done)
        if current:
            yield _digest_rows([(conversation, current.hexdigest())])

    ship_code()
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """`plan_repairs` with the digest of the repaired text, for every id in `conversations`.

    A conversation without turns needs no repair: its numbers are 0 and its text is empty.
    """
    plans = saved(plan_repairs(turns), "repair-plans")
    digests = conversation_digests(repaired_turns(turns, plans))
    found = plans.join(digests, plans.conv_id.eqNullSafe(digests.conv_id), "left").drop(digests.conv_id)
    ids = conversations.select(F.col("conv_id").cast("long").alias("_conversation")).distinct()
    joined_rows = ids.join(found, F.col("_conversation").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    numbers = [F.coalesce(F.col(name), F.lit(0).cast("long")).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined_rows.select(
        F.col("_conversation").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
