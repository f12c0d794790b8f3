"""Repairs the turns of conversations at the least cost.

A repaired conversation has an optional system turn and then pairs of a user's
and an assistant's turn. Turns may be kept, given another role, deleted or
inserted. Blank and repeated turns must be deleted.

What a turn can do to a conversation is a min-plus matrix from the roles before
it to those after it. Frequent neighbours are replaced by Re-Pair rules, and the
matrix of each rule is the product of its two sides: worked out once, from the
bottom up, for all conversations that contain it. A matrix holds no texts of edits
but the state between both sides and the order of its edits; like a rope, the
edits of a rule are spelled out only where they are chosen.

Rows are range-partitioned by conversation and turn. Most conversations lie whole
in one task. Others are cut into pieces, which tasks turn into matrices; their
product gives the states at the cuts, and then each piece is repaired by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import arrow_schema, stored
from tessera.llm.token_files import END, FIRST_RULE, compress

SPACE = " \t\n\v\f\r"
PIECE_ROWS, PIECE_CHARS = 4096, 1 << 20
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1

EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
"""The last role of the repaired turns so far."""
FOLLOWS = {(EMPTY, "s"): SYSTEM, **{(state, "u"): USER for state in (EMPTY, SYSTEM, ASSISTANT)}, (USER, "a"): ASSISTANT}
CLOSING = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
"""What completes the last pair."""

Matrix = dict[tuple[int, int], tuple[int, int, int]]
"""From state and to state: cost, place in the order of the edits from one state, and the state between both sides."""


def next_role(state: int) -> str:
    """The role that a new or changed turn gets."""
    return "assistant" if state == USER else "user"


def edits_of(initial: str, truncated: bool, delete: bool) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits, with turns inserted before it, that take one turn from state to state."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for start in STATES:
        state, inserted = start, ""
        for _ in STATES:
            steps = [("D", state)]
            if not delete:
                steps += [(edit, FOLLOWS[state, role]) for edit, role in (("K", initial), ("R", next_role(state)[0])) if (state, role) in FOLLOWS]
            for edit, to in steps:
                cost = COSTS["I"] * len(inserted) + COSTS[edit] + TRUNCATED_COST * (truncated and edit != "D")
                found[start, to] = min(found.get((start, to), (cost, inserted + edit)), (cost, inserted + edit))
            state, inserted = FOLLOWS[state, next_role(state)[0]], inserted + "I"
    return found


# Kinds of turns, numbered after the end id of the grammar: one for all that must go, and by initial and end for the others.
MUST_GO = END + 1
KINDS = {(initial, truncated): MUST_GO + 1 + i for i, (initial, truncated) in enumerate((a, b) for a in "sua-" for b in (False, True))}
EDITS = {MUST_GO: edits_of("-", False, True), **{kind: edits_of(*key, False) for key, kind in KINDS.items()}}


def ordered(best: dict[tuple[int, int], tuple]) -> Matrix:
    """Costs with the order of what follows them; ``best`` ends with the state between."""
    places = {key: place for start in STATES for place, key in enumerate(sorted((key for key in best if key[0] == start), key=lambda key: best[key][1:-1]))}
    return {key: (value[0], places[key], value[-1]) for key, value in best.items()}


TURNS = {kind: ordered({key: (cost, edits, key[0]) for key, (cost, edits) in found.items()}) for kind, found in EDITS.items()}


def product(left: Matrix, right: Matrix) -> Matrix:
    """The min-plus product; of equal costs, the edits first in ASCII order win.

    Edits from one state to different ones differ before either ends, as each
    ends with the edit of a turn. So the left side alone decides between states.
    """
    best: dict[tuple[int, int], tuple] = {}
    for (start, between), (cost, place, _) in left.items():
        for end in STATES:
            if (between, end) in right:
                more, later, _ = right[between, end]
                way = (cost + more, place, later, between)
                if (start, end) not in best or way < best[start, end]:
                    best[start, end] = way
    return ordered(best)


def states_between(matrices: Iterable[Matrix], enter: int, leave: int | None) -> list[int]:
    """The states before, between and after ``matrices`` on the cheapest way; without ``leave`` to a complete conversation."""
    steps = [{(enter, enter): (0, 0, enter)}]
    for matrix in matrices:
        steps.append(product(steps[-1], matrix))
    if leave is None:
        leave = min((cost + COSTS["I"] * len(CLOSING[end]), place, end) for (_, end), (cost, place, _) in steps[-1].items())[-1]
    states = [leave]
    for step in reversed(steps[1:]):
        states.append(step[enter, states[-1]][2])
    return states[::-1]


class Grammar:
    """Re-Pair rules of many sequences of turns, and their matrices."""

    def __init__(self, sequences: Iterable[bytes]):
        distinct = list(dict.fromkeys(sequences))
        joined = np.frombuffer(b"".join(sequence + bytes([END]) for sequence in distinct), np.uint8)
        symbols, rules = compress(joined)
        self.sides = {FIRST_RULE + i: (pair >> 32, pair & 0xFFFFFFFF) for i, pair in enumerate(rules.tolist())}
        self.matrices = dict(TURNS)
        for rule, (left, right) in self.sides.items():
            self.matrices[rule] = product(self.matrices[left], self.matrices[right])
        parts = np.split(symbols, np.flatnonzero(symbols == END) + 1)
        self.symbols = {sequence: part[:-1].tolist() for sequence, part in zip(distinct, parts)}
        self.known: dict[tuple, str] = {}

    def matrix(self, sequence: bytes) -> Matrix:
        return reduce(product, [self.matrices[symbol] for symbol in self.symbols[sequence]])

    def spell(self, symbol: int, start: int, end: int) -> str:
        """The edits that a symbol stands for between two states."""
        if symbol not in self.sides:
            return EDITS[symbol][start, end][1]
        between = self.matrices[symbol][start, end][2]
        left, right = self.sides[symbol]
        return self.spell(left, start, between) + self.spell(right, between, end)

    def edits(self, sequence: bytes, enter: int, leave: int | None) -> str:
        """The cheapest edits of a sequence; without ``leave`` with those that complete the conversation."""
        key = sequence, enter, leave
        if key not in self.known:
            symbols = self.symbols[sequence]
            states = states_between([self.matrices[symbol] for symbol in symbols], enter, leave)
            spelled = "".join(map(self.spell, symbols, states, states[1:]))
            self.known[key] = spelled + (CLOSING[states[-1]] if leave is None else "")
        return self.known[key]


def _kind(df: DataFrame) -> str:
    return df.schema["conv_id"].dataType.simpleString()


def cut_pieces(turns: DataFrame) -> DataFrame:
    """Turns in order, as lists of bounded size: ``whole`` ones hold all turns of their conversation."""
    columns = f"conv_id {_kind(turns)}, part int, piece int, whole boolean, turns array<long>, roles array<string>, texts array<string>"
    schema = arrow_schema(columns)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, piece = TaskContext.get().partitionId(), 0
        done, rows, size, alone = [], [], 0, False  # a conversation may have begun in the task before

        def taken(whole: bool) -> dict:
            return dict(zip(schema.names, (rows[0][0], part, piece, whole, *map(list, list(zip(*rows))[1:]))))

        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text"))):
                other = bool(rows) and rows[-1][0] != row[0]
                if other or len(rows) == PIECE_ROWS or size >= PIECE_CHARS:
                    done.append(taken(other and alone))
                    rows, size, piece, alone = [], 0, piece + 1, other
                rows.append(row)
                size += len(row[3])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if rows:
            yield pa.RecordBatch.from_pylist([taken(False)], schema)

    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    ordered_rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text")).withColumn("content", F.xxhash64("text"))
    order = ["conv_id", "turn", "role", "content"]
    return stored(ordered_rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(collect, columns), "turns")


def faults_of(roles: list[str], texts: list[str], first: set[int] | None) -> list[str]:
    """The first fault of each turn, or an empty text; ``first`` has the turns that repeat none (default: none before in the lists)."""
    seen, faults = set(), []
    for i, turn in enumerate(zip(roles, texts)):
        end = turn[1].rstrip(SPACE)[-1:]
        repeated = turn in seen if first is None else i not in first
        faults.append("blank" if not end else "duplicate" if repeated else "" if end in ".!?" else "truncated")
        seen.add(turn)
    return faults


def sequence_of(roles: list[str], faults: list[str]) -> bytes:
    return bytes(MUST_GO if fault in ("blank", "duplicate") else KINDS[role[:1] if role[:1] in ("s", "u", "a") else "-", fault == "truncated"]
                 for role, fault in zip(roles, faults))


def apply_edits(edits: str, state: int, roles: list[str], texts: list[str]) -> tuple[list[str], list[str]]:
    """Roles and texts of the repaired turns."""
    out, at = ([], []), 0
    for edit in edits:
        if edit != "D":
            role = roles[at] if edit == "K" else next_role(state)
            out[0].append(role)
            out[1].append("" if edit == "I" else texts[at])
            state = FOLLOWS[state, role[0]]
        at += edit != "I"
    return out


_FIGURES = ["blank", "duplicate", "truncated", "illegal", "cost"]
_REPAIRED = ("part int, piece int, first_turn long, last_turn long, n_turns long, first_role string, last_role string, "
             + ", ".join(f"{name} long" for name in _FIGURES) + ", audit string, roles array<string>, texts array<string>")


def legal(before: str, after: str) -> bool:
    """Whether one role may follow another."""
    return before[:1] + after[:1] in ("su", "ua", "au")


def repair_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces with their turns repaired, and figures of what was wrong; cut ones have ``first``, ``enter``, ``leave`` and ``last``."""
    columns = f"conv_id {_kind(pieces)}, {_REPAIRED}"
    schema, cut = arrow_schema(columns), "enter" in pieces.columns

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            faults = [faults_of(row["roles"], row["texts"], set(row["first"]) if cut else None) for row in rows]
            sequences = [sequence_of(row["roles"], found) for row, found in zip(rows, faults)]
            grammar, out = Grammar(sequences), []
            for row, found, sequence in zip(rows, faults, sequences):
                enter, leave = (row["enter"], None if row["last"] else row["leave"]) if cut else (EMPTY, None)
                audit, roles = grammar.edits(sequence, enter, leave), row["roles"]
                turns = [turn for turn in row["turns"] if turn is not None]
                left = [fault for fault, edit in zip(found, audit.replace("I", "")) if edit != "D"]
                new_roles, new_texts = apply_edits(audit, enter, roles, row["texts"])
                out.append({"conv_id": row["conv_id"], "part": row["part"], "piece": row["piece"], "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None,
                            "n_turns": len(set(turns)), "first_role": roles[0], "last_role": roles[-1],
                            **{name: found.count(name) for name in ("blank", "duplicate", "truncated")},
                            "illegal": sum(not legal(*pair) for pair in zip(roles, roles[1:])),
                            "cost": sum(COSTS[edit] for edit in audit) + TRUNCATED_COST * left.count("truncated"), "audit": audit, "roles": new_roles, "texts": new_texts})
            yield pa.RecordBatch.from_pylist(out, schema)

    return pieces.mapInArrow(repair, columns)


def states_at_cuts(pieces: DataFrame) -> DataFrame:
    """For cut conversations: the state at which each piece's repair has to ``enter`` and ``leave``, and whether it is the ``last``."""

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            sequences = [sequence_of(row["roles"], faults_of(row["roles"], row["texts"], set(row["first"]))) for row in rows]
            grammar = Grammar(sequences)
            yield pa.RecordBatch.from_pylist(
                [{**row, "matrix": [[*key, *value[:2]] for key, value in grammar.matrix(sequence).items()]} for row, sequence in zip(rows, sequences)],
                given)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, pieces in groupby(rows, key=lambda row: row["conv_id"]):
            places, found = [], []
            for row in pieces:
                places.append((row["part"], row["piece"]))
                found.append({(start, end): (cost, place, start) for start, end, cost, place in row["matrix"]})
            states = states_between(found, EMPTY, None)
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "piece": piece, "enter": enter, "leave": leave, "last": i == len(places) - 1}
                 for i, ((part, piece), enter, leave) in enumerate(zip(places, states, states[1:]))], wanted)

    columns, states = f"conv_id {_kind(pieces)}, part int, piece int, matrix array<array<long>>", "part int, piece int, enter int, leave int, last boolean"
    given, wanted = arrow_schema(columns), arrow_schema(states)
    return (pieces.mapInArrow(matrices, columns).repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
            .mapInArrow(combine, states))


def mark_first(pieces: DataFrame) -> DataFrame:
    """Pieces with ``first``, the places of turns whose role and text don't occur earlier in the conversation."""
    turn = F.transform(F.arrays_zip("roles", "texts"), lambda turn: F.sha2(F.concat_ws(":", turn["roles"], turn["texts"]), 256))
    turns = pieces.select("conv_id", "part", "piece", F.posexplode(turn).alias("at", "content"))
    first = turns.groupBy("conv_id", "content").agg(F.min(F.struct("part", "piece", "at")).alias("first")).select("first.*")
    return pieces.join(first.groupBy("part", "piece").agg(F.collect_list("at").alias("first")), ["part", "piece"], "left").withColumn(
        "first", F.coalesce("first", F.array().cast("array<int>")))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired ``roles`` and ``texts`` of conversations (``conv_id``, ``turn``, ``role``, ``text``), with their edits and figures.

    The first table has whole conversations, one row each. The second has the
    pieces of those that were cut, in order of ``part`` and ``piece``. Turns are
    taken by ``turn``, missing ones first, and equal ones by role and text.
    A missing role or text counts as empty; rows without an id are one conversation.
    """
    pieces = cut_pieces(turns)
    cut = stored(mark_first(pieces.where("not whole")), "cut-conversations")
    return repair_pieces(pieces.where("whole")), repair_pieces(cut.join(states_at_cuts(cut), ["part", "piece"]))


def conversation_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turns, faults, the cost and initials of the edits and a digest of the repaired turns."""
    figures = ["gaps", *_FIGURES]
    columns = f"conv_id {_kind(turns)}, {', '.join(f'{name} long' for name in figures)}, audit string, repaired_sha256 string"
    schema = arrow_schema(columns)

    def summary(conv_id, pieces: Iterable[dict]) -> dict:
        total, audit, digest = dict.fromkeys(figures, 0), [], hashlib.sha256()
        role = first_turn = last_turn = None
        separator = ""
        for piece in pieces:
            for name in _FIGURES:
                total[name] += piece[name]
            total["illegal"] += role is not None and not legal(role, piece["first_role"])
            role = piece["last_role"]
            if piece["n_turns"]:  # a turn on both sides of a cut is one
                total["gaps"] -= piece["n_turns"] - (last_turn == piece["first_turn"])
                first_turn, last_turn = piece["first_turn"] if last_turn is None else first_turn, piece["last_turn"]
            for turn in zip(piece["roles"], piece["texts"]):
                digest.update(f"{separator}{turn[0]}:{turn[1]}".encode())
                separator = "\n"
            audit.append(piece["audit"])
        total["gaps"] += 0 if last_turn is None else last_turn - first_turn + 1
        return {"conv_id": conv_id, **total, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())  # of a cut conversation, few pieces at a time
        found = (summary(*group) for group in groupby(rows, key=lambda row: row["conv_id"]))
        while done := list(islice(found, 1000)):
            yield pa.RecordBatch.from_pylist(done, schema)

    whole, cut = repair_conversations(turns)
    in_order = cut.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
    return whole.mapInArrow(summarise, columns).unionByName(in_order.mapInArrow(summarise, columns))
