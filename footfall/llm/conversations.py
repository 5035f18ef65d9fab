"""Repair of conversations with missing, repeated, empty or mislabelled turns.

A repaired conversation is empty, or it is a user's turn answered by the assistant,
any number of times, with at most one system turn before all that. Rows can be kept
(no cost), given the role of the user or the assistant (2), deleted (3) or preceded by
a new empty turn (2); a turn that breaks off costs 1 unless it is deleted. Of all
cheapest repairs, the one whose letters (K, R, D, I) come first in the alphabet is taken.

What matters of a repair up to some row is only its last role: four states, with the
one before any turn. So the search meets in the middle (Hirschberg's method): a cost
vector over the states comes forward from the start and one backward from the end,
the best state between them is fixed, and each half is searched in the same way. No
table over all rows is kept. Two repairs with different states in the middle differ
before it, so a rank that goes along with the forward costs settles ties.

Rows are dealt to tasks by ranges of conversation and turn, so a conversation may lie
in several tasks. Each of its pieces is summed up as costs from state to state, and the
same search over these finds the states between the pieces; then every task repairs
its own pieces.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.graph import saved

_SPACE = " \t\n\x0b\x0c\r"
# The states: no turn yet, after the system's, after the user's, after the assistant's.
_START, _USER, _ASSISTANT = 0, 2, 3
_NEXT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
_FOLLOWS = {"su", "ua", "au"}
# New turns that complete a repair, by its last state.
_ENDING = ("", "II", "I", "")
# A state this much dearer than the best one never catches up: seven are enough to get from any state to any later one.
_HOPELESS = 30
# Cost and rank by state; None where a state cannot be reached.
Vector = tuple[tuple[int, int] | None, ...]


class Moves:
    """Cheapest ways from every state before some rows to every state after them: cost, and rank among those with one start."""

    def __init__(self, table: list[Vector]) -> None:
        self.table = table


class RowMoves(Moves):
    """The moves over one row, with their letters."""

    def __init__(self, initial: str, breaks_off: bool) -> None:
        self.letters: list[dict[int, str]] = []
        table = []
        for state in range(4):
            best, at = {state: (3, "D")}, state
            for new in range(3):
                for letter, role, cost in (("K", initial, 0), ("R", "u", 2), ("R", "a", 2)):
                    after = _NEXT[role][at] if role in _NEXT else None
                    if after is not None:
                        way = (2 * new + cost + breaks_off, "I" * new + letter)
                        best[after] = min(way, best.get(after, way))
                at = _ASSISTANT if at == _USER else _USER
            order = sorted(letters for _, letters in best.values())
            table.append(tuple((best[k][0], order.index(best[k][1])) if k in best else None for k in range(4)))
            self.letters.append({k: letters for k, (_, letters) in best.items()})
        super().__init__(table)


ROWS = {(initial, breaks_off): RowMoves(initial, breaks_off) for initial in ("s", "u", "a", "") for breaks_off in (False, True)}


def only(state: int) -> Vector:
    return tuple((0, 0) if k == state else None for k in range(4))


@functools.lru_cache(1 << 16)
def forward(vector: Vector, moves: Moves) -> tuple[Vector, int]:
    """The vector after some rows, less its smallest cost, and that cost."""
    found: dict[int, tuple[int, int, int]] = {}
    for state, reached in enumerate(vector):
        for after, step in enumerate(moves.table[state]) if reached else ():
            if step:
                way = (reached[0] + step[0], reached[1], step[1])
                found[after] = min(way, found.get(after, way))
    least, order = min(way[0] for way in found.values()), sorted(way[1:] for way in found.values())
    return tuple((min(found[k][0] - least, _HOPELESS), order.index(found[k][1:])) if k in found else None for k in range(4)), least


@functools.lru_cache(1 << 16)
def backward(vector: Vector, moves: Moves) -> Vector:
    """Costs to the end from every state before some rows, given those after them; both up to a constant."""
    costs = [min((step[0] + left[0] for step, left in zip(moves.table[k], vector) if step and left), default=None) for k in range(4)]
    least = min(cost for cost in costs if cost is not None)
    return tuple(None if cost is None else (min(cost - least, _HOPELESS), 0) for cost in costs)


def _best(vector: Vector, after: Callable[[int], int | None]) -> int:
    """The state with the least cost in all; of several, the one whose letters so far come first."""
    ways = [(reached[0] + after(k), reached[1], k) for k, reached in enumerate(vector) if reached and after(k) is not None]
    return min(ways)[2]


def last_state(moves: list[Moves], first: int = _START) -> int:
    vector = only(first)
    for step in moves:
        vector, _ = forward(vector, step)
    return _best(vector, lambda k: 2 * len(_ENDING[k]))


def states_between(moves: list[Moves], first: int, last: int) -> list[int]:
    """The states of the best repair before, between and after all rows, given the first and the last."""
    states = [first] * len(moves) + [last]

    def search(low: int, high: int) -> None:
        if high - low < 2:
            return
        middle = (low + high) // 2
        reached, left = only(states[low]), only(states[high])
        for i in range(low, middle):
            reached, _ = forward(reached, moves[i])
        for i in range(high - 1, middle - 1, -1):
            left = backward(left, moves[i])
        states[middle] = _best(reached, lambda k: left[k] and left[k][0])
        search(low, middle)
        search(middle, high)

    search(0, len(moves))
    return states


def summed_up(moves: list[Moves]) -> list[list[int]]:
    """The moves over many rows, as one list of costs and ranks by first state; -1 where there is no way."""
    table = []
    for state in range(4):
        vector, total = only(state), 0
        for step in moves:
            vector, more = forward(vector, step)
            total += more
        table.append([x for reached in vector for x in ((reached[0] + total, reached[1]) if reached else (-1, -1))])
    return table


def _moves(rows: list[dict]) -> list[Moves]:
    """Moves over the rows that need not be deleted; the others change no state and are settled."""
    return [ROWS[r["initial"] if r["initial"] in _NEXT else "", r["fault"] == "truncated"] for r in rows if r["fault"] not in ("blank", "duplicate")]


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return ((key, list(group)) for key, group in groupby(rows, lambda r: (r["part"], r["conv"])))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last conversation of a part, which may go on in others."""
    kind, ends = None, []

    def seen() -> Iterator[pa.RecordBatch]:
        nonlocal kind
        for batch in batches:
            kind = batch.schema.field("conv").type
            yield batch

    for (part, conv), rows in _by_conversation(seen()):
        ends[1:] = [(part, conv, rows)]
    if ends:
        parts, convs, groups = zip(*ends)
        tables = [[x for line in summed_up(_moves(rows)) for x in line] for rows in groups]
        arrays = [pa.array(parts, pa.int32()), pa.array(convs, kind), pa.array(tables, pa.list_(pa.int64())), pa.array([rows[-1]["initial"] for rows in groups])]
        yield pa.RecordBatch.from_arrays(arrays, ["part", "conv", "moves", "initial"])


def _joints(pieces: list) -> dict[tuple, tuple[int, int, str, bool]]:
    """For each piece of a conversation in several parts: its first and last state, the role before it, and whether it is the last."""
    found = {}
    ordered = sorted(pieces, key=lambda p: (str(p["conv"]), p["part"]))
    for _, group in groupby(ordered, lambda p: p["conv"]):
        own = list(group)
        if len(own) > 1:
            moves = [Moves([tuple((c, r) if c >= 0 else None for c, r in zip(p["moves"][k : k + 8 : 2], p["moves"][k + 1 : k + 8 : 2])) for k in range(0, 32, 8)]) for p in own]
            states = states_between(moves, _START, last_state(moves))
            for i, piece in enumerate(own):
                found[piece["part"], piece["conv"]] = states[i], states[i + 1], own[i - 1]["initial"] if i else None, i == len(own) - 1
    return found


def _edits(rows: list[dict], joint: tuple[int, int, str | None, bool] | None) -> Iterator[tuple]:
    """Edit, times, turn, role, text, fault, illegal neighbours and cost of every step of a piece's repair."""
    moves = _moves(rows)
    first, last, before, ends = joint or (_START, last_state(moves), None, True)
    states, at = states_between(moves, first, last), 0
    state = first

    def new(letters: str) -> Iterator[tuple]:
        nonlocal state
        for _ in letters:
            state = _ASSISTANT if state == _USER else _USER
            yield "I", 1, None, "assistant" if state == _ASSISTANT else "user", "", None, 0, 2

    for row in rows:
        fault, more = row["fault"], row["copies"] - 1
        illegal = int(before is not None and before + row["initial"] not in _FOLLOWS)
        before = row["initial"]
        if fault in ("blank", "duplicate"):
            letter, cost = "D", 3
        else:
            letters = moves[at].letters[state][states[at + 1]]
            yield from new(letters[:-1])
            at, letter = at + 1, letters[-1]
            state = states[at]
            cost = {"K": 0, "R": 2, "D": 3}[letter] + (fault == "truncated" and letter != "D")
        role = {"K": row["role"], "R": "assistant" if state == _ASSISTANT else "user", "D": None}[letter]
        yield letter, 1, row["turn"], role, None if letter == "D" else row["text"], fault, illegal, cost
        if more:
            yield "D", more, row["turn"], None, None, "blank" if fault == "blank" else "duplicate", more, 3 * more
    if ends:
        yield from new(_ENDING[state])


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per step of each conversation's repair.

    Columns: ``conv_col``; ``part`` and ``step``, which give the order; ``edit`` (K keep,
    R new role, D delete, I insert); ``times``, more than 1 only for a run of deleted
    copies; ``turn``, the row's own (null if inserted); ``role`` and ``text`` after the
    repair (null if deleted); ``fault``; ``illegal``, how many of these rows may not
    follow the row before them by role; and ``cost``.

    Rows are taken by turn, nulls first, then by role and text. A row's fault is
    ``blank`` (no text but white space), ``duplicate`` (role and text came before) or
    ``truncated`` (no full stop, question or exclamation mark at the end); blank rows and
    duplicates are always deleted. Null roles and texts count as empty. Rows without a
    conversation form one together. Other columns are not looked at. An empty table gives
    an empty result.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))]
    )
    conv_type, turn_type = (rows.schema[c].dataType.simpleString() for c in ("conv", "turn"))
    # Copies become one row with a number, so that many of them are no burden for a task.
    distinct = rows.groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("node", F.md5("text"))
    first = F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("first")
    again = distinct.groupBy(F.col("conv").alias("c"), F.col("role").alias("r"), F.col("node").alias("n")).agg(first, F.count("*").alias("turns")).where("turns > 1")
    joined = distinct.join(again, F.col("conv").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("node") == F.col("n")), "left")
    written = F.rtrim("text", F.lit(_SPACE))
    fault = (
        F.when(written == "", "blank")
        .when(F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn")), "duplicate")
        .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    marked = joined.select("conv", "turn", "role", "text", "copies", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    # The beginning of a text is enough to deal rows out, and keeps the sample of keys small.
    dealt = marked.repartitionByRange("conv", "turn", "role", F.left("text", F.lit(64))).sortWithinPartitions("conv", "turn", "role", "text")
    dealt = saved(dealt.withColumn("part", F.spark_partition_id()))
    # Two rows per part at most.
    pieces = dealt.drop("text", "role").mapInArrow(_pieces, f"part int, conv {conv_type}, moves array<bigint>, initial string").collect()
    joints = _joints(pieces)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: list[pa.DataType] = []

        def seen() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kinds[:] = [batch.schema.field(c).type for c in ("conv", "turn")]
                yield batch

        def made(out: list[tuple]) -> pa.RecordBatch:
            types = [kinds[0], pa.int32(), pa.int64(), pa.string(), pa.int64(), kinds[1], pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), types)], names)

        out, size = [], 0
        for (part, conv), group in _by_conversation(seen()):
            for step, edit in enumerate(_edits(group, joints.get((part, conv)))):
                out.append((conv, part, step, *edit))
                size += 100 + len(edit[4] or "")
                if size > 1 << 22:
                    yield made(out)
                    out, size = [], 0
        if out:
            yield made(out)

    names = [conv_col, "part", "step", "edit", "times", "turn", "role", "text", "fault", "illegal", "cost"]
    schema = f"`{conv_col}` {conv_type}, part int, step bigint, edit string, times bigint, turn {turn_type}, role string, text string, fault string, illegal bigint, cost bigint"
    return dealt.mapInArrow(repaired, schema)


_REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def sum_up_repairs(edits: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair_conversations``: what was wrong, what the repair cost, its letters and a digest.

    ``gaps`` counts the turn numbers missing between the first and the last. The digest
    is SHA-256 over the repaired turns as ``role:text`` lines. It can only be taken in
    order, so one task reads all turns of a conversation, but it holds one at a time.
    """
    kind = edits.schema[conv_col].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types: list[pa.DataType] = []

        def rows() -> Iterator[dict]:
            for batch in batches:
                types[:] = [batch.schema.field(conv_col).type]
                yield from batch.to_pylist()

        def one(conv: object, steps: Iterator[dict]) -> dict:
            counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            digest, audit, lines, illegal, cost, turns, low, high = hashlib.sha256(), [], 0, 0, 0, 0, None, None
            for s in steps:
                audit.append(s["edit"] * s["times"])
                illegal, cost = illegal + s["illegal"], cost + s["cost"]
                if s["fault"]:
                    counts[s["fault"]] += s["times"]
                if s["turn"] is not None and s["turn"] != high:
                    low, high, turns = s["turn"] if low is None else low, s["turn"], turns + 1
                if s["edit"] != "D":
                    digest.update(("\n" * (lines > 0) + s["role"] + ":" + s["text"]).encode("utf-8", "surrogatepass"))
                    lines += 1
            gaps = high - low + 1 - turns if turns else 0
            return {conv_col: conv, "gaps": gaps, **counts, "illegal": illegal, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

        out = []
        for conv, steps in groupby(rows(), lambda r: r[conv_col]):
            out.append(one(conv, steps))
            if len(out) == 4096:
                yield _table(out, types[0])
                out = []
        if out:
            yield _table(out, types[0])

    def _table(out: list[dict], conv_type: pa.DataType) -> pa.RecordBatch:
        fields = [(conv_col, conv_type), *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()), ("repaired_sha256", pa.string())]
        return pa.RecordBatch.from_pylist(out, pa.schema(fields))

    together = edits.repartition(conv_col).sortWithinPartitions(conv_col, "part", "step")
    return together.mapInArrow(report, f"`{conv_col}` {kind}, {_REPORT}")
