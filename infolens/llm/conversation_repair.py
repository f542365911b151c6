"""Repairing damaged conversations by the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn.
The table has columns ``conv_id, turn, role, text``; more are ignored. A null role or text counts
as one space. Turns without a number come first, and turns of one number are ordered by role,
then text. Rows without a ``conv_id`` are one conversation.

Both steps read each conversation as a stream of sorted rows. Memory per turn is a letter and a
digest; texts are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from infolens.session import checkpoint_root

# Where a conversation stands: at its start, after the system turn, after a user's, after an
# assistant's. For each, what may follow and where it leads; the last one named is what is missing.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ROLES = {"u": "user", "a": "assistant"}
# Cost of the turns that are still missing when the rows end there.
TO_FINISH = (0, 6, 3, 0)

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
# A turn is one letter: "-" if it must go, else its role's initial ("x" for unknown ones), in upper
# case if its text is truncated.
MUST_GO = "-"

# The search takes time that grows faster than its number of turns, so it works on so many at once.
BLOCK_TURNS = 10
BATCH_ROWS = 512
# Conversations of the same letters have the same repair; a task remembers this many.
KNOWN_PLANS = 1 << 16


def _steps(turn: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits at a turn in ASCII order: name, cost, turns passed, next state."""
    missing, after = list(FOLLOWS[state].items())[-1]
    steps = [("D", DELETE_COST, 1, state), ("I", INSERT_COST, 0, after)]
    if turn != MUST_GO:
        extra = TRUNCATED_COST if turn.isupper() else 0
        if turn.lower() in FOLLOWS[state]:
            steps.append(("K", extra, 1, FOLLOWS[state][turn.lower()]))
        if turn.lower() != missing:
            steps.append(("R", REROLE_COST + extra, 1, after))
    return steps


STEPS = {(turn, state): _steps(turn, state) for turn in "-suaxSUAX" for state in range(4)}
# The least that a turn costs wherever it stands.
LEAST = {turn: min(cost for state in range(4) for _, cost, passed, _ in STEPS[turn, state] if passed)
         for turn in "-suaxSUAX"}


def search(turns: str, start: int, to_finish: tuple[int, ...]) -> tuple[int, str, int]:
    """Cheapest edits of some turns from a state: ``(cost, edits, end state)``, ties ASCII-least.

    Iterative-deepening A*: a depth-first search in ASCII order, under a bound on the cost that
    rises to the least total seen beyond it. ``to_finish`` is what follows from each end state.
    """
    least = [min(to_finish)]
    for turn in reversed(turns):
        least.append(least[-1] + LEAST[turn])
    least.reverse()

    def visit(at: int, state: int, left: int) -> tuple[str, int] | None:
        nonlocal beyond
        needed = least[at] if at < len(turns) else to_finish[state]
        if needed > left:
            beyond = min(beyond, needed - left)
            return None
        if at == len(turns):
            return "", state
        if failed.get((at, state), -1) >= left:
            return None
        for edit, cost, passed, after in STEPS[turns[at], state]:
            if found := visit(at + passed, after, left - cost):
                return edit + found[0], found[1]
        failed[at, state] = left
        return None

    bound = least[0]
    while True:
        failed: dict[tuple[int, int], int] = {}  # the most that was left where no path was found
        beyond = 1 << 60
        if found := visit(0, start, bound):
            return bound, *found
        bound += beyond


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits that repair a conversation.

    Long ones are searched in blocks from the end, each block from all four states, with the cost of
    the blocks behind it. This gives the same edits as one search: no block's edits begin
    another's, so the first block in which two repairs differ decides between them.
    """
    blocks = [turns[i:i + BLOCK_TURNS] for i in range(0, len(turns), BLOCK_TURNS)]
    to_finish, found = TO_FINISH, []
    for k in reversed(range(len(blocks))):
        found.append([search(blocks[k], s, to_finish) if s == 0 or k else None for s in range(4)])
        if k:
            to_finish = tuple(cost for cost, _, _ in found[-1])
    state, edits = 0, []
    for block in reversed(found):
        edits.append(block[state][1])
        state = block[state][2]
    cost = found[-1][0][0] if found else 0
    return cost, "".join(edits) + "I" * (TO_FINISH[state] // INSERT_COST)


def _stream(df: DataFrame, schema: str, per_group: Callable[[tuple, Iterator[tuple]], Iterable[tuple]]) -> DataFrame:
    """Apply a function to each run of rows with the same first column, without gathering them."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*[c.to_pylist() for c in b.columns]))
        out = (r for key, group in groupby(rows, itemgetter(0)) for r in per_group(key, group))
        while some := list(islice(out, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*some), fields.types)], schema=fields)

    return df.mapInArrow(run, schema)


def _texts(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    ``gaps`` counts numbers missing between the first and last turn. Of the other faults a turn
    counts for the first only: ``blank`` (no text), ``duplicate`` (role and text seen earlier),
    ``truncated`` (the text does not end in ``.``, ``!`` or ``?``). ``illegal`` counts neighbours whose
    roles may not follow each other. ``audit`` has a letter per edit: K keeps a turn, R changes its
    role, D deletes it, I inserts one without text. Blank and duplicate turns are deleted.
    """
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    key = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    sorted_turns = _texts(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = sorted_turns.select("conv_id", "turn", F.left("role", F.lit(1)), last, key)

    known: dict[str, tuple[int, str]] = {}

    def plan(conv_id: object, group: Iterator[tuple]) -> Iterator[tuple]:
        letters, seen, numbers = [], set(), []
        counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        illegal, distinct, before = 0, 0, None
        for _, turn, initial, last, digest in group:
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None:
                distinct += not numbers or numbers[-1] != turn
                numbers = [numbers[0] if numbers else turn, turn]
            fault = ("blank" if not last else "duplicate" if digest in seen
                     else "truncated" if last not in ".!?" else None)
            seen.add(digest)
            letter = initial if initial in ("s", "u", "a") else "x"
            if fault:
                counts[fault] += 1
                letter = letter.upper() if fault == "truncated" else MUST_GO
            letters.append(letter)
        turns = "".join(letters)
        if turns not in known:
            if len(known) >= KNOWN_PLANS:
                known.clear()
            known[turns] = cheapest_edits(turns)
        cost, audit = known[turns]
        gaps = numbers[-1] - numbers[0] + 1 - distinct if numbers else 0
        yield conv_id, gaps, *counts.values(), illegal, cost, audit

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _stream(rows, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long,"
                         " illegal long, cost long, audit string", plan)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns ``conv_id, edit, role, text`` that remain after the edits of :func:`plan_repairs`.

    All turns of a conversation are in one partition, in order. Each conversation's plan is sorted
    in front of its turns, so no join copies it to every turn.
    """
    plan = plans.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"),
                        F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = _texts(turns).select("conv_id", F.lit(1).alias("part"), "turn", "role", "text")
    both = plan.unionByName(rows).repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "turn", "role", "text")

    def apply(conv_id: object, group: Iterator[tuple]) -> Iterator[tuple]:
        state = 0
        for edit in next(group)[-1]:
            role, text = (None, "") if edit == "I" else next(group)[-2:]
            if edit == "D":
                continue
            initial = role[0] if edit == "K" else list(FOLLOWS[state])[-1]
            state = FOLLOWS[state][initial]
            yield conv_id, edit, role if edit == "K" else ROLES[initial], text

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _stream(both, f"conv_id {kind}, edit string, role string, text string", apply)


def repair_summary(turns: DataFrame) -> DataFrame:
    """The plan of each conversation, with ``repaired_sha256`` of its repaired lines ``role:text``."""
    checkpoint_root(turns.sparkSession)
    plans = plan_repairs(turns).checkpoint()

    def digest(conv_id: object, group: Iterator[tuple]) -> Iterator[tuple]:
        total = hashlib.sha256()
        for k, (_, _, role, text) in enumerate(group):
            total.update((f"\n{role}:{text}" if k else f"{role}:{text}").encode())
        yield conv_id, total.hexdigest()

    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = _stream(repaired_turns(turns, plans), f"id {kind}, repaired_sha256 string", digest)
    return (plans.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
            .fillna(hashlib.sha256().hexdigest(), "repaired_sha256"))
