"""Repairs the turns of conversations at the least cost, by branch and bound.

A repaired conversation starts with an optional system turn, followed by pairs of a user
and an assistant turn, or is empty. Each turn is kept, given to the user or the assistant,
or deleted, and empty turns can be inserted. Of the cheapest repairs, the one whose edits
come first in alphabetical order counts.

The search goes depth first over an explicit stack, the most promising branch first. It
leaves a branch when its cost and the lower bound of the turns still to come exceed the
best repair so far, or when it has been at the same turn and role before with a better
beginning. The bounds leave out only the order among equally cheap repairs, so that long
conversations need few branches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.text import slices

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# What may follow each role in a repaired conversation; "" is its start. The last one can
# also be inserted or given to a turn.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
# Where it may end.
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}

RESULT = (
    "conv_id long, missing_turns long, blank long, duplicate long, truncated long, illegal_pairs long, cost long, edits string, "
    "repaired array<struct<role: string, text: string>>, repaired_sha256 string"
)

# The last character that is no ASCII white space.
_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


class Turn(NamedTuple):
    role: str
    text: str


def faults(turns: list[Turn]) -> list[int]:
    """The first fault of each turn: no text, a repeat of an earlier turn, no end of a sentence."""
    found, seen = [], set()
    for turn in turns:
        last = _LAST.search(turn.text)
        if last is None:
            found.append(BLANK)
        elif turn in seen:
            found.append(DUPLICATE)
        else:
            found.append(SOUND if last[1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return found


def _steps(role: str, fault: int, last: str) -> Iterator[tuple[str, str, int]]:
    """What can be done with a turn after the role ``last``: (edit, role that then is last, cost)."""
    yield DELETE, last, DELETE_COST
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if role in FOLLOWERS[last]:
            yield KEEP, role, extra
        yield REROLE, FOLLOWERS[last][-1], extra + REROLE_COST


def lower_bounds(roles: str, found: list[int]) -> list[dict[str, int]]:
    """For each turn and each role that may come before it, the least cost from there on."""
    bounds = []
    ahead = {last: 0 if last in ENDS else INSERT_COST for last in FOLLOWERS}
    ahead["s"] += INSERT_COST
    bounds.append(ahead)
    for role, fault in zip(reversed(roles), reversed(found), strict=True):
        kept = {last: min(cost + ahead[then] for _, then, cost in _steps(role, fault, last)) for last in FOLLOWERS}
        once = {last: min(kept[last], INSERT_COST + kept[then[-1]]) for last, then in FOLLOWERS.items()}
        ahead = {last: min(once[last], INSERT_COST + once[then[-1]]) for last, then in FOLLOWERS.items()}
        bounds.append(ahead)
    return bounds[::-1]


def cheapest_edits(roles: str, found: list[int]) -> tuple[int, str]:
    """The least cost of a repair and its edits, one letter each.

    ``roles`` has the first letter of each turn's role (a space for an empty one) and
    ``found`` the turns' faults.
    """
    bounds = lower_bounds(roles, found)
    # Deleting every turn is always a repair.
    best = (DELETE_COST * len(roles), DELETE * len(roles))
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(bounds[0][""], "", 0, "")]
    while stack:
        bound, edits, at, last = stack.pop()
        cost = bound - bounds[at][last]
        known = reached.get((at, last))
        if (bound, edits) > best or (known and known <= (cost, edits)):
            continue
        reached[at, last] = (cost, edits)
        if at == len(roles) and last in ENDS:
            best = min(best, (cost, edits))
        steps = [(at, FOLLOWERS[last][-1], cost + INSERT_COST, edits + INSERT)]
        if at < len(roles):
            steps += [(at + 1, then, cost + more, edits + edit) for edit, then, more in _steps(roles[at], found[at], last)]
        # The most promising branch is pushed last and searched first.
        stack += sorted(((cost + bounds[at][last], edits, at, last) for at, last, cost, edits in steps), reverse=True)
    return best


def apply_edits(turns: list[Turn], edits: str) -> list[Turn]:
    """The repaired turns. The place of a new or changed role in the order decides which it is."""
    repaired: list[Turn] = []
    left = iter(turns)
    last = ""
    for edit in edits:
        turn = Turn("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        last = turn.role[:1] if edit == KEEP else FOLLOWERS[last][-1]
        repaired.append(turn if edit == KEEP else Turn(ROLES[last], turn.text))
    return repaired


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = pa.schema([
        ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal_pairs", pa.int64()), ("cost", pa.int64()),
        ("edits", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("repaired_sha256", pa.string()),
    ])
    for batch in slices(batches):
        rows = []
        for said in batch.column("turns").to_pylist():
            turns = [Turn(turn["role"] or "", turn["text"] or "") for turn in said]
            found = faults(turns)
            roles = "".join(turn.role[:1] or " " for turn in turns)
            cost, edits = cheapest_edits(roles, found)
            repaired = apply_edits(turns, edits)
            written = "\n".join(f"{turn.role}:{turn.text}" for turn in repaired)
            rows.append({
                "blank": found.count(BLANK), "duplicate": found.count(DUPLICATE), "truncated": found.count(TRUNCATED),
                "illegal_pairs": sum(one + other not in LEGAL_PAIRS for one, other in pairwise(roles)), "cost": cost, "edits": edits,
                "repaired": [turn._asdict() for turn in repaired], "repaired_sha256": hashlib.sha256(written.encode()).hexdigest(),
            })
        result = pa.RecordBatch.from_pylist(rows, schema=types)
        yield pa.record_batch(
            [batch.column("conv_id"), batch.column("missing_turns"), *result.columns], ["conv_id", "missing_turns", *types.names]
        )


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), repaired.

    Columns: ``missing_turns`` (numbers left out between the first and the last one), the
    turns that are ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated``
    (no ``.``, ``!`` or ``?`` at the end), each counted by its first fault,
    ``illegal_pairs`` of neighbouring roles, the ``cost`` and ``edits`` of the repair (K keep,
    R change the role, D delete, I insert an empty turn), the ``repaired`` turns and the
    SHA-256 of their lines ``role:text``.

    Roles count by their first letter. Turns are ordered by number, those without one
    first, and then by role and text. A null role or text counts as empty; rows without a
    ``conv_id`` are one conversation. One task holds a conversation at a time, whole.
    """
    number = F.col("turn").cast("long")
    return (
        turns.select("conv_id", number.alias("turn"), "role", "text")
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("missing_turns"),
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"),
        )
        .mapInArrow(_repair, RESULT)
    )
