"""Repairs the turns of chat conversations with the fewest and cheapest edits.

A repaired conversation is empty or has an optional system turn, then user and assistant in turn,
ending with the assistant. A Viterbi pass over its rows keeps, for each place in that pattern, the
cheapest way to get there. These survivors hang on a tree of back pointers that counts its
references. Once they all descend from one edit, that edit is settled and leaves the tree, so only
the unresolved end of a conversation is held. Survivors that no continuation can make the best end
early; otherwise one that deletes everything would hold the whole tree.

Of equally cheap repairs the one whose edits read least in ASCII is taken. Survivors carry their
rank among the unresolved ends, so comparing two of them whole needs only their rank and newest
edits: at a row, no survivor's edits are the beginning of another's.

Defined cases: null roles and texts count as one space; null turns come first; rows of one turn are
taken by role and text. A conversation's edits depend on each other, so one task reads its rows, as
a stream; it also remembers a digest of each distinct row of the conversation to find repeats.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = re.compile(r"[\x20\x09-\x0D]*+\Z")
WHOLE = re.compile(r".*[.!?][\x20\x09-\x0D]*+\Z", re.DOTALL)

KEEP, REROLE, DELETE, INSERT = "KRDI"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER, (AFTER_USER, "a"): AFTER_ASSISTANT,
        (AFTER_ASSISTANT, "u"): AFTER_USER}
WANTED = {START: "user", AFTER_SYSTEM: "user", AFTER_USER: "assistant", AFTER_ASSISTANT: "user"}
COMPLETE = (START, AFTER_ASSISTANT)


@dataclass(frozen=True)
class Costs:
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def lead(self, ahead: int, behind: int) -> int:
        """How much cheaper a survivor ``ahead`` must be for one ``behind`` never to win again.

        It can follow whatever the other does, after at most two inserted turns and one deleted row.
        """
        turns = {AFTER_USER: 1}.get(ahead, 0) + {AFTER_USER: 1}.get(behind, 0) + (2 if ahead == AFTER_SYSTEM else 0)
        return turns * self.insert + (self.delete if behind == START else 0)


class Edit:
    """A node of the back-pointer tree: an edit, the row it concerns, and the edit before it."""

    __slots__ = ("letter", "row", "role", "before", "uses")

    def __init__(self, letter: str, row: tuple | None, role: str | None, before: Edit | None) -> None:
        self.letter, self.row, self.role, self.before, self.uses = letter, row, role, before, 0
        if before is not None:
            before.uses += 1

    def release(self) -> None:
        """Drop one reference; edits that nothing refers to any more leave the tree."""
        node = self
        while node is not None:
            node.uses -= 1
            if node.uses > 0:
                return
            before, node.before = node.before, None
            node = before


def faults(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Rows (turn, role, text) with their first fault: blank, duplicate, truncated or none ('')."""
    seen: set[bytes] = set()
    for turn, role, text in rows:
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
        fault = "blank" if BLANK.match(text) else "duplicate" if digest in seen else "" if WHOLE.match(text) else "truncated"
        seen.add(digest)
        yield turn, role, text, fault


def repair(rows: Iterable[tuple], costs: Costs = Costs()) -> Iterator[tuple]:
    """The edits of one conversation, in order, as (edit, row, new role, cost).

    ``rows`` come from ``faults``. Edits are given out as soon as all survivors share them. A deleted row
    has no new role, an inserted turn no row. The last item is (None, None, None, total cost).
    """
    root = Edit("", None, None, None)
    root.uses = 1
    # By place in the pattern: cost, rank among the survivors, newest edit.
    survivors = {START: (0, 0, root)}

    def inserted(state: int, cost: int, most: int = 3) -> Iterator[tuple]:
        """The places that inserting up to ``most`` turns leads to: (place, cost, roles inserted)."""
        roles: tuple[str, ...] = ()
        while True:
            yield state, cost, roles
            if len(roles) == most:
                return
            roles += (WANTED[state],)
            state, cost = NEXT[state, WANTED[state][0]], cost + costs.insert

    def grow(node: Edit, roles: tuple[str, ...], edit: tuple | None) -> Edit:
        for role in roles:
            node = Edit(INSERT, None, role, node)
        return Edit(*edit, node) if edit else node

    def settle(node: Edit) -> Iterator[tuple]:
        """Give out the edits between the root and the first one at which survivors part."""
        nonlocal root
        chain = []
        while node is not root:
            chain.append(node)
            node = node.before
        while chain and root.uses == 1:
            first = chain.pop()
            yield first.letter, first.row, first.role, None
            first.before, root = None, first

    pending = 0
    for row in rows:
        _, role, _, fault = row
        best: dict[int, tuple] = {}
        for place, (cost, rank, node) in survivors.items():
            for state, so_far, roles in inserted(place, cost):
                ways = [(state, so_far + costs.delete, DELETE, None)]
                if fault not in ("blank", "duplicate"):
                    kept = so_far + (costs.truncated if fault else 0)
                    if (state, role[:1]) in NEXT:
                        ways.append((NEXT[state, role[:1]], kept, KEEP, role))
                    ways.append((NEXT[state, WANTED[state][0]], kept + costs.rerole, REROLE, WANTED[state]))
                for to, total, letter, new_role in ways:
                    order = total, rank, INSERT * len(roles) + letter
                    if to not in best or order < best[to][0]:
                        best[to] = order, node, roles, (letter, row, new_role)
        old = [node for _, _, node in survivors.values()]
        useful = {to: found for to, found in best.items()
                  if not any(other[0][0] + costs.lead(ahead, to) < found[0][0] for ahead, other in best.items())}
        ranked = sorted(useful, key=lambda to: useful[to][0][1:])
        survivors = {}
        for rank, to in enumerate(ranked):
            (total, _, _), node, roles, edit = useful[to]
            tip = grow(node, roles, edit)
            tip.uses += 1
            survivors[to] = total, rank, tip
        for node in old:
            node.release()
        pending += 1
        # Walking back to the root costs as much as the unresolved end is long.
        if root.uses == 1 and len(survivors) == 1 or pending >= 64:
            yield from settle(next(iter(survivors.values()))[2])
            pending = 0
    ends = [((total, rank, INSERT * len(roles)), node, roles) for place, (cost, rank, node) in survivors.items()
            for state, total, roles in inserted(place, cost) if state in COMPLETE]
    (total, _, _), node, roles = min(ends, key=itemgetter(0))
    tip, chain = grow(node, roles, None), []
    while tip is not root:
        chain.append((tip.letter, tip.row, tip.role, None))
        tip = tip.before
    yield from reversed(chain)
    yield None, None, None, total


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Iterator[tuple]]]:
    """Sorted rows as one stream for each conversation."""
    rows = (row for batch in batches for row in zip(batch["conversation"], batch["turn"], batch["role"], batch["text"]))
    for conversation, own in groupby(rows, itemgetter(0)):
        yield conversation, ((None if pd.isna(turn) else int(turn), role, text) for _, turn, role, text in own)


def _sorted(rows: DataFrame, key: str) -> DataFrame:
    """Each conversation's rows together and in order. Keys travel as text, which keeps long ones exact beside nulls."""
    plain = rows.select(F.col(key).cast("string").alias("conversation"), F.col("turn").cast("string").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    return plain.repartition("conversation").sortWithinPartitions("conversation", F.col("turn").cast("long").asc_nulls_first(), "role", "text")


def repaired_turns(rows: DataFrame, key: str = "conv_id", costs: Costs = Costs()) -> DataFrame:
    """The turns of the repaired conversations: key, position (from 0), role, text, and the edit that made them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        for conversation, own in _conversations(batches):
            position = 0
            for letter, row, role, _ in repair(faults(own), costs):
                if role is not None:
                    out.append((conversation, position, role, row[2] if row else "", letter))
                    position += 1
                if len(out) >= 5000:
                    yield pd.DataFrame(out, columns=["id", "position", "role", "text", "edit"])
                    out = []
        yield pd.DataFrame(out, columns=["id", "position", "role", "text", "edit"])

    found = _sorted(rows, key).mapInPandas(run, "id string, position long, role string, text string, edit string")
    return found.select(F.col("id").cast(rows.schema[key].dataType).alias(key), "position", "role", "text", "edit")


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def audit_conversations(rows: DataFrame, key: str = "conv_id", costs: Costs = Costs()) -> DataFrame:
    """One row for each conversation: what is wrong with it and how it is repaired.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` rows by their first
    fault, ``illegal`` neighbours whose roles cannot follow each other. ``cost`` and ``audit`` (initials of
    Keep, Rerole, Delete, Insert) describe the repair, ``repaired_sha256`` its ``role:text`` lines.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for conversation, own in _conversations(batches):
            count = dict.fromkeys(COUNTS, 0)
            turns: list[int] = []
            last_role = None

            def watched() -> Iterator[tuple]:
                nonlocal last_role
                for row in faults(own):
                    turn, role, _, fault = row
                    if fault:
                        count[fault] += 1
                    if last_role is not None and last_role[:1] + role[:1] not in ("su", "ua", "au"):
                        count["illegal"] += 1
                    last_role = role
                    if turn is not None:
                        # First turn, last turn, number of distinct ones.
                        turns[:] = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
                    yield row

            audit, digest, lines = [], hashlib.sha256(), 0
            for letter, row, role, total in repair(watched(), costs):
                if letter is None:
                    count["cost"] = total
                    continue
                audit.append(letter)
                if role is not None:
                    digest.update(("\n" * (lines > 0) + f"{role}:{row[2] if row else ''}").encode("utf-8", "replace"))
                    lines += 1
            if turns:
                count["gaps"] = turns[1] - turns[0] + 1 - turns[2]
            out.append((conversation, *count.values(), "".join(audit), digest.hexdigest()))
            if len(out) >= 5000:
                yield pd.DataFrame(out, columns=["id", *COUNTS, "audit", "repaired_sha256"])
                out = []
        yield pd.DataFrame(out, columns=["id", *COUNTS, "audit", "repaired_sha256"])

    found = _sorted(rows, key).mapInPandas(run, f"id string, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string")
    return found.select(F.col("id").cast(rows.schema[key].dataType).alias(key), *COUNTS, "audit", "repaired_sha256")
