"""Pack token sequences of many lengths into as few fixed-size training sequences as possible.

The packing is planned on the histogram of lengths, which has at most one entry per
possible length however many documents there are:

1. A configuration linear program says how often to use which combination of pieces.  It is solved by multiplicative weights: in each round a knapsack dynamic
   program finds the combination worth most at present, and what it covers loses worth.
2. Its solution is rounded down to whole sequences.
3. Whatever is left goes where it fits best, longest first.

The plan is a table of slots.  Pieces are numbered within their length by Spark, and each
number belongs to one slot, so every piece finds its sequence and offset on its own.

Defined results: a null text has only the closing token; repeated rows are packed as
pieces of their own; an empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUMBERED = 100_000


@dataclass
class _Group:
    """``times`` sequences of one make-up.

    Each slot is (length, first number, copies, offset): sequence b of the group holds
    the pieces numbered first + b * copies onwards.
    """

    times: int
    room: int
    slots: list[tuple[int, int, int, int]]

    def split(self, first: int) -> _Group:
        """Part with all but the first ``first`` sequences and return them."""
        rest = [(length, number + first * copies, copies, offset) for length, number, copies, offset in self.slots]
        other = _Group(self.times - first, self.room, rest)
        self.times = first
        return other


class _Packer:
    """Places counted pieces into groups of like sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.used: dict[int, int] = defaultdict(int)
        self.groups: list[_Group] = []
        self.by_room: dict[int, list[_Group]] = defaultdict(list)
        self.rooms: list[int] = []

    def _add(self, group: _Group, length: int, copies: int) -> None:
        group.slots.append((length, self.used[length], copies, self.capacity - group.room))
        group.room -= length * copies
        self.used[length] += group.times * copies
        self.left[length] -= group.times * copies

    def _shelve(self, group: _Group) -> None:
        if group.room not in self.by_room or not self.by_room[group.room]:
            insort(self.rooms, group.room)
        self.by_room[group.room].append(group)

    def _take(self, length: int) -> _Group | None:
        """The group with the least room that still holds ``length``."""
        at = bisect_left(self.rooms, length)
        if at == len(self.rooms):
            return None
        shelf = self.by_room[self.rooms[at]]
        group = shelf.pop()
        if not shelf:
            self.rooms.pop(at)
        return group

    def use(self, classes: list[int], times: int, members: dict[int, list[int]]) -> None:
        """Make ``times`` sequences with one piece of each class, the longest left first."""
        waiting = [(_Group(times, self.capacity, []), 0)]
        while waiting:
            group, at = waiting.pop()
            while at < len(classes):
                lengths = members[classes[at]]
                while lengths and not self.left[lengths[-1]]:
                    lengths.pop()
                if lengths:
                    if self.left[lengths[-1]] < group.times:
                        waiting.append((group.split(self.left[lengths[-1]]), at))
                    self._add(group, lengths[-1], 1)
                at += 1
            if group.slots:
                self._shelve(group)

    def best_fit(self) -> None:
        """Put all remaining pieces, longest first, where the least room is left over."""
        for length in sorted(self.left, reverse=True):
            while left := self.left[length]:
                fresh = self._take(length)
                group = fresh or _Group(-(-left // (self.capacity // length)), self.capacity, [])
                copies = min(group.room // length, left)
                filled = min(group.times, left // copies)
                if filled < group.times:
                    self._shelve_or_drop(group.split(filled))
                self._add(group, length, copies)
                self._shelve(group)

    def _shelve_or_drop(self, group: _Group) -> None:
        if group.slots:
            self._shelve(group)

    def all_groups(self) -> list[_Group]:
        return [g for shelf in self.by_room.values() for g in shelf]


def _best_combination(worth: np.ndarray, sizes: np.ndarray, units: int) -> list[int]:
    """Unbounded knapsack: indices of the classes that together are worth most in ``units``."""
    best, choice = np.zeros(units + 1), np.full(units + 1, -1)
    for room in range(1, units + 1):
        fits = np.searchsorted(sizes, room, side="right")
        best[room], choice[room] = best[room - 1], -1
        if fits:
            totals = worth[:fits] + best[room - sizes[:fits]]
            top = int(totals.argmax())
            if totals[top] > best[room]:
                best[room], choice[room] = totals[top], top
    picked, room = [], units
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            picked.append(int(choice[room]))
            room -= int(sizes[choice[room]])
    return picked


def solve_configurations(demand: np.ndarray, sizes: np.ndarray, units: int, rounds: int, step: float) -> dict[tuple[int, ...], float]:
    """Fractional use of each combination so that every class is covered.

    ``sizes`` ascend.  Multiplicative weights: the combination worth most gets as much
    use as covers its scarcest class once, and the classes it covers lose worth.
    """
    weight, covered = np.ones(len(sizes)), np.zeros(len(sizes))
    used: dict[tuple[int, ...], float] = defaultdict(float)
    for _ in range(rounds):
        picked = _best_combination(weight / demand, sizes, units)
        copies = np.bincount(picked, minlength=len(sizes))
        amount = (demand[copies > 0] / copies[copies > 0]).min()
        used[tuple(picked)] += amount
        share = amount * copies / demand
        covered += share
        weight *= np.exp(-step * share)
        weight /= weight.max()
    return {combination: amount / max(covered.mean(), 1e-9) for combination, amount in used.items()}


def _follow(counts: dict[int, int], capacity: int, unit: int, solution: list[tuple[list[int], float]]) -> _Packer:
    """Use each combination of classes a whole number of times, then place the rest by best fit."""
    packer = _Packer(counts, capacity)
    members: dict[int, list[int]] = defaultdict(list)
    for length in sorted(counts):
        members[-(-length // unit)].append(length)
    for classes, amount in solution:
        # Rounded down, and to what is left of each class.
        left = min(sum(packer.left[n] for n in members[c]) // classes.count(c) for c in set(classes))
        if times := min(int(amount), left):
            packer.use(classes, times, members)
    packer.best_fit()
    return packer


def plan(counts: dict[int, int], capacity: int, units: int = 1024, rounds: int = 600, step: float = 0.1) -> pd.DataFrame:
    """Slots for pieces with the given ``counts`` per length.

    One row per slot: length, number (the first it holds), count, copies, sequence and
    offset.  The number of rows depends on the lengths that occur, not on the counts.  Where
    the rounded solution needs more sequences than best fit alone, as it can after too few
    ``rounds``, the plan is that of best fit.
    """
    unit = -(-capacity // units)
    demand: dict[int, int] = defaultdict(int)
    for length, count in counts.items():
        demand[-(-length // unit)] += count
    sizes = np.array(sorted(demand), int)
    solution = []
    if counts:
        used = solve_configurations(np.array([demand[s] for s in sizes], float), sizes, capacity // unit, rounds, step)
        ordered = sorted(used.items(), key=lambda x: (-x[1], x[0]))
        solution = [([int(sizes[i]) for i in combination], amount) for combination, amount in ordered]
    packers = [_follow(counts, capacity, unit, s) for s in (solution, [])]
    groups = min((p.all_groups() for p in packers), key=lambda found: sum(g.times for g in found))
    rows, base = [], 0
    for group in groups:
        rows += [(length, number, group.times * copies, copies, base, offset) for length, number, copies, offset in group.slots]
        base += group.times
    slots = pd.DataFrame(rows, columns=["length", "number", "count", "copies", "sequence", "offset"], dtype="int64")
    return slots.sort_values(["length", "number"], ignore_index=True)


def cut_pieces(docs: DataFrame, ids: Column, capacity: int, end_id: int) -> DataFrame:
    """Close each document's packed ids with ``end_id`` and cut longer ones into full pieces.

    Returns the columns of ``docs`` with piece (from 0), start, length and ids.
    """
    closing = F.lit(end_id.to_bytes(4, "little"))
    whole = docs.withColumn("_ids", F.concat(F.coalesce(ids, F.lit(b"")), closing))
    last = F.floor((F.octet_length("_ids") / 4 - 1) / capacity).cast("int")
    kept = [c for c in docs.columns if c not in ("piece", "start", "length", "ids")]
    pieces = whole.select(*kept, "_ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    return pieces.select(
        *kept,
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.substring("_ids", F.col("piece") * (capacity * 4) + 1, F.lit(capacity * 4)).alias("ids"),
    ).withColumn("length", (F.octet_length("ids") / 4).cast("long"))


def _numbered(pieces: DataFrame, counts: DataFrame, order: list[str]) -> DataFrame:
    """Number the pieces of each length from 0; lengths with many pieces are numbered in parts."""
    parts = F.ceil(F.col("count") / _NUMBERED).cast("int")
    # One row per length at most, so the table is small.
    dealt = pieces.join(F.broadcast(counts.select("length", parts.alias("_parts"))), "length")
    dealt = dealt.withColumn("_part", F.pmod(F.xxhash64(*order), F.col("_parts")))
    sums = dealt.groupBy("length", "_part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order)) - 1
    return (
        dealt.withColumn("_in_part", number)
        .join(sums.select("length", "_part", before.alias("_before")), ["length", "_part"])
        .withColumn("_number", F.col("_before") + F.col("_in_part"))
        .drop("_parts", "_part", "_in_part", "_before")
    )


def pack(pieces: DataFrame, order: list[str], capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``order`` names columns that tell pieces apart.  The input is read more than once, so
    pass a stored table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = pieces.groupBy("length").count()
    found = {r["length"]: r["count"] for r in counts.collect()}
    slots = pieces.sparkSession.sparkContext.broadcast(plan(found, capacity).to_numpy())

    @F.pandas_udf("sequence_id long, offset long")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        table = slots.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for lengths, numbers in batches:
            row = table[np.searchsorted(keys, (lengths.to_numpy(np.int64) << 48) + numbers.to_numpy(np.int64), side="right") - 1]
            within = numbers.to_numpy(np.int64) - row[:, 1]
            yield pd.DataFrame(
                {"sequence_id": row[:, 4] + within // row[:, 3], "offset": row[:, 5] + within % row[:, 3] * row[:, 0]}
            )

    placed = _numbered(pieces, counts, order).withColumn("_place", place("length", "_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
