"""Finding benchmark items in training texts by greedy string tiling.

An item has leaked into a text if most of its words are found there, in whatever order its passages
stand. Runs of ``least`` words shared by both serve as seeds. For each pair with enough of them, the
longest run of words common to the item and the text is marked in both, then the longest among the
unmarked words, and so on while runs of ``least`` words remain. The item's share of marked words is
its coverage.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Benchmark text held by a task at a time; a larger benchmark is searched for in several such blocks.
BLOCK_CHARS = 20_000_000
_LEAKS = "array<struct<item_id: bigint, coverage: double>>"
_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Words:
    """A word sequence with Karp-Rabin hashes of its runs of any length."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.free = ids, np.ones(len(ids), bool)
        terms = (ids + 2).astype(np.uint64) * _powers(_BASE, len(ids))[:-1]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        self.inverse = _powers(_UNBASE, len(ids))

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the unmarked runs of ``size`` words."""
        marked = np.concatenate([[0], np.cumsum(~self.free)])
        at = np.flatnonzero(marked[size:] == marked[:-size])
        return at, (self.sums[at + size] - self.sums[at]) * self.inverse[at]


def covered_words(item: np.ndarray, text: np.ndarray, least: int) -> int:
    """How many words of ``item`` greedy tiling with ``text`` marks, both given as word numbers."""
    one, other = _Words(item), _Words(text)
    most = min(len(item), len(text))
    while most >= least:
        low, high = least - 1, most  # a common run of some length has common runs of each lesser one
        while low < high:
            size = (low + high + 1) // 2
            if np.isin(one.runs(size)[1], other.runs(size)[1]).any():
                low = size
            else:
                high = size - 1
        if low < least:
            break
        most = low
        places: dict[int, list[int]] = {}
        for at, rank in zip(*(a.tolist() for a in other.runs(most))):
            places.setdefault(rank, []).append(at)
        for at, rank in zip(*(a.tolist() for a in one.runs(most))):
            spots = places.get(rank)
            while spots and one.free[at : at + most].all():
                spot = spots.pop(0)
                if other.free[spot : spot + most].all() and (one.ids[at : at + most] == other.ids[spot : spot + most]).all():
                    one.free[at : at + most] = other.free[spot : spot + most] = False
        most -= 1
    return int((~one.free).sum())


@dataclass(frozen=True)
class _Block:
    """Part of a benchmark, ready for the search: word numbers, items, and hashes of their seeds."""

    words: dict[str, int]
    items: list[tuple[int, np.ndarray]]
    seeds: dict[int, list[tuple[int, int]]]  # hash of a run: item and place in it
    filter: np.ndarray  # bit table of the hashes, to pass over most runs of a text at once

    @staticmethod
    def of(rows: list[tuple[int, str]], least: int) -> _Block:
        words: dict[str, int] = {}
        items, seeds = [], {}
        for item_id, text in rows:
            ids = np.array([words.setdefault(w, len(words)) for w in _WORD.findall(text.lower())], np.int64)
            if len(ids) < least:
                continue
            for at, seed in enumerate(_seed_hashes(ids, least).tolist()):
                seeds.setdefault(seed, []).append((len(items), at))
            items.append((item_id, ids))
        table = np.zeros(1 << max(16, (32 * len(seeds)).bit_length()), bool)
        table[np.fromiter(seeds, np.int64, len(seeds)) & (len(table) - 1)] = True
        return _Block(words, items, seeds, table)

    def matches(self, text: str, least: int, coverage: float) -> list[tuple[int, float]]:
        """Items covered by ``text`` to at least ``coverage``, with their coverage."""
        known = self.words.get
        ids = np.array([known(w, -1) for w in _WORD.findall(text.lower())], np.int64)
        if len(ids) < least:
            return []
        hashes = _seed_hashes(ids, least)
        at = np.flatnonzero(self.filter[hashes & (len(self.filter) - 1)])
        shared: dict[int, set[int]] = {}
        spots: dict[int, list[int]] = {}
        for place, seed in zip(at.tolist(), hashes[at].tolist()):
            for item, start in self.seeds.get(seed, ()):
                shared.setdefault(item, set()).add(start)
                spots.setdefault(item, []).append(place)
        found = []
        for item, starts in shared.items():
            item_id, words = self.items[item]
            reach = np.zeros(len(words), bool)
            reach[(np.array(list(starts))[:, None] + np.arange(least)).ravel()] = True
            if reach.mean() < coverage:  # tiles can only lie where seeds do
                continue
            near = np.zeros(len(ids), bool)
            near[np.unique(np.array(spots[item])[:, None] + np.arange(least))] = True
            # Words outside shared runs become one that no item has, a row of them a single one.
            inside = np.where(near, ids, -1)[near | np.roll(near, 1)]
            share = covered_words(words, inside, least) / len(words)
            if share >= coverage:
                found.append((item_id, share))
        return sorted(found, key=lambda one: (one[0] is None, one))


def _seed_hashes(ids: np.ndarray, least: int) -> np.ndarray:
    """A hash of every run of ``least`` words."""
    out = np.zeros(len(ids) - least + 1, np.uint64)
    for ahead in range(least):
        out = (out ^ (out >> np.uint64(31))) * _BASE + ids[ahead : ahead + len(out)].astype(np.uint64)
    return (out ^ (out >> np.uint64(29))).view(np.int64)


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The items with text, in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select(F.col(item_id).cast("long"), F.col(text)).dropna(subset=[text]).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(block: Broadcast, least: int, coverage: float) -> Callable[[str], Column]:
    """The function of a text column that finds the items of one block."""
    item = pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())])

    @F.arrow_udf(_LEAKS)
    def search(texts: pa.Array) -> pa.Array:
        found = [block.value.matches(t.as_py() or "", least, coverage) for t in texts]
        return pa.array([[{"item_id": i, "coverage": c} for i, c in one] for one in found], pa.list_(item))

    return search


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    least: int = 5,
    coverage: float = 0.8,
    leaks: str = "leaks",
) -> DataFrame:
    """``docs`` with a column ``leaks``: the benchmark items found in each text, and their coverage.

    Words are runs of letters, digits and underscores, in any case. ``least`` is the shortest run
    that counts, ``coverage`` the share of an item's words that makes it a leak. Items without an id
    are found with a null id, items with fewer than ``least`` words never; a null text holds none. A
    column of the name ``leaks`` in ``docs`` gives way. Each block of the benchmark is compared with every text in place,
    without moving texts between executors.
    """
    docs = docs.drop(leaks)
    found = [F.array().cast(_LEAKS)]
    for rows in _blocks(benchmark, item_id, item_text):
        block = docs.sparkSession.sparkContext.broadcast(_Block.of(rows, least))
        found.append(_search(block, least, coverage)(text))
    return docs.withColumn(leaks, F.concat(*found))
