"""Packing many pieces into few bins, from the number of pieces of each length alone.

Lengths are whole numbers up to the bin's capacity, so a plan has a bounded size
however many pieces there are. Large pieces are dealt into groups of equal number and
rounded up to the largest of their group; which groups fill a bin best is solved on
those few sizes; actual pieces then take the places, and small ones go where they
fit best.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

GROUPS = 500
SMALL = 1 / 3  # pieces up to this share of a bin fill the gaps

Slots = list[tuple[int, int]]  # (length, pieces of it in each bin)


def fill_best(sizes: np.ndarray, left: np.ndarray, capacity: int, first: int) -> dict[int, int]:
    """Group -> pieces of a bin that holds one of ``first`` and is as full as can be."""
    room = capacity - int(sizes[first])
    reached = np.full(room + 1, -1)  # the last group taken to fill exactly so much
    reached[0] = len(sizes)
    for group in range(len(sizes)):
        size, most = int(sizes[group]), int(left[group]) - (group == first)
        if size > room or most <= 0:
            continue
        for _ in range(min(most, room // size)):
            new = np.flatnonzero((reached[size:] < 0) & (reached[:-size] >= 0)) + size
            if not len(new):
                break
            reached[new] = group
        if reached[room] >= 0:
            break
    at = int(np.flatnonzero(reached >= 0)[-1])
    taken = {first: 1}
    while at:
        group = int(reached[at])
        taken[group] = taken.get(group, 0) + 1
        at -= int(sizes[group])
    return taken


def pack_counts(counts: np.ndarray, capacity: int) -> list[tuple[int, Slots]]:
    """Kinds of bins as (number of bins, slots), for counts[n] pieces of length n."""
    counts = np.asarray(counts, np.int64)
    bins: list[tuple[int, Slots]] = []
    if counts[capacity]:
        bins.append((int(counts[capacity]), [(capacity, 1)]))
    large = [n for n in range(capacity - 1, int(capacity * SMALL), -1) if counts[n]]
    groups: list[list[list[int]]] = []  # each [length, pieces left], longest first
    if large:
        each = -(-int(counts[large].sum()) // GROUPS)
        room = 0
        for n in large:
            left = int(counts[n])
            while left:
                if not room:
                    groups.append([])
                    room = each
                taken = min(left, room)
                groups[-1].append([n, taken])
                left, room = left - taken, room - taken
    sizes = np.array([g[0][0] for g in groups], np.int64)
    left = np.array([sum(n for _, n in g) for g in groups], np.int64)
    open_bins: list[tuple[int, int, Slots]] = []  # (room left, number, slots), least room first
    for first in range(len(groups)):
        while left[first]:
            taken = fill_best(sizes, left, capacity, first)
            number = min(int(left[g]) // n for g, n in taken.items())
            number = number or 1
            if any(left[g] < n for g, n in taken.items()):
                taken = {first: 1}
            for g, n in taken.items():
                left[g] -= number * n
            while number:
                now = min([number, *(max(1, groups[g][0][1] // n) for g, n in taken.items())])
                slots: Slots = []
                for g, n in taken.items():
                    if groups[g][0][1] >= now * n:
                        slots.append((groups[g][0][0], n))
                        groups[g][0][1] -= now * n
                    else:  # one bin takes pieces of several lengths
                        while n:
                            few = min(n, groups[g][0][1])
                            slots.append((groups[g][0][0], few))
                            groups[g][0][1] -= few
                            n -= few
                            if not groups[g][0][1]:
                                groups[g].pop(0)
                    if groups[g] and not groups[g][0][1]:
                        groups[g].pop(0)
                insort(open_bins, (capacity - sum(a * b for a, b in slots), now, slots))
                number -= now
    for length in range(int(capacity * SMALL), 0, -1):
        todo = int(counts[length])
        while todo:
            at = bisect_left(open_bins, (length,))
            room, number, slots = open_bins.pop(at) if at < len(open_bins) else (capacity, todo, [])
            fits = min(room // length, todo)
            used = min(number, todo // fits)
            if slots and used < number:
                insort(open_bins, (room, number - used, slots))
            insort(open_bins, (room - fits * length, used, [*slots, (length, fits)]))
            todo -= used * fits
    return bins + [(number, slots) for _, number, slots in open_bins]


def place_runs(bins: list[tuple[int, Slots]], capacity: int) -> dict[str, np.ndarray]:
    """Runs of pieces that are placed alike, sorted by length and by rank among its pieces."""
    next_rank = [0] * (capacity + 1)
    runs, base = [], 0
    for number, slots in bins:
        offset = 0
        for length, each in slots:
            runs.append((length << 48 | next_rank[length], base, offset, each))
            next_rank[length] += number * each
            offset += length * each
        base += number
    runs.sort()
    columns = np.array(runs, np.int64).reshape(-1, 4).T
    return dict(zip(("key", "bin", "offset", "each"), columns, strict=True))


def places(runs: dict[str, np.ndarray], lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of pieces given by length and rank, from 0, among the pieces of that length."""
    key = (lengths.astype(np.int64) << 48) | ranks
    run = np.searchsorted(runs["key"], key, "right") - 1
    later = key - runs["key"][run]
    return runs["bin"][run] + later // runs["each"][run], runs["offset"][run] + later % runs["each"][run] * lengths
