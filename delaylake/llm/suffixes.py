"""Suffix sorting by grouping, in linear time and without recursion.

Suffixes are grouped by the Lyndon word they start with.  The groups start as
one per symbol and are finished from the highest to the lowest: the suffixes of
a finished group extend the Lyndon words of those they point back to, which
therefore move up into groups of their own.  A pointer leads from a suffix to
the nearest earlier one in a lower group.  The final pass emits suffixes in
order: a suffix placed tells which of its predecessors is next in its group.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order; a shorter suffix precedes its extensions."""
    text = np.append(np.asarray(symbols, np.int64) + 1, 0)  # one end mark below every symbol
    n = len(text)
    sorted_at = np.argsort(text, kind="stable")
    group = np.searchsorted(text[sorted_at], text).tolist()  # first slot of each suffix's group
    slots = sorted_at.tolist()
    slot = np.argsort(sorted_at, kind="stable").tolist()
    sizes = np.bincount(group, minlength=n).tolist()
    back = [-1] * n

    end = n
    while end:
        first = group[slots[end - 1]]
        members = slots[first:end]
        members.sort()
        times: dict[int, int] = {}
        for s in members:
            p = s - 1
            while p >= 0 and group[p] >= first:
                p = back[p]
            back[s] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        end = first
        # Suffixes followed by more words of this group rank higher in their own group.
        by_times: dict[int, list[int]] = {}
        for p, k in times.items():
            by_times.setdefault(k, []).append(p)
        for k in sorted(by_times, reverse=True):
            moved: dict[int, int] = {}
            for p in by_times[k]:
                old = group[p]
                moved[old] = moved.get(old, 0) + 1
                to = old + sizes[old] - moved[old]
                other, at = slots[to], slot[p]
                slots[at], slots[to], slot[other], slot[p] = other, p, at, to
            for old, count in moved.items():
                sizes[old] -= count
                new = old + sizes[old]
                if count and new != old:
                    sizes[new] = count
                    for s in slots[new : new + count]:
                        group[s] = new
                else:
                    sizes[old] = count

    free = list(range(n))  # next free slot by group
    order = [-1] * n
    order[0] = n - 1
    placed = [False] * n
    for i in range(n):
        s = order[i] - 1
        while s >= 0 and not placed[s]:
            placed[s] = True
            order[free[group[s]]] = s
            free[group[s]] += 1
            s = back[s]
    return np.array(order[1:], np.int64)


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` symbols from each position also start anywhere else."""
    repeated = np.zeros(len(symbols), bool)
    order = suffix_order(symbols)
    order = order[order <= len(symbols) - length]
    if len(order) > 1:
        runs = np.lib.stride_tricks.sliding_window_view(symbols, length)
        equal = np.ones(len(order) - 1, bool)
        for k in range(length):  # column by column: no copy of all runs
            equal &= runs[order[1:], k] == runs[order[:-1], k]
        repeated[order[1:][equal]] = True
        repeated[order[:-1][equal]] = True
    return repeated
