"""Array expressions for forward co-occurrence windows.

The window of position ``i`` in a sequence holds the items after it up to, but not
including, the next item equal to it (or to the end). Finding where each window ends
with a scan from every position costs O(n^2) per sequence; here it is found in
O(n log n) by sorting ``(item, position)`` pairs once: in that order the next equal
item of an entry is simply its successor.

Intermediate arrays are bound once with :func:`let` (a ``transform`` over a
one-element array), so nested lambdas read a computed value instead of re-evaluating
the expression that produced it for every element.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.transform(F.array(value), body).getItem(0)


def window_bounds(items: Column) -> Column:
    """Array of ``struct(pos, item, wlen)``: each position (0-based), its item and the
    length of its forward window, in ascending (item, position) order.

    Sorting ``(item, position)`` pairs puts each position's next equal item right after
    it, so one sort finds every window's end.
    """

    def from_sorted(n: Column, s: Column) -> Column:
        return F.transform(s, lambda e, k: F.struct(
            e["i"].alias("pos"), e["v"].alias("item"),
            (F.when((k + 1 < n) & (F.element_at(s, k + 2)["v"] == e["v"]),
                    F.element_at(s, k + 2)["i"]).otherwise(n) - e["i"] - 1).alias("wlen")))

    return let(items, lambda xs: let(
        F.sort_array(F.transform(xs, lambda x, i: F.struct(x.alias("v"), i.alias("i")))),
        lambda s: from_sorted(F.size(xs), s)))


def forward_windows(items: Column) -> Column:
    """Array of ``struct(pos, item, neighbors)``, one per position (``pos`` 0-based), in
    (item, position) order rather than sequence order."""
    return let(items, lambda xs: F.transform(
        window_bounds(xs),
        lambda b: F.struct(b["pos"].alias("pos"), b["item"].alias("item"),
                           F.slice(xs, b["pos"] + 2, b["wlen"]).alias("neighbors"))))


def count_map(values: Column) -> Column:
    """Map from each distinct element of a string array to its number of occurrences.

    Sorts once and measures runs, so it is O(n log n); an empty array gives an empty
    map. Keys come out in ascending order.
    """

    def runs(s: Column) -> Column:
        n = F.size(s)
        starts = F.filter(F.sequence(F.lit(0), n - 1),
                          lambda k: (k == 0) | (F.element_at(s, k + 1) != F.element_at(s, k)))
        starts = F.when(n == 0, F.array().cast("array<int>")).otherwise(starts)
        return let(starts, lambda st: F.map_from_entries(F.transform(
            st, lambda p, r: F.struct(
                F.element_at(s, p + 1).alias("key"),
                ((F.when(r + 1 < F.size(st), F.element_at(st, r + 2)).otherwise(n)) - p)
                .cast("bigint").alias("value")))))

    return let(F.sort_array(values), runs)
