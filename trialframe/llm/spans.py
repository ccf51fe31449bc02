"""Spans of a text as arrays, in time that grows with their number and hardly faster.

Spark has no running total over an array. ``running`` builds one by doubling: each item takes in
what stands one place before it, then two, four and so on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A text is held in pieces of 2 to this power code points, so that a place deep inside is reached at once.
PIECE_BITS = 10
_LAST = (1 << 31) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each item combined with all items before it. ``combine(earlier, item)`` is associative and gives an
    item of the same type."""

    def step(done: Column, gap: Column) -> Column:
        wider = F.transform(done, lambda item, i: F.when(i >= gap, combine(done[i - gap], item)).otherwise(item))
        return F.when(gap < F.size(done), wider).otherwise(done)

    return F.aggregate(F.expr(f"array({', '.join(str(1 << k) for k in range(31))})"), items, step)


def pieces(text: Column) -> Column:
    """The text cut into pieces of equal length, for ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << PIECE_BITS}}}"), F.lit(0))


def cut(parts: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` to ``end`` of a text given as ``pieces``."""
    first, length = F.shiftright(start, PIECE_BITS), end - start
    near = F.slice(parts, first + 1, F.shiftright(length, PIECE_BITS) + 2)
    return F.substring(F.array_join(near, ""), start.bitwiseAND((1 << PIECE_BITS) - 1) + 1, length)


def add_disjoint(spans: Column, more: Column) -> Column:
    """``spans`` followed by those of ``more`` that overlap none of them; both hold (kind, start, end).

    In order of their starts, a span is free if those before it end in time and the next starts late enough.
    """

    def entries(items: Column, added: bool) -> Column:
        return F.transform(items, lambda s, i: F.struct(
            s["start"].alias("start"), F.lit(added).alias("added"), i.alias("at"), s.alias("span"),
            (F.lit(0) if added else s["end"]).alias("reach"), (F.lit(_LAST) if added else s["start"]).alias("next"),
        ))

    def kept(both: Column) -> Column:
        ordered = F.array_sort(F.concat(entries(both["spans"], False), entries(both["more"], True)))
        before = running(ordered, lambda earlier, s: s.withField("reach", F.greatest(earlier["reach"], s["reach"])))
        around = running(F.reverse(before), lambda later, s: s.withField("next", F.least(later["next"], s["next"])))
        free = F.filter(around, lambda s: s["added"] & (s["reach"] <= s["start"]) & (s["next"] >= s["span"]["end"]))
        in_order = F.array_sort(F.transform(free, lambda s: F.struct(s["at"].alias("at"), s["span"].alias("span"))))
        joined = F.concat(both["spans"], F.transform(in_order, lambda s: s["span"]))
        return F.when(F.size(both["more"]) == 0, both["spans"]).when(F.size(both["spans"]) == 0, both["more"]).otherwise(joined)

    return let(F.struct(spans.alias("spans"), more.alias("more")), kept)
