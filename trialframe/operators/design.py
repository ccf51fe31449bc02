"""The terms of a regression model: numbers, and categories with declared levels.

A category never becomes a column for each of its levels. A row holds the place of its own level
among all terms, so hundreds of sites cost it one integer; models read these places directly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Design:
    """``numbers`` maps names to expressions, ``categories`` maps names to a value and the levels that get
    a term of their own. Rows of any other level, or of none, have only zeros there."""

    numbers: Mapping[str, Column]
    categories: Mapping[str, tuple[Column, Sequence]]

    @property
    def terms(self) -> list[tuple[str, object]]:
        """(name, level) of each term in order; the level of a number is None."""
        return [(name, None) for name in self.numbers] + [(name, level) for name, (_, levels) in self.categories.items() for level in levels]

    def values(self) -> Column:
        """The row's numbers in order, as one array."""
        return F.array(*[e.cast("double") for e in self.numbers.values()]).cast("array<double>")

    def places(self) -> Column:
        """Places, among all terms, of the levels that the row has."""
        found, start = [], len(self.numbers)
        for value, levels in self.categories.values():
            if levels:
                position = F.array_position(F.lit(list(levels)), value)
                found.append(F.when(position > 0, position + (start - 1)).cast("int"))
            start += len(levels)
        return F.array_compact(F.array(*found)).cast("array<int>")

    def columns(self) -> dict[str, Column]:
        """Every term as a column of its own, for reading; levels are named "category_level"."""
        wide = {name: e.cast("double") for name, e in self.numbers.items()}
        for name, (value, levels) in self.categories.items():
            for level in levels:
                label = f"{name}_{level}".lower().replace(" ", "_")
                wide[label] = F.coalesce((value == level).cast("double"), F.lit(0.0))
        return wide
