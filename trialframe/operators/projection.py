"""Column families chosen by role: a column's role is carried by its name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def role_columns(df: DataFrame, prefixes: Iterable[str] = (), names: Iterable[str] = (),
                 exclude: Iterable[str] = ()) -> list[str]:
    """Columns whose name starts with one of ``prefixes`` or is in ``names``, in the
    frame's order; names that are absent are ignored."""
    prefixes, wanted, skip = tuple(prefixes), set(names), set(exclude)
    return [c for c in df.columns if c not in skip and (c in wanted or (prefixes and c.startswith(prefixes)))]


def select_roles(df: DataFrame, keys: Sequence[str], prefixes: Iterable[str] = (), names: Iterable[str] = (),
                 exclude: Iterable[str] = (), suffix: str = "") -> DataFrame:
    """One ``select``: the key columns plus the chosen families, optionally renamed with a
    suffix (for example to mark values carried forward to baseline)."""
    chosen = [c for c in role_columns(df, prefixes, names, exclude) if c not in keys]
    return df.select(*keys, *[df[c].alias(c + suffix) for c in chosen])
