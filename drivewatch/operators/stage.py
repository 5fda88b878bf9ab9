"""Computing expensive column expressions once per row.

The optimizer substitutes a projected expression into every later reference
to it, and pushes filters below projections by the same substitution. For a
cheap expression that is free; for parsing (split, regex, timestamp parsing)
it evaluates the same parse once per reference, and the expression tree
grows with every check built on it. Columns produced by a generator are
plain attributes that cannot be inlined, so the parse runs exactly once per
row and later filters stay above it.

The generator has a per-row cost of its own, so it is used for a few cheap
columns that many later expressions read (a split message and its trimmed
fields), not for whole batteries of checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns of ``df``) plus ``columns``, each evaluated once per row."""
    kept = df.columns if keep is None else keep
    generated = F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
    return df.select(*kept, generated)
