"""Running totals within large groups.

A window over a group sorts all of it in one task. Here each group is cut into
stretches of its order: totals run within a stretch, and start from those of
all stretches before it, of which there is one short row each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How the total of a stretch continues that of the stretches before it.
CONTINUE = {
    F.sum: lambda before, here: F.coalesce(before + here, before, here),
    F.product: lambda before, here: F.coalesce(before * here, before, here),
    F.max: F.greatest,
}


def running_totals(
    rows: DataFrame, keys: list[str], order_by: str, stretch: Column, totals: dict[str, tuple[Callable, str]]
) -> DataFrame:
    """Add running totals over the rows of each group up to and including those with an equal ``order_by``.

    ``totals`` maps a new column to an aggregate (``F.sum``, ``F.product`` or
    ``F.max``) and the column it runs over. ``stretch`` must never fall as
    ``order_by`` rises, and decides how many rows are sorted together. Rows
    with a null key are left out.
    """
    cut = rows.withColumn("_stretch", stretch)
    place = [*keys, "_stretch"]
    before = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = cut.groupBy(*place).agg(*[total(c).alias(f"_{name}") for name, (total, c) in totals.items()])
    stretches = stretches.select(*place, *[total(f"_{name}").over(before).alias(f"_{name}") for name, (total, _) in totals.items()])
    here = Window.partitionBy(*place).orderBy(order_by)
    columns = {name: CONTINUE[total](F.col(f"_{name}"), total(c).over(here)) for name, (total, c) in totals.items()}
    return cut.join(stretches, place).select(*rows.columns, *[c.alias(name) for name, c in columns.items()])
