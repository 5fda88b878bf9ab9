"""Ranking vaults by failures within a window, and top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, tie_breaker: str):
    return [F.col(metric).desc(), F.col(tie_breaker).asc()]


def rank_vaults(
    counts: DataFrame,
    k: int | None = None,
    metric: str = "failures",
    tie_breaker: str = "vault_id",
    window_column: str = "window_start",
) -> DataFrame:
    """Number vaults 1, 2, 3 by ``metric`` (most first, ties to the lower id).

    With ``window_column`` present, ranks restart in every window; the plan is
    a shuffle on the window start with a per-partition top-k
    (``WindowGroupLimit``) ahead of it. Without it (the global window), the
    top ``k`` rows are taken with a partial top-k on every partition
    (``TakeOrderedAndProject``) and only those ``k`` rows are numbered.
    """
    order = _order(metric, tie_breaker)
    if window_column in counts.columns:
        ranked = counts.withColumn(
            "rank", F.row_number().over(Window.partitionBy(window_column).orderBy(*order))
        )
        if k is not None:
            ranked = ranked.where(F.col("rank") <= F.lit(k))
        return ranked.withColumn("rank", F.col("rank").cast("int"))
    if k is not None:
        counts = counts.orderBy(*order).limit(k)
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_vaults(counts: DataFrame, k: int = 10, metric: str = "failures") -> DataFrame:
    """The ``k`` highest-ranked vaults per window (or overall), with ``rank``."""
    return rank_vaults(counts, k, metric)
