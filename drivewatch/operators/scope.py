"""Restricting a query to a vault range without stalling event time.

On a batch frame the range is a plain filter that reaches the Parquet scan.
On a stream the optimizer would push such a filter below the watermark, so
only in-range vaults would advance event time and windows could stay open
while those vaults are quiet. For streams every row therefore flows into the
aggregate: out-of-range rows have their vault and measured values masked to
null and fall into one discard group per window, dropped after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCOPE = "_in_scope"


def vault_scope(
    readings: DataFrame, lo: int, hi: int, values: tuple[str, ...] = ()
) -> tuple[DataFrame, list[str]]:
    """The readings to aggregate and the extra grouping keys to add.

    After aggregating by the returned keys, call ``drop_out_of_scope``.
    """
    in_range = F.col("vault_id").between(lo, hi)
    if not readings.isStreaming:
        return readings.where(in_range), []
    masked = {"vault_id", *values}
    columns = [
        F.when(in_range, F.col(c)).alias(c) if c in masked else F.col(c) for c in readings.columns
    ]
    return readings.select(*columns, F.coalesce(in_range, F.lit(False)).alias(SCOPE)), [SCOPE]


def drop_out_of_scope(grouped: DataFrame, keys: list[str]) -> DataFrame:
    """Remove the discard groups made by ``vault_scope`` on a stream.

    ``grouped`` counts its readings in ``n_events``. A condition on the grouping
    key alone would be pushed below the aggregate, and so below the watermark.
    """
    if not keys:
        return grouped
    return grouped.where(F.col("n_events") * F.col(SCOPE).cast("int") > 0).drop(SCOPE)
