"""Numbering rows in one global order, and the previous row's value.

A window over the whole table would pull every row into one task. Instead
the rows are range-partitioned on the full sort key (a copy of the input
partition id is appended, so even a hot group of identical rows is split),
the partitioned copy is checkpointed so that partition ids stay fixed, and
each partition is numbered on its own. A table with one row per partition
(size bounded by the partition count) then gives each partition its row
offset and the last key of the partition before it; it is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivewatch.session import cut_lineage


def _sort(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def sequence_rows(
    df: DataFrame,
    order_by: list[str],
    seq_column: str = "seq_no",
    previous_column: str = "previous",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``seq_column`` (0-based position in the order of ``order_by``,
    ascending, nulls first) and ``previous_column`` (the value of the first
    order column on the row before, null for the first row)."""
    spark = df.sparkSession
    lead = order_by[0]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_src", F.spark_partition_id())
    key = [_sort(c) for c in order_by] + [_sort("_src")]
    ranged = keyed.repartitionByRange(n, *key).withColumn("_part", F.spark_partition_id())
    # One range per task; hashing the ranges' numbers would give some tasks several and others none.
    ranged = cut_lineage(ranged).repartitionById(n, "_part")

    in_part = Window.partitionBy("_part").orderBy(*key)
    local = (
        ranged.withColumn("_local", F.row_number().over(in_part) - F.lit(1))
        .withColumn("_prev", F.lag(lead).over(in_part))
    )

    bounds = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.max(lead).alias("_last")
    )
    ordered = Window.orderBy("_part")
    bounds = bounds.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(ordered).alias("_prev_last"),
    )
    joined = local.join(F.broadcast(bounds), on="_part", how="inner")
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_local")).cast("bigint").alias(seq_column),
        F.when(F.col("_local") == 0, F.col("_prev_last"))
        .otherwise(F.col("_prev"))
        .alias(previous_column),
    )
