"""Vault statistics for any range of days, from stored partial results.

Each vault's readings are summed up per day, and the days again in blocks of 4,
16, 64 and so on. A range of days is then the sum of a few blocks of different
lengths, at most six of each, and its answer needs no reading and few stored rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivewatch.functions.scalars import event_day
from drivewatch.operators.aggregates import TEMPERATURE, event_count, hours_sketch, min_max
from drivewatch.session import run_folder
from drivewatch.sources.files import read_table

# A block of level n covers BLOCK_DAYS ** n days; the longest ones cover 179 years.
BLOCK_DAYS, LEVELS = 4, 9
EPOCH = dt.date(1970, 1, 1)
RANGES = [
    (dt.date(1970, 1, 1), dt.date(2026, 12, 31)),
    (dt.date(2026, 3, 4), dt.date(2026, 3, 27)),
    (dt.date(2026, 3, 15), dt.date(2026, 3, 15)),
]

SUMS = ["n_events", "n_temps", "temps", "squared_temps"]
BLOCK_SCHEMA = T.StructType(
    [T.StructField("block", T.LongType()), T.StructField("vault_id", T.IntegerType())]
    + [T.StructField(name, T.LongType()) for name in SUMS]
    + [T.StructField("min_hours", T.DoubleType()), T.StructField("max_hours", T.DoubleType())]
    + [T.StructField("hours_sketch", T.BinaryType()), T.StructField("level", T.IntegerType())]
)


def _merged() -> list:
    return [
        *[F.sum(name).alias(name) for name in SUMS],
        F.min("min_hours").alias("min_hours"),
        F.max("max_hours").alias("max_hours"),
        F.kll_merge_agg_double("hours_sketch").alias("hours_sketch"),
    ]


def store_day_blocks(readings: DataFrame, table: str) -> None:
    """Write the partial results of all blocks of days to ``table``; each level is made from the one before it."""
    spark = readings.sparkSession
    temperature = F.col(TEMPERATURE).cast("long")
    rows = readings.groupBy(F.unix_date(event_day("date")).cast("long").alias("block"), "vault_id").agg(
        event_count(),
        F.count(temperature).alias("n_temps"),
        F.coalesce(F.sum(temperature), F.lit(0)).alias("temps"),
        F.coalesce(F.sum(temperature * temperature), F.lit(0)).alias("squared_temps"),
        *min_max(),
        hours_sketch(),
    )
    for level in range(LEVELS):
        rows.write.mode("overwrite").parquet(f"{table}/level={level}")
        stored = spark.read.parquet(f"{table}/level={level}")
        rows = stored.groupBy(F.floor(F.col("block") / BLOCK_DAYS).alias("block"), "vault_id").agg(*_merged())


def covering_blocks(first_day: dt.date, last_day: dt.date) -> list[tuple[int, int]]:
    """The fewest blocks, as ``(level, block)``, that together cover just these days."""
    day, end = (first_day - EPOCH).days, (last_day - EPOCH).days + 1
    found = []
    while day < end:
        level = 0
        while level + 1 < LEVELS and day % BLOCK_DAYS ** (level + 1) == 0 and day + BLOCK_DAYS ** (level + 1) <= end:
            level += 1
        found.append((level, day // BLOCK_DAYS**level))
        day += BLOCK_DAYS**level
    return found


def range_statistics(spark: SparkSession, table: str, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Per range of days, both ends included, and vault with readings in it: temperature and power-on hours statistics.

    Counts, means, deviations and extremes are exact; quartiles come from the
    merged sketches. A range that ends before it begins gives no rows.
    """
    pieces = [(first, last, level, block) for first, last in ranges for level, block in covering_blocks(first, last)]
    # Spark reads only the levels and blocks that are named here.
    by_level: dict[int, set[int]] = {}
    for _, _, level, block in pieces:
        by_level.setdefault(level, set()).add(block)
    wanted = [(F.col("level") == level) & F.col("block").isin(blocks) for level, blocks in by_level.items()]
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(table).where(reduce(lambda a, b: a | b, wanted, F.lit(False)))
    asked = spark.createDataFrame(pieces, "first_day date, last_day date, level int, block long").distinct()
    found = stored.join(F.broadcast(asked), ["level", "block"]).groupBy("first_day", "last_day", "vault_id").agg(*_merged())

    n, total = F.col("n_temps").cast("decimal(12,0)"), F.col("temps").cast("decimal(18,0)")
    # Exact up to the last step, so that nearly equal temperatures keep their small deviation.
    spread = (n * F.col("squared_temps").cast("decimal(18,0)") - total * total).cast("double")
    quantile = lambda q: F.kll_sketch_get_quantile_double("hours_sketch", F.lit(q))
    return found.select(
        "first_day",
        "last_day",
        "vault_id",
        "n_events",
        "n_temps",
        F.when(F.col("n_temps") > 0, F.col("temps") / F.col("n_temps")).alias("mean_temp"),
        F.when(F.col("n_temps") > 1, F.sqrt(spread / F.col("n_temps") / (F.col("n_temps") - 1))).alias("stddev_temp"),
        "min_hours",
        quantile(0.25).alias("p25"),
        quantile(0.5).alias("p50"),
        quantile(0.75).alias("p75"),
        "max_hours",
    )


def vault_range_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the typed readings' day blocks and answer three ranges from them: all time, most of March 2026, and one day."""
    table = f"{run_folder(spark, 'vault_range_statistics')}/blocks"
    store_day_blocks(read_table(spark, tables_dir, "smart_typed"), table)
    return range_statistics(spark, table, RANGES)
