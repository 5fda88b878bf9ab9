"""A table of whole-stream per-vault statistics, upserted after every batch.

The streaming aggregate runs in update mode: each micro-batch yields the
vaults whose statistics changed. ``foreachBatch`` merges them into the table:
the latest earlier version minus the changed vaults, plus the changed rows
stamped with the batch id, written as version ``batch_id``. A retried batch
rewrites the same version from the same inputs, so the table is idempotent;
readers take the newest version. The table holds one row per vault. A running
stream keeps the last two versions that it wrote and removes those before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from drivewatch.plans.temperature import vault_temperature
from drivewatch.session import file_system


def _versions(spark: SparkSession, table: str) -> list[int]:
    files, folder = file_system(spark, table)
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    versions = [int(n.split("=", 1)[1]) for n in names if n.startswith("version=")]
    return sorted(v for v in versions if files.exists(file_system(spark, f"{table}/version={v}/_SUCCESS")[1]))


def read_snapshot(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest complete version of the table (older than ``before`` if given)."""
    versions = [v for v in _versions(spark, table) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/version={versions[-1]}")


def write_version(rows: DataFrame, batch_id: int, table: str, made: list[str]) -> None:
    """Write ``rows`` as version ``batch_id`` of ``table``.

    ``made`` lists the versions that this run has written; the last two of
    them stay, and those before are removed.
    """
    version = f"{table}/version={batch_id}"
    files, folder = file_system(rows.sparkSession, version)
    is_new = not files.exists(folder)
    rows.write.mode("overwrite").parquet(version)
    if is_new:
        made.append(version)
    while len(made) > 2:
        files.delete(file_system(rows.sparkSession, made.pop(0))[1], True)


def upsert_batch(batch: DataFrame, batch_id: int, table: str, schema: T.StructType, made: list[str] | None = None) -> None:
    """Merge one batch of changed vault rows into version ``batch_id`` of ``table``.

    The version is built from the newest earlier version only, so running it
    again for the same batch writes the same rows.
    """
    spark = batch.sparkSession
    current = read_snapshot(spark, table, schema, before=batch_id)
    # The batch is read twice below; without this, so would be the stream's aggregation.
    changed = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
    kept = current.join(changed.select("vault_id"), "vault_id", "left_anti")
    write_version(kept.unionByName(changed), batch_id, table, [] if made is None else made)
    changed.unpersist()


def start_snapshot_upsert(
    readings: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, T.StructType]:
    """Keep ``table`` equal to whole-stream Query 1 statistics, upserted by vault."""
    changes = vault_temperature(readings, None)
    schema = T.StructType(changes.schema.fields + [T.StructField("batch_id", T.LongType())])
    made: list[str] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, table, schema, made)

    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .queryName("global_snapshot_upsert")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start(), schema
