"""File sinks: query results as CSV folders and Parquet tables.

CSV cannot hold arrays, so list columns of structs are flattened to text
(``model:serial`` items joined by ``;``) before writing. Timestamps are
written as ISO-8601 UTC text with microseconds; a null is an empty field and
values holding a comma, quote or line break are quoted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivewatch.session import file_system

CSV_FILE = "rows.csv"

# Options of result CSV files.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _flat(field: T.StructField) -> Column:
    dt = field.dataType
    c = F.col(field.name)
    if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType):
        names = [f.name for f in dt.elementType.fields]

        def item(x):
            parts = []
            for i, n in enumerate(names):
                if i:
                    parts.append(F.lit(":"))
                parts.append(x[n].cast("string"))
            return F.concat(*parts)

        return F.array_join(F.transform(c, item), ";").alias(field.name)
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c).alias(field.name)
    return c


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Columns CSV can hold: arrays of structs as ``a:b;a:b`` text, other nested values as JSON."""
    return df.select(*[_flat(f) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a result as CSV with a header; reruns overwrite."""
    flatten_for_csv(df).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def replace_csv_file(df: DataFrame, folder: str) -> None:
    """Replace the one CSV file in ``folder``; readers find the old one until the new one is complete.

    The new file is written beside the folder and then takes the old one's
    place in one step of the file system. One task writes it, so this is for
    results with one short row for each drive or vault.
    """
    spark = df.sparkSession
    staged = f"{folder.rstrip('/')}-{uuid.uuid4().hex}"
    write_csv(df.repartition(1), staged)
    files, made = file_system(spark, staged)
    new = next(f.getPath() for f in files.listStatus(made) if f.getPath().getName().startswith("part-"))
    files.mkdirs(file_system(spark, folder)[1])
    target = file_system(spark, f"{folder}/{CSV_FILE}")[1]
    if files.getScheme() == "file":
        # Hadoop would first delete a local file that it replaces.
        os.replace(new.toUri().getPath(), target.toUri().getPath())
    else:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(new.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
        context.rename(new, files.makeQualified(target), overwrite)
    files.delete(made, True)


def write_csv_counted(df: DataFrame, path: str) -> int:
    """``write_csv``, with the number of rows counted as they are written."""
    written = Observation()
    write_csv(df.observe(written, F.count(F.lit(1)).alias("rows")), path)
    return written.get["rows"]


def read_csv_result(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a result folder written by ``write_csv`` with its flattened schema.

    An unquoted empty field reads as null and a quoted one as the empty
    string: Spark maps a field equal to ``nullValue`` to null after unquoting,
    so it is set to a text no field holds.
    """
    return spark.read.schema(schema).options(**dict(CSV_OPTIONS, nullValue="\u0000", multiLine="true")).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet table; reruns overwrite."""
    df.write.mode(mode).parquet(path)


def replace_days(df: DataFrame, path: str) -> None:
    """Write rows into a Parquet table kept by ``day``, replacing the days that ``df`` holds.

    All other days stay as they are, so a repeated load changes nothing. Rows
    are gathered by day before they are written, and a day too large for one
    task is split among several.
    """
    gathered = df.hint("rebalance", F.col("day"))
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_days(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by ``replace_days``, with the columns of ``schema`` in its order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def sink_csv(
    df: DataFrame, path: str, checkpoint: str | None = None, trigger: dict | None = None, output_mode: str = "append"
):
    """Write results as CSV with a header, batch or streaming.

    A batch frame is written (overwriting) to ``path``. A stream is written
    from ``foreachBatch`` into ``path/batch_id=N``, overwritten when a batch is
    retried, so a restart from ``checkpoint`` neither loses nor repeats rows;
    returns the started query. With the output mode ``complete``, each batch
    holds the whole result and replaces the one file in ``path``.
    """
    if not df.isStreaming:
        write_csv(df, path)
        return None
    if checkpoint is None:
        raise ValueError("a streaming CSV sink needs a checkpoint folder")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if output_mode == "complete":
            replace_csv_file(batch, path)
        else:
            write_csv(batch, f"{path}/batch_id={batch_id}")

    writer = df.writeStream.outputMode(output_mode).foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
