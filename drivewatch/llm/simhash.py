"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A text's 64-bit fingerprint holds, per bit, the majority vote of its word
shingles' hashes, so similar texts differ in few bits. To find fingerprints
within a small Hamming distance, each is cut into segments. If the segments'
search radii plus one add up to the distance plus one, some segment of any
close pair lies within its radius. So every fingerprint looks up the small
ball around each of its segments in a table of segment values, and the full
distance of each match is then verified.

A table bucket that very many fingerprints share (a large family of near
copies) would yield a number of matches that grows with its square. Such
buckets are searched around whole fingerprints instead: two of them differ in
at most two bits exactly if some value differs from both in at most one, and
no value has more than 65 such neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.llm.columns import unused_name
from drivewatch.llm.components import connected_components
from drivewatch.session import cut_lineage, run_folder
from drivewatch.sources.files import read_table

BITS = 64
HASH_SEED = 42
VOTES_AT_ONCE = 1 << 16
CROWDED_BUCKET = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The signed 64-bit SimHash of ``text``; 0 for a text without words.

    Letters A-Z are lower-cased and words are split at ASCII white space. A
    text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans], dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for i in range(0, last, VOTES_AT_ONCE):
        octets = hashes[i : i + VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > last, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``(id, fingerprint)`` per row of ``docs``; a null text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _segments(max_distance: int) -> list[tuple[int, list[int]]]:
    """Per segment, the mask of its bits and the changes that span its ball."""
    count = max_distance // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    radii = [1] * count
    radii[-1] -= (max_distance + 1) % 2
    return [
        (_signed(sum(1 << b for b in range(lo, hi))), [0] + [_signed(1 << b) for b in range(lo, hi)] * radius)
        for lo, hi, radius in zip(cuts, cuts[1:], radii)
    ]


def _lookups(prints: DataFrame, segments: list[tuple[int, list[int]]]) -> DataFrame:
    """``(fp, segment, value)``: each fingerprint's segments, after each of their changes."""
    probes = F.array(*[
        F.struct(F.lit(k).alias("segment"), F.lit(mask).cast("long").alias("mask"), F.lit(c).cast("long").alias("change"))
        for k, (mask, changes) in enumerate(segments)
        for c in changes
    ])
    changed = F.col("fp").bitwiseXOR(F.col("probe.change")).bitwiseAND(F.col("probe.mask"))
    return prints.select("fp", F.explode(probes).alias("probe")).select("fp", "probe.segment", changed.alias("value"))


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Edges ``(a, b)`` between the distinct fingerprints of ``prints(fp)`` that
    connect all fingerprints at most ``max_distance`` bits apart, and no others.

    Members of crowded buckets are linked through one of them, not each with each.
    """
    if max_distance == 0:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    segments = _segments(max_distance)
    table = _lookups(prints, [(mask, [0]) for mask, _ in segments])
    asked = _lookups(prints, segments)
    key = ["segment", "value"]
    edges = None
    if max_distance == 2:
        sizes = table.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        crowded = cut_lineage(sizes.where(F.col("n") > CROWDED_BUCKET).select(*key))
        if not crowded.isEmpty():
            table = table.join(crowded, key, "left_anti")
            members = asked.join(crowded, key, "left_semi").select("fp").distinct()
            everything = F.array(*[F.lit(c).cast("long") for c in [0] + [_signed(1 << b) for b in range(BITS)]])
            near = members.select("fp", F.explode(everything).alias("change"))
            near = near.groupBy(F.col("fp").bitwiseXOR(F.col("change")).alias("middle"))
            near = near.agg(F.array_sort(F.collect_set("fp")).alias("fps")).where(F.size("fps") > 1)
            edges = near.select(F.col("fps")[0].alias("a"), F.explode("fps").alias("b")).where("a != b").distinct()
    found = asked.withColumnRenamed("fp", "a").join(table.withColumnRenamed("fp", "b"), key)
    found = found.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
    found = found.select("a", "b")
    return found if edges is None else found.unionByName(edges)


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Per row of ``docs``: ``id``, ``fingerprint`` (long) and ``component_id``,
    the smallest id among all rows connected by links of at most ``max_distance`` bits.

    Null and empty texts have fingerprint 0 and link like any other. Rows that
    repeat, ids included, come back as often as they stand. A null id is never
    a component's id unless the component has no other. Other columns of
    ``docs`` are ignored, whatever their names; an empty table gives no rows.
    """
    rows = cut_lineage(add_fingerprints(docs, id_column, text_column, shingle_words))
    nodes = cut_lineage(rows.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("id").alias("first_id")))
    roots = connected_components(close_fingerprints(nodes.select("fp"), max_distance))
    linked = nodes.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = linked.join(lowest, "root").select(F.col("fp").alias("fingerprint"), "component_id")
    return rows.join(components, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row of each near-duplicate group of ``docs``: that with the smallest id, and of rows with that id the first.

    Rows with a null id stay only where a group has no other. Row numbers depend
    on how the input is split, which can differ each time it is read. So the
    numbered rows are stored once, and groups and result both come from that copy.
    """
    spark = docs.sparkSession
    row = unused_name(docs, "row")
    stored = f"{run_folder(spark, 'near-duplicates')}/numbered"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(stored)
    numbered = spark.read.parquet(stored)
    number = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.col(row).alias("row"))
    groups = near_duplicates(
        numbered.select(number.alias("id"), F.col(text_column).alias("text")), "id", "text", shingle_words, max_distance
    )
    kept = groups.where(F.col("id") == F.col("component_id")).select(F.col("id.row").alias(row))
    return numbered.join(kept.hint("shuffle_hash"), row, "left_semi").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
