"""Near-duplicate vectors by cosine, with quantised tile products.

Distinct vectors are dealt into blocks, and every pair of blocks is one tile.
A tile first multiplies 8-bit codes. Each vector carries the exact length of
its quantisation error, which bounds how far the quick product can lie from
the true cosine; only pairs that could reach the threshold are computed again
in double precision. So no link is lost and none is invented.

The work grows with the square of the number of distinct vectors, as any
exact comparison of all pairs does; equal vectors are compared once. A tile
returns link counts and one link per vector into each group it finds, never
the pairs themselves, so dense groups stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.llm.components import connected_components
from drivewatch.session import cut_lineage
from drivewatch.sources.files import read_table

BLOCK_ROWS = 4096
STRIP_ROWS = 256
EXACT_AT_ONCE = 1 << 15
EXACT_COLUMNS = 1024
ROUNDING = 1e-5


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, scales and exact error lengths of the rows of ``unit``."""
    scales = np.abs(unit).max(axis=1) / 127.0
    codes = np.rint(unit / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(unit - codes * scales[:, None], axis=1)


def _code_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of 8-bit codes. Single precision holds sums over up to
    1024 columns without rounding, so wider vectors are summed in parts."""
    total = np.zeros((len(left), len(right)))
    for i in range(0, left.shape[1], EXACT_COLUMNS):
        a, b = (x[:, i : i + EXACT_COLUMNS].astype(np.float32) for x in (left, right))
        total += a @ b.T
    return total


def close_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float, same: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows with cosine at or above ``threshold``, in batches.

    ``same`` says that both sides are one block; each pair then comes once.
    """
    left, right = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right))
    (lc, ls, le), (rc, rs, re) = quantise(left), quantise(right)
    for start in range(0, len(left), STRIP_ROWS):
        strip = slice(start, start + STRIP_ROWS)
        quick = _code_products(lc[strip], rc) * ls[strip, None] * rs
        # |x.y - x'.y'| <= |x - x'||y| + |x'||y - y'|, and |x'| <= 1 + |x - x'|
        error = le[strip, None] + (1 + le[strip, None]) * re + ROUNDING
        rows, columns = np.nonzero(quick + error >= threshold)
        rows += start
        if same:
            rows, columns = rows[rows < columns], columns[rows < columns]
        for i in range(0, len(rows), EXACT_AT_ONCE):
            r, c = rows[i : i + EXACT_AT_ONCE], columns[i : i + EXACT_AT_ONCE]
            linked = np.einsum("ij,ij->i", left[r], right[c]) >= threshold
            if linked.any():
                yield r[linked], c[linked]


def join_groups(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked members; ``groups`` holds each member's smallest one."""
    while True:
        x, y = groups[a], groups[b]
        if (x == y).all():
            return
        np.minimum.at(groups, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(groups, groups[groups]):
            groups[:] = groups[groups]


def _tile_links(threshold: float):
    def run(tile: pa.Table) -> pa.Table:
        ids, copies = tile["id"].to_numpy(), tile["copies"].to_numpy()
        vectors = tile["vector"].combine_chunks()
        values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        second = tile["second"].to_numpy(zero_copy_only=False)
        one, two = np.flatnonzero(~second), np.flatnonzero(second)
        same = tile["i"][0].as_py() == tile["j"][0].as_py()
        links, groups = np.zeros(len(ids), np.int64), np.arange(len(ids))
        two = one if same else two
        for r, c in close_pairs(values[one], values[two], threshold, same) if len(one) and len(two) else ():
            r, c = one[r], two[c]
            np.add.at(links, r, copies[c])
            np.add.at(links, c, copies[r])
            join_groups(groups, r, c)
        found = np.flatnonzero(links)
        return pa.table({"a": ids[found], "b": ids[groups[found]], "links": links[found]})

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.95,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Per row of ``vectors``: ``id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows whose vectors have a cosine of at least
    ``threshold`` with it, ``component_id`` is the smallest id reachable by
    such links, and ``kept`` marks the rows that carry it. Ids are whole
    numbers. Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing, nor do vectors of different lengths. Rows
    that repeat count and come back as often as they stand; rows with a null
    id link and count, but name no component. Other columns are ignored, and
    an empty table gives no rows.
    """
    number = F.col("vector")
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(number, lambda x: x != 0), F.lit(False))
    distinct = rows.where(usable).groupBy("vector").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = cut_lineage(distinct.withColumn("node", F.monotonically_increasing_id()))

    sizes = distinct.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("width", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks"))
    # One row per vector length, so this table is tiny. Most vectors share a length, which is no key to shuffle by.
    blocks = distinct.withColumn("width", F.size("vector")).join(F.broadcast(sizes), "width")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = blocks.select("width", "node", "copies", "vector", block.alias("block"), others.alias("other"))
    tiles = dealt.select(
        "width",
        F.least("block", "other").alias("i"),
        F.greatest("block", "other").alias("j"),
        (F.col("block") > F.col("other")).alias("second"),
        F.col("node").alias("id"),
        "copies",
        "vector",
    )
    links = tiles.repartition("width", "i", "j").groupBy("width", "i", "j").applyInArrow(_tile_links(threshold), "a long, b long, links long")
    links = cut_lineage(links)

    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(links.select("a", "b"))
    found = distinct.join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = found.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = found.join(lowest, "root").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    linked = rows.where(usable).join(found, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
