"""Clusters around centroids, over blocks of vectors with zone maps.

Vectors are stored once in the order of a Hilbert curve, cut into blocks, each
with the smallest and largest value of every component. From this box alone
follows how near and how far a centroid can be from any vector of the block, so
centroids that can't be the nearest are left out before vectors are compared.

The boxes help where vectors form groups. They never change the result: all
components are whole numbers and every distance is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.session import run_folder
from drivewatch.sources.files import read_table

BLOCK_ROWS = 256
CURVE_COMPONENTS = 8
CURVE_BITS = 7
# Sums of squared differences of components up to this size are exact in 64 bits.
LARGEST_COMPONENT = 1 << 26


def hilbert_position(cells: np.ndarray, bits: int) -> np.ndarray:
    """How far along a Hilbert curve each row of ``cells`` lies; ``cells`` holds grid coordinates of ``bits`` bits.

    From the coarsest bit to the finest, every axis whose bit is set turns the
    first axis over below that bit, and every other one swaps its lower bits
    with it. A Gray code over the axes then numbers the cells.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for i in range(len(axes)):
            turned = (axes[i] >> level & 1) == 1
            swap = np.where(turned, 0, (axes[0] ^ axes[i]) & lower)
            axes[0] = axes[0] ^ np.where(turned, lower, swap)
            axes[i] = axes[i] ^ swap
    position, parity = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ (axis >> level & 1)
            position = position << 1 | parity
    return position


def nearest_centroids(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The first of the nearest centroids of each vector and its squared distance, in whole numbers.

    All vectors lie in the box from ``low`` to ``high``. A centroid stays out if
    even the box's nearest point is farther from it than the box's farthest
    point is from another centroid.
    """
    nearest = np.maximum(0, np.maximum(low - centroids, centroids - high))
    farthest = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    candidates = np.flatnonzero((nearest**2).sum(axis=1) <= (farthest**2).sum(axis=1).min())
    distances = np.stack([((vectors - centroids[c]) ** 2).sum(axis=1) for c in candidates], axis=1)
    best = distances.argmin(axis=1)
    return candidates[best], distances[np.arange(len(vectors)), best]


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)


def _add_curve_positions(axes: list[int], lows: np.ndarray, highs: np.ndarray, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_matrix(batch["vector"], width)[:, axes] - lows) * (1 << CURVE_BITS) // (highs - lows + 1)
            position = pa.array(hilbert_position(cells, CURVE_BITS))
            yield pa.RecordBatch.from_arrays([*batch.columns, position], names=["id", "vector", "position"])

    return run


def _cut_into_blocks(width: int, block_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                vectors = _matrix(part["vector"], width)
                block = {"ids": part["id"], "low": vectors.min(axis=0), "high": vectors.max(axis=0), "vectors": vectors.ravel()}
                arrays = [v if isinstance(v, pa.Array) else pa.array(v) for v in block.values()]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in arrays]
                yield pa.RecordBatch.from_arrays(lists, names=list(block))

    return run


def _assigned_blocks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """Ids, vectors, clusters and distances of every block."""
    for batch in batches:
        for ids, low, high, vectors in zip(*(batch[c] for c in ("ids", "low", "high", "vectors"))):
            low, high, vectors = (x.values.to_numpy() for x in (low, high, vectors))
            vectors = vectors.reshape(-1, centroids.shape[1])
            yield ids.values, vectors, *nearest_centroids(vectors, low, high, centroids)


def _sum_clusters(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, vectors, clusters, _ in _assigned_blocks(batches, centroids):
            np.add.at(sums, clusters, vectors)
            sizes += np.bincount(clusters, minlength=len(centroids))
        cluster, component = np.indices(centroids.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict(
            {"cluster": cluster, "component": component, "total": sums.ravel(), "n": sizes[cluster]}
        )

    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, clusters, distances in _assigned_blocks(batches, centroids):
            yield pa.RecordBatch.from_pydict({"id": ids, "cluster": clusters.astype(np.int32), "distance": distances})

    return run


def _store_along_curve(rows: DataFrame, width: int, block_rows: int) -> DataFrame:
    """Blocks of the vectors in ``rows(id, vector)`` along a Hilbert curve through the components that vary most."""
    number = F.posexplode("vector").alias("component", "value")
    spread = rows.select(number).groupBy("component").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.var_pop("value").alias("variance")
    )
    axes = spread.orderBy(F.desc("variance"), "component").limit(CURVE_COMPONENTS).collect()
    lows, highs = (np.array([a[c] for a in axes], np.int64) for c in ("low", "high"))
    if any(max(abs(a.low), abs(a.high)) > LARGEST_COMPONENT for a in axes):
        raise ValueError(f"components beyond {LARGEST_COMPONENT} would not give exact distances; scale the vectors down")
    schema = rows.schema.simpleString()[len("struct<") : -1].replace(":", " ")
    placed = rows.mapInArrow(_add_curve_positions([a.component for a in axes], lows, highs, width), f"{schema}, position long")
    # Equal vectors share a position; the hash spreads a large group of them over several partitions.
    order = ["position", F.xxhash64("id"), "id"]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "vector")
    id_type = rows.schema["id"].dataType.simpleString()
    folder = f"{run_folder(rows.sparkSession, 'clusters')}/blocks"
    lists = f"ids array<{id_type}>, low array<long>, high array<long>, vectors array<long>"
    ordered.mapInArrow(_cut_into_blocks(width, block_rows), lists).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def cluster_vectors(
    vectors: DataFrame,
    starts: list[list[int]],
    rounds: int = 3,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> tuple[DataFrame, list[list[int]]]:
    """The nearest centroid of every vector, ``(id, cluster, distance)``, and the centroids themselves.

    Vectors are lists of whole numbers. Centroids begin at ``starts`` and are
    numbered in its order. Each of ``rounds`` rounds assigns every vector to the
    nearest centroid by squared distance, the first one if several are equally
    near, and moves each centroid to the mean of its vectors, every component
    rounded down; a centroid without vectors stays. Then all are assigned again.

    Vectors that are null, hold null components or have another length than the
    centroids are left out. Rows that repeat, and those with a null id, count
    and come back as often as they stand. Other columns are ignored. No vectors
    or no ``starts`` give no rows.
    """
    spark = vectors.sparkSession
    width = len(starts[0]) if starts else 0
    vector = F.col(vector_column).cast("array<long>")
    usable = (F.size(vector) == width) & F.forall(vector, lambda x: x.isNotNull())
    rows = vectors.where(usable).select(F.col(id_column).alias("id"), vector.alias("vector"))
    id_type = vectors.schema[id_column].dataType.simpleString()
    result = f"id {id_type}, cluster int, distance long"
    if not width or rows.isEmpty():
        return spark.createDataFrame([], result), starts

    blocks = _store_along_curve(rows, width, block_rows)
    centroids = np.array(starts, np.int64)
    for _ in range(rounds):
        partial = blocks.mapInArrow(_sum_clusters(centroids), "cluster long, component long, total long, n long")
        sums = partial.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        for row in sums.where("n > 0").collect():  # one row for each component of a centroid
            centroids[row.cluster, row.component] = int(row.total) // row.n
    return blocks.mapInArrow(_assign(centroids), result), centroids.tolist()


def whole_number_vectors(vectors: DataFrame, scale: int, width: int | None = None) -> DataFrame:
    """``vectors`` with ``embedding`` scaled and rounded down; without those that are null or hold null or non-finite components."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    if width is not None:
        usable = usable & (F.size(vector) == width)
    return vectors.where(usable).withColumn("embedding", F.transform(vector, lambda x: F.floor(x * scale)))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, with how far each one's vectors lie from its centroid in sum."""
    vectors = whole_number_vectors(read_table(spark, tables_dir, "embeddings"), scale=64, width=64)
    by_hash = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    starts = [r.embedding for r in vectors.orderBy(by_hash, "vec_id").limit(16).collect()]
    assigned, centroids = cluster_vectors(vectors, starts)

    folder = f"{run_folder(spark, 'clusters')}/assigned"
    assigned.write.parquet(folder)
    assigned = spark.read.parquet(folder)
    within = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    clusters = spark.createDataFrame(
        [(i, n, sum(within.values()), digests[i]) for i, n in within.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
