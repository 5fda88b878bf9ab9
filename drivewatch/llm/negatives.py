"""Hard negatives for contrastive training, with packed integer products.

Scores are inner products of vectors of whole numbers. The components of
several candidates, shifted so that none is negative, are packed into separate
fields of one wide number. One product with an anchor then scores all of them
at once, and each field holds its candidate's exact score.

Anchors and candidates are dealt into blocks, and every pair of blocks is
scored in one task. A task returns only each anchor's best few candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivewatch.llm.clusters import whole_number_vectors
from drivewatch.session import cut_lineage
from drivewatch.sources.files import read_table

ANCHOR_ROWS = 8192
CANDIDATE_ROWS = 16384
STRIP_ROWS = 128
# Double precision holds whole numbers of up to 53 bits exactly, and so do their sums and products.
EXACT_BITS = 53
FIELDS_WITHOUT_LIMIT = 4
LEAST_LONG = np.iinfo(np.int64).min


def packed_scores(
    anchors: np.ndarray, candidates: np.ndarray, strip_rows: int = STRIP_ROWS
) -> Iterator[tuple[int, np.ndarray]]:
    """Exact inner products of whole-number vectors, for ``strip_rows`` anchors at a time, with the first one's index.

    If not even one field fits into a double, Python's own integers hold the
    fields, which is slow but has no limit.
    """
    width = anchors.shape[1]
    low_anchor, low_candidate = int(anchors.min()), int(candidates.min())
    anchors, candidates = anchors - low_anchor, candidates - low_candidate
    bits = max(1, (int(anchors.max()) * int(candidates.max()) * width).bit_length())
    fields = EXACT_BITS // bits or FIELDS_WITHOUT_LIMIT
    whole, wide = (np.int64, np.float64) if bits <= EXACT_BITS else (object, object)

    padded = np.zeros((-(-len(candidates) // fields) * fields, width), whole)
    padded[: len(candidates)] = candidates
    weights = np.array([1 << bits * i for i in range(fields)], whole)
    packed = (padded.reshape(-1, fields, width) * weights[:, None]).sum(axis=1).astype(wide).T
    # What the shift of each side added to its products.
    of_candidate = low_anchor * candidates.sum(axis=1) + width * low_anchor * low_candidate
    of_anchor = low_candidate * anchors.sum(axis=1)
    for start in range(0, len(anchors), strip_rows):
        strip = slice(start, start + strip_rows)
        products = (anchors[strip].astype(wide) @ packed).astype(whole)
        unpacked = np.stack([products >> bits * i & (1 << bits) - 1 for i in range(fields)], axis=2)
        scores = unpacked.reshape(len(products), -1)[:, : len(candidates)] + of_candidate + of_anchor[strip, None]
        yield start, scores.astype(np.int64)


def best_columns(scores: np.ndarray, allowed: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of the ``count`` highest allowed scores of each row, the first column first among equal ones."""
    scores = np.where(allowed, scores, LEAST_LONG)
    rows = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        columns = scores.argmax(axis=1)
        found = scores[rows, columns] > LEAST_LONG
        yield rows[found], columns[found]
        scores[rows, columns] = LEAST_LONG


def _vectors(side: pa.Table) -> np.ndarray:
    return side["vector"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(side.num_rows, -1)


def _in_order(side: pa.Table) -> pa.Table:
    return side.sort_by([("id", "ascending"), ("node", "ascending")])


def _find_positives(count: int):
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = _in_order(candidates)
        parts = []
        if anchors.num_rows and candidates.num_rows:
            (node, label), (other, other_label) = ([t[c].to_numpy() for c in ("node", "label")] for t in (anchors, candidates))
            for start, scores in packed_scores(_vectors(anchors), _vectors(candidates)):
                strip = slice(start, start + len(scores))
                allowed = (label[strip, None] == other_label) & (node[strip, None] != other)
                for rows, columns in best_columns(scores, allowed, count):
                    parts.append((rows + start, columns, scores[rows, columns]))
        rows, columns, scores = (np.concatenate(p) for p in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 3
        return pa.table(
            {"anchor": anchors["node"].take(rows), "id": candidates["id"].take(columns), "node": candidates["node"].take(columns), "score": scores}
        )

    return run


def _find_negatives(count: int, least_percent: int, most_percent: int):
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = _in_order(candidates)
        parts = []
        if anchors.num_rows and candidates.num_rows:
            label, other_label = anchors["label"].to_numpy(), candidates["label"].to_numpy()
            positives = anchors["positives"].combine_chunks()
            # One column of scores for each place among the positives; anchors with fewer repeat nothing.
            counts, bounds, values = positives.value_lengths().to_numpy(), positives.offsets.to_numpy(), positives.values.to_numpy()
            for start, scores in packed_scores(_vectors(anchors), _vectors(candidates)):
                strip = slice(start, start + len(scores))
                differs = label[strip, None] != other_label
                for place in range(counts[strip].max()):
                    has = np.flatnonzero(counts[strip] > place)
                    positive = values[bounds[strip][has] + place][:, None]
                    percent = 100 * scores[has]
                    allowed = differs[has] & (least_percent * positive <= percent) & (percent <= most_percent * positive)
                    for rows, columns in best_columns(scores[has], allowed, count):
                        parts.append((has[rows] + start, np.full(len(rows), place + 1), columns, scores[has[rows], columns]))
        rows, places, columns, scores = (np.concatenate(p) for p in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 4
        return pa.table(
            {
                "anchor": anchors["node"].take(rows),
                "place": places,
                "id": candidates["id"].take(columns),
                "node": candidates["node"].take(columns),
                "score": scores,
            }
        )

    return run


def _score_blocks(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int], find, schema: str) -> DataFrame:
    """What ``find`` returns for every block of anchors against every block of candidates with vectors of the same length."""
    key = ["width", "i", "j"]
    block = lambda n: F.pmod(F.xxhash64("node"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Both sides stem from one table; under new names, Spark can tell their columns apart.
    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])
    anchors = anchors.withColumn("i", block(blocks[0])).withColumn("j", every(blocks[1]))
    candidates = candidates.withColumn("j", block(blocks[1])).withColumn("i", every(blocks[0]))
    return anchors.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(find, schema)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    anchor_rows: int = ANCHOR_ROWS,
    candidate_rows: int = CANDIDATE_ROWS,
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as rows of its own label do.

    A row's score is the inner product of its vector, a list of whole numbers,
    with the anchor's; scores must fit into 64 bits. An anchor's positives are
    the ``positives`` other rows of its label with the highest scores. For each
    of them come the ``negatives`` highest rows of other labels whose scores lie
    between ``least_percent`` and ``most_percent`` of the positive's. The smaller
    id goes first among equal scores. All are searched, none is sampled.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score`` and
    ``negative_score``; ``rank`` counts a positive's negatives from 1. Ids are
    whole numbers. Rows with a null label or vector, or a null component, take
    no part, and vectors of different lengths are not compared. Rows that repeat
    count as often as they stand. Other columns are ignored, and an empty table
    gives no rows.
    """
    vector = F.col(vector_column).cast("array<int>")
    usable = F.col(label_column).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull())
    rows = vectors.where(usable).select(
        F.monotonically_increasing_id().alias("node"),
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).alias("label"),
        F.size(vector).alias("width"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        vector.alias("vector"),
    )
    rows = cut_lineage(rows)
    counts = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("is_anchor").alias("anchors")).first()
    blocks = -(-counts["anchors"] // anchor_rows) or 1, -(-counts["all"] // candidate_rows) or 1
    anchors = rows.where("is_anchor").drop("is_anchor")
    candidates = rows.drop("is_anchor")

    found = _score_blocks(anchors, candidates, blocks, _find_positives(positives), "anchor long, id long, node long, score long")
    order = [F.desc("score"), "id", "node"]
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(*order))
    best = cut_lineage(found.withColumn("place", place).where(F.col("place") <= positives))

    scores = best.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", "score"))).alias("positives"))
    with_scores = anchors.join(scores, anchors["node"] == scores["anchor"]).drop("anchor")
    with_scores = with_scores.withColumn("positives", F.col("positives.score"))
    find = _find_negatives(negatives, least_percent, most_percent)
    found = _score_blocks(with_scores, candidates, blocks, find, "anchor long, place long, id long, node long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(*order))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    named = anchors.select(F.col("node").alias("anchor"), F.col("id").alias("anchor_id"))
    positive = best.select("anchor", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return ranked.join(positive, ["anchor", "place"]).join(named, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; one in seven first takes the next label, as a wrongly labelled row would."""
    vectors = whole_number_vectors(read_table(spark, tables_dir, "embeddings"), scale=256)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)
