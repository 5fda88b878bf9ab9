"""Packed products and hard negatives against plain sorting of all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivewatch.llm.negatives import embedding_hard_negatives, hard_negatives, packed_scores
from drivewatch.sources.files import read_table


def plain_negatives(rows, is_anchor, positives=5, negatives=3):
    """``rows`` are ``(id, vector, label)`` with whole components."""
    vectors = np.array([v for _, v, _ in rows])
    found = []
    for a, (anchor, vector, label) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        scores = (vectors @ np.array(vector)).tolist()
        order = sorted(range(len(rows)), key=lambda i: (-scores[i], rows[i][0], i))
        for p in [i for i in order if i != a and rows[i][2] == label][:positives]:
            fits = [i for i in order if rows[i][2] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [(anchor, rows[p][0], n, rows[i][0], scores[p], scores[i]) for n, i in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [0, 1, 100, 30000, 1 << 25])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    anchors, candidates = rng.integers(-size, size + 1, (9, 6)), rng.integers(-size // 2, size + 1, (11, 6))
    scores = np.concatenate([s for _, s in packed_scores(anchors, candidates, strip_rows=4)])
    assert (scores == anchors @ candidates.T).all()


@pytest.mark.parametrize("blocks", [(8192, 16384), (7, 11)])
def test_negatives_match_plain_sorting(spark, blocks):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.integers(-3, 4, (90, 4)), np.ones((60, 4), int)])
    rows = [(i, v.tolist(), int(i % 3 if i % 2 else 0)) for i, v in enumerate(vectors)]
    odd = [(500, None, 1), (505, [1, None, 1, 1], 1), (510, [9, 9, 9, 9], None), (515, [], 1), (520, [50, 50], 1)]
    table = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id long, embedding array<int>, label int, score int")
    found = hard_negatives(table, F.col("vec_id") % 5 == 0, anchor_rows=blocks[0], candidate_rows=blocks[1])
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 5 == 0)


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, [1], 1), (2, [1], 2)], "vec_id long, embedding array<int>, label int")
    assert hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_hard_negatives_of_embeddings(spark, odd):
    rows = []
    for r in read_table(spark, odd, "embeddings").collect():
        if r.label is not None and r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all():
            label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
            rows.append((r.vec_id, np.floor(256 * np.array(r.embedding)).astype(int).tolist(), label))
    assert sorted(map(tuple, embedding_hard_negatives(spark, odd).collect())) == plain_negatives(rows, lambda i: i % 50 == 0)
