"""Near-duplicate operators against brute force."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from drivewatch.llm.components import connected_components
from drivewatch.llm.simhash import close_fingerprints, drop_near_duplicates, fingerprint, near_duplicates
from drivewatch.llm.vectors import near_duplicate_vectors


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_components_of_a_long_chain_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = ["one", "two", "THREE", "four", "one"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).lower().encode(), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert fingerprint("one  two\tTHREE\nfour one".encode(), 3) % (1 << 64) == expected
    assert fingerprint(b"one two", 3) % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(b" \n", 3) == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_close_fingerprints_connect_what_brute_force_links(spark, distance):
    rng = np.random.default_rng(distance)
    seeds = rng.integers(-(2**63), 2**63 - 1, 12)
    values = set(seeds.tolist())
    for seed in seeds:
        for _ in range(12):
            flips = np.bitwise_xor.reduce(np.left_shift(np.int64(1), rng.integers(0, 64, rng.integers(1, 5))))
            values.add(int(seed ^ flips))
    far = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1")
    edges = close_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), distance)
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert {v: roots.get(v, v) for v in values} == components(sorted(values), lambda a, b: far(a, b) <= distance)


def test_crowded_buckets_lose_no_link(spark):
    rng = np.random.default_rng(5)
    values = sorted({int(x) << 32 | 77 for x in rng.integers(0, 1 << 9, 400)})
    far = lambda a, b: bin(a ^ b).count("1")
    edges = close_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 2)
    assert all(far(r.a, r.b) <= 2 for r in edges.collect())
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert {v: roots.get(v, v) for v in values} == components(values, lambda a, b: far(a, b) <= 2)


def test_odd_documents(spark):
    rows = [(3, None, 1), (2, "", 1), (5, "same text here", 1), (5, "same text here", 1), (None, "same text here", 1), (9, "x " * 50000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = sorted((r.id or 0, r.component_id) for r in near_duplicates(docs).collect())
    assert found == [(0, 5), (2, 2), (3, 2), (5, 5), (5, 5), (9, 9)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 9]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_of_each_group_stays_when_the_input_is_split_anew(spark, scratch):
    docs = spark.range(0, 600, 1, 12).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *[F.sha2(F.concat(F.lit(f"{i} "), F.col("id") % 300), 256) for i in range(6)]).alias("text"))
    docs.write.parquet(f"{scratch}/docs")
    kept = drop_near_duplicates(spark.read.parquet(f"{scratch}/docs"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in before:
            spark.conf.set(name, "1000")
        assert sorted(r.doc_id for r in kept.collect()) == list(range(300))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize("block_rows", [7, 4096])
def test_vectors_match_double_precision(spark, block_rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 16))
    vectors = np.concatenate([centres, *(centres + rng.normal(size=centres.shape) * s for s in (0.1, 0.2, 0.25, 0.3))])
    vectors = np.concatenate([vectors, vectors[:3], vectors[:1] * 5]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r.id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), block_rows=block_rows).collect()}
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    roots = components(range(len(vectors)), lambda a, b: close[a, b])
    for i in range(len(vectors)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (close[i].sum() - 1, roots[i], roots[i] == i)
    assert all((found[1000 + i].n_links, found[1000 + i].component_id) == (0, 1000 + i) for i in range(len(odd)))
