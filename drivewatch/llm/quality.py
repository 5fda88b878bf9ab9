"""Text quality by supervised subword embeddings.

Each word is the mean of learned vectors of its hashed features: the word
itself and its character n-grams. A document is the mean of its words, plus
one more learned vector for each word that repeats the one before it, and a
softmax over that mean gives the probability of each class. Vectors and output
weights are trained together by stochastic gradient descent in numpy, on a
bounded sample of labelled documents.

Averages are linear, so after training each feature's vector is reduced to its
share of the difference between the two outputs. Scoring then adds up one
number per word, and the table that the tasks need has a fixed size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.sources.files import read_table

BUCKETS = 1 << 18
REPEATED = BUCKETS
NGRAMS = (3, 4)
WIDTH = 16
EPOCHS = 4
RATE = 1.0
MAX_EXAMPLES = 2000
WORDS_CACHED = 400_000
LONGEST_CACHED = 40


def word_features(word: bytes) -> list[int]:
    """Hashed features of a word: itself and its character n-grams, with ends marked."""
    marked = b"<%b>" % word
    if word.isascii():
        grams = [marked[i : i + n] for n in NGRAMS for i in range(len(marked) - n + 1)]
    else:
        letters = marked.decode(errors="replace")
        grams = [letters[i : i + n].encode() for n in NGRAMS for i in range(len(letters) - n + 1)]
    return [crc32(g) % BUCKETS for g in (marked, *grams)]


def document_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text and their weights in its mean."""
    words = text.split()
    repeats = sum(map(eq, words, words[1:]))
    total = len(words) + repeats
    weights: dict[int, float] = {REPEATED: repeats / total} if repeats else {}
    for word, times in Counter(words).items():
        features = word_features(word)
        for f in features:
            weights[f] = weights.get(f, 0.0) + times / (total * len(features))
    return np.fromiter(weights, np.int32, len(weights)), np.fromiter(weights.values(), np.float32, len(weights))


@dataclass(frozen=True)
class QualityModel:
    """Per feature, what it adds to class 1's output over class 0's; and the bias."""

    shares: np.ndarray
    bias: float


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 1) -> QualityModel:
    """Fit vectors and softmax outputs to ``(features, weights, label)``; labels are 0 or 1.

    Features that no example holds end up with no share. Without examples every text scores 0.5.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS + 1, WIDTH)).astype(np.float32)
    outputs, bias, seen = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32), np.zeros(BUCKETS + 1, bool)
    step, steps = 0, EPOCHS * len(examples)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            features, weights, label = examples[i]
            rate = RATE * (1 - step / steps)
            mean = weights @ vectors[features]
            odds = np.exp(mean @ outputs + bias - (mean @ outputs + bias).max())
            error = odds / odds.sum()
            error[label] -= 1
            change = outputs @ error
            outputs -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            # Each vector moves by its weight, relative to the mean weight, so that long texts teach as much as short ones.
            vectors[features] -= rate * np.outer(weights / max(weights.max(), 1e-9), change) if len(weights) else 0
            seen[features] = True
            step += 1
    shares = np.where(seen, vectors @ (outputs[:, 1] - outputs[:, 0]), 0).astype(np.float32)
    return QualityModel(shares, float(bias[1] - bias[0]))


class _WordShares(dict):
    """Each word's share of the output difference; frequent short words are remembered."""

    def __init__(self, shares: np.ndarray) -> None:
        super().__init__()
        self.share_of = shares.tolist().__getitem__

    def __missing__(self, word: bytes) -> float:
        features = word_features(word)
        share = sum(map(self.share_of, features)) / len(features)
        if len(self) < WORDS_CACHED and len(word) <= LONGEST_CACHED:
            self[word] = share
        return share


def _score(text: bytes, words: _WordShares, model: QualityModel) -> float:
    tokens = text.split()
    repeats = sum(map(eq, tokens, tokens[1:]))
    total = sum(map(words.__getitem__, tokens)) + repeats * float(model.shares[REPEATED])
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, total / max(1, len(tokens) + repeats) + model.bias))))


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text", output_column: str = "quality_score"
) -> DataFrame:
    """All columns of ``docs``, and ``output_column``: the probability of class 1.

    Null and empty texts get the score of a text without features. Repeated
    rows are kept; an earlier column of the same name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordShares(shared.value.shares)
        for batch in batches:
            texts = batch.column("row").field(text_column).cast(pa.binary())
            scores = pa.array([_score(t.as_py() or b"", words, shared.value) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), scores], schema=batch.schema)

    columns = [c for c in docs.columns if c.lower() != output_column.lower()]
    rows = docs.select(F.struct(*columns).alias("row"), F.lit(None).cast("double").alias("score"))
    return rows.mapInArrow(run, rows.schema).select("row.*", F.col("score").alias(output_column))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Learn from the documents that ``labels`` marks 0 or 1, from at most
    ``max_examples`` labels, chosen by a hash of their ids.

    Labels with a null id or another value are left out. Whole texts are read;
    they reach the trainer as hashed features. Should ids repeat among the
    documents, no more than ``max_examples`` texts are learned from either.
    """
    label = F.col(label_column).cast("int").alias("label")
    marked = labels.select(F.col(id_column).alias("id"), label).where("id is not null and label in (0, 1)")
    chosen = marked.orderBy(F.xxhash64("id"), "id", "label").limit(max_examples)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text, label in zip(*batch.columns):
                features, weights = document_features(text.as_py() or b"")
                columns = [[i.as_py()], [features.tobytes()], [weights.tobytes()], [label.as_py()]]
                types = [batch.schema.field("id").type, pa.binary(), pa.binary(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["id", "features", "weights", "label"]
                )

    kind = texts.schema["id"].dataType.simpleString()
    joined = texts.join(F.broadcast(chosen), "id").select("id", "text", "label")
    found = joined.mapInArrow(run, f"id {kind}, features binary, weights binary, label int")
    rows = found.orderBy("id", "features", "label").limit(max_examples).toArrow().to_pylist()
    return train([(np.frombuffer(r["features"], np.int32), np.frombuffer(r["weights"], np.float32), r["label"]) for r in rows])


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def trained_on_documents(spark: SparkSession, tables_dir: str) -> QualityModel:
    """The model learned from the labelled documents outside the held-out third."""
    labels = read_table(spark, tables_dir, "labels").where(~_held_out())
    return train_quality_model(read_table(spark, tables_dir, "documents"), labels)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document, and whether it was held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, trained_on_documents(spark, tables_dir))
    score = F.col("quality_score")
    return scored.select("doc_id", _held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
