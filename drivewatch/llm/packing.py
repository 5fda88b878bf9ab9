"""Packing documents into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of documents)
and loss-bearing tokens. Texts are cut into pieces. A piece that fills a
sequence is one; the others wait in a pool. Into each new sequence goes, again
and again, the piece that fits and whose size vector points most along the
space left (the largest dot product). When none fits, the best piece is cut to
fill the rest. A sequence that no piece can fill is split into sequences whose
lengths are powers of two, which need no padding.

Each partition packs its own rows, so nothing is shuffled, a lost task can be
repeated on its own, and memory holds the pool and one batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.llm.tokens import read_vocabulary, text_encoder
from drivewatch.sources.files import read_table

SEQUENCE_TOKENS = 1024
MAX_SEGMENTS = 256
END_ID = 0
POOL_PIECES = 2048
ROWS_AT_ONCE = 4096
# Sequence ids are numbered from here on in each partition.
PARTITION_IDS = 1 << 33


@dataclass
class Piece:
    """Tokens ``start`` to ``start + len(ids)`` of a document; those before ``loss_from`` bear no loss."""

    doc: object
    start: int
    ids: np.ndarray
    loss_from: int
    doc_tokens: int

    def loss(self) -> int:
        return len(self.ids) - min(len(self.ids), max(0, self.loss_from - self.start))

    def fitting(self, tokens: int, loss: int) -> int:
        """How many of its first tokens fit into so many tokens and loss-bearing tokens."""
        return min(len(self.ids), tokens, max(0, self.loss_from - self.start) + loss)

    def cut(self, n: int) -> tuple[Piece, Piece | None]:
        head = Piece(self.doc, self.start, self.ids[:n], self.loss_from, self.doc_tokens)
        rest = self.ids[n:]
        return head, Piece(self.doc, self.start + n, rest, self.loss_from, self.doc_tokens) if len(rest) else None


class Packer:
    """Fills sequences under limits on (tokens, segments, loss-bearing tokens)."""

    def __init__(self, limits: tuple[int, int, int], pool_pieces: int = POOL_PIECES) -> None:
        self.limits = np.array(limits, dtype=np.float64)
        self.most = pool_pieces
        self.pieces: list[Piece] = []
        self.sizes = np.empty((2 * pool_pieces, 3))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take in a document; yields the sequences that are complete."""
        tokens, _, loss = map(int, self.limits)
        rest: Piece | None = piece
        while rest:
            head, rest = rest.cut(rest.fitting(tokens, loss))
            if len(head.ids) == tokens:
                yield [head]
            else:
                self._store(head)
        while len(self.pieces) >= self.most:
            yield from self._sequence()

    def finish(self) -> Iterator[list[Piece]]:
        """Pack all that is left."""
        while self.pieces:
            yield from self._sequence()

    def _store(self, piece: Piece) -> None:
        n = len(self.pieces)
        if n == len(self.sizes):
            self.sizes = np.concatenate((self.sizes, np.empty_like(self.sizes)))
        self.sizes[n] = len(piece.ids), 1, piece.loss()
        self.pieces.append(piece)

    def _take(self, i: int) -> Piece:
        piece, last = self.pieces[i], self.pieces.pop()
        if i < len(self.pieces):
            self.pieces[i], self.sizes[i] = last, self.sizes[len(self.pieces)]
        return piece

    def _sequence(self) -> Iterator[list[Piece]]:
        left, chosen = self.limits.copy(), []
        while self.pieces and left[0] and left[1]:
            sizes = self.sizes[: len(self.pieces)]
            match = sizes @ (left / self.limits**2)
            fits = np.all(sizes <= left, axis=1)
            if fits.any():
                piece = self._take(int(np.argmax(np.where(fits, match, -1.0))))
            else:
                best = self._take(int(np.argmax(match)))
                n = best.fitting(int(left[0]), int(left[2]))
                if not n:
                    self._store(best)
                    break
                piece, rest = best.cut(n)
                if rest:
                    self._store(rest)
            chosen.append(piece)
            left -= len(piece.ids), 1, piece.loss()
        yield from [chosen] if not left[0] else split_at_powers_of_two(chosen)


def split_at_powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Split a sequence into ones whose lengths are falling powers of two."""
    total, waiting = sum(len(p.ids) for p in pieces), pieces[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total, part = total - room, []
        while room:
            head, rest = waiting.pop().cut(room)
            part.append(head)
            room -= len(head.ids)
            if rest:
                waiting.append(rest)
        yield part


PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    max_segments: int = MAX_SEGMENTS,
    max_loss_tokens: int | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """One row per piece: ``id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document's tokens are those of its prompt, if a column holds one, and of
    its text, then id 0. Each token lies in exactly one piece. ``ids`` holds
    the piece's ids as little-endian 32-bit integers, ``start`` counts the
    tokens before it in its document, and ``offset`` those before it in its
    sequence. Prompt tokens bear no loss. A sequence shorter than
    ``sequence_tokens`` has a power of two of tokens.

    Null and empty texts are the end id alone. Rows that repeat are packed as
    often as they stand, a null id stays null, other columns are ignored, and
    an empty table gives no rows.
    """
    limits = (sequence_tokens, max_segments, max_loss_tokens or sequence_tokens)
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))
    prompt = F.col(prompt_column) if prompt_column else F.lit(None)
    rows = docs.select(
        F.col(id_column).alias("id"), prompt.cast("string").alias("prompt"), F.col(text_column).cast("string").alias("text")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary.value)
        kind = None
        packer, next_id = Packer(limits), TaskContext.get().partitionId() * PARTITION_IDS

        def sequences() -> Iterator[list[Piece]]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("id").type
                for doc, prompt, text in zip(*batch.columns):
                    before = encode(prompt.as_py() or "")
                    ids = np.array([*before, *encode(text.as_py() or ""), END_ID], dtype="<u4")
                    yield from packer.add(Piece(doc.as_py(), 0, ids, len(before), len(ids)))
            yield from packer.finish()

        out: list[tuple] = []
        for sequence in sequences():
            offset = 0
            for p in sequence:
                out.append((p.doc, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, next_id, offset))
                offset += len(p.ids)
            next_id += 1
            if len(out) >= ROWS_AT_ONCE:
                yield _batch(out, kind)
                out = []
        if out:
            yield _batch(out, kind)

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {PIECES}")


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["id", *(field.split()[0] for field in PIECES.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with a checksum of their token ids, and their places in sequences."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
