"""Byte-level BPE over a corpus that encodes every distinct word once.

Texts are cut into words in blocks of some megabytes. A block keeps its
distinct words and, for each position, which of them stands there. The words
of all blocks are brought together, each distinct one is encoded once, and its
ids are joined back to the blocks, which put them in their positions again.

A word travels once per block however often it stands there, so very frequent
words stay small. What grows with a single text is only that text's own row.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivewatch.llm.tokens import SPLIT_PATTERN
from drivewatch.sources.files import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
BLOCK_CHARS = 24 << 20
WORDS_AT_ONCE = 1 << 17
ROWS_AT_ONCE = 256


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the multilingual one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def token_bytes(ranks: bytes) -> dict[int, bytes]:
    """The bytes of each token id in a rank file: a line holds a token in base64 and its id."""
    return {int(i): base64.b64decode(token) for token, i in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=1)
def _word_encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """A function from one word to its ids; the pattern takes the word whole."""
    by_token = {token: i for i, token in token_bytes(ranks).items()}
    return tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=by_token, special_tokens={}).encode_ordinary


def _pack(words: pa.DictionaryArray) -> tuple[bytes, bytes]:
    """Distinct words, and which of them stands at each position, both compressed.

    Frequent words come first and equally frequent ones in order, so that
    numbers are small and neighbouring words alike. Numbers are stored byte by
    byte: the first bytes of all, then the second ones, and so on.
    """
    counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
    table = pa.table({"count": counts, "word": words.dictionary})
    order = pc.sort_indices(table, [("count", "descending"), ("word", "ascending")]).to_numpy()
    numbers = np.empty(len(order), np.uint32)
    numbers[order] = np.arange(len(order), dtype=np.uint32)
    places = numbers[words.indices.to_numpy()].view(np.uint8).reshape(-1, 4).T
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([words.dictionary.take(pa.array(order))], names=["word"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes(), pa.compress(places.tobytes(), "zstd", asbytes=True)


def _unpack_words(words: pa.Scalar) -> pa.Array:
    return pa.ipc.open_stream(words.as_buffer()).read_all()["word"].combine_chunks()


def _unpack_places(places: pa.Scalar, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(places.as_buffer(), 4 * count, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()


def _cut_into_blocks(pattern: str, block_chars: int):
    """One row for every block of texts: their ids, how many words each has, and all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        first, ids, lengths, parts, words, chars = None, [], [], [], [], 0

        def block() -> pa.RecordBatch:
            parts.append(pa.array(words, pa.string()).dictionary_encode())
            whole = pa.chunked_array(parts).unify_dictionaries().combine_chunks()
            types = [pa.int64(), pa.list_(id_type), pa.list_(pa.int32()), pa.binary(), pa.binary()]
            row = [pa.array([value], type_) for value, type_ in zip((first, ids, lengths, *_pack(whole)), types)]
            return pa.RecordBatch.from_arrays(row, names=["block", "ids", "lengths", "words", "places"])

        for batch in batches:
            id_type = batch.schema.field("id").type
            for row, id_, text in zip(batch["row"].to_pylist(), batch["id"].to_pylist(), batch["text"]):
                first = row if first is None else first
                text = text.as_py()
                found = split(text)
                ids.append(id_)
                lengths.append(len(found))
                words += found
                chars += len(text)
                if len(words) >= WORDS_AT_ONCE:
                    parts.append(pa.array(words, pa.string()).dictionary_encode())
                    words = []
                if chars >= block_chars:
                    yield block()
                    pa.default_memory_pool().release_unused()
                    first, ids, lengths, parts, words, chars = None, [], [], [], [], 0
        if ids:
            yield block()

    return run


def _list_distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, packed in zip(batch["block"].to_pylist(), batch["words"]):
            words = _unpack_words(packed)
            numbers = pa.array(np.arange(len(words), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([pa.repeat(block, len(words)), numbers, words], names=["block", "number", "word"])


def _encode_words(ranks: bytes, kind: type, end: int):
    """Ids of words that come in order, so that each distinct one is encoded once.

    The words of a block that come together leave in one row: their numbers,
    and their ids with ``end`` after each word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last, ids = _word_encoder(ranks), None, b""
        for batch in batches:
            rows = {}
            for block, number, word in zip(*(batch[c].to_pylist() for c in ("block", "number", "word"))):
                if word != last:
                    last, ids = word, np.array([*encode(word), end], kind).tobytes()
                numbers, codes = rows.setdefault(block, ([], []))
                numbers.append(number)
                codes.append(ids)
            packed = [(block, np.array(numbers, np.int32).tobytes(), b"".join(codes)) for block, (numbers, codes) in rows.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*packed)], names=["block", "numbers", "codes"])

    return run


def put_in_place(lengths: np.ndarray, starts: np.ndarray, values: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` that ``places`` names, one after the other, and where each begins and the last one ends."""
    counts = lengths[places]
    offsets = np.concatenate([[0], counts.cumsum()])
    inside = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
    return values[np.repeat(starts[places], counts) + inside], offsets


def token_table(ranks: bytes) -> pa.Array:
    """The bytes of all tokens by id. The last row is null and stands for every id that is not in the table."""
    by_id = token_bytes(ranks)
    return pa.array([by_id.get(i) for i in range(max(by_id) + 2)], pa.binary())


def join_token_bytes(table: pa.Array, lists: pa.ListArray) -> pa.Array:
    """The bytes of each list of token ids; null for null lists and those with a null or unknown id."""
    unknown = len(table) - 1
    ends = np.concatenate([[0], lists.value_lengths().fill_null(0).to_numpy().cumsum()]).astype(np.int64)
    ids = lists.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
    found = table.take(pa.array(np.where((ids >= 0) & (ids < unknown), ids, unknown)))
    absent = np.concatenate([[0], found.is_null().to_numpy(zero_copy_only=False).cumsum()])[ends]
    missing = lists.is_null().to_numpy(zero_copy_only=False) | (np.diff(absent) > 0)
    # The tokens' bytes already stand one after the other; only the bounds of the texts are new.
    _, bounds, data = found.buffers()
    bounds = np.frombuffer(bounds, np.int32, len(found) + 1)[ends]
    texts = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(bounds), data or pa.py_buffer(b"")])
    return pc.if_else(pa.array(missing), pa.scalar(None, pa.binary()), texts)


def _reassemble(kind: type, end: int, table: pa.Array | None):
    """The token ids of each text in a block, from its words and the codes of its distinct words, and with ``table`` their bytes."""

    def run(blocks: pa.Table, coded: pa.Table) -> pa.Table:
        numbers = np.frombuffer(b"".join(coded["numbers"].to_pylist()), np.int32)
        values = np.frombuffer(b"".join(coded["codes"].to_pylist()), kind)
        if len(numbers) != len(_unpack_words(blocks["words"][0])):
            raise RuntimeError("the texts were cut into other blocks when they were read again")
        word_ends = np.flatnonzero(values == end)
        sizes, starts = np.zeros((2, len(numbers)), np.int64)
        starts[numbers] = np.concatenate([[0], word_ends + 1])[:-1]
        sizes[numbers] = word_ends - starts[numbers]

        ids, ends = blocks["ids"][0].values, blocks["lengths"][0].values.to_numpy().cumsum(dtype=np.int64)
        places, parts, done = _unpack_places(blocks["places"][0], ends[-1]), [], 0
        while done < len(ids):
            before = ends[done - 1] if done else 0
            until = max(done + 1, int(np.searchsorted(ends, before + WORDS_AT_ONCE, side="right")))
            tokens, offsets = put_in_place(sizes, starts, values, places[before : ends[until - 1]])
            bounds = offsets[np.concatenate([[before], ends[done:until]]) - before].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(tokens.astype(np.int32)))
            decoded = [join_token_bytes(table, lists)] if table is not None else []
            parts.append(pa.RecordBatch.from_arrays([ids[done:until], lists, *decoded], names=["id", "tokens", "decoded"][: 2 + len(decoded)]))
            done = until
        return pa.Table.from_batches(parts)

    return run


def encode_corpus(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ranks_path: str | None = None,
    pattern: str = SPLIT_PATTERN,
    with_decoded: bool = False,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``(id, tokens)`` for every row of ``docs``: the ids of its whole text, without special tokens.

    ``with_decoded`` adds ``decoded``, what ``decode_corpus`` makes of the ids,
    in the same pass.

    ``ranks_path`` names a rank file and ``pattern`` cuts texts into the words
    that it was made for. A null text counts as empty and has no tokens. Rows
    with a null or repeated id come back as often as they stand. Other columns
    are ignored, and an empty table gives no rows.
    """
    ranks = read_ranks(ranks_path)
    end = max(token_bytes(ranks)) + 1
    code = np.uint16 if end < 1 << 16 else np.int32, end
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    id_type = docs.schema[id_column].dataType.simpleString()
    layout = f"block long, ids array<{id_type}>, lengths array<int>, words binary, places binary"
    # Both readers below take whole rows from this shuffle, so Spark cuts the texts and stores the blocks once.
    blocks = texts.mapInArrow(_cut_into_blocks(pattern, block_chars), layout).repartition("block")
    words = blocks.mapInArrow(_list_distinct_words, "block long, number int, word string")
    words = words.repartition("word").sortWithinPartitions("word")
    codes = words.mapInArrow(_encode_words(ranks, *code), "block long, numbers binary, codes binary")
    both = blocks.groupBy("block").cogroup(codes.groupBy("block"))
    table, decoded = (token_table(ranks), ", decoded binary") if with_decoded else (None, "")
    return both.applyInArrow(_reassemble(*code, table), f"id {id_type}, tokens array<int>{decoded}")


def decode_corpus(
    encoded: DataFrame, tokens_column: str = "tokens", output_column: str = "decoded", ranks_path: str | None = None
) -> DataFrame:
    """``encoded`` with the bytes of its token ids in ``output_column``.

    Each id is joined with the table of token bytes, which every task holds,
    numbered by id. The result is null where the ids are null, or where one of
    them is null or not in the table. Other columns and rows stay as they are.
    """
    table = token_table(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, join_token_bytes(table, part[tokens_column])], names=[*part.schema.names, output_column]
                )

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(output_column, T.BinaryType())]))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    decoded = encode_corpus(read_table(spark, tables_dir, "documents"), with_decoded=True)
    return decoded.select(
        F.col("id").alias("doc_id"),
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
