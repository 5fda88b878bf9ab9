"""Benchmark passages inside documents, by Wu-Manber search over words.

A test item's windows of consecutive words are the patterns. The search looks
at the block of words that would end the shortest pattern at the current
position. A shift table says how far the text can advance without missing an
occurrence: blocks that no pattern holds skip the most. Where no skip is
possible, the patterns ending in that block are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.session import cut_lineage
from drivewatch.sources.files import read_table

WINDOW_WORDS = 10
BLOCK_WORDS = 2
ITEM_BYTES_PER_PASS = 4 << 20

# Letters A-Z are lower-cased; all other ASCII characters but letters and digits separate words.
_WORD_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


class WordPatternSearch:
    """Finds many word sequences, each belonging to some items, in one run over a text."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set]) -> None:
        self.shortest = min(map(len, patterns), default=0)
        self.block = min(BLOCK_WORDS, self.shortest)
        self.furthest = self.shortest - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list] = defaultdict(list)
        for words, items in patterns.items():
            for end in range(self.block, self.shortest + 1):
                block = words[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.furthest), self.shortest - end)
            self.ending[words[self.shortest - self.block : self.shortest]].append((words, items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """``(start, end, items)`` of every occurrence, by start."""
        end, size, shift, furthest = self.shortest, self.block, self.shift, self.furthest
        while end <= len(words):
            block = (words[end - 2], words[end - 1]) if size == 2 else tuple(words[end - size : end])
            if skip := shift.get(block, furthest):
                end += skip
                continue
            start = end - self.shortest
            for pattern, items in self.ending[block]:
                if tuple(words[start : start + len(pattern)]) == pattern:
                    yield start, start + len(pattern), items
            end += 1


def build_searches(items: Iterable[tuple[object, bytes]], window_words: int) -> list[WordPatternSearch]:
    """One search for full windows and one for the items shorter than a window,
    so that short items don't shorten the shifts of all others."""
    full, short = defaultdict(set), defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        if len(words) >= window_words:
            for i in range(len(words) - window_words + 1):
                full[tuple(words[i : i + window_words])].add(item_id)
        elif words:
            short[tuple(words)].add(item_id)
    return [WordPatternSearch(p) for p in (full, short) if p]


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


HITS = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>>"


def _passes(items: DataFrame, id_column: str, text_column: str, most_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in parts of at most ``most_bytes`` of text, or of one longer item."""
    rows = items.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
    part, held = [], 0
    for item_id, text in rows.select(F.col(id_column).cast("string"), F.col(text_column).cast("binary")).toLocalIterator():
        if part and held + len(text) > most_bytes:
            yield part
            part, held = [], 0
        part.append((item_id, bytes(text)))
        held += len(text)
    yield part


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    output_column: str = "passages",
    item_bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """All columns of ``docs``, and ``output_column``, which holds ``(n_words, spans, items)``.

    ``spans`` are the merged word ranges (end exclusive) covered by windows of
    ``window_words`` consecutive words of an item, ``items`` the ids (as text)
    that such windows belong to, sorted. An item of fewer words is one window.
    Null and empty texts, and items without an id or words, match nothing.
    Repeated rows are kept; an earlier column of the same name is replaced.

    Items with more than ``item_bytes_per_pass`` of text take several passes
    over the documents. What one pass found is stored before the next begins,
    so tasks never hold the search tables of more than one.
    """
    columns = [c for c in docs.columns if c.lower() != output_column.lower()]
    found = docs.select(F.struct(*columns).alias("row"), F.lit(None).cast(HITS).alias("passages"))
    for number, part in enumerate(_passes(items, item_id_column, item_text_column, item_bytes_per_pass)):
        if number:
            found = cut_lineage(found)
        shared = docs.sparkSession.sparkContext.broadcast(part)
        found = found.mapInArrow(_scan(shared, text_column, window_words), found.schema)
    return found.select("row.*", F.col("passages").alias(output_column))


def _scan(shared, text_column: str, window_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = build_searches(shared.value, window_words)
        for batch in batches:
            texts = batch.column("row").field(text_column).cast(pa.binary())
            hits = [_hits(t.as_py() or b"", old.as_py(), searches) for t, old in zip(texts, batch.column("passages"))]
            column = pa.array(hits, batch.schema.field("passages").type)
            yield pa.RecordBatch.from_arrays([batch.column("row"), column], schema=batch.schema)

    return run


def _hits(text: bytes, before: dict | None, searches: list[WordPatternSearch]) -> dict:
    """What ``searches`` find in ``text``, together with what earlier passes found."""
    words = split_words(text)
    spans = [(s["start"], s["end"]) for s in before["spans"]] if before else []
    owners = set(before["items"]) if before else set()
    for search in searches:
        for start, end, items in search.find(words):
            spans.append((start, end))
            owners |= items
    merged = [{"start": s, "end": e} for s, e in _merge(spans)]
    return {"n_words": len(words), "spans": merged, "items": sorted(owners)}


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    lengths = F.transform("passages.spans", lambda s: s["end"] - s["start"])
    n_hit = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id",
        "passages.n_words",
        n_hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
