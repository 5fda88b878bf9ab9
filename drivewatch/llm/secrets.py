"""Secrets in texts, found through a trigram index.

From each rule's regular expression follows a Boolean query over trigrams that
every match must hold: ``(passwd|token)=`` asks for the trigrams of one of the
two words. Each batch of texts gets an inverted index of the trigrams that the
rules ask for. Postings are intersected and united as the query says, and the
expression itself runs only over the texts that remain. Rules without a
mandatory trigram run over all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.sources.files import read_table

MOST_STRINGS = 64
INDEXED_BYTES = 4 << 20
GAP = b"\0\0"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for m in re.finditer(self.pattern, text, re.ASCII):
            if m.end(self.group) - m.start(self.group) >= self.least:
                yield m.span()


# A key runs to its END line, whatever its line breaks look like. One that is cut off before that has
# header lines and base64 text, with line breaks as they are or escaped.
KEY_NAME = r"[A-Z ]{0,20}PRIVATE KEY-----"
PRIVATE_KEY = (
    rf"-----BEGIN {KEY_NAME}(?:(?:[^-]++|-(?!----(?:BEGIN|END) {KEY_NAME}))*+-----END {KEY_NAME}"
    r"|(?:[ \t]*(?:\\+[nr]|[\r\n])+[ \t]*[A-Za-z][A-Za-z0-9-]*:[^\\\r\n]*)*[A-Za-z0-9+/=\s\\]*)"
)

# Spans that start together are listed in this order.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        least=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"(?:ghp|gho|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES


class Query:
    """All or any of ``parts``, which are trigrams or further queries; all of none holds for every text."""

    def __init__(self, parts: Iterable = (), every: bool = True) -> None:
        self.parts, self.every = tuple(parts), every

    def trigrams(self) -> set[bytes]:
        return {t for p in self.parts for t in (p.trigrams() if isinstance(p, Query) else [p])}

    def rows(self, postings: dict[bytes, np.ndarray], count: int) -> np.ndarray:
        """Marks the texts that can match."""
        found = [p.rows(postings, count) if isinstance(p, Query) else postings[p] for p in self.parts]
        if not found:
            return np.full(count, self.every)
        return (np.logical_and if self.every else np.logical_or).reduce(found)


def _holds(strings: set[str]) -> Query:
    """The query for texts that hold one of ``strings``."""
    each = []
    for s in strings:
        b = s.encode().lower()
        each.append(Query({b[i : i + 3] for i in range(len(b) - 2)} if b"\0" not in b else ()))
    return each[0] if len(each) == 1 else Query(each, every=False)


def _strings_or_query(code: int, value) -> set[str] | Query:
    """All strings that a part of an expression matches, if few, or else what they must hold."""
    if code is op.LITERAL:
        return {chr(value)}
    if code is op.IN and all(c is op.LITERAL for c, _ in value):
        return {chr(v) for _, v in value}
    if code is op.SUBPATTERN:
        return _sequence(value[-1])
    if code is op.BRANCH:
        ways = [_sequence(way) for way in value[1]]
        if all(isinstance(w, set) for w in ways) and sum(map(len, ways)) <= MOST_STRINGS:
            return set().union(*ways)
        return Query([w if isinstance(w, Query) else _holds(w) for w in ways], every=False)
    if code in (op.MAX_REPEAT, op.MIN_REPEAT):
        least, most, what = value
        inner = _sequence(what)
        if isinstance(inner, set) and (least, most) in ((0, 1), (1, 1)):
            return inner | ({""} if not least else set())
        if least:
            return inner if isinstance(inner, Query) else _holds(inner)
    return Query()


def _sequence(parts) -> set[str] | Query:
    held, needs = {""}, []
    for code, value in parts:
        part = _strings_or_query(code, value)
        if isinstance(part, set) and len(part) * len(held) <= MOST_STRINGS:
            held = {a + b for a, b in product(held, part)}
        else:
            needs += [_holds(held), part if isinstance(part, Query) else _holds(part)]
            held = {""}
    return Query([*needs, _holds(held)]) if needs else held


def trigram_query(pattern: str) -> Query:
    """What every text with a match of ``pattern`` holds, letters in either case."""
    found = _sequence(regex_parser.parse(pattern))
    return found if isinstance(found, Query) else _holds(found)


def index_trigrams(texts: list[bytes], wanted: set[bytes]) -> dict[bytes, np.ndarray]:
    """Per wanted trigram, which of ``texts`` hold it, letters in either case."""
    names = sorted(wanted)
    table = np.zeros(1 << 24, np.uint16)
    for i, t in enumerate(names):
        table[int.from_bytes(t, "big")] = i + 1
    postings = np.zeros((len(names), len(texts)), bool)
    first = 0
    while first < len(texts):
        last, held = first, 0
        while last < len(texts) and (last == first or held + len(texts[last]) <= INDEXED_BYTES):
            held += len(texts[last]) + len(GAP)
            last += 1
        octets = np.frombuffer(GAP.join(texts[first:last]).lower() + GAP, np.uint8).astype(np.uint32)
        found = table[(octets[:-2] << 16) | (octets[1:-1] << 8) | octets[2:]]
        at = np.flatnonzero(found)
        starts = np.cumsum([0, *(len(t) + len(GAP) for t in texts[first : last - 1])])
        postings[found[at] - 1, first + np.searchsorted(starts, at, "right") - 1] = True
        first = last
    return dict(zip(names, postings))


def _scan(rules: tuple[Rule, ...], text_column: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [trigram_query(r.pattern) for r in rules]
        wanted = set().union(*(q.trigrams() for q in queries))
        for batch in batches:
            texts = batch.column("row").field(text_column)
            postings = index_trigrams([t.as_py() or b"" for t in texts.cast(pa.binary())], wanted)
            found: list[list] = [[] for _ in texts]
            for order, (rule, query) in enumerate(zip(rules, queries)):
                for i in np.flatnonzero(query.rows(postings, len(texts))).tolist():
                    found[i] += [(start, order, end) for start, end in rule.spans(texts[i].as_py() or "")]
            spans = [[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(f)] for f in found]
            column = pa.array(spans, batch.schema.field("secrets").type)
            yield pa.RecordBatch.from_arrays([batch.column("row"), column], schema=batch.schema)

    return run


def find_secrets(
    docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES, output_column: str = "secrets"
) -> DataFrame:
    """All columns of ``docs``, and ``output_column``: ``(kind, start, end)`` of every find.

    Positions count characters, ends are exclusive; finds are sorted by start,
    then by the order of the rules. Null and empty texts hold none. Repeated
    rows are kept; an earlier column of the same name is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != output_column.lower()]
    none = F.lit(None).cast("array<struct<kind:string,start:long,end:long>>")
    rows = docs.select(F.struct(*columns).alias("row"), none.alias("secrets"))
    return rows.mapInArrow(_scan(rules, text_column), rows.schema).select("row.*", F.col("secrets").alias(output_column))


def _blank(text: str, spans: list[dict], mark: str) -> str:
    parts, upto = [], 0
    for span in spans:
        if span["start"] >= upto:
            parts += [text[upto : span["start"]], mark]
        upto = max(upto, span["end"])
    return "".join(parts) + text[upto:]


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each find, or run of overlapping finds, replaced by ``mark``; each text is cut up only once."""

    @F.arrow_udf("string")
    def blank(texts: pa.Array, finds: pa.Array) -> pa.Array:
        counts = pc.fill_null(pc.list_value_length(finds), 0).to_pylist()
        return pa.array([_blank(t.as_py(), f.as_py(), mark) if n else t.as_py() for t, f, n in zip(texts, finds, counts)], pa.string())

    return blank(text, secrets)


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, counted by kind and listed with their places."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    return found.select(
        "doc_id",
        *[count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
