"""Scoring texts with a Brown class-based bigram model.

Words share classes. A word's probability is that of its class after the
previous word's class, times that of the word within its class. Words, classes
and their transitions are counted over the whole training corpus in Spark.

Exchange clustering assigns the classes in three steps. The most frequent
words are moved, one at a time, to the class that raises the corpus likelihood
most, until few moves help. All words frequent enough for a table of fixed size
are then moved together, round by round, by the classes next to them, and last
all others by the classes of those. What each word stands next to is counted
once for each step and kept as a Spark table, so a round shares only the class
tables. Words never seen in training get the class that suits their ending.

A text is scored in one pass that knows the frequent words. The counts and
classes of its rarer words are joined to it afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewatch.session import cut_lineage
from drivewatch.sources.files import read_table

CLUSTERED_WORDS = 1024
ENDINGS = 512
ENDING_BYTES = 3
CLASSES = 64
ROUNDS = 8
FREQUENT_WORDS = 150_000
SMOOTHING = 0.1
PRIOR_TRANSITIONS = 20.0
TOKENS_AT_ONCE = 500_000
BYTES_AT_ONCE = 4 << 20
# What a word stands next to: on either side one of the classes, or a word whose class is still open.
OPEN = CLASSES
SIDE = CLASSES + 1
CONTEXTS = 2 * SIDE
WORD_ROUNDS = 3
WORDS_AT_ONCE = 1000
KNOWN_AT_ONCE = 10_000
# The end of a text; no word holds a space.
END = b" "
END_ITEM = 0


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` one after another, and how many each text has.

    Words stand between ASCII white space; A-Z are lower-cased.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null(b"").view(pa.string())))
    words = lists.flatten().view(pa.binary())
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    # White space at either end of a text leaves an empty word there.
    filled = pc.not_equal(pc.binary_length(words), 0)
    return words.filter(filled), np.bincount(row[filled.to_numpy(zero_copy_only=False)], minlength=len(texts))


def _in_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts whose last column has few bytes, or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        part = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def _word_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """What ``_split_texts`` finds in ``batches``, in blocks of at least ``TOKENS_AT_ONCE`` words but for the last."""
    held, size = [], 0
    for batch in _in_parts(batches):
        held.append(_split_texts(batch.column(0)))
        size += len(held[-1][0])
        if size >= TOKENS_AT_ONCE:
            yield pa.concat_arrays([w for w, _ in held]), np.concatenate([n for _, n in held])
            held, size = [], 0
    if held:
        yield pa.concat_arrays([w for w, _ in held]), np.concatenate([n for _, n in held])


def _places_in(words: pa.Array, known: pa.Array) -> np.ndarray:
    """Where in ``known`` each word stands; -1 for those that don't."""
    return pc.index_in(words, value_set=known).fill_null(-1).to_numpy().astype(np.int64)


def _with_ends(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The texts' words in a row, with a 0 for the end before, between and after them."""
    found = np.zeros(len(ids) + len(lengths) + 1, np.int64)
    found[1 + np.arange(len(ids)) + np.repeat(np.arange(len(lengths)), lengths)] = ids
    return found


def ending_numbers(words: pa.Array) -> np.ndarray:
    """The group of each word's ending, for words too rare to be clustered by themselves."""
    endings = pc.binary_slice(words, -ENDING_BYTES, None).dictionary_encode()
    groups = np.array([crc32(e) % ENDINGS for e in endings.dictionary.to_pylist()], np.int64)
    return groups[endings.indices.to_numpy()] if len(words) else groups


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all rows of ``texts(text)``, each text's end included."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = 0
        for words, lengths in _word_blocks(batches):
            counts = words.value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"])
            ends += len(lengths)
        yield pa.RecordBatch.from_arrays([pa.array([END], pa.binary()), pa.array([ends])], ["word", "n"])

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(vocabulary: DataFrame, most: int = FREQUENT_WORDS) -> dict[bytes, int]:
    """The counts of at most about ``most`` words: all above one count, most frequent first."""
    level = F.floor(F.log2("n") * 8).cast("int")
    floor, held = None, 0
    for row in sorted(vocabulary.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        floor = row["level"]
    if floor is None:
        return {}
    found = vocabulary.where((level >= floor) & (F.col("word") != F.lit(END))).toArrow()
    pairs = zip(found.column("word").to_pylist(), found.column("n").to_pylist())
    return dict(sorted(pairs, key=lambda p: (-p[1], p[0])))


def count_pairs(texts: DataFrame, words: list[bytes]) -> np.ndarray:
    """How often each clustered item follows each other one, over all rows of ``texts(text)``.

    Items are the text's end, ``words``, and the endings of all other words.
    """
    size = 1 + len(words) + ENDINGS
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = pa.array(shared.value, pa.binary()), np.zeros(size * size, np.int64)
        for found, lengths in _word_blocks(batches):
            items = 1 + _places_in(found, known)
            other = np.flatnonzero(items == 0)
            items[other] = 1 + len(known) + ending_numbers(found.take(pa.array(other)))
            total += _pair_counts(_with_ends(items, lengths), size)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    found = texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size * size)
    counts[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return counts.reshape(size, size)


def _pair_counts(ids: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(ids[:-1] * size + ids[1:], minlength=size * size)


def _log_weight(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """The class of each item, from how often items follow each other.

    Item 0, the text's end, keeps class 0 to itself. The likelihood of a
    clustering depends only on the class pair counts: it is the sum of n log n
    over pairs, less that over the classes' counts on either side.
    """
    size = len(pairs)
    of = np.zeros(size, np.int64)
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    order = order[order != END_ITEM]
    of[order] = 1 + np.arange(size - 1) % (classes - 1)
    member = np.eye(classes)[of]
    after, before = pairs @ member, pairs.T @ member
    joint = member.T @ after
    for _ in range(rounds):
        moves = 0
        for w in order:
            old, own = of[w], pairs[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= own
            left[old] -= own
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= own
            rows, columns = joint.sum(axis=1), joint.sum(axis=0)
            plus_right, plus_left = _log_weight(joint + right) - _log_weight(joint), _log_weight(joint.T + left) - _log_weight(joint.T)
            corner = np.diag(joint)
            gain = plus_right.sum(axis=1) + plus_left.sum(axis=1) - np.diag(plus_right) - np.diag(plus_left)
            gain += _log_weight(corner + right + left + own) - _log_weight(corner)
            gain -= _log_weight(rows + right.sum() + own + left) - _log_weight(rows)
            gain -= _log_weight(columns + left.sum() + own + right) - _log_weight(columns)
            gain[0] = -np.inf
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += own
            if new != old:
                moves += 1
                of[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if moves * 200 < size:
            break
    return of


def _binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(lengths) * values.itemsize)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _values(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that ``_binary`` packed, and how many each row has."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]] if len(column) else np.zeros(0, np.uint8)
    return held.view(kind), np.diff(ends) // np.dtype(kind).itemsize


def _context_rows(words: pa.Array, classes: np.ndarray, row: np.ndarray, context: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """One row per word with its class, its contexts, a byte each, and how often each occurs; ``row`` must not fall."""
    lengths = np.bincount(row, minlength=len(words))
    arrays = [words, pa.array(classes, pa.int32()), _binary(context.astype(np.uint8), lengths), _binary(n.astype(np.int64), lengths)]
    return pa.RecordBatch.from_arrays(arrays, ["word", "class", "contexts", "counts"])


def _contexts_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, context and count of all contexts in ``batch``, row by row."""
    contexts, lengths = _values(batch.column("contexts"), np.uint8)
    return np.repeat(np.arange(len(lengths)), lengths), contexts.astype(np.int64), _values(batch.column("counts"), np.int64)[0]


def _merge_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each word; they come one after another."""
    word, own, held = None, OPEN, None
    for batch in batches:
        if not len(batch):
            continue
        found = batch.column("word").to_pylist()
        starts = [i for i, w in enumerate(found) if i == 0 or w != found[i - 1]]
        words, (row, context, n) = [found[i] for i in starts], _contexts_of(batch)
        classes = batch.column("class").to_numpy()[starts]
        word_of = np.searchsorted(starts, np.arange(len(found)), side="right") - 1
        table = np.bincount(word_of[row] * CONTEXTS + context, n, len(words) * CONTEXTS).reshape(-1, CONTEXTS)
        if words[0] == word:
            table[0] += held
        elif word is not None:
            words, classes, table = [word, *words], np.append(own, classes), np.vstack((held, table))
        word, own, held = words.pop(), classes[-1], table[-1]
        row, context = np.nonzero(table[:-1])
        yield _context_rows(pa.array(words, pa.binary()), classes[:-1], row, context, table[row, context])
    if word is not None:
        context = np.flatnonzero(held)
        yield _context_rows(pa.array([word], pa.binary()), [own], np.zeros(len(context), np.int64), context, held[context])


def count_contexts(texts: DataFrame, words: list[bytes], classes: np.ndarray, others: bool = True) -> DataFrame:
    """``(word, class, contexts, counts)``: how often each word stands after and before each class.

    ``words`` are known, with their classes or ``OPEN``; all others are ``OPEN``. Without ``others`` only
    they are counted, next to all words. The text's end counts as a word.
    """
    shared = texts.sparkSession.sparkContext.broadcast((words, classes))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array([END, *shared.value[0]], pa.binary())
        size, near_known = len(known), np.array([0, *shared.value[1]], np.int64)
        total = np.zeros(size * CONTEXTS, np.int32)
        for found, lengths in _word_blocks(batches):
            coded = found.dictionary_encode()
            number = _places_in(coded.dictionary, known)
            new = np.flatnonzero(number < 0)
            number[new] = size + np.arange(len(new))
            ids = _with_ends(number[coded.indices.to_numpy()], lengths)
            near = np.concatenate((near_known, np.full(len(new), OPEN)))[ids]
            places = np.concatenate((ids[1:] * CONTEXTS + near[:-1], ids[1:-1] * CONTEXTS + SIDE + near[2:]))
            is_known = places < len(total)
            np.add.at(total, places[is_known], 1)
            if others and len(new):
                places, n = np.unique(places[~is_known], return_counts=True)
                yield _context_rows(coded.dictionary.take(pa.array(new)), np.full(len(new), OPEN), places // CONTEXTS - size, places % CONTEXTS, n)
        table = total.reshape(size, CONTEXTS)
        for i in range(0, size, KNOWN_AT_ONCE):
            number, context = np.nonzero(table[i : i + KNOWN_AT_ONCE])
            seen, row = np.unique(number + i, return_inverse=True)
            yield _context_rows(known.take(pa.array(seen)), near_known[seen], row, context, table[number + i, context])

    rows = texts.mapInArrow(run, "word binary, class int, contexts binary, counts binary")
    return rows.repartition("word").sortWithinPartitions("word").mapInArrow(_merge_contexts, rows.schema)


def _context_logs(total: np.ndarray) -> np.ndarray:
    """The logarithm of each context's share in each class, on either side."""
    sides = total.reshape(CLASSES, 2, SIDE) + SMOOTHING
    logs = np.log(sides / sides.sum(axis=2, keepdims=True)).reshape(CLASSES, CONTEXTS)
    # The text's end keeps its class to itself.
    logs[0] = -1e9
    return np.ascontiguousarray(logs.T)


def _best_classes(row: np.ndarray, context: np.ndarray, n: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The class that makes its contexts likeliest, for each word with rows; these are in order."""
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    lengths = np.diff(np.append(starts, len(row)))
    best = np.zeros(len(starts), np.int64)

    # Most words occur once, and few pairs of neighbours are different.
    once = (lengths == 2) & (np.add.reduceat(n, starts) == 2) if len(starts) else lengths == 2
    first = starts[once]
    pairs, pair_of = np.unique(context[first] * CONTEXTS + context[first + 1], return_inverse=True)
    best[once] = (logs[pairs // CONTEXTS] + logs[pairs % CONTEXTS]).argmax(axis=1)[pair_of]

    others = np.flatnonzero(~once)
    for i in range(0, len(others), WORDS_AT_ONCE):
        some = others[i : i + WORDS_AT_ONCE]
        cuts = np.cumsum(lengths[some]) - lengths[some]
        at = np.arange(lengths[some].sum()) + np.repeat(starts[some] - cuts, lengths[some])
        best[some] = np.add.reduceat(logs[context[at]] * n[at, None], cuts).argmax(axis=1)
    return best


def _classes_of(batch: pa.RecordBatch, contexts: tuple, logs: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Each word's class, and whether it had one before; without ``logs`` all others stay ``OPEN``."""
    of = batch.column("class").to_numpy().astype(np.int64)
    had = of != OPEN
    if logs is not None:
        row, context, n = contexts
        moved = ~had[row]
        of[~had] = _best_classes(row[moved], context[moved], n[moved], logs)
    return of, had


class WordClasses:
    """Exchange rounds over all words of a table made by ``count_contexts``.

    Words that have a class keep it. In each round every other word moves to the
    class that makes its neighbours likeliest, and the classes' own neighbours
    are counted anew; neither step lowers the likelihood. ``totals`` holds those
    counts by round, each for words that had a class (1) and others (0), with the
    number of words in a last column.
    """

    def __init__(self, contexts: DataFrame, rounds: int = WORD_ROUNDS) -> None:
        self.contexts = contexts
        self.logs, self.totals = None, []
        for _ in range(rounds + 1):
            self.totals.append(self._count())
            if len(self.totals) <= rounds:
                self.logs = _context_logs(self.totals[-1][:, :, :-1].sum(axis=0))

    def _count(self) -> np.ndarray:
        logs, shape = self.logs, (2, CLASSES + 1, CONTEXTS + 1)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                row, context, n = contexts = _contexts_of(batch)
                of, had = _classes_of(batch, contexts, logs)
                group = (had * (CLASSES + 1) + of) * (CONTEXTS + 1)
                total += np.bincount(group[row] + context, n, total.size).reshape(shape)
                total += np.bincount(group + CONTEXTS, minlength=total.size).reshape(shape)
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places].astype(np.int64))], ["place", "n"])

        found = self.contexts.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(shape)
        total.ravel()[found.column("place").to_numpy()] = found.column("n").to_numpy()
        return total[:, :CLASSES]

    def table(self) -> DataFrame:
        """``(word, n, class)`` of every word, with its count."""
        logs = self.logs

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, context, times = contexts = _contexts_of(batch)
                of, _ = _classes_of(batch, contexts, logs)
                n = np.bincount(row, times * (context < SIDE), len(batch)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(n), pa.array(of, pa.int32())], ["word", "n", "class"])

        return self.contexts.mapInArrow(run, "word binary, n long, class int")


def class_pairs(total: np.ndarray) -> np.ndarray:
    """How often each class follows each other one, from the last of ``WordClasses.totals``.

    Pairs with a known word are counted. Those of two others are known by their
    first and by their second class, and are spread as if these were independent.
    """
    after, before = total[:, :, :SIDE], total[:, :, SIDE:-1]
    pairs = after.sum(axis=0)[:, :CLASSES].T + before[0, :, :CLASSES]
    first, second = before[0, :, OPEN], after[0, :, OPEN]
    return pairs + np.outer(first, second) / max(second.sum(), 1)


@dataclass(frozen=True)
class ClassModel:
    """Tables of fixed size; logarithms are to base 10.

    ``words``, ``counts`` and ``classes`` hold the frequent words, ``endings``
    the classes of words never seen, by their ending. ``emission`` is the
    logarithm of each class's smoothed total, which a word's smoothed count is
    divided by.
    """

    words: list[bytes]
    counts: np.ndarray
    classes: np.ndarray
    endings: np.ndarray
    transition: np.ndarray
    emission: np.ndarray
    tokens: int
    distinct: int
    ends: int


def train_class_model(texts: DataFrame, most_frequent: int = FREQUENT_WORDS) -> tuple[ClassModel, DataFrame]:
    """The model of all rows of ``texts(text)``, and the table ``(word, n, class)`` of every word.

    About ``most_frequent`` words at most are held in the model itself.
    """
    frequent = frequent_words(cut_lineage(count_words(texts)), most_frequent)
    words = list(frequent)
    first = words[:CLUSTERED_WORDS]
    items = exchange_clusters(count_pairs(texts, first))
    classes = np.full(len(words), OPEN)
    classes[: len(first)] = items[1 : 1 + len(first)]

    if len(words) > len(first):
        near = cut_lineage(count_contexts(texts, words, classes, others=False))
        found = WordClasses(near).table().select("word", "class").toArrow()
        of = dict(zip(found.column("word").to_pylist(), found.column("class").to_pylist()))
        classes = np.array([of[w] for w in words], np.int64)
    clustered = WordClasses(cut_lineage(count_contexts(texts, words, classes)))
    total = clustered.totals[-1]

    joint = class_pairs(total)
    prior = (joint.sum(axis=0) + SMOOTHING) / (joint.sum() + SMOOTHING * CLASSES)
    transition = (joint + PRIOR_TRANSITIONS * prior) / (joint.sum(axis=1, keepdims=True) + PRIOR_TRANSITIONS)
    n, distinct = total[:, :, :SIDE].sum(axis=(0, 2)), total[:, :, -1].sum(axis=0)
    # One more word per class stands for those never seen. The end is the only member of its class.
    emission = np.log10(n + SMOOTHING * (distinct + 1))
    emission[0] = np.log10(n[0] + SMOOTHING)
    model = ClassModel(
        words, np.array([frequent[w] for w in words], np.int64), classes, items[1 + len(first) :], np.log10(transition), emission,
        int(n.sum()), int(distinct.sum()), int(n[0]),
    )
    return model, clustered.table()


# ``path`` holds the classes of the rarer words, marked by RARE, and of the words next to them.
RARE = 128
PARTS = "id {}, n_tokens long, n_known long, base double, score double, path binary, rare array<binary>, places array<binary>"


def _score_texts(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: ClassModel = shared.value
        known = pa.array(m.words, pa.binary())
        logs = np.log10(m.counts + SMOOTHING)
        base_total = np.log10(m.tokens + SMOOTHING * (m.distinct + 1))
        end_log, unseen = np.log10(m.ends + SMOOTHING), np.log10(SMOOTHING)
        for batch in _in_parts(batches):
            size = len(batch)
            words, lengths = _split_texts(batch.column("text"))
            text = np.repeat(np.arange(size), lengths)
            ids = _places_in(words, known)
            is_known = ids >= 0
            others = np.flatnonzero(~is_known)
            rare = words.take(pa.array(others)).dictionary_encode()

            # Each text stands between two ends of its own.
            at = np.arange(len(ids)) + 2 * text + 1
            text_at = np.repeat(np.arange(size), lengths + 2)
            path = np.zeros(len(text_at), np.int64)
            path[at[is_known]] = m.classes[ids[is_known]]
            path[at[others]] = RARE + m.endings[ending_numbers(rare.dictionary)][rare.indices.to_numpy()]
            is_rare = path >= RARE
            sure = np.flatnonzero(~is_rare[:-1] & ~is_rare[1:] & (text_at[:-1] == text_at[1:]))
            follows = np.flatnonzero(~is_rare[1:] & (text_at[:-1] == text_at[1:])) + 1

            def per_text(of: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
                return np.bincount(of, values, size)

            n_others = per_text(text[others])
            counts = per_text(text[is_known], logs[ids[is_known]]) + end_log
            score = counts + per_text(text_at[sure], m.transition[path[sure], path[sure + 1]])
            score -= per_text(text_at[follows], m.emission[path[follows]])

            near = is_rare.copy()
            near[1:] |= is_rare[:-1]
            near[:-1] |= is_rare[1:]
            near_lengths = per_text(text_at[near])
            in_path = (np.cumsum(near) - 1)[at[others]] - (np.cumsum(near_lengths) - near_lengths)[text[others]]
            word_in_text = text[others] * max(len(rare.dictionary), 1) + rare.indices.to_numpy()
            order = np.argsort(word_in_text, kind="stable")
            named, times = np.unique(word_in_text, return_counts=True)
            of_text, number = np.divmod(named, max(len(rare.dictionary), 1))
            offsets = pa.array(np.append(0, np.cumsum(per_text(of_text))), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(lengths + 1),
                    pa.array(lengths - n_others + (m.ends > 0)),
                    pa.array(counts + n_others * unseen - (lengths + 1) * base_total),
                    pa.array(score),
                    _binary(path[near].astype(np.uint8), near_lengths),
                    pa.ListArray.from_arrays(offsets, rare.dictionary.take(pa.array(number))),
                    pa.ListArray.from_arrays(offsets, _binary(in_path[order].astype(np.int32), times)),
                ],
                ["id", "n_tokens", "n_known", "base", "score", "path", "rare", "places"],
            )

    return run


def _add_rare_words(shared):
    """Complete the scores with the rarer words' counts and classes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: ClassModel = shared.value
        unseen = np.log10(SMOOTHING)
        for batch in batches:
            size = len(batch)
            path, lengths = _values(batch.column("path"), np.uint8)
            path, text = path.astype(np.int64), np.repeat(np.arange(size), lengths)
            is_rare = path >= RARE
            path[is_rare] -= RARE

            found = batch.column("found")
            word_text = np.repeat(np.arange(size), pc.list_value_length(found).fill_null(0).to_numpy())
            places, n, of = found.flatten().flatten()
            at, times = _values(places, np.int32)
            path[at + np.repeat((np.cumsum(lengths) - lengths)[word_text], times)] = np.repeat(of.to_numpy(), times)

            seen = np.bincount(word_text, times, size)
            counts = np.bincount(word_text, times * (np.log10(n.to_numpy() + SMOOTHING) - unseen), size)
            pair = np.flatnonzero((is_rare[:-1] | is_rare[1:]) & (text[:-1] == text[1:]))
            more = counts + np.bincount(text[pair], m.transition[path[pair], path[pair + 1]], size)
            more += np.bincount(text[is_rare], unseen - m.emission[path[is_rare]], size)
            known, base, score = (batch.column(c).to_numpy() for c in ("n_known", "base", "score"))
            columns = [batch.column("id"), batch.column("n_tokens"), known + seen.astype(np.int64), base + counts, score + more]
            yield pa.RecordBatch.from_arrays([*columns[:2], *map(pa.array, columns[2:])], ["id", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(
    docs: DataFrame, model: ClassModel, vocabulary: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id, n_tokens, n_known, base_score, score`` per row of ``docs``.

    ``score`` is the log10 probability of the whole text and its end under the
    model, ``base_score`` that under smoothed word frequencies alone, and
    ``n_known`` counts the tokens seen in training. Null and empty texts are
    an end alone. Rows that repeat are scored as often as they stand, other
    columns are ignored, and an empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = texts.schema["id"].dataType.simpleString()
    parts = texts.mapInArrow(_score_texts(shared), PARTS.format(id_type))
    parts = cut_lineage(parts.withColumn("row", F.monotonically_increasing_id()))
    rare = parts.select("row", F.explode(F.arrays_zip(F.col("rare").alias("word"), F.col("places").alias("places"))).alias("w"))
    seen = rare.select("row", "w.word", "w.places").join(vocabulary, "word")
    found = seen.groupBy("row").agg(F.collect_list(F.struct("places", "n", "class")).alias("found"))
    joined = parts.drop("rare", "places").join(found, "row", "left").drop("row")
    return joined.mapInArrow(_add_rare_words(shared), f"id {id_type}, n_tokens long, n_known long, base_score double, score double")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    held_out: Column = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0
    docs = read_table(spark, tables_dir, "documents")
    model, vocabulary = train_class_model(docs.where(~held_out).select(F.col("text").cast("binary").alias("text")))
    scored = score_texts(docs, model, vocabulary).withColumnRenamed("id", "doc_id")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
