"""Chat training data as prefix trees.

Conversations that begin with the same turns share them: each tree holds the
tokens of a shared turn once, depth-first. Position ids count along a
conversation, as if it stood alone, and each turn lists the token intervals of
the turns before it, which are all that it may attend to besides itself.

Sorting conversations by the hashes of their turns puts those with a common
beginning side by side, in depth-first order. So trees are built from
neighbours in sorted partitions, and a beginning that very many conversations
share is spread over many trees of bounded size.

Turns are marked by control strings. Control strings inside texts get a
backslash after their first character, and one more if they have some
already, so a text can neither open nor close a turn and can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivewatch.llm.tokens import load_encoding, read_vocabulary, text_encoder

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Strings that chat templates in common use give a meaning.
CONTROL = (TURN_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TREE_TOKENS = 8192
TREE_CONVERSATIONS = 512
LEARNED_ROLE = "assistant"

_PLAIN = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` restores it."""
    return _PLAIN.sub(r"\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What opens a turn, its text, and what closes it."""
    name = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"{TURN_START}{escape(name)}\n", escape(text), f"{TURN_END}\n"


def parse_turns(text: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` pairs of a formatted conversation."""
    turns = []
    for turn in text.split(f"{TURN_END}\n")[:-1]:
        name, _, said = turn.removeprefix(TURN_START).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
        turns.append((role, unescape(said)))
    return turns


SPANS = "array<struct<start:int,end:int>>"
TREE = (
    "ids array<int>, positions array<int>, "
    f"turns array<struct<start:int,end:int,loss_start:int,loss_end:int,attends:{SPANS}>>, "
    "conversations array<struct<id:{},turns:array<int>>>"
)


class _Tree:
    def __init__(self) -> None:
        self.ids: list[int] = []
        self.positions: list[int] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the last conversation has in common with ``turns``."""
        same = 0
        while same < min(len(turns), len(self.path)) and self.path[same][0] == turns[same]:
            same += 1
        return same

    def add(self, conversation, turns: list[tuple[str, str]], encoded: list[tuple[list[int], ...]]) -> None:
        del self.path[self.shared(turns) :]
        for turn, (opening, said, closing) in zip(turns[len(self.path) :], encoded):
            before = [{"start": self.turns[i]["start"], "end": self.turns[i]["end"]} for _, i in self.path]
            position, start = sum(s["end"] - s["start"] for s in before), len(self.ids)
            self.ids += opening + said + closing
            self.positions += range(position, position + len(self.ids) - start)
            loss = start + len(opening), start + len(opening) + len(said) * (turn[0] == LEARNED_ROLE)
            self.path.append((turn, len(self.turns)))
            self.turns.append({"start": start, "end": len(self.ids), "loss_start": loss[0], "loss_end": loss[1], "attends": before})
        self.conversations.append({"id": conversation, "turns": [i for _, i in self.path]})


def conversation_trees(
    conversations: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    max_tokens: int = TREE_TOKENS,
    max_conversations: int = TREE_CONVERSATIONS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Training trees from one row per turn.

    Each row is a tree: ``ids`` and ``positions`` per token; ``turns`` with
    their token ranges, the range that bears loss (the text of the assistant's
    turns) and the ranges they attend to; and ``conversations`` with their ids
    and turns. A tree has at most ``max_tokens`` tokens, unless one
    conversation alone is longer, which then stays whole. It also holds at most
    ``max_conversations``, since copies add no tokens and a row must end
    somewhere; the next tree then repeats the turns that they share.

    Turns follow their number, then role and text; repeated rows are repeated
    turns. Null roles and texts are empty, and turns with a null id form one
    conversation. Other columns are ignored; an empty table gives no trees.
    """
    spark = conversations.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer_dir))
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    turn = F.struct(F.col(turn_column).alias("turn"), filled(role_column).alias("role"), filled(text_column).alias("text"))
    whole = conversations.groupBy(F.col(id_column).alias("id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    digest = F.transform("turns", lambda t: F.lpad(F.hex(F.xxhash64(t["role"], t["text"])), 16, "0"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = whole.withColumn("path", F.array_join(digest, "")).repartitionByRange(parts, "path", "id")
    ordered = ordered.sortWithinPartitions("path", "id").select("id", "turns")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, tree, kind = text_encoder(vocabulary.value, special_tokens=False), _Tree(), None
        for batch in batches:
            kind = batch.schema.field("id").type
            for conversation, turns in zip(*batch.columns):
                turns = [(t["role"], t["text"]) for t in turns.as_py()]
                same = tree.shared(turns)
                new = [tuple(map(encode, format_turn(*t))) for t in turns[same:]]
                size = len(tree.ids) + sum(len(part) for t in new for part in t)
                if tree.conversations and (not same or size > max_tokens or len(tree.conversations) >= max_conversations):
                    yield _tree_row(tree, kind)
                    tree = _Tree()
                    new = [tuple(map(encode, format_turn(*t))) for t in turns[:same]] + new
                tree.add(conversation.as_py(), turns, new)
        if tree.conversations:
            yield _tree_row(tree, kind)

    return ordered.mapInArrow(run, TREE.format(whole.schema["id"].dataType.simpleString()))


def _tree_row(tree: _Tree, id_type: pa.DataType) -> pa.RecordBatch:
    number, numbers = pa.int32(), pa.list_(pa.int32())
    span = [("start", number), ("end", number)]
    turn = pa.struct([*span, ("loss_start", number), ("loss_end", number), ("attends", pa.list_(pa.struct(span)))])
    conversation = pa.struct([("id", id_type), ("turns", numbers)])
    return pa.RecordBatch.from_arrays(
        [
            pa.array([tree.ids], numbers),
            pa.array([tree.positions], numbers),
            pa.array([tree.turns], pa.list_(turn)),
            pa.array([tree.conversations], pa.list_(conversation)),
        ],
        ["ids", "positions", "turns", "conversations"],
    )


def read_trees(trees: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The conversations in ``trees``, read back from their tokens.

    ``formatted`` is a conversation's text with its template: the tokens that
    its last turn attends to, then that turn. ``turns`` are the roles and texts
    parsed from it, and ``learned`` is the text of the tokens that bear loss.
    """
    vocabulary = trees.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))
    id_type = trees.schema["conversations"].dataType.elementType["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = load_encoding(vocabulary.value).decode
        for batch in batches:
            kind = batch.schema.field("conversations").type.value_type.field("id").type
            for ids, turns, conversations in zip(*map(batch.column, ("ids", "turns", "conversations"))):
                ids, turns, rows = ids.as_py(), turns.as_py(), []
                for c in conversations.as_py():
                    last = turns[c["turns"][-1]]
                    text = "".join(decode(ids[s["start"] : s["end"]]) for s in [*last["attends"], last])
                    own = [turns[i] for i in c["turns"]]
                    learned = "".join(unescape(decode(ids[t["loss_start"] : t["loss_end"]])) for t in own)
                    parsed = [{"role": r, "text": t} for r, t in parse_turns(text)]
                    rows.append((c["id"], text, parsed, learned))
                turn = pa.struct([("role", pa.string()), ("text", pa.string())])
                types = [kind, pa.string(), pa.list_(turn), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["id", "formatted", "turns", "learned"]
                )

    return trees.select("ids", "turns", "conversations").mapInArrow(
        run, f"id {id_type}, formatted string, turns array<struct<role:string,text:string>>, learned string"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` as trees, read them back, and sum up what each one holds."""
    found = read_trees(conversation_trees(conversations))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        F.col("id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
