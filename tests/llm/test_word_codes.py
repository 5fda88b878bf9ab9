"""Token ids from distinct words against a tokenizer that reads whole texts, and back to the texts."""

import hashlib

import pytest
import tiktoken

from drivewatch.llm.tokens import SPLIT_PATTERN
from drivewatch.llm.word_codes import decode_corpus, document_tokens, encode_corpus, read_ranks, token_bytes
from drivewatch.sources.files import read_table


@pytest.fixture(scope="module")
def encode():
    ranks = {token: i for i, token in token_bytes(read_ranks()).items()}
    return tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


TEXTS = [None, "", " ", "It's  a\n\n test", "ééé naïve 東京 🙂🙂", "<|endoftext|>", "a" * 70000, "x" + " " * 70000 + "y", "one two " * 40000, "It's  a\n\n test"]


@pytest.mark.parametrize("block_chars", [1, 50, 4 << 20])
def test_ids_equal_those_of_whole_texts_and_decode_to_them(spark, encode, block_chars):
    rows = [(i, t, 1, 2) for i, t in enumerate(TEXTS)] + [(None, "no id", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words int, tokens int")
    found = decode_corpus(encode_corpus(docs, with_decoded=True, block_chars=block_chars), output_column="again").collect()
    assert all(r.again == r.decoded for r in found)
    assert sorted((-1 if r.id is None else r.id, r.tokens, bytes(r.decoded)) for r in found) == sorted(
        (-1 if i is None else i, encode(t or ""), (t or "").encode()) for i, t, _, _ in rows
    )


def test_no_rows_and_only_empty_texts(spark):
    docs = spark.createDataFrame([(1, ""), (1, None)], "doc_id int, text string")
    assert [(r.id, r.tokens) for r in encode_corpus(docs).collect()] == [(1, []), (1, [])]
    assert encode_corpus(docs.limit(0)).count() == 0
    assert decode_corpus(encode_corpus(docs.limit(0))).count() == 0


def test_unknown_ids_decode_to_null(spark):
    rows = [(1, [0, 1]), (2, None), (3, []), (4, [0, None]), (5, [50256]), (6, [-1]), (7, [1])]
    table = token_bytes(read_ranks())
    found = {r.id: r.text for r in decode_corpus(spark.createDataFrame(rows, "id int, tokens array<long>"), output_column="text").collect()}
    assert found == {1: table[0] + table[1], 2: None, 3: b"", 4: None, 5: None, 6: None, 7: table[1]}


def test_digests_of_documents(spark, odd, encode):
    digest = lambda data: hashlib.sha256(data).hexdigest()
    found = {r.doc_id: tuple(r)[1:] for r in document_tokens(spark, odd).collect()}
    texts = {r.doc_id: r.text or "" for r in read_table(spark, odd, "documents").select("doc_id", "text").collect()}
    ids = {i: encode(t) for i, t in texts.items()}
    assert found == {
        i: (len(ids[i]), digest(",".join(map(str, ids[i])).encode()), digest(t.encode())) for i, t in texts.items()
    }
