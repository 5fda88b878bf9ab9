"""Byte-level BPE token ids from a public vocabulary file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
# How the vocabulary splits text before merging: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# ``tiktoken`` gives up on a run of about a million white-space characters.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(rf"(?:\A|\S)\s{{{LONG_SPACE}}}")


def read_vocabulary(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file in ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def load_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """An encoder with the ids of ``vocabulary``; strings of special tokens are ordinary text.

    The file writes printable Latin-1 bytes as themselves and the others, in
    order, as the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in json.loads(vocabulary)["model"]["vocab"].items()}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: bytes, special_tokens: bool) -> Tokenizer:
    """The tokenizer that ``vocabulary`` describes; without ``special_tokens``, their strings are ordinary text."""
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    tokenizer.encode_special_tokens = not special_tokens
    return tokenizer


@lru_cache(maxsize=2)
def text_encoder(vocabulary: bytes, special_tokens: bool = True) -> Callable[[str], list[int]]:
    """A function from a text to its ids, the same for every text as those of ``load_tokenizer``.

    ``tiktoken`` is several times faster and encodes most texts. Those that
    hold a special token's string or a very long run of white space go through
    the tokenizer itself.
    """
    fast = load_encoding(vocabulary).encode_ordinary
    added = [t["content"] for t in json.loads(vocabulary).get("added_tokens", ())] if special_tokens else []

    def encode(text: str) -> list[int]:
        if any(t in text for t in added) or (len(text) >= LONG_SPACE and _LONG_SPACE.search(text)):
            return load_tokenizer(vocabulary, special_tokens).encode(text, add_special_tokens=False).ids
        return fast(text)

    return encode
