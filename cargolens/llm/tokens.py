"""Byte-level BPE token ids from a public vocabulary file, encoded in Arrow batches."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

VOCABULARY = "byte_bpe_50k.json"
#: Splits a text into pieces that are encoded on their own (possessive form of the vocabulary's own rule).
PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's JSON, read where the job starts; by default from the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoding(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for the vocabulary; ``encode(text, allowed_special="all")`` gives an added token's text its single id.

    Such files write a byte as a printable character: itself where it is one
    in Latin-1, else the next free code point from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
    parsed = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
