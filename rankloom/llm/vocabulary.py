"""Byte-level BPE vocabularies, read from ``.tiktoken`` rank files or ``tokenizers`` JSON files."""

from __future__ import annotations

import base64
import json
from array import array
from functools import lru_cache

import tiktoken

#: How byte-level BPE splits a text before merging bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=4)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary file, without its special tokens."""
    with open(path, "rb") as file:
        content = file.read()
    if not path.endswith(".json"):
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    # The JSON form writes printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    described = json.loads(content)
    special = {t["content"] for t in described["added_tokens"] if t["special"]}
    return {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items()
            if token not in special}


@lru_cache(maxsize=4)
def encoding(path: str) -> tiktoken.Encoding:
    """An encoder for the vocabulary file; special tokens' strings in a text are ordinary text."""
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def encode_texts(texts: list[str | None], path: str, end_id: int) -> list[bytes]:
    """Ids of each text, then ``end_id``, packed as little-endian 32-bit integers; a null text is empty."""
    encode = encoding(path).encode_ordinary
    return [array("I", [*encode(t or ""), end_id]).tobytes() for t in texts]
