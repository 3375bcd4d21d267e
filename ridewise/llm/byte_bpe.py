"""Byte-level BPE from a vocabulary in the JSON format of the ``tokenizers`` library, with lean id lists."""

from __future__ import annotations

import hashlib
import json
import os
import re

import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"

#: How byte-level vocabularies split a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{50000}")


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in such a vocabulary: printable ones for themselves, the next free ones for the others."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder:
    """Texts as ids and back; control strings in a text are plain text."""

    def __init__(self, definition: str):
        told = json.loads(definition)
        reserved = {token["content"] for token in told["added_tokens"]}
        meaning = byte_characters()
        self.tokens = {i: bytes(meaning[c] for c in token) for token, i in told["model"]["vocab"].items() if token not in reserved}
        self.size = 1 + max(*self.tokens, *(token["id"] for token in told["added_tokens"]), 0)
        merged = [told["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in told["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the vocabulary must rise in the order of its merges")
        ranks = {token: i for i, token in self.tokens.items()}
        self._fast = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._slow, self._definition = None, definition

    def encode(self, text: str) -> list[int]:
        if len(text) >= 50_000 and _LONG_SPACE.search(text):  # too long a run for the faster library's pattern
            if self._slow is None:
                self._slow = Tokenizer.from_str(self._definition)
                self._slow.encode_special_tokens = True
            return self._slow.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)

    def decode(self, ids: list[int]) -> str:
        return self._fast.decode_bytes(ids).decode("utf-8", "replace")


_ENCODERS: dict[str, ByteEncoder] = {}


def byte_encoder(definition: str) -> ByteEncoder:
    """The encoder of a vocabulary; a worker process makes it once."""
    key = hashlib.md5(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[key] = ByteEncoder(definition)
    return _ENCODERS[key]


def read_definition(vocabulary: str | None = None) -> str:
    """The vocabulary file's text; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()
