"""Byte-pair encoding with certain cuts, for vocabularies that mark word ends.

Merges only ever join neighbouring symbols into a vocabulary token.  So where
two neighbouring bytes occur next to each other inside no token, no merge can
cross, and the text can be cut there for certain.  A word is cut at all such
places, the pieces are encoded on their own, and their ids are joined.  The
results equal those of encoding the word whole, and short pieces recur often
enough for a bounded memory of them to save most of the work.

Defined results: a null or blank text has no ids and decodes to an empty text.
Texts are encoded whole, whatever their length.  Characters that can't be
encoded as UTF-8 don't occur in Spark's strings.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.common import chunks_of_texts, read_table

VOCABULARY = "word_bpe_49k.json"
#: Words, and pieces of words, that a task remembers before it starts anew.
WORDS_KEPT = 400_000
#: Bytes of text, about, whose ids and decoded texts a task holds at once.
CHUNK_BYTES = 2 << 20
#: Letters of a fragment beyond which pairs to merge are kept in a heap.
LONG_PIECE = 300
_SPACE = regex.compile(r"\p{White_Space}+")
#: Characters that str.split() takes for blanks though Unicode's White_Space doesn't.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes and decodes with a byte-level word BPE in the JSON format of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        told = json.loads(definition)
        model = told["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.special = {x["content"]: x["id"] for x in told["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.letters = _byte_letters()
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p for p in told["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.parts = regex.compile(split["pattern"]["Regex"].replace(r"[^\s", r"[^\p{White_Space}"))
        inside = set()
        for token in self.ids:
            bare = token.removesuffix(self.end)
            inside.update(zip(bare, bare[1:]))
        letters = list(self.letters.values())
        #: Pairs of bytes that stand next to each other in no token.
        self.cuts = {a + b for a in letters for b in letters} - {a + b for a, b in inside}
        self.words: dict[str, tuple[bytes, str]] = {}
        self.pieces: dict[str, list[int]] = {}
        self.endings: dict[str, list[int]] = {}

    def fragments(self, part: str) -> list[str]:
        """``part`` cut between all pairs of bytes that no token holds."""
        pairs = list(map(add, part, part[1:]))
        if self.cuts.isdisjoint(pairs):
            return [part]
        at = [i for i, pair in enumerate(pairs, 1) if pair in self.cuts]
        return [part[a:b] for a, b in zip([0, *at], [*at, len(part)])]

    def merge(self, piece: str, ends_word: bool) -> list[int]:
        """The ids of one fragment: merge the pair of lowest rank until none is left."""
        symbols = list(piece)
        if ends_word:
            symbols[-1] += self.end
        if len(symbols) > LONG_PIECE:
            return [self.ids[s] for s in self._merged_by_heap(symbols)]
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((symbols[at - 1], symbols[at]), never)
            if at < len(ranks):
                ranks[at] = rank((symbols[at], symbols[at + 1]), never)
        return [self.ids[s] for s in symbols]

    def _merged_by_heap(self, symbols: list[str]) -> list[str]:
        """The same merges for a very long fragment, in a time that grows little faster than its length."""
        rank, end = self.ranks.get, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank(pair)) is not None]
        heapify(heap)
        while heap:
            found, i = heappop(heap)
            j = after[i]
            if j == end or rank((symbols[i], symbols[j])) != found:
                continue  # one of the two has been merged since
            symbols[i], symbols[j], after[i] = symbols[i] + symbols[j], "", after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (r := rank((symbols[a], symbols[b]))) is not None:
                    heappush(heap, (r, a))
        return [s for s in symbols if s]

    def _part(self, part: str) -> list[int]:
        shown = part if part.isascii() and part.isprintable() else "".join(map(self.letters.__getitem__, part.encode()))
        *inner, last = self.fragments(shown)
        out: list[int] = []
        for piece in inner:
            if (ids := self.pieces.get(piece)) is None:
                self.pieces[piece] = ids = self.merge(piece, False)
            out += ids
        # whole words are remembered anyway, so the last fragment is only worth it if it isn't one
        if not inner:
            return self.merge(last, True)
        if (ids := self.endings.get(last)) is None:
            self.endings[last] = ids = self.merge(last, True)
        return out + ids

    def word(self, word: str) -> list[int]:
        """The ids of a text without white space."""
        out: list[int] = []
        for i, text in enumerate(self.special_pattern.split(word) if self.special_pattern and "<" in word else [word]):
            if i % 2:
                out.append(self.special[text])
                continue
            if not text.isascii():
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            text = text.lower()
            for part in [text] if text.isalpha() and text.isascii() else self.parts.findall(text):
                out += self._part(part)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: their tokens, parted by blanks, as the vocabulary names no decoder."""
        return " ".join([self.tokens[i] for i in ids])

    def texts(self, text: str) -> tuple[np.ndarray, str]:
        """The ids of a whole text, and the text that they decode to."""
        words = _SPACE.split(text) if _SEPARATORS.search(text) else text.split()
        known, out = self.words, []
        for word in words:
            if (found := known.get(word)) is None:
                ids = self.word(word)
                known[word] = found = pack(f"<{len(ids)}I", *ids), self.decode(ids)
            out.append(found)
        if len(known) > WORDS_KEPT or len(self.pieces) + len(self.endings) > WORDS_KEPT:
            known.clear()
            self.pieces.clear()
            self.endings.clear()
        return np.frombuffer(b"".join([x[0] for x in out]), "<u4"), " ".join([x[1] for x in out if x[0]])


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The encoder of a vocabulary; a worker process makes it once."""
    key = hashlib.md5(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def read_definition(vocabulary: str | None = None) -> str:
    """The vocabulary file's text; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encoded(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """(ids, decoded) of a text column."""
    shared = spark.sparkContext.broadcast(read_definition(vocabulary))

    @F.arrow_udf("struct<ids array<int>, decoded string>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(shared.value)
        for column in columns:
            for texts in chunks_of_texts((t.as_py() for t in column), CHUNK_BYTES):
                rows = [own.texts(t.decode()) for t in texts]
                ids = pa.array([x[0].astype(np.int32) for x in rows], pa.list_(pa.int32()))
                yield pa.StructArray.from_arrays([ids, pa.array([x[1] for x in rows], pa.string())], ["ids", "decoded"])

    return encode(text.cast("binary"))


def digests(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """(n_tokens, ids_sha256, decoded_sha256) of a text column, without the ids themselves."""
    shared = spark.sparkContext.broadcast(read_definition(vocabulary))
    shape = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}

    @F.arrow_udf("struct<n_tokens long, ids_sha256 string, decoded_sha256 string>")
    def digest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(shared.value)
        for column in columns:
            rows = []
            for texts in chunks_of_texts(column.to_pylist()):
                for text in texts:
                    ids, decoded = own.texts(text.decode())
                    rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(shape.values())], list(shape))

    return digest(text.cast("binary"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return the token count and digests of both results."""
    documents = read_table(spark, data_dir, "documents")
    found = documents.select("doc_id", digests(spark, F.col("text")).alias("found"))
    return found.select("doc_id", "found.n_tokens", "found.ids_sha256", "found.decoded_sha256")
