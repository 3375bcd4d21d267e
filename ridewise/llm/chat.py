"""Conversations as token ids with a loss mask.

Roles and texts are encoded on their own and joined by reserved ids, which no
text can produce.  A prefix sum over the ids that open and close an assistant's
text gives the mask, so it covers exactly those texts.  Control strings inside a
role or text are escaped, so the formatted string can be read back as well.

Defined results: turns are taken in order of ``turn`` (null first), then role and
text; repeated rows are repeated turns.  A null role or text counts as empty.  A
conversation is one row of output, so its length is bounded by what a row holds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.llm.byte_bpe import byte_encoder, read_definition

START, BODY, END = "<|im_start|>", "<|im_body|>", "<|im_end|>"
LEARNT_ROLE = "assistant"
SLICE_ROWS = 256  # conversations that a task unpacks at a time
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """``text`` without any control string: each ``<|`` gets a backslash, and each escaped one another."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class ChatFormat:
    """Formats and reads conversations with a vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        self.encoder = byte_encoder(definition)
        self.reserved = {START: self.encoder.size, BODY: self.encoder.size + 1, END: self.encoder.size + 2}
        self.strings = {i: s for s, i in self.reserved.items()}

    def assemble(self, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, loss mask) of a conversation, a list of (role, text)."""
        ids: list[int] = []
        steps: list[tuple[int, int]] = []
        for role, text in turns:
            learnt = role == LEARNT_ROLE
            ids.append(self.reserved[START])
            ids += self.encoder.encode(escape(role or ""))
            ids.append(self.reserved[BODY])
            steps.append((len(ids), learnt))
            ids += self.encoder.encode(escape(text or ""))
            steps.append((len(ids), -learnt))
            ids.append(self.reserved[END])
        change = np.zeros(len(ids) + 1, np.int8)
        for at, step in steps:
            change[at] += step
        return np.array(ids, np.int32), np.cumsum(change, dtype=np.int8)[:-1] > 0

    def string(self, ids: np.ndarray) -> str:
        """The formatted string that ``ids`` stand for."""
        places = np.flatnonzero(ids >= self.reserved[START])
        out, start = [], 0
        for at in [*places.tolist(), len(ids)]:
            out.append(self.encoder.decode(ids[start:at].tolist()))
            out.append(self.strings[int(ids[at])] if at < len(ids) else "")
            start = at + 1
        return "".join(out)

    @staticmethod
    def turns(told: str) -> list[tuple[str, str]]:
        """The turns (role, text) of a formatted string."""
        turns = [t.split(BODY) for t in told.removeprefix(START).removesuffix(END).split(END + START)]
        return [(unescape(role), unescape(text)) for role, text in turns] if told else []

    def read(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """The turns (role, text) of formatted ``ids``."""
        return self.turns(self.string(ids))

    def learnt(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """All text under the loss mask."""
        edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
        return "".join(unescape(self.string(ids[a:b])) for a, b in edges.reshape(-1, 2).tolist())


def formatted(conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(conv_id, ids, mask) of each conversation in rows of (conv_id, turn, role, text)."""
    shared = conversations.sparkSession.sparkContext.broadcast(read_definition(vocabulary))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ChatFormat(shared.value)
        for batch in slices(batches):
            rows = [own.assemble([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"].to_pylist()]
            ends = pa.array(np.cumsum([0, *(len(ids) for ids, _ in rows)]), pa.int32())
            ids, mask = (pa.ListArray.from_arrays(ends, np.concatenate(column)) for column in zip(*rows))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], ids, mask], ["conv_id", "ids", "mask"])

    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return turns.mapInArrow(assemble, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, ids array<int>, mask array<boolean>")


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of some rows, so that only these are unpacked at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def conversation_digests(conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Format every conversation, read it back from its ids and mask, and return digests of what was read."""
    found = formatted(conversations, vocabulary)
    shared = conversations.sparkSession.sparkContext.broadcast(read_definition(vocabulary))

    def digest(own: ChatFormat, ids: np.ndarray, mask: np.ndarray) -> dict:
        string, learnt = own.string(ids), own.learnt(ids, mask)
        turns = own.turns(string)
        return {
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
            "loss_chars": len(learnt),
            "loss_sha256": hashlib.sha256(learnt.encode()).hexdigest(),
            "formatted_chars": len(string),
        }

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ChatFormat(shared.value)
        for batch in slices(batches):
            rows = [digest(own, i.values.to_numpy(), m.values.to_numpy(zero_copy_only=False)) for i, m in zip(batch["ids"], batch["mask"])]
            told = pa.RecordBatch.from_pylist(rows)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *told.columns], ["conv_id", *told.schema.names])

    kind = found.schema["conv_id"].dataType.simpleString()
    return found.mapInArrow(read_back, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
