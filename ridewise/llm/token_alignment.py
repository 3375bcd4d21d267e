"""How two tokenizers cut the same text: which tokens of one stand where tokens of the other do.

Both encode each text.  Where tokens of both end at the same byte, a group ends; two
tokens are linked if they share a group.  Over all texts, a pair of ids counts the
documents that link it, which tells the usual counterparts of an id in the other vocabulary.

Tasks work on Arrow columns: the id lists of a megabyte of text are flattened with
their parent indices, ends are cumulative sums within a text, and a hash join on (text, end)
finds the common ends.  A chunk's pairs are counted by document and numbered, so the texts
only keep numbers.  Spark adds the counts up and brings them back to the chunks that need them.

Defined results: texts that are null or empty, or that either tokenizer does not give back
byte by byte, have no tokens: their counts are 0 and their digest is the empty string.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.llm.byte_bpe import byte_encoder, read_definition
from ridewise.llm.common import read_table
from ridewise.session import workspace

PIECES = "piece_bpe_32k.model"
CHUNK_BYTES = 1 << 20
WIDE_GROUP = 1024  # links of a group beyond which equal tokens in it are counted before they are paired
_WIDTH = 1 << 32


class Alignment:
    """Aligns texts under a byte-level BPE vocabulary (A) and a sentencepiece model (B)."""

    def __init__(self, definition: str, pieces: bytes):
        self.a, self.b = byte_encoder(definition), sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        own = [self.a.tokens.get(i, b"") for i in range(self.a.size)]
        other = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.bytes = pa.array(own, pa.large_binary()), pa.array(other, pa.large_binary())
        # each id as text, with what may follow it
        self.told = pa.array([f"{i}{end}" for n, ends in ((len(own), ",|"), (len(other), ",;")) for end in ends for i in range(n)], pa.large_string())
        self.told_from = np.cumsum([0, len(own), len(own), len(other)])

    def _ends(self, side: int, lists: pa.ListArray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The end of every token within its text, and which texts the tokens give back."""
        spelled = self.bytes[side].take(pc.list_flatten(lists))
        ends = np.frombuffer(spelled.buffers()[1], np.int64, len(spelled) + 1) if len(spelled) else np.zeros(1, np.int64)
        bounds = ends[lists.offsets.to_numpy()]
        data = memoryview(spelled.buffers()[2] or b"")
        same = np.array([bytes(data[i:j]) == t for i, j, t in zip(bounds[:-1].tolist(), bounds[1:].tolist(), texts)], bool)
        return ends[1:] - np.repeat(bounds[:-1], np.diff(lists.offsets.to_numpy())), same

    def align(self, texts: list[str | None]) -> dict[str, pa.Array | list]:
        """The columns of each text's row, and ``pairs``: (a, b, docs) of each pair that the texts link."""
        spaced = [f" {t}" if t else "" for t in texts]
        lists = [_lists([self.a.encode(t) for t in spaced]), _lists(self.b.encode([t or "" for t in texts], num_threads=1))]
        raw = [t.encode() for t in spaced]
        ends, same = zip(*(self._ends(side, lists[side], raw) for side in (0, 1)))
        if not (same[0] & same[1]).all():
            keep = same[0] & same[1]
            ends = [e[np.repeat(keep, np.diff(x.offsets.to_numpy()))] for e, x in zip(ends, lists)]
            lists = [_lists([ids if k else [] for ids, k in zip(x.to_pylist(), keep)]) for x in lists]
        ids = [pc.list_flatten(x).to_numpy() for x in lists]
        parents = [pc.list_parent_indices(x) for x in lists]

        keyed = [pa.table({"text": p, "end": e, f"at{side}": np.arange(len(e))}) for side, (p, e) in enumerate(zip(parents, ends))]
        common = keyed[0].join(keyed[1], ["text", "end"], join_type="inner", use_threads=False).sort_by("at0")
        last = [common[f"at{side}"].to_numpy() for side in (0, 1)]
        group_text = common["text"].to_numpy()
        size = [np.diff(x, prepend=-1) for x in last]
        first = [x - n + 1 for x, n in zip(last, size)]
        links = size[0] * size[1]
        out = {"n_a": np.diff(lists[0].offsets.to_numpy()), "n_b": np.diff(lists[1].offsets.to_numpy())}
        out["n_groups"] = np.bincount(group_text, minlength=len(texts))
        out["n_links"] = _sums(group_text, links, len(texts))
        out["groups_sha256"] = self._digests(ids, first, last, size, out["n_a"] + out["n_b"])
        return out | self._pairs(ids, first, size, links, group_text, len(texts))

    def _digests(self, ids: list, first: list, last: list, size: list, tokens: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, told as ``a1,a2|b1;a3|b2,b3``."""
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        before = [np.repeat(first[1], size[0]), np.repeat(last[0] + 1, size[1])]  # tokens of the other side that come earlier
        for side in (0, 1):
            closing = np.zeros(len(ids[side]), np.int64)
            closing[last[side]] = 1
            order[np.arange(len(ids[side])) + before[side]] = self.told_from[2 * side + closing] + ids[side]
        told = self.told.take(pa.array(order))
        if not len(told):
            return [""] * len(tokens)
        ends = np.frombuffer(told.buffers()[1], np.int64, len(told) + 1)[np.concatenate([[0], np.cumsum(tokens)])].tolist()
        data = memoryview(told.buffers()[2])
        return [hashlib.sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]

    def _pairs(self, ids: list, first: list, size: list, links: np.ndarray, group_text: np.ndarray, texts: int) -> dict:
        """Each text's linked pairs by number, how often it links them, and the pairs with their documents."""
        narrow = links <= WIDE_GROUP
        n = links[narrow]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        width = np.repeat(size[1][narrow], n)
        a = ids[0][np.repeat(first[0][narrow], n) + place // width]
        b = ids[1][np.repeat(first[1][narrow], n) + place % width]
        parts = [(np.repeat(group_text[narrow], n), a.astype(np.int64) * _WIDTH + b, np.ones(len(a), np.int64))]
        for g in np.flatnonzero(~narrow):
            (x, p), (y, q) = (np.unique(ids[s][first[s][g] : first[s][g] + size[s][g]], return_counts=True) for s in (0, 1))
            parts.append((np.full(len(x) * len(y), group_text[g]), (x.astype(np.int64)[:, None] * _WIDTH + y).ravel(), np.outer(p, q).ravel()))
        text, pair, times = (np.concatenate(column) for column in zip(*parts))
        numbered = pa.array(pair).dictionary_encode()
        linked = pa.table({"text": text, "pair": numbered.indices, "times": times}).group_by(["text", "pair"], use_threads=False).aggregate([("times", "sum")])
        linked = linked.sort_by("text")
        docs = linked.group_by("pair", use_threads=False).aggregate([("pair", "count")]).sort_by("pair")["pair_count"]
        told = numbered.dictionary.to_numpy()
        starts = pa.array(np.searchsorted(linked["text"].to_numpy(), np.arange(texts + 1)), pa.int32())
        return {
            "linked": pa.ListArray.from_arrays(starts, linked["pair"].combine_chunks()),
            "times": pa.ListArray.from_arrays(starts, linked["times_sum"].combine_chunks()),
            "pairs": pa.StructArray.from_arrays([pa.array(told // _WIDTH), pa.array(told % _WIDTH), docs.combine_chunks()], ["a", "b", "docs"]),
        }


def _lists(ids: list[list[int]]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
    flat = np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def _sums(places: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    out = np.zeros(length, np.int64)
    np.add.at(out, places, values)
    return out


_ALIGNERS: dict[tuple[str, bytes], Alignment] = {}


def _aligner(definition: str, pieces: bytes) -> Alignment:
    key = (hashlib.md5(definition.encode()).hexdigest(), hashlib.md5(pieces).digest())
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Alignment(definition, pieces)
    return _ALIGNERS[key]


def _aligned(documents: DataFrame, definition: str, pieces: bytes, chunk_bytes: int) -> DataFrame:
    """Each text's counts, digest and linked pairs, by chunk; the first text of a chunk carries its ``pairs``."""
    shared = documents.sparkSession.sparkContext.broadcast((definition, pieces))
    counts = ["n_a", "n_b", "n_groups", "n_links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number = _aligner(*shared.value), 0
        for part, ids, texts in _chunks(batches, chunk_bytes):
            found = own.align(texts)
            n = len(texts)
            whole = pa.ListArray.from_arrays(pa.array([0, *[len(found["pairs"])] * n], pa.int32()), found["pairs"])
            columns = {"doc_id": ids, "chunk": pa.array([part * _WIDTH + number] * n, pa.int64())}
            columns |= {name: pa.array(found[name], pa.int64()) for name in counts}
            columns |= {"groups_sha256": pa.array(found["groups_sha256"], pa.string()), "linked": found["linked"], "times": found["times"], "pairs": whole}
            yield pa.RecordBatch.from_pydict(columns)
            number += 1

    told = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.spark_partition_id().alias("part"))
    shape = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, chunk long, n_a long, n_b long, n_groups long, n_links long"
    shape += ", groups_sha256 string, linked array<int>, times array<long>, pairs array<struct<a:long,b:long,docs:long>>"
    return told.mapInArrow(align, shape)


def _chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[tuple[int, pa.Array, list[str | None]]]:
    """(partition, ids, texts) of successive rows with about ``chunk_bytes`` of text together."""
    ids, texts, size, part = [], [], 0, 0
    for batch in batches:
        start = 0
        for i, text in enumerate(batch["text"]):
            part = batch["part"][0].as_py()
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= chunk_bytes:
                yield part, pa.concat_arrays([*ids, batch["doc_id"][start : i + 1]]), texts
                ids, texts, size, start = [], [], 0, i + 1
        ids.append(batch["doc_id"][start:])
    if texts:
        yield part, pa.concat_arrays(ids), texts


def align_documents(documents: DataFrame, vocabulary: str | None = None, pieces: str | None = None, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """How the tokens of each row's ``text`` align, by ``doc_id``.

    ``n_a`` and ``n_b`` tokens form ``n_groups`` with ``n_links``; ``n_best`` of the links are the most frequent ones
    of their A id, ``count_sum`` adds up how many documents have each link, and ``groups_sha256`` tells the groups apart.
    """
    spark = documents.sparkSession
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        model = file.read()
    path = workspace(spark, "token_alignment")
    _aligned(documents, read_definition(vocabulary), model, chunk_bytes).write.parquet(path)
    stored = spark.read.parquet(path)

    partial = spark.read.parquet(path).select("chunk", F.posexplode("pairs").alias("pair", "found")).select("chunk", "pair", "found.*")
    totals = partial.groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    totals = totals.withColumn("is_best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))
    valued = partial.drop("docs").join(totals, ["a", "b"]).select("chunk", "pair", "docs", "is_best")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]

    def add_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("pair")
        docs, best = pairs["docs"].to_numpy(), pairs["is_best"].to_numpy()
        linked, times = pc.list_flatten(texts["linked"]).to_numpy(), pc.list_flatten(texts["times"]).to_numpy()
        text = pc.list_parent_indices(texts["linked"].combine_chunks()).to_numpy()
        out = texts.select(columns)
        for name, values in (("n_best", times * best[linked]), ("count_sum", times * docs[linked])) if len(linked) else (("n_best", times), ("count_sum", times)):
            out = out.append_column(name, pa.array(_sums(text, values, len(texts))))
        return out.append_column("groups_sha256", texts["groups_sha256"])

    shape = stored.select(*columns, F.col("n_a").alias("n_best"), F.col("n_a").alias("count_sum"), "groups_sha256").schema
    return stored.drop("pairs").groupBy("chunk").cogroup(valued.groupBy("chunk")).applyInArrow(add_up, shape)


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align byte-level and sentencepiece tokens of the table ``documents``."""
    return align_documents(read_table(spark, data_dir, "documents"))
