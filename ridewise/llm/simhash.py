"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A fingerprint bit is set if more than half of the text's word shingles have it
set in their hash.  Fingerprints that differ in few bits are linked, and linked
documents form a group.

Two fingerprints that differ in at most r bits agree in one of r + 1 blocks of
bits.  Fingerprints are therefore dealt by block into shards, and each shard is
one BK-tree: a node's children are keyed by their distance to it, so a search
follows only the edges within r of its own distance.  Each shard is searched by
its own fingerprints where it lies: the trees grow with the corpus, and no size
bound would justify broadcasting them.  A shard that is still large is dealt
again by the bits that its fingerprints don't share.

Defined results: a null or blank text has fingerprint zero and is linked like
any other.  A text shorter than a shingle is one shingle.  Rows may share an id:
each is grouped by its own text.  A null id takes part, but can't name a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.llm.common import free_name, kept, read_table
from ridewise.llm.components import components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BITS = 64
#: A shard with more fingerprints is dealt anew.
SHARD_ROWS = 20_000
#: (fingerprint, node) pairs that a tree search holds at once, about.
FRONTIER = 1 << 21


def simhash(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text, as a signed number."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1].tolist()
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        some = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a long."""

    @F.arrow_udf(T.LongType())
    def hashed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([simhash(t, size) if t else 0 for t in column.to_pylist()], pa.int64())

    return hashed(text.cast("binary"))


class BkForest:
    """A BK-tree for each distinct value of ``shard``; the rows of a shard lie together."""

    def __init__(self, shard: np.ndarray, values: np.ndarray):
        self.values = values
        new = np.r_[True, shard[1:] != shard[:-1]]
        self.root = np.flatnonzero(new)[np.cumsum(new) - 1]
        parent, waiting = self.root.copy(), np.flatnonzero(~new)
        edges = []
        while len(waiting):  # all rows go down one level at a time
            distance = np.bitwise_count(values[waiting] ^ values[parent[waiting]]).astype(np.int64)
            key = parent[waiting] * (BITS + 1) + distance
            keys, first, at = np.unique(key, return_index=True, return_inverse=True)
            child = waiting[first]
            edges.append(np.c_[keys, child])
            parent[waiting] = child[at]
            waiting = np.delete(waiting, first)
        every = np.concatenate([np.zeros((0, 2), np.int64), *edges])
        self.keys, self.children = every[np.argsort(every[:, 0])].T

    def near(self, query: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (row of ``query``, row within ``radius`` of it in the same shard), in blocks."""
        work = [(query, self.root[query])]
        while work:
            row, node = work.pop()
            if len(row) > FRONTIER:
                half = len(row) // 2
                work += [(row[:half], node[:half]), (row[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.values[row] ^ self.values[node]).astype(np.int64)
            hit = (distance <= radius) & (row != node)
            if hit.any():
                yield row[hit], node[hit]
            base = node * (BITS + 1)
            low = np.searchsorted(self.keys, base + np.maximum(distance - radius, 0))
            many = np.searchsorted(self.keys, base + np.minimum(distance + radius, BITS), side="right") - low
            if total := int(many.sum()):
                step = np.arange(total) - np.repeat(np.cumsum(many) - many, many)
                work.append((np.repeat(row, many), self.children[np.repeat(low, many) + step]))


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` after joining the sets of each pair; every set is labelled with its smallest row."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, up := label[label]):
            label = up


def _shard_links(radius: int):
    """For rows sorted by shard: links that join what is near within each shard, one per row at most."""

    def link(shard: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        forest, label = BkForest(shard, values), np.arange(len(values))
        for block in range(0, len(values), 4096):
            for a, b in forest.near(np.arange(block, min(block + 4096, len(values))), radius):
                label = _joined(label, a, b)
        rows = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(values[rows].view(np.int64)), pa.array(values[label[rows]].view(np.int64))], ["u", "v"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            shard = np.concatenate([shard, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0  # the last shard may go on
            if whole > SHARD_ROWS:
                yield link(shard[:whole], values[:whole])
                shard, values = shard[whole:], values[whole:]
        if len(shard):
            yield link(shard, values)

    return links


def _dealt(rows: DataFrame, rest: str, left: int, radius: int) -> DataFrame:
    """Deal (shard, value, rest) by each block of the ``left`` bits in ``rest`` that a shard doesn't share."""
    width = left // (radius + 1)
    blocks = []
    for i in range(radius + 1):
        at, wide = i * width, left - i * width if i == radius else width
        low = F.col(rest).bitwiseAND((1 << at) - 1)
        high = F.shiftrightunsigned(rest, at + wide) if at + wide < BITS else F.lit(0).cast("long")
        block = F.shiftrightunsigned(rest, at).bitwiseAND((1 << wide) - 1) if wide < BITS else F.col(rest)
        blocks.append(F.struct(F.xxhash64("shard", F.lit(i), block).alias("shard"), F.shiftleft(high, at).bitwiseOR(low).alias("rest"), F.lit(left - wide).alias("bits")))
    return rows.select("value", F.explode(F.array(*blocks)).alias("b")).select("b.shard", "value", "b.rest", "b.bits")


def near_links(values: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (u, v) that join all distinct 64-bit ``values`` within ``radius`` bits of each other.

    Not every near pair is returned, but near values are always connected.
    """
    rows = values.toDF("value").select(F.lit(0).cast("long").alias("shard"), "value", F.col("value").alias("rest"))
    left, found = BITS, None
    while True:
        rows = _dealt(rows, "rest", left, radius)
        left -= left // (radius + 1)
        large = rows.groupBy("shard").count().where(F.col("count") > SHARD_ROWS).select("shard")
        last = left <= BITS // 4 or not (large := kept(large)).take(1)
        small = rows if last else rows.join(large, "shard", "left_anti")
        links = small.select("shard", "value").repartition("shard").sortWithinPartitions("shard").mapInArrow(_shard_links(radius), "u long, v long")
        found = links if found is None else found.union(links)
        if last:
            return found
        rows = rows.join(large, "shard", "left_semi").select("shard", "value", "rest")


def _row_key() -> Column:
    """What tells rows apart, in the order in which they are preferred: id, nulls last, then text."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))


def _grouped(documents: DataFrame, size: int, radius: int) -> DataFrame:
    """(row, value, first) of each row: its key, its fingerprint and the key of its group's first row."""
    prints = kept(documents.select(_row_key().alias("row"), fingerprint(F.col("text"), size).alias("value")))
    first = kept(prints.groupBy("value").agg(F.min("row").alias("row")))
    roots = components(near_links(first.select("value"), radius))
    placed = first.join(roots, first.value == roots.node, "left").select("value", "row", F.coalesce("root", "value").alias("root"))
    named = placed.groupBy("root").agg(F.min("row").alias("first"))
    group = kept(placed.select("value", "root").join(named, "root").select("value", "first"))
    return prints.join(group, "value").select("row", "value", "first")


def groups(documents: DataFrame, size: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each row; component_id is the smallest id of its group."""
    found = _grouped(documents, size, radius)
    return found.select("row.doc_id", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group every document with those whose SimHash is at most 3 bits away."""
    return groups(read_table(spark, data_dir, "documents"))


def keep_one_of_each_group(documents: DataFrame, size: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near copies: of each group, one row with the smallest id stays."""
    found = _grouped(documents, size, radius)
    key = free_name(documents, "row")
    keyed = documents.withColumn(key, _row_key())
    copies = found.where("row <> first").select(F.col("row").alias(key))
    rows = keyed.join(copies, key, "left_anti")
    repeated = kept(found.where("row = first").groupBy(F.col("row").alias(key)).count().where("count > 1").select(key))
    if repeated.take(1):
        once = rows.join(repeated, key, "left_semi").dropDuplicates([key])
        rows = rows.join(repeated, key, "left_anti").unionByName(once)
    return rows.select(documents.columns)
