"""The trie of conversation prefixes: which conversations begin alike, and what sharing would save.

Conversations are sorted by their turns over all partitions, and each one's
longest common prefix (LCP) with the one before it is taken.  A table of range
minima over these lengths lets every prefix search for its first and last member
on its own, by bisection.  All figures of a node then are differences of running
sums, since its subtree lies between those members.

A prefix whose members lie in several partitions is counted in parts that Spark
adds up, so conversations that many people share never meet in one task.  Tasks
hold some numbers for each turn of their partition, but no texts.

Defined results: null roles and texts count as empty; rows without a conv_id
belong to no conversation; no conversations have no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.llm.common import kept

STEP_BYTES = 16
IDS_PER_ROW = 4096
NONE_ENDS = hashlib.sha256(b"").hexdigest()
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_FOUND = pa.schema(
    [("home", pa.int32()), ("parent_home", pa.int32()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64())]
    + [(name, pa.int64()) for name in _COUNTS]
    + [("ends_sha256", pa.string()), ("ends", pa.list_(pa.int64()))]
)


def turns_in_order() -> Column:
    """Aggregate the columns (turn, role, text) of a conversation into its turns: by ``turn``, null first, then role and text."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    told = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    return F.transform(told, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Row k holds the minimum of each 2**k successive values."""
    table, width = [values], 1
    while 2 * width <= len(values):
        table.append(np.minimum(table[-1][:-width], table[-1][width:]))
        width *= 2
    return table


def extent(minima: list[np.ndarray], rows: np.ndarray, depths: np.ndarray, step: int) -> np.ndarray:
    """The last (step 1) or first (step -1) row that shares ``depths`` turns with ``rows``.

    ``minima`` are those of each row's LCP with the row before it.
    """
    at, most = rows.copy(), len(minima[0])
    for k in range(len(minima) - 1, -1, -1):
        start = at + 1 if step > 0 else at - (1 << k) + 1
        inside = (start > 0) & (start + (1 << k) <= most)
        shared = minima[k][np.where(inside, start, 0)] >= depths
        at += np.where(inside & shared, step << k, 0)
    return at


def _smallest(minima: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    level = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), minima[0].dtype)
    for k in np.unique(level):
        own = level == k
        out[own] = np.minimum(minima[k][first[own]], minima[k][last[own] - (1 << k) + 1])
    return out


def _common_steps(one: bytes, other: bytes) -> int:
    a, b = (np.frombuffer(x, f"V{STEP_BYTES}", min(len(one), len(other)) // STEP_BYTES) for x in (one, other))
    unequal = np.flatnonzero(a != b)
    return int(unequal[0]) if len(unequal) else len(a)


def _before(total: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(total)])


def partition_nodes(part: int, keys: list[bytes], ids: np.ndarray, sizes: np.ndarray, homes: np.ndarray, follows: int) -> pa.Table:
    """The nodes of sorted conversations, complete or, where they reach into other partitions, in part.

    ``homes`` has the partition in which each prefix shared with the partition before begins, by depth;
    ``follows`` is how many turns the last conversation shares with the next partition, -1 if there is none.
    """
    lengths = np.array([len(k) // STEP_BYTES for k in keys])
    common = np.array([-1, *map(_common_steps, keys, keys[1:])])
    first = _before(lengths - common)
    row = np.repeat(np.arange(len(keys)), lengths - common)
    depth = np.arange(first[-1]) - first[row] + common[row] + 1
    minima = range_minima(common)
    last = extent(minima, row, depth, 1)
    top = extent(minima, row, depth - 1, -1)
    parent = np.where(depth > 0, first[top] + depth - 1 - common[top] - 1, 0)

    begins = (row > 0) | (depth >= len(homes))
    ends = (last < len(keys) - 1) | (depth > follows)
    members = last - row + 1
    text = np.where(depth > 0, sizes[np.minimum(_before(lengths)[row] + np.maximum(depth - 1, 0), len(sizes) - 1)] if len(sizes) else 0, 0)
    saved = _before((members - begins) * text)
    leaves = _before(ends & (lengths[last] == depth))
    here, beyond = np.arange(len(row)), first[last + 1]
    smallest = _smallest(range_minima(ids), row, last)

    spread = ~(begins & ends)
    home = np.where(begins, part, np.append(homes, 0)[np.minimum(depth, len(homes))])
    pending = spread[parent] & (depth > 0)
    same = np.append((common[1:] == lengths[1:]) & (lengths[1:] == lengths[:-1]), False)
    run_end = np.flatnonzero(~same) + 1
    stop = run_end[np.searchsorted(run_end, row, side="right")]
    told = [ids[i:j] if d == n else ids[:0] for i, j, d, n in zip(row, stop, depth, lengths[row])]
    digests = [None if s else hashlib.sha256(",".join(map(str, t.tolist())).encode()).hexdigest() if len(t) else NONE_ENDS for t, s in zip(told, spread)]
    columns = [
        pa.array(home, pa.int32(), mask=~spread),
        pa.array(home[parent], pa.int32(), mask=~pending),
        depth,
        smallest,
        pa.array(smallest[parent], mask=pending | (depth == 0)),
        members,
        np.bincount(parent[begins & (depth > 0)], minlength=len(row)),
        leaves[beyond] - leaves[here],
        saved[beyond] - saved[here],
        pa.array(digests, pa.string()),
        pa.array([t[:IDS_PER_ROW] if s and len(t) else None for t, s in zip(told, spread)], pa.list_(pa.int64())),
    ]
    nodes = pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=_FOUND)
    more = [
        dict.fromkeys(_COUNTS, 0) | {"home": home[i], "depth": depth[i], "conv_id": smallest[i], "ends": told[i][at : at + IDS_PER_ROW]}
        for i in np.flatnonzero(spread)
        for at in range(IDS_PER_ROW, len(told[i]), IDS_PER_ROW)
    ]
    return pa.concat_tables([nodes, pa.Table.from_pylist(more, _FOUND)])


def _borders(ordered: DataFrame) -> dict[int, tuple[np.ndarray, int]]:
    """(homes, follows) of each partition that has rows, from its first and last key: two keys a partition reach the driver."""
    keys = ordered.groupBy(F.spark_partition_id().alias("part")).agg(F.min("key"), F.max("key")).collect()
    out: dict[int, tuple[np.ndarray, int]] = {}
    before, homes, reach = None, np.empty(0, np.int64), -1
    for part, first, last in sorted(map(tuple, keys)):
        if before is not None:
            shared = _common_steps(before[1], first)
            out[before[0]] = (homes, shared)
            carried = homes[: min(shared, reach) + 1]
            homes = np.concatenate([carried, np.full(shared + 1 - len(carried), before[0])])
        before, reach = (part, last), _common_steps(first, last)
    if before is not None:
        out[before[0]] = (homes, -1)
    return out


def _ends_digests(spread: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node found in several partitions; ids stream through a task in order."""
    rows = spread.where("ends is not null").select("home", "depth", "ends")
    ids = rows.repartition("home", "depth").sortWithinPartitions("home", "depth", F.col("ends")[0]).select("home", "depth", F.explode("ends").alias("id"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, told = None, None
        for batch in batches:
            places = np.stack([batch["home"].to_numpy(), batch["depth"].to_numpy()], axis=1)
            cuts = [0, *(np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1).tolist(), len(places)]
            for start, stop in zip(cuts, cuts[1:]):
                text = ",".join(map(str, batch["id"][start:stop].to_pylist())).encode()
                if node == tuple(places[start]):
                    told.update(b"," + text)
                    continue
                if node:
                    yield pa.RecordBatch.from_pylist([{"home": node[0], "depth": node[1], "ends_sha256": told.hexdigest()}])
                node, told = tuple(places[start].tolist()), hashlib.sha256(text)
        if node:
            yield pa.RecordBatch.from_pylist([{"home": node[0], "depth": node[1], "ends_sha256": told.hexdigest()}])

    return ids.mapInArrow(digest, "home long, depth long, ends_sha256 string")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations (conv_id, turns), turns being an array of (role, text).

    Columns: ``conv_id``, the smallest member, whose first ``depth`` turns are the node's; ``parent_conv_id``,
    that of the beginning one turn shorter; ``n_convs`` members; ``n_children`` and ``n_leaves``, next and last
    nodes below; ``saved_tokens``, the characters that members below need not repeat if each turn is kept once;
    ``ends_sha256``, the digest of the ids that end here.
    """
    steps = F.transform("turns", lambda t: F.md5(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary")))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(steps, "")).alias("key"),
        F.transform("turns", lambda t: F.length(t["text"])).alias("sizes"),
    )
    ordered = kept(rows.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id"))
    borders = _borders(ordered)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, sizes, part = [], [], [], None
        for batch in batches:
            if batch.num_rows:
                part = batch["part"][0].as_py()
                keys += batch["key"].to_pylist()
                ids.append(batch["conv_id"].to_numpy())
                sizes.append(batch["sizes"].flatten().to_numpy())
        if keys:
            yield from partition_nodes(part, keys, np.concatenate(ids), np.concatenate(sizes), *borders[part]).to_batches(IDS_PER_ROW)

    shape = "home int, parent_home int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends array<long>"
    found = kept(ordered.withColumn("part", F.spark_partition_id()).mapInArrow(nodes, shape))
    spread = found.where("home is not null")
    sums = [F.sum(name).alias(name) for name in _COUNTS]
    merged = spread.groupBy("home", "depth").agg(F.min("parent_home").alias("parent_home"), F.min("conv_id").alias("conv_id"), *sums)
    merged = merged.join(_ends_digests(spread), ["home", "depth"], "left").fillna({"ends_sha256": NONE_ENDS})
    merged = kept(merged)
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    whole = found.where("home is null")
    above = merged.select(F.col("home").alias("parent_home"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    below = whole.where("parent_home is not null").drop("home", "parent_conv_id", "ends").unionByName(merged.drop("home"))
    return whole.where("parent_home is null").select(columns).union(below.join(above, ["parent_home", "depth"], "left").select(columns))
