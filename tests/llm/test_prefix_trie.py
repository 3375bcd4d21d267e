"""The trie of conversation prefixes against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridewise.llm import prefix_trie


def brute_force(told: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id in sorted(told):
        for depth in range(len(told[conv_id]) + 1):
            members[tuple(told[conv_id][:depth])].append(conv_id)
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(i) for i in ids if len(told[i]) == len(node))
        out.add(
            (
                ids[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(ids),
                sum(len(n) == len(node) + 1 for n in below),
                sum(not any(m[:-1] == n for m in below if m) for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return out


@pytest.fixture(scope="module")
def told():
    # made-up turns; one conversation and one first turn are very common
    draw = random.Random(5)
    turns = [("user", "hi"), ("user", "h"), ("assistant", "é😀"), ("", ""), ("use", "rhi")]
    rows = {i: [draw.choice(turns) for _ in range(draw.randrange(6))] for i in range(120)}
    rows |= {i: [("user", "hi"), ("assistant", "yes")] for i in range(200, 320)}
    rows |= {i: [("user", "hi"), ("assistant", "yes"), ("user", str(i))] for i in range(320, 350)}
    return rows | {400: [("user", "long")] * 300, 401: []}


@pytest.mark.parametrize("partitions", ["1", "3", "40"])
def test_nodes_equal_brute_force(spark, told, partitions):
    frame = spark.createDataFrame(list(told.items()), "conv_id long, turns array<struct<role string, text string>>")
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = [tuple(r) for r in prefix_trie.prefix_nodes(frame).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == len(set(found)) and set(found) == brute_force(told)


def test_odd_rows(spark):
    rows = [(1, None, None, None, 7), (1, 2, "user", "b", 7), (1, 2, "user", "b", 7), (1, 2, "user", "a", 7), (None, 1, "user", "x", 7)]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, depth int")
    turns = frame.groupBy("conv_id").agg(prefix_trie.turns_in_order().alias("turns"), F.max("depth").alias("depth"))
    assert [tuple(t) for t in turns.where("conv_id = 1").first().turns] == [("", ""), ("user", "a"), ("user", "b"), ("user", "b")]
    found = prefix_trie.prefix_nodes(turns).collect()
    assert sorted(r.depth for r in found) == [0, 1, 2, 3, 4] and {r.conv_id for r in found} == {1}
    assert prefix_trie.prefix_nodes(turns.limit(0)).count() == 0
