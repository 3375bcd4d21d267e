"""Archives read back whole, with pages that hold records themselves."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ridewise.llm import warc
from ridewise.session import workspace

# made-up payloads that imitate records, cut-off heads and ends of records
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: {}\r\n\r\nx\r\n\r\n"


def pages() -> list[tuple]:
    draw = random.Random(3)
    rows = [(i, f"http://a.example/{i}", FAKE.format(draw.randrange(3000)) * draw.randrange(30) + "é" * draw.randrange(2000)) for i in range(60)]
    rows += [(i, "http://a.example/copy", "copied " * 200) for i in range(100, 140)]
    rows += [(200, None, None), (201, "", ""), (202, "http://b.example/\r\nX: y", "WARC/1.1\r\n"), (203, "u", "\r\n\r\n"), (204, "u", "short"), (205, "u", "short")]
    return rows + [(206, "u", "😀" * 60_000)]


@pytest.mark.parametrize("range_bytes", [700, 50_000, 4 << 20])
def test_archives_round_trip(spark, range_bytes):
    rows = pages()
    path = workspace(spark, "warc_test")
    frame = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "page_id long, url string, html string, digest int")
    warc.write_archives(frame.repartition(3), path)
    found = {r.record_id: r for r in warc.read_archives(spark, path, range_bytes).collect()}
    assert set(found) == {f"<urn:page:{i}>" for i, _, _ in rows}
    for page_id, url, html in rows:
        row, data = found[f"<urn:page:{page_id}>"], (html or "").encode()
        copied = 100 <= page_id < 139
        assert row.record_type == ("revisit" if copied else "response")
        assert row.refers_to == ("<urn:page:139>" if copied else None)
        assert row.payload == (None if copied else data)
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert row.target_uri == (url and url.replace("\r", "%0D").replace("\n", "%0A"))


def test_no_pages(spark):
    path = workspace(spark, "warc_test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_chains_equal_a_walk():
    draw = np.random.default_rng(0)
    offsets = np.unique(np.append(draw.integers(0, 900, 200), 0))
    successors = offsets + draw.integers(1, 40, len(offsets))
    links, walk, at = dict(zip(offsets.tolist(), successors.tolist())), set(), 0
    while at in links:
        walk.add(at)
        at = links[at]
    assert set(offsets[warc.visited(offsets, successors, 0)].tolist()) == walk
    assert warc.chain_ends(offsets, successors)[0] == at
