"""Web pages in WARC archives: written as text by Spark, and read back in ranges of bytes.

A page may hold the very bytes that begin a record, so a range can't tell where its
first record is.  Tasks therefore note every place that looks like a record, with the
place where the next one would have to be.  Pointer jumping from the start of each file
along these links keeps the places that the chain visits; all others lie inside a page.
Between ranges only the places where a chain leaves one range for another are compared.

Defined results: a null page is an empty one.  Equal pages of ``least_bytes`` or more are
stored once, with the largest page_id; the others are revisits of it.  Line breaks in a URL
are stored percent-encoded, and a page without URL gets no field for it.  Reading an archive
in which a record does not lead to another one, or to the file's end, is an error.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.common import kept, read_table
from ridewise.operators.joins import bounded_broadcast
from ridewise.operators.layout import data_files
from ridewise.session import workspace
from ridewise.sources.files import open_file

LEAST_BYTES = 1000
RANGE_BYTES = 4 << 20
HEAD_BYTES = 1 << 20  # the longest head of a record that can be read
TASK_BYTES = 256 << 20
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEAD = re.compile(rb"WARC/1\.\d\r\n((?:[!-9;-~]{1,256}:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)+)\r\n")
_MAGIC = re.compile(rb"WARC/1\.\d\r\n")
_RECORD = pa.schema(
    [("file", pa.string()), ("offset", pa.int64())]
    + [(name, pa.string()) for name in ("record_type", "record_id", "target_uri", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, stored_id) of the pages whose text another page stores; only ids and digests are shuffled."""
    told = pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size")).where(F.col("size") >= least_bytes)
    groups = told.groupBy("digest", "size").agg(F.max("page_id").alias("stored_id"), F.min("page_id").alias("least"))
    shared = groups.where("least < stored_id").drop("least")
    return told.join(shared, ["digest", "size"]).where("page_id < stored_id").select("page_id", "digest", "stored_id").distinct()


def _record(stored_id: Column) -> Column:
    """A page's record, but for the line break that ends it."""
    again = stored_id.isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    told = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Date: "), told),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.sha1("html")),
        F.when(again, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), stored_id, F.lit(">")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"), block, F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write each row of (page_id, url, html) as a record into the files of a new folder."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    revisits = bounded_broadcast(kept(_revisits(pages, least_bytes)))
    told = pages.withColumn("digest", F.sha1("html")).join(revisits, ["page_id", "digest"], "left")
    told.select(_record(F.col("stored_id"))).write.option("lineSep", "\r\n").option("compression", "none").text(path)


def _links(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """The index of each successor among the sorted ``offsets``; one that isn't there ends the chain, as a link to itself."""
    at = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[at] == successors, at, np.arange(len(offsets)))


def chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Where the chain from each of ``offsets`` leads to in the end."""
    jump = _links(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        jump = jump[jump]
    return successors[jump]


def visited(offsets: np.ndarray, successors: np.ndarray, start: int) -> np.ndarray:
    """Which of ``offsets`` the chain from ``start`` visits."""
    jump, seen = _links(offsets, successors), offsets == start
    for _ in range(len(offsets).bit_length()):
        seen[jump[seen]] = True
        jump = jump[jump]
    return seen


def _tasks(spark: SparkSession, size: int) -> int:
    """How many tasks read ``size`` bytes."""
    return max(spark.sparkContext.defaultParallelism, size // TASK_BYTES + 1)


def _candidates(spark: SparkSession, path: str, range_bytes: int) -> DataFrame:
    """One row a range: the places that look like records, the next place of each, and where the chain from it leaves the range."""
    files = data_files(spark, path).where("length > 0")
    size = files.agg(F.sum("length")).first()[0] or 0
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))
    ranges = files.select(F.col("path").alias("file"), "length", F.explode(starts).alias("start"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as file:
                    data = file.read_at(min(range_bytes + HEAD_BYTES, row["length"] - row["start"]), row["start"])
                heads = [_HEAD.match(data, m.start()) for m in _MAGIC.finditer(data, 0, range_bytes + len("WARC/1.1\r"))]
                sizes = [(m, re.search(rb"(?im)^content-length:[ \t]*(\d+)[ \t]*\r$", m[1])) for m in heads if m]
                offsets = np.array([row["start"] + m.start() for m, n in sizes if n], np.int64)
                successors = np.array([row["start"] + m.end() + int(n[1]) + 4 for m, n in sizes if n], np.int64)
                found = {"offsets": offsets, "successors": successors, "ends": chain_ends(offsets, successors) if len(offsets) else offsets}
                yield pa.RecordBatch.from_pylist([row | found], shape)

    lists = [(name, pa.list_(pa.int64())) for name in ("offsets", "successors", "ends")]
    shape = pa.schema([("file", pa.string()), ("length", pa.int64()), ("start", pa.int64()), *lists])
    return ranges.repartition(_tasks(spark, size)).mapInArrow(find, "file string, length long, start long, offsets array<long>, successors array<long>, ends array<long>")


def _entries(found: DataFrame, range_bytes: int) -> DataFrame:
    """(file, start, entry): the first true record of each range that has one."""
    hops = found.select("file", "length", F.explode(F.arrays_zip("offsets", "ends")).alias("hop")).select("file", "length", "hop.*")
    targets = hops.select("file", F.col("ends").alias("offsets")).union(found.select("file", F.lit(0).cast("long"))).distinct()

    def follow(table: pa.Table) -> pa.Table:
        table = table.sort_by("offsets")
        offsets, ends = table["offsets"].to_numpy(), table["ends"].to_numpy()
        reached = ends[visited(offsets, ends, 0)]
        entries = np.unique(np.append(reached[reached != table["length"][0].as_py()], 0))
        return pa.table({"file": pa.array([table["file"][0].as_py()] * len(entries), pa.string()), "entry": entries})

    chained = hops.join(targets, ["file", "offsets"], "left_semi").groupBy("file").applyInArrow(follow, "file string, entry long")
    entries = found.select("file", F.lit(0).cast("long").alias("entry")).union(chained).distinct()
    return entries.withColumn("start", F.col("entry") - F.col("entry") % range_bytes)


def _field(head: bytes, name: bytes) -> str | None:
    found = re.search(rb"(?im)^" + name + rb":[ \t]*([^\r\n]*?)[ \t]*\r?$", head)
    return found[1].decode("utf-8", "replace") if found else None


def _parsed(file: str, offset: int, record: bytes) -> dict:
    head = _HEAD.match(record)
    fields, block = head[1], record[head.end() : -4]
    kind, size = _field(fields, b"warc-type"), None
    if (_field(fields, b"content-type") or "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        size = _field(http, b"content-length")
    digest = _field(fields, b"warc-payload-digest")
    return {
        "file": file,
        "offset": offset,
        "record_type": kind,
        "record_id": _field(fields, b"warc-record-id"),
        "target_uri": _field(fields, b"warc-target-uri"),
        "refers_to": _field(fields, b"warc-refers-to"),
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "payload_bytes": int(size or 0) if kind == "revisit" else len(block),
        "payload": None if kind == "revisit" else block,
    }


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all uncompressed WARC files under ``path``; a revisit has no payload, but the size and digest of the one it stands for."""
    found = kept(_candidates(spark, path, range_bytes))
    # a row stands for a whole range of bytes, so Spark can't tell from the rows how many tasks they need
    tasks = _tasks(spark, found.count() * range_bytes)
    ranges = found.join(_entries(found, range_bytes), ["file", "start"]).repartition(tasks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                name, offsets, successors = row["file"], np.array(row["offsets"], np.int64), np.array(row["successors"], np.int64)
                seen = visited(offsets, successors, row["entry"]) if len(offsets) else np.zeros(0, bool)
                if not seen.any():
                    raise ValueError(f"{name} has no record at byte {row['entry']}")
                offsets, successors = offsets[seen], successors[seen]
                end = int(successors[-1])
                if end > row["length"] or (end < row["start"] + range_bytes and end != row["length"]):
                    raise ValueError(f"{name} has no whole record at byte {offsets[-1]}")
                with open_file(name) as file:
                    for start, stop in zip(offsets.tolist(), successors.tolist()):
                        rows.append(_parsed(name, start, file.read_at(stop - start, start)))
                        size += stop - start
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD)

    strings = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string"
    return ranges.mapInArrow(read, f"file string, offset long, {strings}, payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table ``pages`` to WARC archives and tell what reading them back finds."""
    path = workspace(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)
    found = read_archives(spark, path)
    return found.select(
        F.regexp_extract("record_id", r"urn:page:(-?\d+)", 1).cast("long").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", r"urn:page:(-?\d+)", 1).cast("long").alias("refers_to"),
    )
