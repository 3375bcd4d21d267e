"""Find benchmark items inside documents by latent semantic retrieval.

Benchmark items are cut into passages, weighted by TF-IDF with document counts
over the whole corpus, and factored by randomised singular value decompositions
that run as Spark tasks, one for each block of passages.  Windows of every
document are projected into the same spaces, and close ones by cosine become
candidates.  A candidate is a leak if a run of its words about as long as the
item has nearly all of the item in order (by the longest common subsequence), or
most of it together with its whole answer, which is the item's last sentence.  An
item of one sentence has no answer apart, so most of it is enough.

A space has fewer dimensions than its block has passages.  Passages that it
hardly represents are factored again among themselves, so none is lost to a rank
that is too low.  A pass over the documents takes a bounded number of items; a
larger benchmark takes more passes.

Defined results: null and empty texts hold no leak.  Items of fewer than five
words are found as exact runs of words, whatever stands around them.  Items that
are null or have no word match nothing.  Repeated items are each reported.
Further columns pass through untouched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.common import WordIds, ascii_words, chunks_of_texts, read_table

#: Dimensions of a latent space, and passages factored together.
RANK = 128
BLOCK_PASSAGES = 4 * RANK
#: Share of a passage's squared length that a space has to keep; less than ``RANK / BLOCK_PASSAGES``, which the mean passage keeps.
REPRESENTED = 0.2
PASSAGE_WORDS = 48
WINDOW_WORDS = 32
#: Items with fewer words are looked for as exact runs.
MIN_ITEM_WORDS = 5
#: Bytes of benchmark text that one pass over the documents looks for, about.
PASS_BYTES = 2 << 20
#: Cosine in the latent space that makes a candidate.
CANDIDATE = 0.35
#: A candidate also has to hold this share of the weight that a copy of the passage would.
WEIGHT_SHARE = 0.4
#: Words in fewer documents than one in so many all weigh the same.
RARE = 200
#: Share of an item's words in common that is a leak, without and with its answer.
COPIED, PARAPHRASED = 0.9, 0.7
#: With fewer words in common, another sentence is as likely as a paraphrase of an item without an answer.
PARAPHRASE_WORDS = 8
LEAKS = "array<struct<item_id long, share double, cosine double, word long>>"


def words_of(text: bytes) -> list[bytes]:
    if not text.isascii():
        text = text.decode("utf-8", "replace").lower().encode()
    return ascii_words(text)


@dataclass
class Item:
    """``answer``: the last sentence, empty if it is the only one."""

    item_id: int
    words: list[int]
    answer: list[int]


@dataclass
class Space:
    """A latent space: a row of ``basis`` for each known word and a last one of zeros, and unit vectors of passages.

    ``reach`` is the most that a word adds to any passage's needed weight ``least``, as a share of it.
    """

    row_of: np.ndarray
    reach: np.ndarray
    basis: np.ndarray
    passages: np.ndarray
    items: np.ndarray
    least: np.ndarray


@dataclass
class Benchmark:
    """Number 0 stands for all words that no item has; ``runs`` has the ids of short items by their words."""

    numbers: dict[bytes, int]
    items: list[Item]
    spaces: list[Space]
    runs: dict[tuple[int, ...], list[int]]


def common_length(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, with a bit for each word of ``item``."""
    at: dict[int, int] = {}
    for i, word in enumerate(item):
        at[word] = at.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    open_ = full
    for word in words:
        if mask := at.get(word):
            match = open_ & mask
            open_ = ((open_ + match) | (open_ - match)) & full
    return len(item) - open_.bit_count()


def closest_length(item: list[int], words: list[int]) -> int:
    """The longest common subsequence with any run of ``words`` that is at most a quarter longer than ``item``.

    Runs start an eighth of the item apart.
    """
    wide, step = len(item) + -(-len(item) // 4), max(1, len(item) // 8)
    return max(common_length(item, words[at : at + wide]) for at in range(0, max(len(words) - wide, 0) + step, step))


def held_share(item: Item, words: list[int]) -> float:
    """The share of the item that a run of ``words`` about as long holds, or 0 if that makes no leak."""
    size = len(item.words)
    if common_length(item.words, words) < PARAPHRASED * size:
        return 0.0
    held = closest_length(item.words, words)
    if held >= COPIED * size:
        return held / size
    told = closest_length(item.answer, words) == len(item.answer) if item.answer else held >= PARAPHRASE_WORDS
    return held / size if told and held >= PARAPHRASED * size else 0.0


def _document_counts(documents: DataFrame, numbers: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """How many documents there are, and how many hold each numbered word."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get, found, rows = shared.value.get, np.zeros(len(shared.value) + 1, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found[list(set(map(get, words_of(text or b""), repeat(0))))] += 1
                rows += 1
        found[0] = rows
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["number", "n"])

    counts = np.zeros(len(numbers) + 1, np.int64)
    table = documents.select(F.col("text").cast("binary")).mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n")).toPandas()
    counts[table.number] = table.n
    return int(counts[0]), counts


def randomised_svd(matrix: np.ndarray, rank: int, seed: int = 11) -> np.ndarray:
    """An orthonormal basis (columns) of the space of the strongest right singular vectors."""
    rank = min(rank, *matrix.shape)
    sketch = matrix.T @ np.random.default_rng(seed).standard_normal((len(matrix), min(len(matrix), rank + 8)))
    for _ in range(2):
        sketch = matrix.T @ (matrix @ np.linalg.qr(sketch)[0])
    within = np.linalg.qr(sketch)[0]
    return within @ np.linalg.svd(matrix @ within, full_matrices=False)[2][:rank].T


def _spaces(spark: SparkSession, items: list[Item], weights: np.ndarray) -> list[Space]:
    """Factor the items' passages, one Spark task for each block of them."""
    rows = []
    for i, item in enumerate(items):
        parts = -(-len(item.words) // PASSAGE_WORDS)
        rows += [(len(rows) // BLOCK_PASSAGES, i, [int(w) for w in part]) for part in np.array_split(item.words, parts)]
    shared = spark.sparkContext.broadcast(weights)

    def factor(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        words = np.unique(np.concatenate(block.words.to_list()))
        matrix = np.zeros((len(block), len(words)))
        for row, part in zip(matrix, block.words):
            np.add.at(row, np.searchsorted(words, part), shared.value[part])
        length = np.linalg.norm(matrix, axis=1)
        least = WEIGHT_SHARE * np.minimum(1, WINDOW_WORDS / block.words.map(len).to_numpy())
        weight = shared.value[words]
        spaces, left = [], np.arange(len(block))
        while len(left):
            unit = matrix[left] / length[left, None]
            basis = randomised_svd(unit, RANK)
            found = unit @ basis
            kept = np.linalg.norm(found, axis=1)
            good = kept**2 >= REPRESENTED
            own = left[good]
            spaces.append(
                {
                    "words": words,
                    "reach": (matrix[own] * weight / (length**2 * least)[own, None]).max(axis=0),
                    "basis": (basis * weight[:, None]).ravel(),
                    "passages": (found / kept[:, None])[good].ravel(),
                    "items": block.item.to_numpy()[own],
                    "least": (least * length)[own] * kept[good],
                }
            )
            left = left[~good]
        return pd.DataFrame(spaces)

    frame = spark.createDataFrame(rows, "block int, item long, words array<long>")
    spaces = []
    for r in frame.groupBy("block").applyInPandas(factor, "words array<long>, reach array<double>, basis array<double>, passages array<double>, items array<long>, least array<double>").collect():
        row_of = np.full(len(weights), len(r.words), np.int32)
        row_of[r.words] = np.arange(len(r.words))
        reach = np.zeros(len(weights))
        reach[r.words] = r.reach
        basis = np.array(r.basis, np.float32).reshape(len(r.words), -1)
        passages = np.array(r.passages, np.float32).reshape(-1, basis.shape[1])
        spaces.append(Space(row_of, reach, np.vstack([basis, np.zeros_like(basis[:1])]), passages, np.array(r["items"]), np.array(r.least)))
    return spaces


def _prepare(documents: DataFrame, rows: list) -> Benchmark | None:
    numbers, items = WordIds({b"": 0}), []
    runs: dict[tuple[int, ...], list[int]] = {}
    for item_id, text in rows:
        words = numbers.of(words_of(text.encode())).tolist()
        sentences = [s for s in map(words_of, re.split(rb"[.!?\n]+", text.encode())) if s]
        if len(words) >= MIN_ITEM_WORDS:
            items.append(Item(item_id, words, numbers.of(sentences[-1]).tolist() if len(sentences) > 1 else []))
        elif words:
            runs.setdefault(tuple(words), []).append(item_id)
    if not items and not runs:
        return None
    plain = {word: i for word, i in numbers.items() if i}
    if not items:
        return Benchmark(plain, [], [], runs)
    total, counts = _document_counts(documents, plain)
    weights = np.maximum(-np.log(np.maximum(counts / max(total, 1), 1 / RARE)), 0.1)
    return Benchmark(plain, items, _spaces(documents.sparkSession, items, weights), runs)


def _windows(reach: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, from, to) of the overlapping windows whose words reach 1 together."""
    ends = np.cumsum(lengths)
    sums = np.concatenate([[0], np.cumsum(reach)])
    step = WINDOW_WORDS // 2
    many = np.maximum(-(-lengths // step) - 1, np.minimum(lengths, 1))
    text = np.repeat(np.arange(len(lengths)), many)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    a = (ends - lengths)[text] + nth * step
    b = np.minimum(a + WINDOW_WORDS, ends[text])
    heavy = sums[b] - sums[a] >= 1 - 1e-6
    return text[heavy], a[heavy], b[heavy]


def _candidates(space: Space, numbers: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(window, passage, cosine) of what lies close in the latent space."""
    for block in range(0, len(a), 1024):
        at = a[block : block + 1024, None] + np.arange(WINDOW_WORDS)
        inside = at < b[block : block + 1024, None]
        rows = np.where(inside, space.row_of[numbers[np.where(inside, at, 0)]], len(space.basis) - 1)
        found = space.basis[rows].sum(axis=1)
        along = found @ space.passages.T
        cosines = along / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
        for window, passage in np.argwhere((cosines >= CANDIDATE) & (along >= space.least)):
            yield block + int(window), int(passage), float(cosines[window, passage])


def _short_items(runs: dict[tuple[int, ...], list[int]], numbers: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(text, position, item id) of the short items, each at one place in a text."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    for n in sorted({len(run) for run in runs}):
        at = np.arange(max(len(numbers) - n + 1, 0))
        for nth in range(n):
            at = at[np.isin(numbers[at + nth], [run[nth] for run in runs if len(run) == n])]
        at = at[text[at] == text[at + n - 1]]
        places = np.column_stack([text[at], *(numbers[at + nth] for nth in range(n))])
        for i in np.unique(places, axis=0, return_index=True)[1]:
            for item_id in runs.get(tuple(places[i, 1:].tolist()), ()):
                yield int(text[at[i]]), int(at[i]), item_id


def find_leaks(benchmark: Benchmark, texts: list[bytes]) -> list[list[dict]]:
    """The items that each text holds, with the share of their words in common and the cosine."""
    seen = [words_of(t) for t in texts]
    lengths = np.array([len(w) for w in seen], np.int64)
    starts = np.cumsum(lengths) - lengths
    get = benchmark.numbers.get
    numbers = np.fromiter(map(get, chain.from_iterable(seen), repeat(0)), np.int64, int(lengths.sum()))
    found: list[dict[int, dict]] = [{} for _ in texts]
    for space in benchmark.spaces:
        text, a, b = _windows(space.reach[numbers], lengths)
        for window, passage, cosine in _candidates(space, numbers, a, b):
            number, row = int(space.items[passage]), int(text[window])
            item, first = benchmark.items[number], int(starts[row])
            known = found[row].get(number, {"share": 0.0})["share"]
            if known == 1:
                continue
            size = len(item.words)
            share = held_share(item, numbers[max(first, a[window] - size) : min(first + lengths[row], b[window] + size)].tolist())
            if share > known:
                found[row][number] = {"item_id": item.item_id, "share": share, "cosine": cosine, "word": int(a[window]) - first}
    leaks = [list(x.values()) for x in found]
    for row, at, item_id in _short_items(benchmark.runs, numbers, lengths):
        leaks[row].append({"item_id": item_id, "share": 1.0, "cosine": 1.0, "word": at - int(starts[row])})
    return leaks


def _searcher(spark: SparkSession, benchmark: Benchmark):
    shared = spark.sparkContext.broadcast(benchmark)

    @F.arrow_udf(LEAKS)
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shape = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64()), ("cosine", pa.float64()), ("word", pa.int64())]))
        for column in columns:
            yield pa.array([found for texts in chunks_of_texts(column.to_pylist()) for found in find_leaks(shared.value, texts)], shape)

    return search


def leaks(documents: DataFrame, benchmark: DataFrame) -> Column:
    """For ``documents.text``: an array of (item_id, share, cosine, word), one for each item found.

    ``benchmark`` has the columns item_id and text; its ids are whole numbers.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna()
    passes = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    columns = []
    for i in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).orderBy("item_id", "text").collect()
        if prepared := _prepare(documents, own):
            columns.append(_searcher(documents.sparkSession, prepared)(F.col("text").cast("binary")))
    return F.concat(*columns) if columns else F.array().cast(LEAKS)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, one row for each document and item."""
    documents = read_table(spark, data_dir, "documents")
    found = documents.select("doc_id", F.explode(leaks(documents, read_table(spark, data_dir, "benchmark"))).alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.share", "leak.cosine", "leak.word")


def keep_clean(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return documents.where(F.size(leaks(documents, benchmark)) == 0)
