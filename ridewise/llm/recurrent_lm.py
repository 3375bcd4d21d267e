"""Log-likelihood of documents under a gated recurrent language model.

The model reads a text word by word.  Its output is factored by class: one softmax
over classes and one over the members of the word's class, both of which depend on
the state.  The most frequent words are classes of their own; all others share
classes by their last letters.  The frequent words of a class are members of their
own.  Words too rare to learn a vector for share a class's other members by hash,
and split their member's probability by their counts in the corpus.

Word counts come from all training documents.  The network is trained on all of
them too, by truncated backpropagation: tasks train copies on their own rows, and
the copies' weights are averaged after each of a few passes over disjoint slices
that grow in size.  The vocabulary has no size limit: documents are dealt into
groups of bounded size, and each is joined with the counts of just its own words.

Defined results: a null text counts as empty, which is the end token alone.
Without training documents every word is unknown and classes are equally likely.
Texts are scored whole; the state is carried from window to window.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.common import WordIds, chunks_of_texts, fold, kept, read_table

#: Words with a class of their own, and classes for all others.
FREQUENT, SHARED = 64, 32
CLASSES = FREQUENT + SHARED
#: Members of a shared class, and how many of them are a single word.
MEMBERS, SINGLE = 64, 48
#: Numbers that the network reads: the words with a class of their own, then the members of each shared class.
CELLS = FREQUENT + SHARED * MEMBERS
#: The most frequent words, which may be members of their own.
RANKED = 4096
HIDDEN = 24
#: Steps that errors are carried back, and texts trained side by side.
BACK, LANES = 12, 384
#: Texts that are scored side by side, and words whose scores are computed together.
READ, SCORED = 1024, 1 << 12
#: Weights that are averaged together.
SLICE = 4096
#: Weights that are corrected together.
CACHED = 1 << 14
#: Shares of the training documents that the passes end at.
PASSES = (0.02, 0.2, 1.0)
#: Bytes of text in a group that is scored together, about.
GROUP_BYTES = 24 << 20
WORDS_KEPT = 400_000
#: Stands for the end of a text; no word holds a line feed.
END = b"\n"


def words_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


class GatedNetwork:
    """A GRU over cells with a softmax over the next class and one over its members.

    ``inputs`` holds the gates' input for each cell, so that no embedding has to be multiplied.
    The last row of ``output`` is its bias: states are followed by a 1 where they meet it.
    """

    shapes = {
        "inputs": (CELLS, 3 * HIDDEN),
        "recurrent": (HIDDEN, 3 * HIDDEN),
        "output": (HIDDEN + 1, CLASSES),
        "members": (SHARED, HIDDEN, MEMBERS),
        "member_bias": (SHARED, MEMBERS),
    }

    def __init__(self, weights: np.ndarray | None = None):
        if weights is None:
            weights = 0.15 * np.random.default_rng(5).standard_normal(sum(map(math.prod, self.shapes.values())))
            parts = self._parts(weights)
            parts["output"][-1] = parts["member_bias"][:] = 0
        self.weights = weights.astype(np.float32)
        for name, part in self._parts(self.weights).items():
            setattr(self, name, part)
        self.moments = np.zeros((2, len(self.weights)), np.float32)
        self.updates = 0
        self.used: dict[str, np.ndarray] = {}

    def _room(self, name: str, *shape: int) -> np.ndarray:
        """An array with any content, in memory that the next call for ``name`` uses again: fresh memory costs more than the arithmetic on it."""
        size = math.prod(shape)
        if name not in self.used or len(self.used[name]) < size:
            self.used[name] = np.empty(size, np.float32)
        return self.used[name][:size].reshape(shape)

    def _parts(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Views of ``weights`` by name."""
        ends = np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        return {name: part.reshape(shape) for (name, shape), part in zip(self.shapes.items(), np.split(weights, ends[:-1]))}

    def step(self, read: np.ndarray, state: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """The next state; ``gates`` takes what the backward pass needs, each gate in one piece of memory."""
        given = self.inputs.take(read, axis=0, out=self._room("given", len(read), 3 * HIDDEN), mode="clip").reshape(-1, 3, HIDDEN).transpose(1, 0, 2)
        np.matmul(state, self.recurrent.reshape(HIDDEN, 3, HIDDEN).transpose(1, 0, 2), out=gates[:3])
        keep, use, own, new = gates
        gates[:2] += given[:2]
        _sigmoid(gates[:2])
        np.multiply(use, own, out=new)
        new += given[2]
        np.tanh(new, out=new)
        state = state - new
        state *= keep
        state += new
        return state

    def scores(self, states: np.ndarray) -> np.ndarray:
        """The logarithm of each class's odds, held where its exponential can't overflow."""
        return _held(np.matmul(states, self.output, out=self._room("scores", len(states), CLASSES)))

    def member_scores(self, states: np.ndarray, told: np.ndarray) -> tuple[np.ndarray, ...]:
        """For the rows of ``told`` in shared classes, in order of their class: rows, members, states, scores, and where each class ends."""
        rows = np.flatnonzero(told >= FREQUENT)
        cells = told[rows].astype(np.int16) - FREQUENT
        order = np.argsort(cells, kind="stable")
        rows, cells = rows[order], cells[order]
        ends = np.searchsorted(cells, np.arange(0, (SHARED + 1) * MEMBERS, MEMBERS)).tolist()
        own = states.take(rows, axis=0, out=self._room("own", len(rows), HIDDEN + 1), mode="clip")[:, :HIDDEN]
        scores = self._room("member_scores", len(rows), MEMBERS)
        for i, (a, b) in enumerate(zip(ends, ends[1:])):
            np.matmul(own[a:b], self.members[i], out=scores[a:b])
            scores[a:b] += self.member_bias[i]
        return rows, cells % MEMBERS, own, _held(scores), ends

    def train(self, cells: np.ndarray, rate: float = 0.02) -> None:
        """One pass over ``cells``, texts in a row with their end tokens."""
        lanes = min(LANES, max(1, len(cells) // BACK))
        length = len(cells) // lanes
        if not length:
            return
        told = cells[: lanes * length].reshape(lanes, length).T
        read = np.vstack([np.zeros((1, lanes), told.dtype), told[:-1]])
        state = np.zeros((lanes, HIDDEN), np.float32)
        for at in range(0, length, BACK):
            state = self._window(read[at : at + BACK], told[at : at + BACK], state, rate)
        if rest := len(cells) - lanes * length:
            self._window(np.r_[0, cells[-rest:-1]][:, None], cells[-rest:, None], np.zeros((1, HIDDEN), np.float32), rate)

    def _window(self, read: np.ndarray, told: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
        """Carry the states over a window and correct the weights; each step's arrays are small enough to stay in the cache."""
        steps, lanes = read.shape
        told, classes = told.ravel(), _class_of(told)
        past, above = self._room("past", 2, steps, lanes, HIDDEN)
        states, gates = self._room("states", steps, lanes, HIDDEN + 1), self._room("gates", steps, 4, lanes, HIDDEN)
        states[:, :, HIDDEN] = 1
        every = self._room("slope", len(self.weights))
        every[:] = 0
        slope = self._parts(every)
        for t in range(steps):
            past[t] = state
            past[t, read[t] == 0] = 0  # cell 0 is the end: the next text starts afresh
            state = self.step(read[t], past[t], gates[t])
            states[t, :, :HIDDEN] = state
            error = _error(self.scores(states[t]), classes[t], len(told))
            slope["output"] += states[t].T @ error
            np.matmul(error, self.output[:HIDDEN].T, out=above[t])
        rows, member, own, wrong, ends = self.member_scores(states.reshape(-1, HIDDEN + 1), told)
        wrong, back = _error(wrong, member, len(told)), self._room("back", len(rows), HIDDEN)
        one = np.ones(len(rows), np.float32)
        for i, (a, b) in enumerate(zip(ends, ends[1:])):
            np.matmul(own[a:b].T, wrong[a:b], out=slope["members"][i])
            np.matmul(one[a:b], wrong[a:b], out=slope["member_bias"][i])
            np.matmul(wrong[a:b], self.members[i].T, out=back[a:b])
        above.reshape(-1, HIDDEN)[rows] += back
        given = self._room("given_slope", steps * lanes, 3 * HIDDEN).reshape(steps, lanes, 3 * HIDDEN)
        back = np.zeros((lanes, HIDDEN), np.float32)
        for t in range(steps - 1, -1, -1):
            keep, use, own, new = gates[t]
            back += above[t]
            moved = past[t] - new
            moved *= keep
            changed = new * new
            np.subtract(1, changed, out=changed)
            renewed = 1 - keep
            renewed *= back
            changed *= renewed
            np.multiply(moved, renewed, out=given[t, :, :HIDDEN])
            own *= changed
            own *= use
            np.multiply(own, 1 - use, out=given[t, :, HIDDEN : 2 * HIDDEN])
            given[t, :, 2 * HIDDEN :] = changed
            inner = given[t].copy()
            np.multiply(changed, use, out=inner[:, 2 * HIDDEN :])
            slope["recurrent"] += past[t].T @ inner
            back *= keep
            back += inner @ self.recurrent.T
            back[read[t] == 0] = 0
        cells = read.ravel().astype(np.int16)
        order = np.argsort(cells, kind="stable")
        seen, first = np.unique(cells[order], return_index=True)
        given = given.reshape(-1, 3 * HIDDEN).take(order, axis=0, out=self._room("ordered", len(order), 3 * HIDDEN), mode="clip")
        slope["inputs"][seen] = np.add.reduceat(given.view(np.complex64), first).view(np.float32)  # adds two numbers at a time
        self._update(every, rate)
        return state

    def _update(self, slope: np.ndarray, rate: float) -> None:
        """Adam, with the slope's norm held at 1; a slice at a time, which stays in the cache."""
        self.updates += 1
        share = 0.1 / max(1.0, float(np.linalg.norm(slope)))
        unbiased = math.sqrt(1 - 0.99**self.updates)
        rate *= unbiased / (1 - 0.9**self.updates)
        for at in range(0, len(slope), CACHED):
            own, mean, square = slope[at : at + CACHED], *self.moments[:, at : at + CACHED]
            own *= share
            mean *= 0.9
            mean += own
            own *= own
            square *= 0.99
            square += own
            np.sqrt(square, out=own)
            own += 1e-6 * unbiased
            np.divide(mean, own, out=own)
            own *= rate
            self.weights[at : at + CACHED] -= own

    def log_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each text's cells; texts of like length are read side by side."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        out = np.empty(len(texts))
        for at in range(0, len(texts), READ):
            some = order[at : at + READ]
            out[some] = self._read([texts[i] for i in some], lengths[some])
        return out

    def _read(self, texts: list[np.ndarray], left: np.ndarray) -> np.ndarray:
        """Log-probabilities of ``texts``, the longest first; ``left`` holds their lengths."""
        begin, every, total = np.cumsum(left) - left, np.concatenate(texts), np.zeros(len(texts))
        active = np.searchsorted(-left, -np.arange(left[0])).tolist()
        state, read, t = np.zeros((len(texts), HIDDEN), np.float32), np.zeros(len(texts), np.int64), 0
        while t < len(active):
            first, size = t, 0
            while t < len(active) and size < SCORED:
                size += active[t]
                t += 1
            passed, cells, end = self._room("states", size, HIDDEN + 1), np.empty(size, np.int64), 0
            passed[:, HIDDEN] = 1
            for step, n in enumerate(active[first:t], first):
                state = self.step(read[:n], state[:n], self._room("gates", 4, n, HIDDEN))
                read = every[begin[:n] + step]
                passed[end : end + n, :HIDDEN], cells[end : end + n] = state, read
                end += n
            found = _log_share(self.scores(passed), _class_of(cells))
            rows, member, _, scores, _ = self.member_scores(passed, cells)
            found[rows] += _log_share(scores, member)
            end = 0
            for n in active[first:t]:
                total[:n] += found[end : end + n]
                end += n
        return total


def _held(scores: np.ndarray) -> np.ndarray:
    """``scores``, none above 60; looking for one costs far less than comparing all."""
    return np.minimum(scores, 60, out=scores) if scores.max(initial=0) > 60 else scores


def _row_sums(rows: np.ndarray) -> np.ndarray:
    return rows @ np.ones(rows.shape[1], np.float32)


def _log_share(scores: np.ndarray, told: np.ndarray) -> np.ndarray:
    """The logarithm of what was told's softmax; ``scores`` are lost."""
    found = scores[np.arange(len(scores)), told]
    return found - np.log(_row_sums(np.exp(scores, out=scores)))


def _error(scores: np.ndarray, told: np.ndarray, texts: int) -> np.ndarray:
    """The slope of the mean loss by each score: its softmax less one for what was told, in place of ``scores``."""
    np.exp(scores, out=scores)
    scores *= (1 / (texts * _row_sums(scores)))[:, None]
    scores[np.arange(len(scores)), told] -= 1 / texts
    return scores


def _class_of(cells: np.ndarray) -> np.ndarray:
    return np.where(cells < FREQUENT, cells, FREQUENT + (cells - FREQUENT) // MEMBERS)


def _shared_cell(word: bytes) -> int:
    """The cell of a rare word: a class by its last letters, and a member by all of them."""
    return FREQUENT + zlib.crc32(word[-2:]) % SHARED * MEMBERS + SINGLE + (zlib.crc32(word) >> 16) % (MEMBERS - SINGLE)


def _own_cells(words: list[bytes]) -> dict[bytes, int]:
    """Cells of their own for ``words``, the most frequent first, as long as their classes have room."""
    cells = {word: i for i, word in enumerate(words[:FREQUENT])}
    members: Counter[int] = Counter()
    for word in words[FREQUENT:]:
        first = _shared_cell(word) - (_shared_cell(word) - FREQUENT) % MEMBERS
        if members[first] < SINGLE:
            cells[word] = first + members[first]
            members[first] += 1
    return cells


@dataclass
class LanguageModel:
    """``frequent``: cell by word.  ``cell_total`` and ``cell_words``: tokens and distinct words of each cell that words share."""

    tokens: int
    distinct: int
    frequent: dict[bytes, int]
    cell_total: np.ndarray
    cell_words: np.ndarray
    weights: np.ndarray | None = None


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def found() -> pa.RecordBatch:
        words = list(counts)
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(map(_shared_cell, words), pa.int32()), pa.array(counts.values(), pa.int64())], ["word", "cell", "n"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(words_of(text or b""))
            if len(counts) > WORDS_KEPT:
                yield found()
                counts.clear()
    yield found()


def _trained(texts: DataFrame, model: LanguageModel) -> np.ndarray | None:
    """The mean of the weights that tasks reach from the model's, each on its own rows."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        network, tokens, cells = GatedNetwork(own.weights), 0, _Cells(own.frequent)
        for batch in batches:
            for some in chunks_of_texts(batch.column(0).to_pylist()):
                told = np.concatenate([cells.of(words_of(t)) for t in some])
                network.train(told)
                tokens += len(told)
        if tokens:
            slices = [s.astype(float) * tokens for s in np.split(network.weights, range(SLICE, len(network.weights), SLICE))]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(slices))), pa.array(slices), pa.array([tokens] * len(slices))], ["slice", "weights", "n"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n, number = 0, 0, None
        for batch in batches:
            number = batch["slice"][:1]
            total = total + batch["weights"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            n += pc.sum(batch["n"]).as_py()
        yield pa.RecordBatch.from_arrays([number, pa.array([total / n])], ["slice", "weights"])

    slices = texts.mapInArrow(train, "slice long, weights array<double>, n long")
    found = slices.groupBy("slice").applyInArrow(add_up, "slice long, weights array<double>").collect()
    return np.concatenate([r.weights for r in sorted(found)]) if found else model.weights


class _Cells(dict):
    """Cells of words, remembered by word."""

    def __init__(self, frequent: dict[bytes, int]):
        super().__init__(frequent)
        self.frequent = frequent

    def __missing__(self, word: bytes) -> int:
        self[word] = cell = _shared_cell(word)
        return cell

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > WORDS_KEPT:
            self.clear()
            self.update(self.frequent)
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def learn(texts: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """The model of ``texts`` (doc_id, text), and the counts (word, n) of all their words."""
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(10_000)) / 10_000
    rows = texts.select(F.col("text").cast("binary").alias("text"), spread.alias("spread"))
    counts = kept(rows.select("text").mapInArrow(_count_words, "word binary, cell int, n long").groupBy("word", "cell").agg(F.sum("n").alias("n")))
    is_end = F.col("word") == F.lit(END)
    top = counts.where(is_end).collect() + counts.where(~is_end).orderBy(F.desc("n"), "word").limit(RANKED).collect()
    model = LanguageModel(0, 0, _own_cells([END, *(bytes(r.word) for r in top if r.word != END)]), np.zeros(CELLS), np.zeros(CELLS))
    for row in counts.groupBy("cell").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        model.tokens += row.n
        model.distinct += row.words
        model.cell_total[row.cell], model.cell_words[row.cell] = row.n, row.words
    for row in top:
        if bytes(row.word) in model.frequent:
            model.cell_total[row.cell] -= row.n
            model.cell_words[row.cell] -= 1
    for low, high in zip((0, *PASSES), PASSES):
        model.weights = _trained(rows.where((F.col("spread") >= low) & (F.col("spread") < high)).select("text"), model)
    return model, counts.select("word", "n")


def _own_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each group; a partition holds whole groups in order."""
    group, words = None, set()

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(words), group)), pa.array(list(words), pa.binary())], ["part", "word"])

    for batch in batches:
        for part, text in zip(batch["part"].to_pylist(), batch["text"].to_pylist()):
            if part != group:
                if words:
                    yield found()
                group, words = part, set()
            words.update(words_of(text or b""))
    if words:
        yield found()


def scored(documents: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): its tokens, and its log10 probability under counts and model."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size) // GROUP_BYTES + 1
    rows = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"), "doc_id", F.col("text").cast("binary").alias("text"))
    rows = rows.repartition("part")  # read twice, shuffled once
    words = rows.sortWithinPartitions("part").mapInArrow(_own_words, "part long, word binary").join(counts, "word")

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        own = shared.value
        network = GatedNetwork(own.weights)
        ids = WordIds()
        ids.update(zip(known["word"].to_pylist(), range(len(known))))
        n = known["n"].to_numpy()
        seen = [ids.of(words_of(t or b"")) for t in texts["text"].to_pylist()]
        n = np.concatenate([n, np.zeros(len(ids) - len(n), np.int64)])
        cells = np.fromiter((own.frequent[w] if w in own.frequent else _shared_cell(w) for w in ids), np.int64, len(ids))
        base = np.log10((n + 0.5) / (own.tokens + 0.5 * (own.distinct + 1)))
        alone = (cells < FREQUENT) | ((cells - FREQUENT) % MEMBERS < SINGLE)
        share = np.where(alone, 0.0, np.log10((n + 0.5) / (own.cell_total[cells] + 0.5 * (own.cell_words[cells] + 1))))
        likelihood = network.log_likelihood([cells[s] for s in seen]) / np.log(10)
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "n_tokens": pa.array([len(s) for s in seen], pa.int64()),
                "n_known": pa.array([int((n[s] > 0).sum()) for s in seen], pa.int64()),
                "base_score": [float(base[s].sum()) for s in seen],
                "score": [float(x + share[s].sum()) for x, s in zip(likelihood, seen)],
            }
        )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("part").cogroup(words.groupBy("part")).applyInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learnt from all documents outside fold 1."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model, counts = learn(documents.where(fold(F.col("doc_id")) != 1))
    found = scored(documents, model, counts)
    return found.select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
