"""Document quality learnt from preference pairs (Bradley-Terry ranking).

A text's strength is a linear function of measures of its whole text: how its
characters spread over letters, blanks and each punctuation mark, how often
words repeat, and how long words and lines are.  The weights minimise the
logistic loss of strength differences over pairs of a preferred and a rejected
text.  The cut between good and bad is a quantile of the strengths: as many
training texts lie under it as were labelled bad.

Defined results: a null text counts as empty, and an empty text gets a score
like any other.  Labels that are null, or whose document is missing, teach
nothing; a document labelled twice counts twice.  Without labels of both kinds
every score is 0.5.  Further columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.llm.common import WordIds, chunks_of_texts, fold, read_table

#: Labelled documents to learn from at most, taken by the hash of their id.
LABELLED_ROWS = 20_000
#: Preference pairs drawn from them.
PAIRS = 100_000
#: The score at the quantile that parts bad texts from good ones.
CUT_SCORE = 0.3
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]


@dataclass
class QualityModel:
    """``score = logistic(offset + sum(weights * measures))``"""

    weights: np.ndarray
    offset: float


def measures(text: bytes) -> np.ndarray:
    """What the model sees of one whole text."""
    n = max(len(text), 1)
    byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / n
    words = text.lower().split()
    ids = WordIds().of(words)
    many = max(len(words), 1)
    counts = np.bincount(ids) if words else np.zeros(1)
    lines = text.count(b"\n") + 1
    return np.array(
        [
            *np.log1p(100 * byte[_MARKS]),
            byte[48:58].sum(),
            byte[65:91].sum(),
            byte[97:123].sum(),
            byte[128:].sum(),
            byte[[9, 10, 13, 32]].sum(),
            np.log1p(many),
            np.log1p(len(counts)) / np.log1p(many),
            counts.max() / many,
            (ids[1:] == ids[:-1]).sum() / many,
            np.log(n / many),
            np.log1p(many / lines),
        ]
    )


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _measured(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield pa.array([measures(t or b"") for t in column.to_pylist()], pa.list_(pa.float64()))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _newton(x: np.ndarray, y: np.ndarray, ridge: float, steps: int = 25) -> np.ndarray:
    """Weights that minimise the mean logistic loss of ``x @ w`` against ``y``, with a ridge penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _logistic(x @ w)
        slope = x.T @ (p - y) / len(x) + ridge * w
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step
        if abs(step).max() < 1e-6:
            break
    return w


def fit(x: np.ndarray, good: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit the ranking to measured texts ``x`` and their labels."""
    if good.all() or not good.any():
        return QualityModel(np.zeros(len(measures(b""))), 0.0)
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    x = np.where(scale > 1e-6, (x - center) / scale, 0.0)
    draw = np.random.default_rng(seed)
    better, worse = (draw.choice(np.flatnonzero(k), PAIRS) for k in (good, ~good))
    w = _newton(x[better] - x[worse], np.ones(PAIRS), ridge=1e-3)
    strength = x @ w
    ordered = np.sort(strength)
    at = int((~good).sum())
    cut = (ordered[at - 1] + ordered[at]) / 2
    spread = strength.std() + 1e-9
    slope = max(_newton(np.c_[(strength - cut) / spread, np.ones(len(x))], good.astype(float), ridge=1e-3)[0], 0.1) / spread
    weights = np.where(scale > 1e-6, slope * w / scale, 0.0)
    return QualityModel(weights, float(np.log(CUT_SCORE / (1 - CUT_SCORE)) - slope * cut - weights @ center))


def learn(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> QualityModel:
    """Learn from at most ``rows`` labelled documents; the rows of ``labels`` are (doc_id, quality)."""
    some = labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    found = documents.select("doc_id", "text").join(F.broadcast(some), "doc_id")
    table = found.select(_measured(F.col("text").cast("binary")).alias("x"), "quality").toPandas()
    if table.empty:
        return fit(np.zeros((0, len(measures(b"")))), np.zeros(0, bool))
    return fit(np.stack(table.x), table.quality.to_numpy() == 1)


def scorer(model: QualityModel):
    """A function from a text column to a score from 0 to 1; good texts score ``CUT_SCORE`` or more."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [np.stack([measures(t) for t in texts]) @ model.weights + model.offset for texts in chunks_of_texts(column.to_pylist())]
            yield pa.array(_logistic(np.concatenate([np.zeros(0), *found])))

    return lambda text: score(text.cast("binary"))


def learn_outside_fold(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the labels of all documents but those of fold 0."""
    return learn(documents, labels.where(fold(F.col("doc_id")) != 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a ranking learnt outside fold 0."""
    documents = read_table(spark, data_dir, "documents")
    score = scorer(learn_outside_fold(documents, read_table(spark, data_dir, "labels")))
    scored = documents.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int"))


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that score at least ``CUT_SCORE``."""
    return documents.where(scorer(model)(F.col("text")) >= CUT_SCORE)
