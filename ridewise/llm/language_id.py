"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of order 4 over the characters of its words.  The
n-grams of all languages share sorted arrays, so one binary search finds an
n-gram's weights for every language.  The arrays are keyed by the n-grams
themselves, 16 bits a character, so n-grams never share weights.  A language is
learnt from a bounded number of labelled documents, which bounds the arrays.  A
text gets the language with the lowest cross-entropy per character.  It is
rejected when even that is higher than the model expects of a text of its length.

Defined results: a text that is null, empty or without a letter has language
``und``, score 0 and is rejected.  Rows without a language or text teach
nothing.  When there is nothing to learn from, every text is ``und``.  Ties go
to the language that sorts first.  Further columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.common import WordIds, chunks_of_texts, fold, kept, read_table, sums_by_length

ORDER = 4
#: Labelled documents of each language to learn from, about, at most.  This bounds the models, which every task holds.
TRAINING_ROWS = 20_000
#: Words that a task remembers before it starts anew.
WORDS_KEPT = 400_000
PAD, END = "\x01", "\x02"
#: Lower-cases ASCII letters and turns all other ASCII characters into spaces.
LETTERS_ONLY = bytes(c | 0x20 if chr(c).isalpha() and c < 128 else c if c >= 128 else 0x20 for c in range(256))


@dataclass
class LanguageModels:
    """``grams[n]`` and ``contexts[n]``: sorted n-grams and a column of weights per language."""

    languages: list[str]
    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    contexts: dict[int, tuple[np.ndarray, np.ndarray]]
    mean: np.ndarray | None = None
    deviation: np.ndarray | None = None


def _character_codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's 4-grams as 64-bit numbers, 16 bits a character, and how many it has (letters and an end)."""
    texts = [w.decode() if w.isascii() else "".join(c for c in w.decode("utf-8", "ignore").lower() if c.isalpha()) for w in words]
    line = np.frombuffer("".join(PAD * 3 + t + END if t else "" for t in texts).encode("utf-32-le", "replace"), np.uint32)
    c = np.where(line > 0xFFFF, 0xD800 | line & 0x7FF, line).astype(np.uint64)  # rare letters beyond 16 bits share codes that no letter has
    code = c.copy()
    for back in range(1, ORDER):
        code[back:] |= c[:-back] << np.uint64(16 * back)
    return code[c != 1], np.array([len(t) + 1 if t else 0 for t in texts], np.int64)


def _last(codes: np.ndarray, n: int) -> np.ndarray:
    return codes if n == ORDER else codes & np.uint64((1 << 16 * n) - 1)


def _weights(table: tuple[np.ndarray, np.ndarray], codes: np.ndarray, absent: float) -> np.ndarray:
    keys, values = table
    at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
    found = values[at]
    found[keys[at] != codes] = absent
    return found


def log_probabilities(models: LanguageModels, codes: np.ndarray) -> np.ndarray:
    """Natural log-probability of each 4-gram's last character under every language."""
    p: np.ndarray | float = 2.0**-16
    for n in range(1, ORDER + 1):
        own = _last(codes, n)
        p = _weights(models.grams[n], own, 0.0) + _weights(models.contexts[n], own >> np.uint64(16), 1.0) * p
    return np.log(np.maximum(p, 1e-12))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language, 4-gram, count) of the texts of a partition."""
    ids: dict[str, WordIds] = {}
    counts: dict[str, np.ndarray] = {}

    def flush(language: str) -> pa.RecordBatch:
        codes, lengths = _character_codes(list(ids.pop(language)))
        grams, at = np.unique(codes, return_inverse=True)
        n = np.bincount(at, np.repeat(counts.pop(language)[: len(lengths)], lengths), len(grams))
        return pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n.astype(np.int64))], ["language", "gram", "n"])

    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = ids.setdefault(language, WordIds())
            seen = own.of(text.translate(LETTERS_ONLY).split())
            have = counts.get(language, np.zeros(1024, np.int64))
            if len(own) > len(have):
                have = np.concatenate([have, np.zeros(len(own), np.int64)])
            np.add.at(have, seen, 1)
            counts[language] = have
            if len(own) > WORDS_KEPT:
                yield flush(language)
    for language in list(ids):
        yield flush(language)


def _levels(counted: DataFrame) -> DataFrame:
    """Interpolation weights of every order, from 4-gram counts.

    Below the highest order an n-gram counts once for each different character
    that precedes it; one that starts a word, which nothing precedes, keeps
    its plain count.
    """
    level = counted.withColumn("c", F.col("n"))
    parts = []
    for n in range(ORDER, 0, -1):
        if n < ORDER:
            starts = F.shiftrightunsigned("gram", 16 * (n - 1)) == 1
            level = (
                level.withColumn("gram", F.col("gram").bitwiseAND((1 << 16 * n) - 1))
                .groupBy("language", "gram")
                .agg(F.sum("n").alias("n"), F.count("*").alias("types"))
                .select("language", "gram", "n", F.when(starts, F.col("n")).otherwise(F.col("types")).alias("c"))
            )
        once, twice = F.sum((F.col("c") == 1).cast("long")), F.sum((F.col("c") == 2).cast("long"))
        discount = level.groupBy("language").agg(F.greatest(F.lit(0.1), F.least(F.lit(0.9), F.coalesce(F.try_divide(once, once + 2 * twice), F.lit(0.5)))).alias("d"))
        contexts = level.groupBy("language", F.shiftrightunsigned("gram", 16).alias("context")).agg(F.sum("c").alias("total"), F.count("*").alias("types"))
        contexts = contexts.join(discount, "language")
        grams = level.withColumn("context", F.shiftrightunsigned("gram", 16)).join(contexts, ["language", "context"])
        parts += [
            grams.select(F.lit(n).alias("order"), F.lit(False).alias("is_context"), "language", "gram", (F.greatest(F.col("c") - F.col("d"), F.lit(0.0)) / F.col("total")).alias("weight")),
            contexts.select(F.lit(n).alias("order"), F.lit(True).alias("is_context"), "language", F.col("context").alias("gram"), (F.col("d") * F.col("types") / F.col("total")).alias("weight")),
        ]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table


def learn(texts: DataFrame, language: str = "lang", text: str = "text") -> LanguageModels:
    """Learn a model for each language of ``texts`` from all of its rows."""
    known = texts.select(F.col(language).alias("language"), F.col(text).cast("binary").alias("text")).dropna()
    counted = kept(known.mapInArrow(_gram_counts, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")))
    languages = sorted(row[0] for row in counted.select("language").distinct().collect())
    models = LanguageModels(languages, {}, {})
    if not languages:
        return models
    column = F.array_position(F.lit(languages), F.col("language")).cast("int") - 1
    rows = _levels(counted).select("order", "is_context", column.alias("column"), "gram", F.col("weight").cast("float")).toPandas()
    for (n, is_context), own in rows.groupby(["order", "is_context"]):
        keys, at = np.unique(own.gram.to_numpy(np.int64).view(np.uint64), return_inverse=True)
        values = np.full((len(keys), len(languages)), 1.0 if is_context else 0.0, np.float32)
        values[at, own.column] = own.weight
        (models.contexts if is_context else models.grams)[int(n)] = (keys, values)
    _calibrate(models, counted)
    return models


def _calibrate(models: LanguageModels, counted: DataFrame) -> None:
    """Set the mean and deviation of a character's log-probability in each language's own texts."""
    shared = counted.sparkSession.sparkContext.broadcast(models)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            own = rows.language.map({x: i for i, x in enumerate(shared.value.languages)}).to_numpy(np.int64)
            p = log_probabilities(shared.value, rows.gram.to_numpy(np.int64).view(np.uint64))[np.arange(len(rows)), own]
            yield pd.DataFrame({"language": rows.language, "n": rows.n.astype(float), "s": rows.n * p, "q": rows.n * p * p})

    found = counted.mapInPandas(moments, "language string, n double, s double, q double").groupBy("language").agg(F.sum("n"), F.sum("s"), F.sum("q")).collect()
    by_language = {row[0]: row[1:] for row in found}
    n, s, q = np.array([by_language[x] for x in models.languages]).T
    models.mean = s / n
    models.deviation = np.sqrt(np.maximum(q / n - models.mean**2, 1e-6))


def classifier(spark: SparkSession, models: LanguageModels, margin: float = 1.0, spread: float = 6.0):
    """A function from a text column to (lang_pred, score, rejected, entropy).

    A text of n characters is rejected if its log-probability per character is
    more than ``margin + spread / sqrt(n)`` deviations under its language's mean.
    """
    shared = spark.sparkContext.broadcast(models)
    shape = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_()), ("entropy", pa.float64())])

    @F.arrow_udf("struct<lang_pred string, score double, rejected boolean, entropy double>")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        ids, scores, lengths = WordIds(), np.zeros((0, len(m.languages))), np.zeros(0, np.int64)
        for column in columns:
            out = []
            for texts in chunks_of_texts(column.to_pylist()):
                if len(ids) > WORDS_KEPT:
                    ids, scores, lengths = WordIds(), scores[:0], lengths[:0]
                known = len(ids)
                seen = [ids.of(t.translate(LETTERS_ONLY).split()) for t in texts]
                if len(ids) > known:
                    codes, n = _character_codes(list(ids)[known:])
                    own = log_probabilities(m, codes) if m.languages else np.zeros((len(codes), 0))
                    scores, lengths = np.concatenate([scores, sums_by_length(own, n)]), np.concatenate([lengths, n])
                every, words = np.concatenate(seen), np.array([len(x) for x in seen])
                n = sums_by_length(lengths[every], words)
                out.append(_verdicts(m, sums_by_length(scores[every], words), n, margin, spread, shape))
            yield pa.concat_arrays(out) if out else pa.array([], shape)

    return lambda text: identify(text.cast("binary"))


def _verdicts(m: LanguageModels, total: np.ndarray, n: np.ndarray, margin: float, spread: float, shape: pa.DataType) -> pa.Array:
    if not m.languages:
        return pa.array([{"lang_pred": "und", "score": 0.0, "rejected": True, "entropy": None}] * len(n), shape)
    long = np.maximum(n, 1)
    mean = total / long[:, None]
    best = mean.argmax(axis=1)
    top = mean[np.arange(len(n)), best]
    score = 1 / np.exp(np.minimum((mean - top[:, None]) * np.minimum(long, 50)[:, None], 0)).sum(axis=1)
    low = top < m.mean[best] - (margin + spread / np.sqrt(long)) * m.deviation[best]
    none = n == 0
    return pa.StructArray.from_arrays(
        [
            pa.array(np.where(none, "und", np.array(m.languages, object)[best]), pa.string()),
            pa.array(np.where(none, 0.0, score)),
            pa.array(low | none),
            pa.array(-top / np.log(2), mask=none),
        ],
        fields=list(shape),
    )


def training_rows(documents: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """The documents that teach a model: outside fold 0, about ``most`` of each language, taken by the hash of their id."""
    known = documents.where(fold(F.col("doc_id")) != 0).where("lang is not null and text is not null")
    counts = known.groupBy("lang").count().where(F.col("count") > most).collect()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    enough = F.lit(1.0)
    for lang, count in counts:
        enough = F.when(F.col("lang") == lang, most / count).otherwise(enough)
    return known.where(drawn < enough)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with models learned outside fold 0."""
    documents = read_table(spark, data_dir, "documents")
    identify = classifier(spark, learn(training_rows(documents)))
    found = documents.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.rejected", "found.entropy")


def keep_identified(spark: SparkSession, documents: DataFrame, training: DataFrame) -> DataFrame:
    """The documents whose language is one of those that ``training`` teaches."""
    identify = classifier(spark, learn(training))
    return documents.where(~identify(F.col("text"))["rejected"])
