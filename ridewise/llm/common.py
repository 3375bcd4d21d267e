"""Helpers that the text operators share: table access, folds, word ids, kept results."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.session import shared_dir


#: Lower-cases ASCII letters and turns ASCII characters other than letters and digits into spaces.
_WORDS_ONLY = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def ascii_words(text: bytes) -> list[bytes]:
    """Runs of digits, lower-cased ASCII letters and characters beyond ASCII."""
    return text.translate(_WORDS_ONLY).split()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds`` (a null id falls in fold 0)."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``frame`` has it."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def kept(frame: DataFrame) -> DataFrame:
    """The frame's rows, computed once and written to the shared checkpoint folder."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


class WordIds(dict):
    """Numbers words in order of first sight; looking up a new word adds it."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def chunks_of_texts(texts: Iterable[bytes | None], most: int = 8 << 20) -> Iterable[list[bytes]]:
    """Lists of whole texts of about ``most`` bytes together; null counts as empty."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append(text or b"")
        size += len(chunk[-1]) + 64
        if size >= most:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def sums_by_length(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of ``values``; a run of length 0 sums to 0."""
    ends = np.cumsum(lengths)
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[ends] - total[ends - lengths]
