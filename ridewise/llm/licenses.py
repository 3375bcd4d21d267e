"""Find licence notices in documents by an exact set-similarity join.

A notice is found where a run of words holds at least the containment threshold
of a template's distinct words and is not much longer than the template.  The
templates' words are ordered by how many documents have them, over the whole
corpus.  A block that meets the threshold must hold one of a template's rarest
words (prefix filter), with enough words after it in the template's order
(positional filter) and enough words around it in the text (length filter).
Only what passes these filters is counted, so no notice is missed.

Besides, fixed phrases are located exactly where their words stand in a row.

Defined results: a null text counts as empty and has no words, places or labels,
and score 0.  Words are runs of digits, lower-cased ASCII letters and characters
beyond ASCII.  Further columns of the documents are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.common import ascii_words, chunks_of_texts, read_table

#: Share of a template's distinct words that a notice holds at least.
CONTAINMENT = 0.8
#: A notice is at most so many times as long as its template.
STRETCH = 1.5
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices by which common licences are applied to a work, by label.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]


@dataclass
class Template:
    """``words``: distinct word numbers, rarest first; ``needed``: how many of them make a notice."""

    label: str
    words: list[int]
    needed: int
    span: int


@dataclass
class Run:
    """``first`` and ``last``: places of the outermost words that match; ``held``: the template's words found."""

    first: int
    last: int
    held: frozenset[int]


@dataclass
class Scanner:
    numbers: dict[bytes, int]
    templates: list[Template]
    #: For a word: (template, its place in the template's order) where it is in the prefix.
    prefixes: dict[int, list[tuple[int, int]]]
    phrases: list[tuple[list[int], str]]

    def notices(self, words: np.ndarray) -> dict[str, float]:
        """The labels of all notices among numbered ``words``, with their highest containment.

        A short form of one licence can match words of another's notice.  It is no notice of its own if a notice
        that holds more words has all of its words in the same place.
        """
        near: dict[int, list[list[int]]] = {}
        for at in np.flatnonzero(self.in_prefix[words]).tolist():
            for number, place in self.prefixes[int(words[at])]:
                template = self.templates[number]
                first, end = max(0, at - template.span + 1), min(at + template.span, len(words))
                if len(template.words) - place < template.needed or end - first < template.needed:
                    continue
                parts = near.setdefault(number, [])
                if parts and first <= parts[-1][1]:
                    parts[-1][1] = end
                else:
                    parts.append([first, end])
        runs = [(run, self.templates[number]) for number, parts in near.items() for first, end in parts for run in self.runs(words[first:end].tolist(), first, self.templates[number])]
        found: dict[str, float] = {}
        over: dict[int, list[tuple[Run, Template]]] = {}
        for run, template in sorted(runs, key=lambda x: -len(x[0].held)):
            if any(len(run.held) < len(other.held) and run.last <= other.last and run.held.issubset(longer.words) for other, longer in over.get(run.first, [])):
                continue
            for at in range(run.first, run.last + 1):
                over.setdefault(at, []).append((run, template))
            found[template.label] = max(found.get(template.label, 0), len(run.held) / len(template.words))
        return found

    @staticmethod
    def runs(near: list[int], start: int, template: Template) -> list[Run]:
        """Separate runs of at most ``template.span`` words that hold enough of the template, the fullest and shortest first.

        ``start`` is the place of the first word of ``near``.
        """
        own, last, found = set(template.words), {}, []
        for at, word in enumerate(near, start):
            if word in own:
                last.pop(word, None)
                last[word] = at  # in order of place
                while last[oldest := next(iter(last))] <= at - template.span:
                    del last[oldest]
                if len(last) >= template.needed:
                    found.append(Run(last[oldest], at, frozenset(last)))
        taken: set[int] = set()
        separate = []
        for run in sorted(found, key=lambda r: (-len(r.held), r.last - r.first, r.first)):
            places = range(run.first, run.last + 1)
            if taken.isdisjoint(places):
                taken.update(places)
                separate.append(run)
        return separate

    def __post_init__(self) -> None:
        self.in_prefix = np.zeros(len(self.numbers) + 1, bool)
        self.in_prefix[list(self.prefixes)] = True

    def places(self, words: np.ndarray) -> list[tuple[int, str]]:
        """(first word, label) of every place where a phrase's words stand in a row."""
        found = []
        for phrase, label in self.phrases:
            last = len(words) - len(phrase) + 1
            if last > 0:
                hit = np.logical_and.reduce([words[i : last + i] == word for i, word in enumerate(phrase)])
                found += [(int(at), label) for at in np.flatnonzero(hit)]
        return found


def _document_counts(documents: DataFrame, numbers: dict[bytes, int]) -> np.ndarray:
    """In how many documents each numbered word stands."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(shared.value) + 1, np.int64)
        known = shared.value.keys()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found[[shared.value[w] for w in known & set(ascii_words(text or b""))]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["number", "n"])

    table = documents.select(F.col("text").cast("binary")).mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(numbers) + 1, np.int64)
    counts[table.number] = table.n
    return counts


def scanner(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES, containment: float = CONTAINMENT) -> Scanner:
    """Prepare a scan for ``templates`` (label, notice) and ``phrases``, ordered by the words' counts in ``documents``."""
    cut = [(label, ascii_words(text.encode())) for label, text in templates]
    told = [(ascii_words(phrase.encode()), label) for phrase, label in phrases.items()]
    numbers = {w: i for i, w in enumerate(sorted({w for _, words in cut for w in words} | {w for words, _ in told for w in words}), 1)}
    counts = _document_counts(documents, numbers)
    out, prefixes = [], {}
    for label, words in cut:
        ordered = sorted({numbers[w] for w in words}, key=lambda n: (counts[n], n))
        template = Template(label, ordered, ceil(containment * len(ordered) - 1e-9), ceil(STRETCH * len(words)))
        for place, word in enumerate(ordered[: len(ordered) - template.needed + 1]):
            prefixes.setdefault(word, []).append((len(out), place))
        out.append(template)
    return Scanner(numbers, out, prefixes, [([numbers[w] for w in words], label) for words, label in told])


def scan(documents: DataFrame, own: Scanner) -> DataFrame:
    """Per document: its words, the places of the phrases, and the labels of phrases and notices."""
    shared = documents.sparkSession.sparkContext.broadcast(own)
    shape = pa.struct(
        [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
    )

    def row(own: Scanner, words: np.ndarray) -> dict:
        places, notices = own.places(words), own.notices(words)
        at, base = [p for p, _ in places], {label for _, label in places}
        return {
            "n_words": len(words),
            "n_base": len(places),
            "first_word": min(at, default=None),
            "last_word": max(at, default=None),
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | notices.keys())),
            "score": max(notices.values(), default=0.0),
        }

    @F.arrow_udf("struct<n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double>")
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for column in columns:
            out = []
            for texts in chunks_of_texts(column.to_pylist()):
                seen = [ascii_words(t) for t in texts]
                ends = np.cumsum([len(w) for w in seen])
                numbers = np.fromiter(map(own.numbers.get, chain.from_iterable(seen), repeat(0)), np.int64, int(ends[-1]))
                out += [row(own, words) for words in np.split(numbers, ends[:-1])]
            yield pa.array(out, shape)

    return documents.select("doc_id", find(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for licence phrases and notices."""
    documents = read_table(spark, data_dir, "documents")
    return scan(documents, scanner(documents))
