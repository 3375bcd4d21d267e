"""Aligned tokens against a plain search for common ends, text by text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ridewise.llm import byte_bpe, token_alignment

# made-up texts with control strings, odd white space, long runs and characters that one tokenizer changes
ODD = [None, "", " ", "<|endoftext|>a", "<s>x</s>", "a▁b", "  two  spaces\n\n", "ﬁ　é é", "😀🎉한국어中文", "x" * 3000, "abc" * 900, "\x00\x01\t"]


def brute_force(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_bpe.byte_characters()
    groups, docs = [], Counter()
    for text in texts:
        whole = f" {text}".encode()
        ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        told = [
            [bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
            [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
        ]
        if any(b"".join(t) != whole for t in told):
            groups.append([])
            continue
        found, one, other, i, j, x, y = [], [], [], 0, 0, 0, 0
        while i < len(ids[0]) or j < len(ids[1]):
            if x <= y and i < len(ids[0]) and (x < y or not one):
                one.append(ids[0][i])
                x, i = x + len(told[0][i]), i + 1
            else:
                other.append(ids[1][j])
                y, j = y + len(told[1][j]), j + 1
            if x == y and one and other:
                found.append((one, other))
                one, other = [], []
        groups.append(found)
        docs.update({(p, q) for one, other in found for p in one for q in other})
    most = Counter()
    for (p, _), n in docs.items():
        most[p] = max(most[p], n)
    rows = []
    for found in groups:
        links = [(p, q) for one, other in found for p in one for q in other]
        told = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, other)) for one, other in found)
        sizes = sum(len(g[0]) for g in found), sum(len(g[1]) for g in found)
        best = sum(docs[link] == most[link[0]] for link in links)
        rows.append((*sizes, len(found), len(links), best, sum(docs[link] for link in links), hashlib.sha256(told.encode()).hexdigest() if told else ""))
    return rows


@pytest.mark.parametrize("chunk_bytes", [4 << 20, 500])
def test_alignment_equals_brute_force(spark, chunk_bytes):
    draw = random.Random(6)
    words = ["the", "Alignment", "of", "tokenizers", "é", "1234", "<|", "😀", "  ", "\n", "unbelievable", "Straße"]
    texts = ODD + [" ".join(draw.choice(words) for _ in range(draw.randrange(60))) for _ in range(150)] + ["the of"] * 40
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, chunk string").repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_documents(frame, chunk_bytes=chunk_bytes).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_wide_groups_give_the_same_pairs(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.PIECES), "rb") as file:
        own = token_alignment.Alignment(byte_bpe.read_definition(), file.read())
    texts = ["unbelievable tokenizers, tokenizers", "Donaudampfschifffahrt " * 9, None]

    def pairs() -> set[tuple]:
        found = own.align(texts)
        told = found["pairs"].to_pylist()
        return {(i, *told[p].values(), n) for i, (ps, ns) in enumerate(zip(found["linked"].to_pylist(), found["times"].to_pylist())) for p, n in zip(ps, ns)}

    narrow = pairs()
    monkeypatch.setattr(token_alignment, "WIDE_GROUP", 1)
    assert pairs() == narrow and len(narrow) > 10


def test_no_documents(spark):
    assert token_alignment.align_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_runs_are_encoded_alike():
    own = byte_bpe.byte_encoder(byte_bpe.read_definition())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in (" " * 60_000 + "a", "a\n" + "\n" * 49_000 + "b", "ab" * 60_000):
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids and own.decode(own.encode(text)) == text
