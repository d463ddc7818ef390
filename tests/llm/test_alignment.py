"""Aligned tokens against a plain comparison of every two tokens."""

import os
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from triagekit.llm import alignment as A

# Texts made up for the test.
TEXTS = [None, "", " ", "Hello, world!", "a  b\n\n c\t", "<|endoftext|> <s> </s>", "naïve café – 東京 🙂🙂 ไทย", "▁ low line", "x" * 3000, "0\x00\x01", "<0x41>",
         "12345 1.5e10 don't", "é   　 ﻿", "Hello, world!", " leading", "the the the of the"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts, files):
    """The statistics of every text, by comparing all its tokens with each other."""
    bpe, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    bpe.encode_special_tokens = True
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    out, corpus = [], Counter()
    for text in texts:
        a = [(i, bytes(byte[c] for c in bpe.id_to_token(i))) for i in bpe.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
             for i in pieces.encode(text)] if text else []
        if not text or any(b"".join(p for _, p in side) != f" {text}".encode() for side in (a, b)):
            a = b = []
        ends = [np.cumsum([len(p) for _, p in side]).astype(int).tolist() for side in (a, b)]
        links = [(i, j) for (i, p), e in zip(a, ends[0]) for (j, q), f in zip(b, ends[1]) if max(e - len(p), f - len(q)) < min(e, f)]
        corpus.update(links)
        shared, groups, at = sorted(set(ends[0]) & set(ends[1])), [], 0
        for end in shared:
            groups.append([[str(i) for (i, _), e in zip(side, ends[k]) if at < e <= end] for k, side in enumerate((a, b))])
            at = end
        written = ";".join("|".join(map(",".join, g)) for g in groups)
        out.append((len(a), len(b), len(groups), links, sum(len(g) * len(h) for g, h in groups), written))
    most = defaultdict(int)
    for (_, j), n in corpus.items():
        most[j] = max(most[j], n)
    return [(n_a, n_b, n_groups, len(links), shared, sum(corpus[x] == most[x[1]] for x in links), sum(corpus[x] for x in links),
             sha256(written.encode()).hexdigest() if written else "", written) for n_a, n_b, n_groups, links, shared, written in out]


def test_product_equals_dense_matrices():
    rng = np.random.default_rng(1)
    for density in (0.05, 0.5):
        one, other = rng.random((30, 20)) < density, rng.random((20, 40)) < density
        rows = [A.Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1]) for m in (one, other)]
        got = np.zeros((30, 40), int)
        for row, column, value in A.product(*rows, entries=17):
            got[row, column] += value
        assert (got == one.astype(int) @ other.astype(int)).all()


def test_codes_of_any_number_of_links():
    for n in (0, 1, 70_000):
        codes = np.arange(n)
        assert (A._unpacked(A._packed(codes, n), n) == codes).all()


def test_groups_are_written_without_an_object_for_every_token(files):
    pair = A.TokenizerPair(*files)
    texts = [" ".join(str(i * 7919) for i in range(20_000)), None, "one two", ""]
    aligned = A.Alignment(pair, texts)
    want = aligned.groups()
    tracemalloc.start()
    try:
        assert aligned.groups() == want
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [bool(g) for g in want] == [True, False, True, False]
    assert peak < 80 * (len(aligned.a) + len(aligned.b))  # a number and a string would take more than that


@pytest.mark.parametrize("page_links", [40, 2_500_000])
def test_statistics_equal_comparing_all_tokens(spark, sf001, files, monkeypatch, page_links):
    monkeypatch.setattr(A, "PAGE_LINKS", page_links)
    monkeypatch.setattr(A, "CHUNK_CHARS", 500 if page_links == 40 else 1_000_000)
    some = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) < 1500").limit(60).collect()]
    texts = TEXTS + some
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(3)
    pair = A.TokenizerPair(*files)
    want = plain(texts, files)
    got = A.link_statistics(docs, pair).collect()
    assert sorted(map(tuple, got)) == sorted((i // 2, *w[:8]) for i, w in enumerate(want))
    assert sorted((r.doc_id, r.groups) for r in A.with_groups(docs, pair).collect()) == sorted((i // 2, w[8]) for i, w in enumerate(want))
    assert A.link_statistics(docs.where("false"), pair).count() == 0
