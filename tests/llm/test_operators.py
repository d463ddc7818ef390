"""Corpus operators against brute force, exact round trips and hand-made rows. All texts are made up."""

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from triagekit.llm import (byte_bpe, fingerprints, lm_scoring, ngram_join, packing, quality_rules,
                           substring_dedup, token_counts, toxicity, warc)

random.seed(7)
LEXICON = ["".join(random.choices("abcdefghijklmnop", k=random.randint(2, 7))) for _ in range(400)]
prose = lambda n: " ".join(random.choices(LEXICON, k=n))
PASSAGE, LONG = prose(50), prose(3000)
ODD = [None, "", "   \n\t ", "one", "Zoë naïve 漢字 😀 it's <|endoftext|> x", "a" * 5000, "la la la " * 60, LONG]
TEXTS = [*ODD, prose(80), f"{prose(20)} {PASSAGE} {prose(15)}", f"{prose(9)}\n{PASSAGE}", *[prose(120)] * 3, *(prose(40) for _ in range(12))]
TEXTS.append(TEXTS[11] + " end")  # a near copy


@pytest.fixture(scope="module")
def docs(spark):
    """``words``, ``ids`` and ``row`` clash with names that operators use themselves."""
    return spark.createDataFrame([(i, t, "w", i) for i, t in enumerate(TEXTS)], "doc_id long, text string, words string, ids int").repartition(3)


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def reference():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def words(text):
    return (text or "").encode().split()


def test_quality_ledger(docs):
    rows = by_id(quality_rules.rule_ledger(docs).select("row.doc_id", *quality_rules.MEASURES, "failed_rules"))
    for i, text in enumerate(TEXTS):
        own = words(text)
        seen = Counter(tuple(own[k:k + 5]) for k in range(len(own) - 4))
        covered = {j for k in range(len(own) - 4) if seen[tuple(own[k:k + 5])] > 1 for j in range(k, k + 5)}
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(own), len(covered))
        assert bool(rows[i].failed_rules & 1) == (len(own) < 10)
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and 8 in by_id(kept) and 6 not in by_id(kept)
    effect = quality_rules.policy_ablation(quality_rules.rule_ledger(docs)).collect()
    assert len(effect) == len(quality_rules.RULES) and all(r.failed >= r.failed_only_this for r in effect)


def test_token_round_trip(docs, bpe, reference):
    name = byte_bpe.share_lexicon(docs, bpe, size=50)
    rows = by_id(byte_bpe.with_decoded_text(byte_bpe.with_token_ids(docs, bpe, lexicon=name), bpe))
    for i, text in enumerate(TEXTS):
        assert rows[i].ids == reference.encode(text or "", add_special_tokens=False).ids
        assert rows[i].decoded == (text or "")


def test_packing(docs, bpe, reference):
    rows = packing.assign_sequences(packing.token_pieces(docs, bpe, capacity=256), capacity=256).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 1]
    for n in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == n), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert packing.assign_sequences(packing.token_pieces(docs.limit(0), bpe)).count() == 0


@pytest.mark.parametrize("longest", [30, 64])
def test_patterns_cover_the_demand_with_little_waste(longest):
    """No two pieces longer than half a sequence share one, and two halves fill one."""
    demand = {s: 50 + 7 * s for s in range(1, longest + 1)}
    plan = packing.plan_patterns(demand, 64)
    used = Counter()
    for pattern, times in plan:
        assert sum(s * n for s, n in pattern.items()) <= 64
        used.update({s: n * times for s, n in pattern.items()})
    assert used == demand
    least = max(sum(s * n for s, n in demand.items()) / 64, sum(n for s, n in demand.items() if s > 32) + demand.get(32, 0) / 2)
    assert sum(t for _, t in plan) <= 1.005 * least + 5


def test_repeated_passages(docs, monkeypatch):
    rows = by_id(substring_dedup.remove_repeated_passages(docs))
    seen = Counter(tuple(w[k:k + 35]) for w in map(words, TEXTS) for k in range(len(w) - 34))
    for i, text in enumerate(TEXTS):
        own = words(text)
        gone = {j for k in range(len(own) - 34) if seen[tuple(own[k:k + 35])] > 1 for j in range(k, k + 35)}
        assert rows[i].n_removed == len(gone)
        assert rows[i].kept.encode() == b" ".join(w for j, w in enumerate(own) if j not in gone)
    assert rows[9].n_removed == rows[10].n_removed == 50
    monkeypatch.setattr(substring_dedup, "HOT_ANCHOR", 1)  # every anchor is dealt by its windows' content
    assert by_id(substring_dedup.remove_repeated_passages(docs)) == rows


def test_near_duplicates(docs):
    rows = by_id(ngram_join.near_duplicates(docs))
    sets = [set(map(tuple, (w[k:k + 5] for k in range(max(1, len(w) - 4))))) if (w := words(t)) else set() for t in TEXTS]
    lowest = list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                lowest = [lowest[j] if x == lowest[i] else x for x in lowest]
    assert [rows[i].class_id for i in range(len(TEXTS))] == lowest
    assert rows[11].n_copies == 3 and rows[11].n_links >= 3 and rows[8].n_links == 0
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and set(by_id(kept)) == set(lowest)


@pytest.mark.parametrize("block", [None, 20])
def test_copies_that_are_only_like_their_original(spark, monkeypatch, block):
    """The original has neither the lowest nor the highest key. All texts are made up."""
    if block:  # the group is compared in several blocks
        monkeypatch.setattr(ngram_join, "BLOCK_SIGNATURES", block)
        monkeypatch.setattr(ngram_join, "BLOCK_CHARS", block * 2000)
    original = [f"{w}{i}" for i, w in enumerate(prose(200).split())]
    texts = []
    for i in range(80):
        own = list(original)
        for at in random.sample(range(10, 190, 6), 3) if i != 40 else []:
            own[at] = f"new{i}"
        texts.append(own)
    sets = [{tuple(t[k:k + 5]) for k in range(196)} for t in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert links[40] == 79 and min(links) < 10
    rows = by_id(ngram_join.near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")))
    assert [(rows[i].class_id, rows[i].n_links) for i in range(80)] == [(0, n) for n in links]


def test_fingerprints(docs):
    rows = by_id(fingerprints.compare_with_edits(docs))
    for i, text in enumerate(t or "" for t in TEXTS):
        after = TEXTS[(i + 1) % len(TEXTS)] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert (rows[i].n_chars, rows[i].edited) == (len(text), edited)
        assert rows[i].common_start == len(os.path.commonprefix([text, edited]))
    assert rows[11].fingerprint == rows[12].fingerprint and rows[11].near_next == 1
    assert rows[8].near_edited > 0.4 > rows[8].near_next


def test_language_model_scores(docs):
    rows = by_id(lm_scoring.score_texts(docs, F.col("doc_id") % 5 != 2))
    tokens = [[*(t or "").encode().lower().split(), None] for t in TEXTS]
    seen = Counter(w for i, t in enumerate(tokens) if i % 5 != 2 for w in t)
    n, v = sum(seen.values()), len(seen)
    for i, own in enumerate(tokens):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(seen[w] > 0 for w in own), n)
        assert rows[i].base_score == pytest.approx(sum(np.log10((seen[w] + 1) / (n + v + 1)) for w in own))
        assert np.isfinite(rows[i].score) and rows[i].score < 0
    assert rows[11].score == pytest.approx(rows[13].score)  # copies, one in training and one held out or not


def test_every_byte_of_a_long_word_counts(spark):
    """Made-up words of random letters."""
    word = "".join(random.choices("abcdefghijklmnop", k=4000))
    rows = [*((i, prose(50)) for i in range(20)), (20, word[:1000]), (21, word), (22, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = by_id(lm_scoring.score_texts(docs, F.col("doc_id") < 20))
    assert scores[21].score < 3 * scores[20].score < -1500
    untrained = by_id(lm_scoring.score_texts(docs, F.lit(False)))
    assert untrained[22].score == pytest.approx(  # the end is one byte of even bits, and no earlier word
        np.log10(2.0 ** -8 * (1 - np.mean(lm_scoring.OWN_SHARES))))
    assert untrained[21].score < -8 * 3000 * np.log10(2)


def test_frequent_words_are_predicted_from_what_precedes_them(spark):
    """All words are frequent, but come in one order only."""
    ordered = " ".join(LEXICON[:12])
    rows = [*((i, f"{ordered} " * 4) for i in range(30)), (30, ordered), (31, " ".join(LEXICON[11::-1]))]
    scores = by_id(lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 30))
    assert scores[30].base_score == pytest.approx(scores[31].base_score)
    assert scores[30].score > scores[31].score + 5


def test_steps_that_come_again_are_worked_out_once():
    """A made-up model, whose counts are random."""
    model, asked = lm_scoring.MixingModel(), []
    model.odds = np.random.default_rng(1).normal(size=lm_scoring.SLOTS).astype(np.float32)
    steps = lm_scoring.spelling(lm_scoring.Words([prose(2000)]))[0]
    expected, log = model.log(steps), model.log
    model.log = lambda steps: asked.append(len(steps)) or log(steps)
    logs = lm_scoring.StepLogs(model)
    for part in (slice(None), slice(None, None, -1)):
        assert logs.find(steps[part]) == pytest.approx(expected[part])
    assert asked[0] == len(set(steps.tolist())) and sum(asked[1:]) < asked[0] / 50  # but for the few that share a place


def test_texts_of_one_page_are_unpacked_at_a_time():
    pages = pa.RecordBatch.from_pylist([{"page": i, "texts": ["a" * 500_000] * 2} for i in range(30)])
    tracemalloc.start()
    try:
        assert [row["page"] for row in lm_scoring._rows([pages])] == list(range(30))
        assert tracemalloc.get_traced_memory()[1] < 4_000_000
    finally:
        tracemalloc.stop()


def test_pages_travel_in_less_room_than_their_texts(spark, monkeypatch):
    tables, stored = {}, lm_scoring.stored
    monkeypatch.setattr(lm_scoring, "stored", lambda df, name: tables.setdefault(name, stored(df, name)))
    texts = [prose(2000) for _ in range(20)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    assert lm_scoring.score_texts(docs, F.lit(True)).count() == len(texts)
    room = tables["pages"].select(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0]
    assert room < sum(map(len, texts)) * 3 / 4


def test_few_labels_are_joined_as_many_are(spark):
    docs = spark.createDataFrame([(0, "some words"), (1, None), (2, "more"), (3, "none")], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None), (0, 0)], "doc_id long, toxic int")
    found = toxicity.labelled_texts(docs, labels, F.col("doc_id") < 3, "doc_id", "text", "toxic")
    plan = found._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(found.collect(), key=lambda r: r.label) == [(None, 0), ("some words", 1)]


def test_toxicity(spark):
    """Made-up insults in plain and disguised spelling."""
    insults = ["dimwit", "nitwit"]
    rows = [(i, f"{prose(12)} {insults[i % 4]} {prose(9)}" if i % 4 < 2 else prose(22), int(i % 4 < 2)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(9999, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") < 300)
    new = [(0, f"{prose(5)} dimwit {prose(5)}"), (1, f"{prose(5)} d1mw1t"), (2, "d i m w i t"), (3, "you n.i.t.w.i.t"), (4, "nitwiiiiit"),
           (5, prose(30)), (6, None), (7, "")]
    scores = by_id(toxicity.with_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model))
    assert [scores[i].toxicity >= 0.5 for i in range(8)] == [True] * 5 + [False] * 3
    spaced = [f"{prose(2)} a d i m w i t", " ".join(f"{prose(12)} nitwit {prose(12)}".replace(" ", "")), ".".join(f"{prose(12)}dimwit{prose(9)}".replace(" ", "")),
              " ".join(prose(30).replace(" ", ""))]
    scores = by_id(toxicity.with_toxicity(spark.createDataFrame(list(enumerate(spaced)), "doc_id long, text string"), model))
    assert [scores[i].toxicity >= 0.5 for i in range(4)] == [True] * 3 + [False]


def test_token_counts(docs):
    from tokenizers import Tokenizer
    from tokenizers.models import Unigram
    vocabulary = [("▁", -2.0), ("a", -3.0), ("b", -3.0), ("ab", -6.0), ("▁a", -5.0), ("la", -4.0), ("l", -5.0), ("▁la", -6.0)]
    vocabulary += [(f"<0x{b:02X}>", -50.0) for b in range(256)]
    model = Tokenizer(Unigram([("<unk>", -60.0), *vocabulary], 0, True))
    rows = by_id(token_counts.with_token_count(docs, vocabulary))
    for i, text in enumerate(TEXTS):
        assert rows[i].n_tokens == (len(model.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


def test_web_derivatives(spark):
    page = "<html lang=en><head><title>A &amp; B</title><style>p{}</style></head><body><p>One<b>two</b></p><!-- x --><a href='/next'>Go</a></body></html>"
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None)], "page_id long, url string, html string")
    rows = {(r.page_id, r.record_type): r for r in warc.derive_records(pages, "page_id", "url", "html").collect()}
    text, facts = rows[1, "conversion"], rows[1, "metadata"]
    assert text.content == "Onetwo\nGo" and facts.content == "title: A & B\r\nlanguage: en\r\noutlink: /next\r\n"
    assert text.refers_to == facts.refers_to and text.concurrent_to == facts.record_id
    assert bytes(text.record).startswith(b"WARC/1.1\r\nWARC-Type: conversion\r\n") and text.source_digest == warc.digest(page.encode())
    assert rows[2, "conversion"].content == "" and len(rows) == 4


def test_words_that_share_a_hash_keep_their_ids():
    """Two different words made up for the test whose polynomial hashes modulo 2^64 agree."""
    from tokenizers import Tokenizer
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    texts = [f"{one} {one.translate(str.maketrans('ab', 'ba'))} {one}"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    bpe = byte_bpe.ByteBpe(path)
    counts, ids = bpe.encode(texts)
    assert ids.tolist() == Tokenizer.from_file(path).encode(texts[0], add_special_tokens=False).ids
    assert bpe.decode(ids, counts) == texts


def test_pipeline_keeps_a_document_that_comes_twice(spark):
    """Documents made up for the test: one given twice, and two that share a passage."""
    import corpus_pipeline
    words = lambda start, n: " ".join(f"word{i}" for i in range(start, start + n))
    shared = words(5000, 60)
    rows = [(1, words(0, 80) + "\nlast line"), (1, words(0, 80) + "\nlast line"), (2, f"{words(100, 90)}\n\n{shared}\n{words(300, 90)}\nend"),
            (3, f"{words(600, 90)}\n{shared}"), (4, None), (None, words(900, 50))]
    docs = spark.createDataFrame([(k, t, len(t or "")) for k, t in rows], "doc_id long, text string, n_chars long")
    one_each = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(str, one_each.collect())) == sorted(map(str, docs.distinct().collect()))
    cut = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, one_each, "").collect()}
    assert cut == {1: rows[0][1], 2: f"{words(100, 90)}\n\n{words(300, 90)}\nend", 3: words(600, 90) + "\n", 4: None, None: rows[5][1]}
