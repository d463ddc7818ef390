"""Corpus operators on empty tables, repeated rows and keys, nulls, and texts that could take very long."""

import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from triagekit.llm import jobs, quality_rules, substring_dedup, toxicity, warc

PASSAGE = " ".join(f"shared{i}" for i in range(40))
#: Made up for the tests: a row given twice, a key with two texts, rows without a key or a text.
ROWS = [(1, f"one two {PASSAGE} three"), (1, f"one two {PASSAGE} three"), (1, "another text under the same key"), (2, f"{PASSAGE} end"),
        (None, f"no key {PASSAGE}"), (None, None), (3, None), (4, ""), (5, " \n\t "), (6, "a" * 3000)]
BY_DOCUMENT = [jobs.token_round_trip, jobs.quality_ledger, jobs.edit_fingerprints, jobs.near_duplicate_classes, jobs.repeated_passages_removed,
               jobs.language_model_scores, jobs.toxicity_scores, jobs.unigram_token_counts, jobs.token_alignments]
OTHERS = [jobs.packed_documents, jobs.page_records, jobs.page_verdicts]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    out = {}
    for name, rows in (("odd", ROWS), ("empty", [])):
        folder = out[name] = str(tmp_path_factory.mktemp(name))
        docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, source string")
        docs.write.parquet(f"{folder}/documents.parquet")
        docs.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic").write.parquet(f"{folder}/labels.parquet")
        docs.selectExpr("doc_id page_id", "text url", "text html").write.parquet(f"{folder}/pages.parquet")
    return out


@pytest.mark.parametrize("job", [*BY_DOCUMENT, *OTHERS], ids=lambda job: job.__name__)
def test_odd_and_empty_tables(spark, folders, job):
    assert job(spark, folders["empty"]).count() == 0
    rows = job(spark, folders["odd"]).collect()
    if job in BY_DOCUMENT:
        assert Counter(r.doc_id for r in rows) == Counter(key for key, _ in ROWS)


def test_passages_under_repeated_keys(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    found = Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in substring_dedup.remove_repeated_passages(docs).collect())
    assert found == Counter([
        (1, 43, 43, ""), (1, 43, 43, ""), (1, 6, 0, "another text under the same key"), (2, 41, 40, "end"), (None, 42, 40, "no key"),
        (None, 0, 0, ""), (3, 0, 0, ""), (4, 0, 0, ""), (5, 0, 0, ""), (6, 1, 0, "a" * 3000)])
    named = docs.selectExpr("concat('doc ', doc_id) name", "text")
    assert {r.name for r in substring_dedup.remove_repeated_passages(named, "name").collect()} == {None, *(f"doc {k}" for k in range(1, 7))}


def test_few_different_words_at_every_length(spark):
    lengths = [100, 999, 1000, 1001, 20_000]
    few = [(n, " ".join(f"word{i % 20}" for i in range(n))) for n in lengths]
    many = [(-n, " ".join(f"word{int(30 * i ** 0.5)}" for i in range(n))) for n in lengths]
    bit = 1 << list(quality_rules.RULES).index("few_different_words")
    rows = quality_rules.rule_ledger(spark.createDataFrame(few + many, "doc_id long, text string")).select("row.doc_id", "failed_rules").collect()
    assert {r.doc_id for r in rows if r.failed_rules & bit} == set(lengths)


def plain_patterns(page):
    """What pages hold, found by patterns that are simple but slow on broken pages."""
    import html
    unseen = re.sub(r"<!--.*?-->|<(script|style|template|noscript|head)\b.*?</\1\s*>", " ", page, flags=re.I | re.S)
    text = html.unescape(warc._TAG.sub("", warc._BREAKS.sub("\n", unseen)))
    line = lambda value: " ".join(html.unescape(value).split())
    title = re.search(r"<title\b[^>]*>(.*?)</title", page, re.I | re.S)
    language = re.search(r"<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", page, re.I)
    links = re.findall(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", page, re.I)
    fields = [("title", line(title[1]))] if title else []
    fields += [("language", language[1])] if language else []
    fields += [("outlink", line("".join(groups))) for groups in links]
    return ("\n".join(x for x in (" ".join(x.split()) for x in text.split("\n")) if x), "".join(f"{k}: {v}\r\n" for k, v in fields))


def test_broken_pages_read_as_by_plain_patterns():
    """Pages made up of random pieces of markup."""
    pieces = ["<script>", "</script >", "<SCRIPT x", "<!--", "-->", "<head>", "</HEAD>", "<header>", "<style>", "</style>", "<title>", "<title", "</title>", "<html ",
              "lang=en ", "<html lang='de'>", "<a ", "<a href=", "href='", "\"x y\"", "'", "\"", ">", "<", "<p>", "<p ", "</div>", "word", " ", "\n", "&amp;", "<b>"]
    rng = random.Random(5)
    for _ in range(20_000):
        page = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert (warc.plain_text(page), warc.page_fields(page)) == plain_patterns(page), page


@pytest.mark.parametrize("piece", ["<script>", "<!--", "<head ", "<title>", "<title ", "<html ", "<a ", "<a href='", "<p ", "<b ", "</script "])
def test_broken_pages_take_time_in_proportion(piece):
    page = piece * 50_000
    start = time.process_time()
    warc.plain_text(page), warc.page_fields(page)
    assert time.process_time() - start < 5


def all_readings(written, model, known):
    """Every reading of a disguised text with its cost, none left out early."""
    number = lambda letter: ord(letter) - 96 if "a" <= letter <= "z" else 0
    total = sum(known.values())

    def closed(word, old):
        if not word:
            return 0.0
        return (np.log(total / known[word]) if word in known else np.inf) if old else -model[number(word[-1]), 0]

    def go(i, word, old, done, cost):
        if cost == np.inf or old and word and not any(k.startswith(word) for k in known):
            return
        if i == len(written):
            yield cost + closed(word, old), done + word
            return
        char = written[i]
        readings = [(x, toxicity.LOOK_ALIKE_COST) for x in toxicity.LOOK_ALIKES.get(char, "")] + ([(char, 0.0)] if char.isalpha() else [])
        for letter, price in readings:
            if word:
                more = 0.0 if old else -model[number(word[-1]), number(letter)]
                yield from go(i + 1, word + letter, old, done, cost + price + more)
            else:
                yield from go(i + 1, letter, True, done, cost + price)
                yield from go(i + 1, letter, False, done, cost + price + toxicity.NEW_WORD_COST - model[0, number(letter)])
            if word.endswith(letter):
                yield from go(i + 1, word, old, done, cost + price + toxicity.REPEAT_COST)
        if char in toxicity.BETWEEN or not readings:
            yield from go(i + 1, word, old, done, cost + toxicity.BETWEEN_COST)
        if char in toxicity.BETWEEN and word:
            yield from go(i + 1, "", True, f"{done}{word} ", cost + closed(word, old))

    return go(0, "", True, "", 0.0)


def test_restored_words_are_the_cheapest_of_all_readings():
    rng = np.random.default_rng(3)
    model = np.log(rng.dirichlet(np.ones(toxicity.LETTERS), toxicity.LETTERS))
    counts = {"ab": 5, "abba": 2, "lab": 3, "il": 1, "a": 9}
    known = toxicity.known_words(counts)
    for written in itertools.chain(("4bb4", "l.a.b", "a b b a", "1l 4b", "laaab!", "#"), ("".join(rng.choice(list("ab1l4. "), 6)) for _ in range(150))):
        readings = list(all_readings(written, model, counts))
        least = min(cost for cost, _ in readings)
        assert toxicity.restore(written, model, known) in {text for cost, text in readings if cost <= least + 1e-9}, written


def test_looking_known_words_up_loses_no_reading():
    rng = np.random.default_rng(4)
    model = np.log(rng.dirichlet(np.ones(toxicity.LETTERS), toxicity.LETTERS))
    counts = {"ab": 5, "abba": 2, "lab": 3, "il": 1, "a": 9, "bill": 4, "ball" * 4: 2, "ball" * 4 + "a": 3}
    words = list(counts)
    vocabulary = toxicity.Vocabulary(np.array([next(iter(toxicity.word_keys(w))) for w in words]), pa.array(words), np.array(list(counts.values())))
    for written in ("b.a.1.l" * 4, "ba11" * 4 + "a", "b!!l ab", "#", "A1b", *("".join(rng.choice(list("abil14!#. "), 9)) for _ in range(300))):
        assert toxicity.restore(written, model, vocabulary.behind([written])) == toxicity.restore(written, model, toxicity.known_words(counts)), written


def test_toxicity_is_learned_from_all_labelled_documents(spark):
    docs = spark.range(230_000).selectExpr("id doc_id", "if(id % 10 = 0, 'some nitwit', 'some text') text", "cast(id % 10 = 0 as int) toxic")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.lit(True))
    assert model.totals == (23_000, 207_000) and model.known.total == 460_000


def test_known_words_take_room_in_proportion_to_their_length():
    tree = toxicity.known_words({"ab" * 50_000: 3, "abc": 4})
    assert len(tree.after) == 100_001 and len(tree.cost) == 2
