"""Runs of repeating words against a search that tries every period."""

import random

import pytest

from triagekit.llm.jobs import run_digests
from triagekit.llm.periodic_runs import collapse, with_runs


def every_run(words):
    """All runs (start, length, period), by trying every period on the whole text."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(6, 4 * period):
                run = words[start:start + length]
                if not any(all(run[j] == run[j + q] for j in range(length - q)) for q in range(1, period)):
                    found.add((start, length, period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_text(rng):
    """A text made up for the test, with repeated passages and few different words."""
    words, alphabet = [], "abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 5, 26])]
    while len(words) < rng.choice([0, 6, 20, 60, 150]):
        passage = [rng.choice(alphabet) for _ in range(rng.randint(1, 9))]
        words += (passage * rng.randint(1, 9))[: rng.randint(1, 60)]
    return words


@pytest.mark.parametrize("seed", range(6))
def test_equals_trying_every_period(seed):
    rng = random.Random(seed)
    texts = [made_up_text(rng) for _ in range(150)]
    runs, kept, counts = collapse([" ".join(words) for words in texts])
    for words, found, left, n in zip(texts, runs, kept, counts):
        want = every_run(words)
        assert [(r["start"], r["length"], r["period"]) for r in found] == want
        repeats = {i for start, length, period in want for i in range(start + period, start + length)}
        assert left == " ".join(w for i, w in enumerate(words) if i not in repeats) and n == len(words)


def test_odd_rows(spark):
    # Texts made up for the test: null, empty, blank, other white space, very long, and a repeated row.
    long = "x y " * 300_000
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "a b " * 6), (5, long), (5, long), (None, "a a\x0ba a\x0ca\ra")]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in rows], "doc_id long, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed, r.n_words) for r in with_runs(docs).collect()]
    twice = (5, [(0, 600_000, 2)], "x y", 600_000)
    assert got == [(1, [], "", 0), (2, [], "", 0), (3, [], "", 0), (4, [(0, 6, 1)], "a b", 6), twice, twice, (None, [(0, 6, 1)], "a", 6)]
    assert with_runs(docs.where("false")).count() == 0
    assert [tuple(r)[1:6] for r in run_digests(docs.where("doc_id IN (1, 5)")).collect()] == [(0, None, None, None, None)] + [(1, 0, 600_000, 2, 300_000_000)] * 2
