"""Runs of repeating words in texts, and the texts with each run cut to its first period.

A run is a stretch of consecutive words in which every word equals the one a period later, as long as
at least four periods and six words, and as far as it reaches on both sides. Its period is the smallest
that fits.

Such a run holds each of its words four times or more. So a word that occurs more rarely within a
segment of text cannot be part of a run there and splits the segment. Splitting is repeated on the
pieces until no word is too rare; of ordinary prose next to nothing is left. The pieces are scanned for
the lag at which words return: windows of 1, 2, 4, 8 ... words are compared with their next equal in the
piece, and neighbouring windows that all return after the same lag make up a run. A window at least one
period long returns after exactly one period, so windows of the first size that holds the period find
the run whole, and no lag has to be tried in vain.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from triagekit.llm.textarrays import chunks, ranges

#: A run has at least this many words and periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Splitting ends when it takes out less than this share of the words; the scan is exact either way.
WORTHWHILE = 1 / 64

RUN = T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("period", T.LongType())])


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, with their positions ascending, and where each group begins."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else order


def _named(keys: np.ndarray) -> np.ndarray:
    """Small numbers that are equal where the keys are."""
    order, begins = _groups(keys)
    names = np.empty(len(keys), np.int64)
    names[order] = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(keys))))
    return names


def split_by_rare_words(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of words that may belong to a run, and the segment of each.

    ``words`` numbers the words of all texts one after another, ``text`` the text of each.
    """
    at, segment = np.arange(len(words)), _named(text)
    while len(at):
        order, begins = _groups(segment * (int(words.max()) + 1) + words[at])
        sizes = np.diff(np.append(begins, len(at)))
        frequent = np.empty(len(at), bool)
        frequent[order] = np.repeat(sizes >= LEAST_PERIODS, sizes)
        before = len(at)
        at, segment = at[frequent], segment[frequent]
        new = np.append(True, (np.diff(at) != 1) | (np.diff(segment) != 0))[: len(at)]
        segment = np.cumsum(new) - 1
        long_enough = np.bincount(segment)[segment] >= LEAST_WORDS if len(at) else new
        at, segment = at[long_enough], segment[long_enough]
        if before - len(at) <= before * WORTHWHILE:
            break
    return at, segment


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run, by first word and then period."""
    at, segment = split_by_rare_words(words, text)
    names = _named(segment * (int(words.max()) + 1 if len(words) else 1) + words[at])
    found, width = [], 1
    while len(at):
        # Names tell apart windows of ``width`` words; the last windows of a segment are those still inside it.
        order, begins = _groups(names)
        lag = np.zeros(len(at), np.int64)
        lag[order[:-1]] = np.diff(at[order])
        lag[order[np.append(begins[1:], len(at)) - 1]] = 0  # the last of its kind doesn't return
        lag[(lag <= width // 2) | (lag > width)] = 0
        edge = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(lag) != 0) | (np.diff(segment) != 0)))
        windows, period = np.diff(np.append(edge, len(at))), lag[edge]
        length = windows - 1 + period + width
        run = (period > 0) & (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
        found.append((at[edge][run], length[run], period[run]))
        # Windows twice as wide: a name and that of the window right after it. Segments too short to hold
        # four periods of more than ``width`` words are done.
        last = np.flatnonzero(np.append(np.diff(segment) != 0, True))
        room = np.repeat(last, np.diff(np.append(-1, last)))
        words_in = np.bincount(segment, minlength=int(segment[-1]) + 1)[segment] + width - 1
        inside = np.flatnonzero((np.arange(len(at)) + width <= room) & (words_in >= LEAST_PERIODS * (width + 1)))
        names = _named(names[inside] * len(at) + names[inside + width])
        at, segment, width = at[inside], segment[inside], width * 2
    start, length, period = (np.concatenate(part) if found else np.zeros(0, np.int64) for part in (zip(*found) if found else ((), (), ())))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse(texts: list[str | None]) -> tuple[list[list[dict]], list[str], list[int]]:
    """For each text its runs, its words without what repeats a run's first period, and its number of words."""
    split = [(text or "").encode().split() for text in texts]
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    first = np.cumsum([0, *map(len, split)])
    words = np.fromiter((number[w] for words in split for w in words), np.int64, first[-1])
    start, length, period = find_runs(words, np.repeat(np.arange(len(texts)), np.diff(first)))
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    keep = np.cumsum(repeated[:-1]) == 0
    owner = np.searchsorted(first, start, "right") - 1
    runs: list[list[dict]] = [[] for _ in texts]
    for t, s, n, p in zip(owner.tolist(), (start - first[owner]).tolist(), length.tolist(), period.tolist()):
        runs[t].append({"start": s, "length": n, "period": p})
    kept = []
    for t, own in enumerate(split):
        left = own if not runs[t] else [own[i] for i in np.flatnonzero(keep[first[t]:first[t + 1]]).tolist()]
        kept.append(b" ".join(left).decode())
    return runs, kept, [len(own) for own in split]


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``runs`` (start, length and period in words, by start and then period), ``collapsed`` and
    ``n_words``, in place of columns so named.

    Words are separated by ASCII white space and compared exactly. ``collapsed`` keeps all words but
    those after the first period of a run, joined by single spaces. Null and empty texts have no runs and
    an empty ``collapsed``. Each row is judged by itself, so repeated rows stay and agree.
    """
    rest = docs.drop("runs", "collapsed", "n_words")
    added = [T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType()), T.StructField("n_words", T.LongType())]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.fieldNames()]))
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            for begin, end in chunks(texts):
                runs, kept, words = collapse(texts[begin:end])
                part = batch.slice(begin, end - begin)
                columns = [*part.columns, pa.array(runs, kind), pa.array(kept, pa.string()), pa.array(words, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "runs", "collapsed", "n_words"])

    return rest.mapInArrow(find, T.StructType([*rest.schema.fields, *added]))
