"""Toxicity scores that see through disguised words.

Words written with look-alike characters (``1d10t``), spaced out (``i d i o t``, ``i.d.i.o.t``) or
stretched (``idiooot``) are read as a noisy channel: every character may stand for itself, for a
letter it looks like, for a repetition or for nothing, and a character between letters also for the
end of a word. The Viterbi algorithm finds the most likely words: known ones by how often the labelled
texts have them, others by a character model learned from the corpus. The restored words are scored
together with those written plainly.

A word is judged by how much more often it, or its first letters, occur in texts marked toxic. A
text's score comes from its two strongest words by logistic regression.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.llm.storage import stored
from triagekit.llm.textarrays import HashTable, Words, chunks, distinct, mix, ranges, span_hashes

#: Letters that other characters are used for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: Characters that may stand between the letters of a word.
BETWEEN = " .-_*'/"
#: Costs of reading a character as something else, in natural log units.
LOOK_ALIKE_COST, REPEAT_COST, BETWEEN_COST = 1.0, 1.0, 0.2
#: Cost of a word that the labelled texts do not have, besides that of its letters.
NEW_WORD_COST = 5.0
LETTERS = 27  # a-z, and 0 for a word's edge and any other letter
#: First letters of a word that count as terms of their own, in bytes.
STEMS = (4, 5, 6)
#: Marked documents that must have a term before it counts.
LEAST_MARKED = 3
#: Occurrences in labelled texts that make a word known.
LEAST_KNOWN = 3
#: First letters by which known words are looked up.
KEY_LETTERS = 12

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[ord("a"): ord("z") + 1] = True
_IS_LETTER[0x80:] = True  # parts of letters beyond ASCII
_LETTER = np.zeros(256, np.int64)
_LETTER[ord("a"): ord("z") + 1] = np.arange(1, LETTERS)
_LOOKS = np.zeros(256, bool)
_LOOKS[[ord(c) for c in LOOK_ALIKES if ord(c) < 128]] = True
_BETWEEN = np.zeros(256, bool)
_BETWEEN[[ord(c) for c in BETWEEN]] = True


#: Characters of text that are scored at a time.
SCORED_CHARS = 400_000


def terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of letters and of their stems, and the text of each."""
    words = Words(texts, lower=True, inside=_IS_LETTER)
    values = mix(words.data.astype(np.uint64) + np.uint64(1))
    codes, owner = [words.hash], [words.text]
    for length in STEMS:
        long = words.end - words.start > length
        start = words.start[long]
        codes.append(mix(span_hashes(values, start, start + length) + np.uint64(length)))
        owner.append(words.text[long])
    return np.concatenate(codes), np.concatenate(owner)


def disguised(texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Words that may be written in disguise, in lower case, and the text of each."""
    words = Words(texts, lower=True)
    if not len(words.hash):
        return [], np.zeros(0, np.int64)
    data = words.data
    letter = np.append(_IS_LETTER[data], False)
    inner = np.append(_LOOKS[data] | _BETWEEN[data] & (data != 32), False) & np.append(letter[1:], False)
    stretched = np.zeros(len(data) + 1, bool)
    stretched[:-3] = (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:]) & letter[:-3]
    count = lambda marks: np.append(0, np.cumsum(marks))
    letters, odd = count(letter), count(inner | stretched)
    length = words.end - words.start
    own = np.flatnonzero((letters[words.end] > letters[words.start]) & (odd[words.end] > odd[words.start]) & (length >= 3))
    raw = words.raw
    found = [(raw[i:j].decode("utf-8", "replace")) for i, j in zip(words.start[own].tolist(), words.end[own].tolist(), strict=True)]
    owner = words.text[own].tolist()
    # Runs of three and more single characters.
    single = np.append(length == 1, False) & np.append(letter[words.start] | _LOOKS[data[words.start]], False)
    single[:-1] &= True
    begins = np.flatnonzero(single[:-1] & ~np.append(False, single[:-2] & (words.text[1:] == words.text[:-1])))
    for i in begins.tolist():
        j = i
        while single[j] and words.text[j] == words.text[i]:
            j += 1
        if j - i >= 3:
            found.append(raw[words.start[i]: words.end[j - 1]].decode("utf-8", "replace"))
            owner.append(words.text[i])
    return found, np.array(owner, np.int64)


@dataclass
class KnownWords:
    """Words as a tree: ``after`` leads from a node and a letter to the next node, 0 being the start of
    all words, and ``cost`` holds the nodes where a word ends. It grows by at most a node a letter."""

    after: dict[tuple[int, str], int]
    cost: dict[int, float]


def known_words(counts: dict[str, int], total: int | None = None) -> KnownWords:
    """The tree of the words; a word costs the less the higher its count. ``total`` is that of all words, if these are only some."""
    total, tree = total or sum(counts.values()), KnownWords({}, {})
    for word, n in counts.items():
        node = 0
        for letter in word:
            node = tree.after.setdefault((node, letter), len(tree.after) + 1)
        tree.cost[node] = float(np.log(total / n))
    return tree


class _Readings(dict):
    """For ``str.translate``: letters that share a look-alike become one, and so do characters between
    words. Characters that are never read fall away."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        letter = LOOK_ALIKES.get(char, char)[0]
        shared = next((group[0] for group in LOOK_ALIKES.values() if letter in group and len(group) > 1), letter)
        self[code] = " " if char in BETWEEN else shared if letter.isalpha() else ""
        return self[code]


_READINGS = _Readings()


def word_keys(written: str) -> set[int]:
    """Keys of all words that something written can be read as. A word has a single key, and few words share it."""
    parts = re.sub(r"(.)\1+", r"\1", written.translate(_READINGS)).split()
    found = set()
    for i in range(len(parts)):
        key, j = "", i
        while j < len(parts) and len(key) < KEY_LETTERS:
            key = (key + parts[j][key[-1:] == parts[j][0]:][:KEY_LETTERS])[:KEY_LETTERS]
            found.add(zlib.crc32(key.encode("utf-8", "replace")))
            j += 1
    return found


class Vocabulary:
    """All known words with their counts, in little more room than their letters take."""

    def __init__(self, key: np.ndarray, word: pa.Array, n: np.ndarray):
        order = np.argsort(key, kind="stable")
        keys, first = np.unique(key[order], return_index=True)
        self.keys, self.first = HashTable(keys.astype(np.uint64)), np.append(first, len(key))
        self.word, self.n, self.total = word.take(pa.array(order)), n[order], int(n.sum())

    def behind(self, written: list[str]) -> KnownWords:
        """The known words that some disguised words can be read as."""
        keys = np.array(sorted(set().union(*map(word_keys, written))), np.uint64)
        at = self.keys.find(keys)
        at = at[at >= 0]
        own = ranges(self.first[at], self.first[at + 1] - self.first[at])
        return known_words(dict(zip(self.word.take(pa.array(own)).to_pylist(), self.n[own].tolist(), strict=True)), self.total)


def restore(written: str, model: np.ndarray, known: KnownWords) -> str:
    """The most likely words behind disguised ones, with spaces between them. ``model[a, b]`` is the log
    probability of letter b after letter a, 0 standing for the word's edge."""
    number = lambda letter: ord(letter) - 96 if "a" <= letter <= "z" else 0
    # A path is at a node of the known words, or at ``new`` in another word, and after a letter.
    start, new = (0, ""), -1
    paths: dict[tuple[int, str], tuple[float, tuple | None]] = {start: (0.0, None)}  # cost, and letters from the last to the first

    def ended(at: tuple[int, str], cost: float) -> float:
        if at == start:
            return cost
        return cost + (-model[number(at[1]), 0] if at[0] == new else known.cost.get(at[0], np.inf))

    for char in written:
        after: dict[tuple[int, str], tuple[float, tuple | None]] = {}

        def offer(at: tuple[int, str], cost: float, letters: tuple | None) -> None:
            if cost < np.inf and (at not in after or cost < after[at][0]):
                after[at] = cost, letters

        readings = [(letter, LOOK_ALIKE_COST) for letter in LOOK_ALIKES.get(char, "")]
        if char.isalpha():
            readings.append((char, 0.0))
        for at, (cost, letters) in paths.items():
            for letter, price in readings:
                if (at[0], letter) in known.after:
                    offer((known.after[at[0], letter], letter), cost + price, (letters, letter))
                if at == start:
                    offer((new, letter), cost + price + NEW_WORD_COST - model[0, number(letter)], (letters, letter))
                elif at[0] == new:
                    offer((new, letter), cost + price - model[number(at[1]), number(letter)], (letters, letter))
                if at[1] == letter:
                    offer(at, cost + price + REPEAT_COST, letters)
            if char in BETWEEN or not readings:
                offer(at, cost + BETWEEN_COST, letters)
            if char in BETWEEN and at != start:
                offer(start, ended(at, cost), (letters, " "))
        paths = after
    letters = min(((ended(at, cost), k, letters) for k, (at, (cost, letters)) in enumerate(paths.items())), key=lambda p: p[:2])[2]
    out = []
    while letters:
        letters, letter = letters
        out.append(letter)
    return "".join(reversed(out))


@dataclass
class ToxicityModel:
    """Terms with their number of marked and unmarked documents, the regression, the character model and the known words."""

    table: HashTable
    marked: np.ndarray
    unmarked: np.ndarray
    totals: tuple[int, int]
    characters: np.ndarray
    regression: np.ndarray
    known: Vocabulary

    def strongest(self, texts: list[str | None], labels: np.ndarray | None = None) -> np.ndarray:
        """The weights of each text's two strongest terms. With its label (0 or 1), a text is left out
        of the counts. A text without any has two zeros."""
        codes, owner = terms(texts)
        hidden, of = disguised(texts)
        if hidden:
            different = list(dict.fromkeys(hidden))
            known = self.known.behind(different)
            restored = dict(zip(different, (restore(w, self.characters, known) for w in different), strict=True))
            more, at = terms([restored[w] for w in hidden])
            codes, owner = np.concatenate([codes, more]), np.concatenate([owner, of[at]])
        term = self.table.find(codes)
        owner, term = owner[term >= 0], term[term >= 0]
        one = distinct((owner.astype(np.uint64) << np.uint64(32)) | term.astype(np.uint64))
        owner, term = (one >> np.uint64(32)).astype(np.int64), (one & np.uint64(0xFFFFFFFF)).astype(np.int64)
        marked, unmarked = self.marked[term].astype(float), self.unmarked[term].astype(float)
        if labels is not None:
            marked, unmarked = np.maximum(marked - labels[owner], 0), np.maximum(unmarked - (1 - labels[owner]), 0)
        weight = np.log((marked + 0.5) / (self.totals[0] + 1)) - np.log((unmarked + 0.5) / (self.totals[1] + 1))
        weight[(weight < 0) | (marked < LEAST_MARKED)] = 0
        out = np.zeros((len(texts), 2))
        order = np.lexsort((-weight, owner))
        owner, weight = owner[order], weight[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        for k in range(2):
            out[owner[rank == k], k] = weight[rank == k]
        return out

    def score(self, strongest: np.ndarray) -> np.ndarray:
        """Probabilities, 0 to 1."""
        return 1 / (1 + np.exp(-(self.regression[0] + strongest @ self.regression[1:])))


def character_model(docs: DataFrame, text: str) -> np.ndarray:
    """Log probabilities of a letter after another, counted over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS * LETTERS, np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in chunks(texts):
                data = _LETTER[np.frombuffer("\n".join(t or "" for t in texts[a:b]).lower().encode("utf-8"), np.uint8)]
                total += np.bincount(data[:-1] * LETTERS + data[1:], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])

    pairs = docs.select(F.col(text).cast("string")).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.ones((LETTERS, LETTERS))
    for row in pairs.collect():  # 27 x 27
        counts[row.pair // LETTERS, row.pair % LETTERS] += row.n
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def _regress(rows: DataFrame) -> np.ndarray:
    """Logistic regression of ``label`` on the other columns by Newton's method, with a small penalty on the slopes."""
    weights = np.array([-4.0, 0.5, 0.1])
    penalty = np.diag([0.0, 1.0, 1.0])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, curve = np.zeros(3), np.zeros((3, 3))
        for batch in batches:
            labels, *features = (c.to_numpy() for c in batch.columns)
            own = np.column_stack([np.ones(len(labels)), *features])
            chance = 1 / (1 + np.exp(-np.clip(own @ weights, -30, 30)))
            slope += own.T @ (labels - chance)
            curve += (own * (chance * (1 - chance))[:, None]).T @ own
        yield pa.RecordBatch.from_arrays([pa.array([np.append(slope, curve).tobytes()], pa.binary())], ["sums"])

    for _ in range(30):
        total = sum(np.frombuffer(r.sums) for r in rows.mapInArrow(sums, "sums binary").collect())  # twelve numbers a task
        step = np.linalg.solve(total[3:].reshape(3, 3) + penalty + 1e-6 * np.eye(3), total[:3] - penalty @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def labelled_texts(docs: DataFrame, labels: DataFrame, training: Column, key: str, text: str, label: str) -> DataFrame:
    """The texts with a label where ``training`` holds, and the labels (``text``, ``label``).

    There may be as many labels as documents, so both are dealt out by key, however few there are. Only texts to learn from are moved.
    """
    marks = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("long").alias("label")).where(training)
    return docs.select(F.col(key), F.col(text).cast("string").alias("text")).join(marks.hint("merge"), key).select("text", "label")


def train(docs: DataFrame, labels: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
          label: str = "toxic") -> ToxicityModel:
    """Learns from all labelled documents where ``training`` holds; null labels are left out.

    Without a marked and an unmarked document among them, every text scores as the unmarked do.
    """
    rows = stored(labelled_texts(docs, labels, training, key, text, label), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, own = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for a, b in chunks(texts):
                codes, owner = terms(texts[a:b])
                order = np.lexsort((owner, codes))
                codes, owner = codes[order], owner[order]
                once = np.append(True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1]))[: len(codes)]
                codes, marked = codes[once], own[a:b][owner[once]]
                new = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
                if len(new):
                    total = np.diff(new, append=len(codes))
                    marked = np.add.reduceat(marked, new)
                    yield pa.RecordBatch.from_arrays([pa.array(codes[new].astype(np.int64)), pa.array(marked), pa.array(total - marked)], ["term", "marked", "unmarked"])

    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    totals = (sizes.get(1, 0), sizes.get(0, 0))
    found = rows.mapInArrow(count, "term long, marked long, unmarked long").groupBy("term").agg(
        F.sum("marked").alias("marked"), F.sum("unmarked").alias("unmarked")).where(
        (F.col("marked") >= LEAST_MARKED) & (F.col("marked") * totals[1] > 2 * F.col("unmarked") * totals[0])).toArrow()  # telling terms only
    column = lambda name: found[name].to_numpy()

    def with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [next(iter(word_keys(word)), 0) for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *batch.columns], ["key", "word", "n"])

    known = rows.select(F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word")).where("word != ''").groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= LEAST_KNOWN).mapInArrow(with_key, "key long, word string, n long").toArrow().combine_chunks()
    model = ToxicityModel(HashTable(column("term").astype(np.uint64)), np.append(column("marked"), 0), np.append(column("unmarked"), 0),
                          totals, character_model(docs, text), np.array([-4.0, 1.0, 0.0]),
                          Vocabulary(known["key"].to_numpy(), pa.concat_arrays([pa.array([], known["word"].type), *known["word"].chunks]), known["n"].to_numpy()))
    if min(totals):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, own = batch.column(0).to_pylist(), batch.column(1).to_numpy()
                for a, b in chunks(texts):
                    strongest = shared.value.strongest(texts[a:b], own[a:b])
                    yield pa.RecordBatch.from_arrays([pa.array(own[a:b]), *(pa.array(x) for x in strongest.T)], ["label", "first", "second"])

        model.regression = _regress(stored(rows.mapInArrow(measure, "label long, first double, second double"), "strongest"))
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """The documents with the probability that they are toxic, in a column that replaces one of that name.
    A null or empty text has the score of a text without any telling word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != score])
    place = rest.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).cast(pa.string()).to_pylist()
            for a, b in chunks(texts, SCORED_CHARS):
                part = batch.slice(a, b - a)
                found = shared.value.score(shared.value.strongest(texts[a:b]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], [*part.schema.names, score])

    return rest.mapInArrow(judge, T.StructType([*rest.schema.fields, T.StructField(score, T.DoubleType())]))
