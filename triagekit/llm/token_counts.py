"""Counts the tokens of texts under a unigram tokenizer without building them.

An Aho-Corasick automaton finds every vocabulary piece in a word. Going through the word once, the
best score and its number of tokens are carried to each position. Of equal scores the one whose last
piece is longest stays, as the tokenizer does it. No piece reaches over a word's start, so words are
counted alone, and each worker remembers those it has counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for a space in the vocabulary.
SPACE = "▁"
#: How much worse than the worst piece a character outside the vocabulary is.
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 300_000
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class UnigramCounter(dict):
    """The number of tokens of each word asked for; words carry their spaces in front.

    A character that no piece covers counts as its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        if any(SPACE in piece.lstrip(SPACE) for piece, _ in vocabulary):
            raise ValueError("A piece reaches over the start of a word")
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.pieces.iter(word):
            ending[end].append(piece)
        best, count = [0.0], [0]
        for end, found in enumerate(ending, 1):
            top, tokens = None, 0
            for length, score in sorted(found, reverse=True):
                if top is None or best[end - length] + score > top:
                    top, tokens = best[end - length] + score, count[end - length] + 1
            if not any(length == 1 for length, _ in found) and (top is None or best[end - 1] + self.unknown > top):
                top, tokens = best[end - 1] + self.unknown, count[end - 1] + len(word[end - 1].encode("utf-8"))
            best.append(top)
            count.append(tokens)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count[-1]
        return count[-1]

    def count(self, text: str | None) -> int:
        """The text's tokens. A space is put before it; a null or empty text has none."""
        if not text:
            return 0
        return sum(map(self.__getitem__, _WORDS.findall(SPACE + text.replace(" ", SPACE))))


def with_token_count(docs: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text", name: str = "n_tokens") -> DataFrame:
    """The documents with their number of tokens, in a column that replaces one of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    keep = [c for c in docs.columns if c != name]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(shared.value)
        for batch in batches:
            totals = [counter.count(t) for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(totals, pa.int64())], [*keep, name])

    schema = T.StructType([*[f for f in docs.schema.fields if f.name != name], T.StructField(name, T.LongType())])
    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).cast("string").alias("_text")).mapInArrow(count, schema)
