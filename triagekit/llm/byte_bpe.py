"""Byte-level BPE: exact token ids for whole texts, and the texts back from their ids.

A text is cut into words by the tokenizer's split rule. Frequent words are looked up in a lexicon:
a minimal acyclic automaton in which words share prefixes and suffixes. It numbers its words along
the way, and the number gives the word's ids. The automaton is one file that every worker
memory-maps. Words outside the lexicon are merged by the tokenizer's merge list, each word once per
chunk of text, so the lexicon changes the speed and never a result.
"""

from __future__ import annotations

import json
import os
import tempfile
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.llm.storage import stored
from triagekit.llm.textarrays import HashTable, chunks, mix, ranges, span_hashes
from triagekit.plans.common import run_dir
from triagekit.sources.versions import file_system

#: Characters with Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SPACE, LETTER, NUMBER, OTHER = range(4)
#: Characters of text that are encoded at a time.
ENCODED_CHARS = 400_000
#: Longer words, in bytes, are no lexicon entries.
LONGEST_FREQUENT = 64
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    out[WHITE_SPACE] = SPACE
    return out


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary: printable ones for themselves."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """A byte-level BPE tokenizer read from its JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, to_byte = spec["model"]["vocab"], _printable_bytes()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pieces = {i: bytes(to_byte[c] for c in piece) for piece, i in vocab.items() if piece not in self.special}
        pieces |= {i: text.encode("utf-8") for text, i in self.special.items()}
        lengths = np.array([len(pieces.get(i, b"")) for i in range(max(pieces) + 1)])
        self.piece_bytes = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(len(lengths))), np.uint8)
        self.piece_end = np.cumsum(lengths)
        self.piece_length = lengths
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        order = [*to_byte, *(left + right for left, right in merges)]
        self.ranks = {bytes(to_byte[c] for c in piece): rank for rank, piece in enumerate(order)}
        self.rank_id = np.array([vocab[piece] for piece in order], np.int32)
        self.classes = _character_classes()

    # -- splitting ---------------------------------------------------------------------------

    def _segments(self, texts: list[str | None]) -> tuple[list[str], list[int], list[int]]:
        """Texts cut at special tokens: the parts, the text of each, and its special id or -1."""
        parts, owner, special = [], [], []
        for i, text in enumerate(texts):
            rest = [(text or "", -1)]
            for token, token_id in self.special.items():
                if token in (text or ""):
                    rest = [x for part, s in rest for x in (
                        [(part, s)] if s >= 0 else
                        [y for p in part.split(token) for y in ((p, -1), (token, token_id))][:-1])]
            for part, s in rest:
                if part:
                    parts.append(part)
                    owner.append(i)
                    special.append(s)
        return parts, owner, special

    def split(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words of the texts: UTF-8 bytes, each word's start and end in them, its hash and its text."""
        parts, owner, special = self._segments(texts)
        joined = "".join(parts)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(joined.encode("utf-8"), np.uint8)
        if not len(chars):
            empty = np.zeros(0, np.int64)
            return data, empty, empty, empty.astype(np.uint64), empty
        begins = np.cumsum([0, *map(len, parts)])
        kind = self.classes[chars]
        first = np.zeros(len(chars) + 1, bool)
        first[begins] = True
        first, last = first[:-1], first[1:]
        after_space = np.concatenate([[False], chars[:-1] == 32]) & ~first
        run = first | np.concatenate([[True], kind[1:] != kind[:-1]])
        white = kind == SPACE
        before_word = white & ~last & np.concatenate([kind[1:] != SPACE, [False]])
        start = (run & (white | ~after_space)) | before_word
        self._contractions(chars, start, last, run & ~after_space)
        for part in np.flatnonzero(np.array(special) >= 0):
            start[begins[part] + 1: begins[part + 1]] = False
        start = np.flatnonzero(start)
        end = np.append(start[1:], len(chars))
        codes = span_hashes(mix(chars.astype(np.uint64) + np.uint64(1)), start, end)
        segment = np.searchsorted(begins, start, "right") - 1
        fixed = np.array(special)[segment]
        codes[fixed >= 0] = fixed[fixed >= 0].astype(np.uint64)
        width = 1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)
        offset = np.concatenate([[0], np.cumsum(width)])
        return data, offset[start], offset[end], codes, np.array(owner)[segment]

    @staticmethod
    def _contractions(chars: np.ndarray, start: np.ndarray, last: np.ndarray, free: np.ndarray) -> None:
        """Lets an apostrophe that begins a word take a contraction's letters, which then end the word."""
        quotes = np.flatnonzero((chars == ord("'")) & free & ~last)
        for ending in CONTRACTIONS:
            at = quotes[quotes + len(ending) < len(chars)]
            for k, letter in enumerate(ending):
                at = at[(chars[at + k + 1] == ord(letter)) & ~last[at + k]]
            start[at + 1] = False
            after = at + len(ending)
            after = after[~last[after]] + 1
            start[after[chars[after] != 32]] |= True

    # -- merging -----------------------------------------------------------------------------

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        """Merges each part between NUL characters as one word."""
        return tiktoken.Encoding("words", pat_str="[^\\x00]+|\\x00", mergeable_ranks=self.ranks, special_tokens={})

    def merge(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single words, given as spans of UTF-8 bytes, by the merge list alone: the number of
        ids of each, and all ids in order. Words holding a NUL are merged one by one."""
        joined = np.append(data, np.uint8(0))[ranges(start, length + 1)]
        breaks = np.cumsum(length + 1) - 1
        joined[breaks] = 0
        nul = self.ranks[b"\0"]
        if np.count_nonzero(joined == 0) > len(start):
            single = tiktoken.Encoding("word", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})
            raw = data.tobytes()
            parts = [single.encode_ordinary(raw[i: i + n].decode("utf-8"))
                     for i, n in zip(start.tolist(), length.tolist(), strict=True)]
            counts = np.fromiter(map(len, parts), np.int64, len(parts))
            return counts, self.rank_id[np.fromiter(chain.from_iterable(parts), np.int64, counts.sum())]
        ranks = np.array(self._merger.encode_ordinary(joined.tobytes().decode("utf-8")), np.int64)
        between = np.flatnonzero(ranks == nul)
        return np.diff(between, prepend=-1) - 1, self.rank_id[ranks[ranks != nul]]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_merger"}

    # -- whole texts -------------------------------------------------------------------------

    def encode(self, texts: list[str | None], lexicon: Lexicon | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all ids in order. A null text has none."""
        data, start, end, codes, text = self.split(texts)
        one, word = self._different(data, start, end, codes)
        begin, length = start[one], end[one] - start[one]
        counts, ids = np.zeros(len(one), np.int64), [np.zeros(0, np.int32)]
        source = np.zeros(len(one), np.int64)  # where a word's ids begin in the joined parts of ids
        todo = np.ones(len(one), bool)
        for token_id in self.special.values():
            found = codes[one] == np.uint64(token_id)
            counts[found], source[found] = 1, sum(map(len, ids))
            ids.append(np.array([token_id], np.int32))
            todo &= ~found
        if lexicon is not None:
            number = lexicon.find(data, begin, np.where(todo, length, 0))
            hit = np.flatnonzero(number >= 0)
            counts[hit] = lexicon.counts[number[hit]]
            source[hit] = sum(map(len, ids)) + lexicon.begin[number[hit]]
            ids.append(lexicon.ids)
            todo[hit] = False
        rest = np.flatnonzero(todo)
        counts[rest], got = self.merge(data, begin[rest], length[rest])
        source[rest] = sum(map(len, ids)) + np.cumsum(counts[rest]) - counts[rest]
        ids = np.concatenate([*ids, got])
        per_text = np.bincount(text, weights=counts[word], minlength=len(texts)).astype(np.int64)
        return per_text, ids[ranges(source[word], counts[word])]

    @staticmethod
    def _different(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One place of every different word, and which of these each word equals.

        Words are gathered by their codes. Their bytes are then compared, and those that only share a code
        stand for themselves.
        """
        _, one, word = np.unique(codes, return_index=True, return_inverse=True)
        length = end - start
        first = one[word]
        same = length == length[first]
        again = np.flatnonzero(same & (first != np.arange(len(first))))
        if len(again):
            equal = data[ranges(start[again], length[again])] == data[ranges(start[first[again]], length[again])]
            same[again] = np.logical_and.reduceat(equal, np.cumsum(length[again]) - length[again])
        apart = np.flatnonzero(~same)
        word[apart] = len(one) + np.arange(len(apart))
        return np.append(one, apart), word

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids. Bytes that are not UTF-8 become U+FFFD."""
        length = self.piece_length[ids]
        data = self.piece_bytes[ranges(self.piece_end[ids] - length, length)].tobytes()
        ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]


class Lexicon:
    """A minimal acyclic automaton over words' bytes whose word numbers lead to their token ids."""

    FIELDS = ("edges", "target", "skip", "final", "counts", "begin", "ids")

    def __init__(self, arrays: dict[str, np.ndarray]):
        for name in self.FIELDS:
            setattr(self, name, arrays[name])
        self.table = HashTable(self.edges)

    @classmethod
    def build(cls, words: Iterable[bytes], bpe: ByteBpe) -> Lexicon:
        """Compiles distinct words. Each suffix is stored once: equal states are merged as soon as
        no later word, in sorted order, can change them."""
        words = sorted(words)
        states: list[dict[int, int]] = [{}]
        final = [False]
        unique: dict[tuple, int] = {}
        path = [0]
        previous = b""

        def close(depth: int) -> None:
            while len(path) - 1 > depth:
                state = path.pop()
                same = unique.setdefault((final[state], *states[state].items()), state)
                states[path[-1]][previous[len(path) - 1]] = same

        for word in words:
            shared = len(os.path.commonprefix([word, previous]))
            close(shared)
            for byte in word[shared:]:
                states.append({})
                final.append(False)
                states[path[-1]][byte] = len(states) - 1
                path.append(len(states) - 1)
            final[path[-1]] = True
            previous = word
        close(0)
        below: dict[int, int] = {}
        edges, target, skip = [], [], []
        stack = [0]
        while stack:  # a state's words are counted once all its successors' are
            state = stack[-1]
            waiting = [s for s in states[state].values() if s not in below]
            if waiting:
                stack += waiting
                continue
            stack.pop()
            if state in below:
                continue
            passed = int(final[state])
            for byte, to in sorted(states[state].items()):
                edges.append(state << 8 | byte)
                target.append(to)
                skip.append(passed)
                passed += below[to]
            below[state] = passed
        lengths = np.array([len(w) for w in words], np.int64)
        counts, ids = bpe.merge(np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, lengths)
        return cls({"edges": np.array(edges, np.uint64), "target": np.array(target, np.int64),
                    "skip": np.array(skip, np.int64), "final": np.array(final), "counts": counts,
                    "begin": np.cumsum(counts) - counts, "ids": ids})

    def save(self, path: str) -> None:
        """Writes all arrays to one file, each behind its header."""
        with open(path, "wb") as file:
            for name in self.FIELDS:
                np.lib.format.write_array(file, getattr(self, name), allow_pickle=False)

    @classmethod
    def load(cls, path: str) -> Lexicon:
        """Memory-maps a saved lexicon, so that the workers of a machine share its pages."""
        arrays = {}
        with open(path, "rb") as file:
            for name in cls.FIELDS:
                np.lib.format.read_magic(file)
                shape, _, dtype = np.lib.format.read_array_header_1_0(file)
                size = int(np.prod(shape))
                arrays[name] = (np.memmap(path, dtype, "r", file.tell(), shape) if size
                                else np.zeros(shape, dtype))
                file.seek(size * dtype.itemsize, os.SEEK_CUR)
        return cls(arrays)

    def find(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The number of each word, or -1. All words take one step through the automaton at a time."""
        out = np.full(len(start), -1, np.int64)
        state, number = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        left = np.flatnonzero(length > 0)
        step = 0
        while len(left):
            edge = self.table.find((state[left] << 8 | data[start[left] + step]).astype(np.uint64))
            left, edge = left[edge >= 0], edge[edge >= 0]
            state[left] = self.target[edge]
            number[left] += self.skip[edge]
            step += 1
            ended = length[left] == step
            done = left[ended]
            done = done[self.final[state[done]]]
            out[done] = number[done]
            left = left[~ended]
        return out


def count_words(docs: DataFrame, bpe: ByteBpe, text: str = "text") -> DataFrame:
    """How often each word of the tokenizer's split rule occurs in all texts: word (binary), n."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in chunks(texts):
                data, start, end, codes, _ = shared.value.split(texts[a:b])
                _, one, n = np.unique(codes, return_index=True, return_counts=True)
                raw = data.tobytes()
                words = [raw[i:j] for i, j in zip(start[one].tolist(), end[one].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n)], ["word", "n"])

    return docs.select(F.col(text).cast("string")).mapInArrow(count, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def frequent_words(docs: DataFrame, bpe: ByteBpe, size: int, text: str = "text") -> list[bytes]:
    """At most ``size`` words: all that occur at least as often as some number of times.

    That number is read from how many words occur how often, so only chosen words reach the driver.
    """
    counts = stored(count_words(docs, bpe, text).where((F.col("n") > 1) & (F.length("word") <= LONGEST_FREQUENT)), "word_counts")
    least, chosen = None, 0
    for n, words in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(size).collect():
        if chosen + words > size:
            break
        least, chosen = n, chosen + words
    return [] if least is None else [bytes(row.word) for row in counts.where(F.col("n") >= least).select("word").collect()]


def share_lexicon(docs: DataFrame, bpe: ByteBpe, size: int = 50_000, text: str = "text") -> str:
    """Compiles at most ``size`` of the most frequent words and sends the file to all workers; returns its name."""
    words = set(frequent_words(docs, bpe, size, text)) - {t.encode("utf-8") for t in bpe.special}
    shared = run_dir(docs.sparkSession, "lexicon")
    with tempfile.TemporaryDirectory() as folder:
        path = os.path.join(folder, os.path.basename(shared))
        Lexicon.build(words, bpe).save(path)
        place, files = file_system(docs.sparkSession, shared)
        files.copyFromLocalFile(docs.sparkSession._jvm.org.apache.hadoop.fs.Path(f"file://{path}"), place)
    docs.sparkSession.sparkContext.addFile(shared)
    return os.path.basename(shared)


def with_token_ids(docs: DataFrame, bpe: ByteBpe, text: str = "text", ids: str = "ids",
                   lexicon: str | None = None, decoded: str | None = None) -> DataFrame:
    """The documents with their token ids (array<int>) in the column ``ids``, which replaces one of that name.

    A null or empty text has no ids. ``lexicon`` names a file from ``share_lexicon``. With ``decoded``, a
    column of that name gets the text that the ids decode to, in the same step.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)
    keep = [c for c in docs.columns if c not in (ids, decoded)]
    added = [T.StructField(ids, T.ArrayType(T.IntegerType())), *([T.StructField(decoded, T.StringType())] if decoded else [])]
    names = [*keep, *(f.name for f in added)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Lexicon.load(SparkFiles.get(lexicon)) if lexicon else None
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for a, b in chunks(texts, ENCODED_CHARS):
                counts, flat = shared.value.encode(texts[a:b], words)
                out = [pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), flat)]
                if decoded:
                    out.append(pa.array(shared.value.decode(flat, counts), pa.string()))
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns[:-1], *out], names)

    schema = T.StructType([*[f for f in docs.schema.fields if f.name in keep], *added])
    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).cast("string").alias("_text")).mapInArrow(encode, schema)


def with_decoded_text(docs: DataFrame, bpe: ByteBpe, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """The documents with the text of their ids in the column ``decoded``. Null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)
    keep = [c for c in docs.columns if c != decoded]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(keep.index(ids)).fill_null([])
            counts = np.diff(column.offsets.to_numpy())
            texts = shared.value.decode(column.flatten().to_numpy(), counts)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(keep).columns, pa.array(texts, pa.string())], [*keep, decoded])

    schema = T.StructType([*[f for f in docs.schema.fields if f.name != decoded], T.StructField(decoded, T.StringType())])
    return docs.select(*[F.col(f"`{c}`") for c in keep]).mapInArrow(decode, schema)
