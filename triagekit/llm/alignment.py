"""Tokens of two tokenizers aligned over the same text.

Each tokenizer cuts a text's bytes into tokens. Written as a sparse matrix of tokens and bytes, A for the
one and B for the other, the product A Bᵀ has an entry for every two tokens that overlap: the number of
bytes they share. Where tokens of both end at the same byte, a group ends; the product of the matrices of
tokens and groups links all tokens that share a group. Products are formed row by row: a row of the result
adds up the rows of the second matrix that the first one's row names.

How often two token ids are linked in the whole corpus is counted over pages of documents. A page sends
each of its different links once, and gets back the corpus's counts for just these.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.llm.byte_bpe import ByteBpe
from triagekit.llm.storage import stored
from triagekit.llm.textarrays import chunks, ranges

#: Characters of text that are aligned at a time; arrays for them take about 100 bytes a character.
CHUNK_CHARS = 250_000
#: A page is complete with this many links.
PAGE_LINKS = 1_000_000
#: Entries that a product forms at a time.
BLOCK_ENTRIES = 4_000_000

COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")
DOCUMENT = pa.struct([("key", pa.int64()), *((name, pa.int64()) for name in COUNTS), ("groups_sha256", pa.string())])


class Rows(NamedTuple):
    """A sparse matrix of ones: row i has the columns ``column[begin[i]:begin[i + 1]]``."""

    begin: np.ndarray
    column: np.ndarray


def product(one: Rows, other: Rows, entries: int = BLOCK_ENTRIES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, column and value of every entry of ``one @ other``, some rows at a time."""
    sizes = np.diff(other.begin)[one.column]
    before = np.concatenate([[0], np.cumsum(sizes)])[one.begin]
    row = 0
    while row < len(one.begin) - 1:
        end = max(row + 1, int(np.searchsorted(before, before[row] + entries, "right")) - 1)
        named = one.column[one.begin[row]:one.begin[end]]
        size = sizes[one.begin[row]:one.begin[end]]
        column = other.column[ranges(other.begin[named], size)]
        rows = np.repeat(np.arange(row, end), np.diff(before[row:end + 1]))
        order = np.flatnonzero((np.diff(rows) == 0) & (np.diff(column) < 0))
        if len(order):
            sort = np.lexsort((column, rows))
            rows, column = rows[sort], column[sort]
        first = np.flatnonzero(np.append(True, (np.diff(rows) != 0) | (np.diff(column) != 0))[: len(rows)])
        yield rows[first], column[first], np.diff(np.append(first, len(rows)))
        row = end


class Pieces:
    """The bytes of every token id."""

    def __init__(self, pieces: list[bytes]):
        self.length = np.array([len(p) for p in pieces])
        self.end = np.cumsum(self.length)
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def spelled(self, ids: np.ndarray) -> bytes:
        length = self.length[ids]
        return self.bytes[ranges(self.end[ids] - length, length)].tobytes()


class TokenizerPair:
    """A byte-level BPE tokenizer (A), which reads each text after a space, and a piece tokenizer (B), which adds that space itself."""

    def __init__(self, byte_bpe: str, pieces: str):
        self.a = ByteBpe(byte_bpe)
        self.a.special = {}  # their strings in a text are ordinary text
        self.b_file = pieces
        ends = np.cumsum(self.a.piece_length)
        self.a_pieces = Pieces([self.a.piece_bytes[e - n:e].tobytes() for e, n in zip(ends, self.a.piece_length)])

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("b", "b_pieces")}

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_file=self.b_file)

    @cached_property
    def b_pieces(self) -> Pieces:
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        return Pieces([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts under A and their number in each text, then the same under B. A text that is
        null or empty, or that either tokenizer's tokens don't spell as it is, has none."""
        n_a, a = self.a.encode([f" {text}" if text else None for text in texts])
        encoded = self.b.encode([text or "" for text in texts], num_threads=1)
        n_b = np.fromiter(map(len, encoded), np.int64, len(texts))
        b = np.fromiter(chain.from_iterable(encoded), np.int64, n_b.sum())
        good = np.ones(len(texts), bool)
        for pieces, ids, n in ((self.a_pieces, a, n_a), (self.b_pieces, b, n_b)):
            spelled = pieces.spelled(ids)
            end = np.concatenate([[0], np.cumsum(pieces.length[ids])])[np.concatenate([[0], np.cumsum(n)])].tolist()
            good &= [bool(text) and spelled[i:j] == b" " + text.encode() for text, i, j in zip(texts, end, end[1:])]
        return a[np.repeat(good, n_a)], n_a * good, b[np.repeat(good, n_b)], n_b * good


@lru_cache(maxsize=1)
def _numerals(below: int) -> np.ndarray:
    """All numbers below a limit in decimal digits, a row of bytes for each, filled up with NULs in front."""
    width = len(str(below))
    return np.frombuffer("".join(str(i).rjust(width, "\0") for i in range(below)).encode(), np.uint8).reshape(below, width)


class Alignment:
    """The aligned tokens of some texts, whose bytes lie one after another."""

    def __init__(self, pair: TokenizerPair, texts: list[str | None]):
        self.a, self.n_a, self.b, self.n_b = pair.encode(texts)
        self.ids = max(len(pair.a_pieces.length), len(pair.b_pieces.length))
        self.a_end = np.cumsum(pair.a_pieces.length[self.a])
        self.b_end = np.cumsum(pair.b_pieces.length[self.b])
        # The ends of a text's tokens under A and B coincide at its last byte, so no group spans two texts.
        self.a_last, self.b_last = self._shared_ends(self.a_end, self.b_end), self._shared_ends(self.b_end, self.a_end)
        self.a_group = np.cumsum(self.a_last) - self.a_last
        self.b_group = np.cumsum(self.b_last) - self.b_last
        # How many tokens lie before each group, and before the end.
        self.a_before = np.append(0, np.flatnonzero(self.a_last) + 1)
        self.b_before = np.append(0, np.flatnonzero(self.b_last) + 1)

    @staticmethod
    def _shared_ends(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Which tokens, given by their ends, end a group: a token of the other tokenizer ends at the same byte."""
        marked = np.zeros(int(others[-1]) + 1 if len(others) else 0, bool)
        marked[others] = True
        return marked[ends]

    def _per_text(self, of_a: np.ndarray) -> np.ndarray:
        """Sums over each text of a number for every token under A."""
        return np.diff(np.concatenate([[0], np.cumsum(of_a)])[np.concatenate([[0], np.cumsum(self.n_a)])])

    def overlaps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Every two overlapping tokens, by their places in ``a`` and ``b``, with the bytes they share."""
        size = int(self.a_end[-1]) if len(self.a) else 0
        tokens_of_bytes = Rows(np.append(0, self.a_end), np.arange(size))
        bytes_of_tokens = Rows(np.arange(size + 1), np.repeat(np.arange(len(self.b)), np.diff(self.b_end, prepend=0)))
        return product(tokens_of_bytes, bytes_of_tokens)

    def group_links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Every two tokens that share a group."""
        tokens = Rows(np.arange(len(self.a) + 1), self.a_group)
        groups = Rows(self.b_before, np.arange(len(self.b)))
        return product(tokens, groups)

    def counts(self, links: np.ndarray) -> dict[str, np.ndarray]:
        """Tokens, groups and links of every text, given how many tokens each one under A overlaps."""
        shared = np.zeros(len(self.a), np.int64)
        for row, _, _ in self.group_links():
            shared += np.bincount(row, minlength=len(shared))
        return dict(zip(COUNTS, (self.n_a, self.n_b, *map(self._per_text, (self.a_last, links, shared))), strict=True))

    def groups(self) -> list[str]:
        """The groups of every text: ids under A, a bar and ids under B, with a semicolon between groups."""
        # Every token's place when each group's tokens under A are followed by those under B.
        a_place = np.arange(len(self.a)) + self.b_before[self.a_group]
        b_place = np.arange(len(self.b)) + self.a_before[self.b_group + 1]
        numerals = _numerals(self.ids)
        written = np.empty((len(self.a) + len(self.b), numerals.shape[1] + 1), np.uint8)
        written[a_place, :-1], written[b_place, :-1] = numerals[self.a], numerals[self.b]
        written[:, -1] = ord(",")
        written[a_place[self.a_last], -1] = ord("|")
        written[b_place[self.b_last], -1] = ord(";")
        some = self.n_a > 0
        written[np.cumsum(self.n_a + self.n_b)[some] - 1, -1] = ord("\n")
        lines = iter(written.tobytes().translate(None, b"\0").decode().split("\n"))
        return [next(lines) if has else "" for has in some.tolist()]


def with_groups(docs: DataFrame, pair: TokenizerPair, text: str = "text") -> DataFrame:
    """Adds ``groups``, in place of a column so named: the aligned ids of each text; empty where it has no tokens."""
    rest = docs.drop("groups")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            for begin, end in chunks(texts, CHUNK_CHARS):
                part = batch.slice(begin, end - begin)
                groups = pa.array(Alignment(pair, texts[begin:end]).groups(), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, groups], [*batch.schema.names, "groups"])

    return rest.mapInArrow(align, T.StructType([*rest.schema.fields, T.StructField("groups", T.StringType())]))


def _packed(codes: np.ndarray, different: int) -> bytes:
    """Codes as two planes of bytes, or four if there are too many ``different`` ones. Most codes are
    small, so the upper planes shrink to little when stored."""
    width = 2 if different <= 1 << 16 else 4
    return codes.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def _unpacked(planes: bytes, n: int) -> np.ndarray:
    width = len(planes) // max(n, 1) or 2
    return np.frombuffer(planes, np.uint8).reshape(width, -1).T.copy().view(f"<u{width}").ravel()


def _pages(docs: DataFrame, pair: TokenizerPair, key: str, text: str) -> DataFrame:
    """Pages of aligned documents: their counts, the page's different links and each document's links as codes of these."""
    kind = pa.schema([("page", pa.int64()), ("documents", pa.list_(DOCUMENT)), ("links", pa.binary()),
                      ("pair", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        documents: list[dict] = []
        links: list[np.ndarray] = []

        def page() -> pa.RecordBatch:
            found, code, times = np.unique(np.concatenate([np.zeros(0, np.int64), *links]), return_inverse=True, return_counts=True)
            order = np.argsort(-times, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            row = {"page": number, "documents": documents, "links": _packed(rank[code], len(found)), "pair": found[order], "times": times[order]}
            return pa.RecordBatch.from_pylist([row], kind)

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for begin, end in chunks(texts, CHUNK_CHARS):
                aligned = Alignment(pair, texts[begin:end])
                linked = np.zeros(len(aligned.a), np.int64)
                for row, column, _ in aligned.overlaps():
                    links.append(aligned.a[row] * len(pair.b_pieces.length) + aligned.b[column])
                    linked += np.bincount(row, minlength=len(linked))
                digests = [sha256(g.encode()).hexdigest() if g else "" for g in aligned.groups()]
                counts = {name: values.tolist() for name, values in aligned.counts(linked).items()}
                documents += [{"key": k, "groups_sha256": d, **dict(zip(COUNTS, n))}
                              for k, d, *n in zip(keys[begin:end], digests, *counts.values())]
                if sum(map(len, links)) >= PAGE_LINKS:
                    yield page()
                    number, documents, links = number + 1, [], []
        if documents:
            yield page()

    schema = "page long, documents array<struct<key long, " + ", ".join(f"{c} long" for c in COUNTS) + ", groups_sha256 string>>, links binary, pair array<long>, times array<long>"
    return docs.select(F.col(key).cast("long"), text).mapInArrow(align, schema)


def link_statistics(docs: DataFrame, pair: TokenizerPair, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its tokens, groups and links, and how common its links are in all documents.

    Beside ``key`` (a whole number) and the columns of ``COUNTS``, ``groups_sha256`` is a digest of the
    groups, ``count_sum`` adds up over the document's links how often the whole corpus links their two ids,
    and ``n_best`` counts links that are the corpus's most frequent, ties included, of their id under B.
    A text without tokens has zeros and an empty digest. Null and repeated keys are kept, row by row.
    """
    pages = stored(_pages(docs, pair, key, text), "aligned_pages")
    links = pages.select("page", F.posexplode(F.arrays_zip("pair", "times")).alias("code", "link")).select("page", "code", "link.*")
    totals = links.groupBy("pair").agg(F.sum("times").alias("total"))
    b_id = (F.col("pair") % len(pair.b_pieces.length)).alias("b_id")
    most = totals.groupBy(b_id).agg(F.max("total").alias("most"))  # at most one row for each id of the vocabulary
    judged = totals.withColumn("b_id", b_id).join(F.broadcast(most), "b_id").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    asked = links.select("page", "code", "pair").join(judged, "pair").select(F.col("page").alias("asking"), "code", "total", "best")
    schema = T.StructType([T.StructField(key, T.LongType()), *(T.StructField(name, T.LongType()) for name in COUNTS),
                           T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType()), T.StructField("groups_sha256", T.StringType())])

    def add_up(page: pa.Table, counts: pa.Table) -> pa.Table:
        code = counts["code"].to_numpy()
        total, best = np.zeros(len(code), np.int64), np.zeros(len(code), np.int64)
        total[code], best[code] = counts["total"].to_numpy(), counts["best"].to_numpy()
        documents = page["documents"].combine_chunks().flatten()
        fields = dict(zip([f.name for f in DOCUMENT], documents.flatten(), strict=True))
        ends = np.concatenate([[0], np.cumsum(fields["n_links"].to_numpy())])
        codes = _unpacked(page["links"][0].as_py(), int(ends[-1]))
        sums = [np.diff(np.concatenate([[0], np.cumsum(values[codes])])[ends]) for values in (best, total)]
        return pa.table([fields["key"], *(fields[name] for name in COUNTS), *map(pa.array, sums), fields["groups_sha256"]], schema.fieldNames())

    return pages.select("page", "documents", "links").groupBy("page").cogroup(asked.groupBy("asking")).applyInArrow(add_up, schema)
