"""Removes passages that occur more than once in a corpus: runs of words, wherever they start.

A window of ``WINDOW_WORDS`` words is repeated if its words also start anywhere else. Each window
has an anchor, the lowest hash among its groups of ``ANCHOR_WORDS`` words, so equal windows have
equal anchors. Three steps follow:

1. Count anchors over the corpus. Windows with an anchor that occurs once cannot be repeated.
2. Send the remaining passages to shards by anchor, each different passage once with its number of
   copies. Every shard builds an FM-index of its passages and looks up all their windows by
   backward search. An anchor in very many passages sends single windows, dealt by their content,
   so that no shard gets all of them.
3. Bring the repeated windows back to their documents and remove the words they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.llm.storage import stored
from triagekit.llm.textarrays import Words, chunks, mix, ranges, span_hashes
from triagekit.llm.wavelet import FmIndex

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
#: A window is looked up as so many groups of words: a whole number of words each.
GROUPS = 5
#: Passage text in one shard, about.
SHARD_BYTES = 4_000_000
#: Anchors that occur more often are split by the content of their windows.
HOT_ANCHOR = 2_000
NONE = np.uint64((1 << 64) - 1)


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The lowest or highest of each ``width`` neighbouring values, with that many fewer places."""
    reach = 1
    while reach * 2 <= width:
        values, reach = best(values[:-reach], values[reach:]), reach * 2
    return best(values[: len(values) - (width - reach)], values[width - reach:])


class Anchors:
    """The windows of some texts and their anchors."""

    def __init__(self, texts: list[str | None], window: int):
        self.words = Words(texts)
        n, groups = len(self.words.hash), window - ANCHOR_WORDS + 1
        codes = np.full(n + window, NONE)
        at, found = self.words.window_hashes(ANCHOR_WORDS)
        codes[at] = found & ~np.uint64(1)
        ends = self.words.first[1:][self.words.text] if n else np.zeros(0, np.int64)
        self.inside = np.arange(n) + window <= ends
        #: By first word: the anchor of the window that starts there.
        self.anchor = _slide(codes, groups, np.minimum)[:n]
        # A group is an anchor if it is the lowest of some window that holds it.
        highest = np.concatenate([np.zeros(groups - 1, np.uint64), np.where(self.inside, self.anchor, 0)])
        self.codes = codes[:n]
        self.chosen = (_slide(highest, groups, np.maximum) == self.codes) & (self.codes != 0)


def _count_anchors(docs: DataFrame, window: int) -> DataFrame:
    """id, anchor, n: the anchors of each document and how often it has them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for a, b in chunks(texts):
                found = Anchors(texts[a:b], window)
                at = np.flatnonzero(found.chosen)
                codes, owner = found.codes[at], found.words.text[at]
                order = np.lexsort((codes, owner))
                codes, owner = codes[order], owner[order]
                new = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1]))[: len(codes)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[a:b][owner[new]]), pa.array(codes[new].astype(np.int64)),
                    pa.array(np.diff(new, append=len(codes)))], ["id", "anchor", "n"])

    return docs.mapInArrow(count, "id long, anchor long, n long")


def _passages(docs: DataFrame, window: int) -> DataFrame:
    """Passages of windows that may be repeated: id, proof, start (word), n (windows), deal, code, content.

    ``docs`` has id, text, repeated, hot and proof. The lists hold the document's anchors that occur elsewhere too.
    """
    def member(found: Anchors, of: np.ndarray, lists: pa.Array, chosen: np.ndarray) -> np.ndarray:
        """Whether each place's value is in its own document's list."""
        lists = lists.fill_null([])
        owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        known = mix(lists.flatten().to_numpy().astype(np.uint64) + mix(owner))
        out = np.zeros(len(of), bool)
        out[chosen] = np.isin(mix(of[chosen] + mix(found.words.text[chosen])), known)
        return out

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, proof = batch.column(0).to_numpy(), batch.column(1).to_pylist(), batch.column(4).to_numpy()
            for a, b in chunks(texts):
                found = Anchors(texts[a:b], window)
                repeated, hot = (batch.column(k).slice(a, b - a) for k in (2, 3))
                start = np.flatnonzero(found.inside)
                start = start[member(found, found.anchor, repeated, start)[start]]
                if not len(start):
                    continue
                anchor, single = found.anchor[start], member(found, found.anchor, hot, start)[start]
                new = np.append(True, (np.diff(start) != 1) | (anchor[1:] != anchor[:-1]) | single[1:])
                new = np.flatnonzero(new)
                n = np.diff(new, append=len(start))
                start, anchor, single = start[new], anchor[new], single[new]
                end = start + n + window - 1
                code = span_hashes(found.words.hash, start, end)
                words = found.words
                joined = words.data[ranges(words.start, words.end - words.start + 1)].copy()
                edge = np.append(0, np.cumsum(words.end - words.start + 1))
                joined[edge[1:] - 1] = 32
                data = joined.tobytes()
                content = [data[i:j - 1] for i, j in zip(edge[start].tolist(), edge[end].tolist(), strict=True)]
                owner = words.text[start]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[a:b][owner]), pa.array(proof[a:b][owner]), pa.array(start - words.first[owner]), pa.array(n),
                    pa.array(np.where(single, code, anchor).astype(np.int64)), pa.array(code.astype(np.int64)),
                    pa.array(content, pa.binary())], ["id", "proof", "start", "n", "deal", "code", "content"])

    return docs.select("id", "text", "repeated", "hot", "proof").mapInArrow(
        cut, "id long, proof long, start long, n long, deal long, code long, content binary")


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """code, found: for each passage one byte a window, 1 if the window occurs more than once."""
    group = window // GROUPS
    words = Words([c.decode("utf-8") for c in shard["content"].to_pylist()])
    copies, windows = shard["copies"].to_numpy(), np.diff(words.first) - window + 1
    at, codes = words.window_hashes(group)
    symbol = np.zeros(len(words.hash), np.int64)
    symbol[at] = np.unique(codes, return_inverse=True)[1] + 1
    # Strings of groups that follow each other without overlap: one for each phase of each passage.
    phase = words.text[at] * group + (at - words.first[words.text[at]]) % group
    order = np.argsort(phase, kind="stable")
    index = FmIndex(symbol[at[order]], phase[order], GROUPS)
    found = np.repeat(copies > 1, windows)
    lone = np.flatnonzero(copies == 1)
    starts = ranges(words.first[:-1][lone], windows[lone])
    places = ranges((np.cumsum(windows) - windows)[lone], windows[lone])
    found[places] = index.occurrences(symbol[starts[:, None] + np.arange(GROUPS) * group]) > 1
    data, ends = found.astype(np.uint8).tobytes(), np.append(0, np.cumsum(windows)).tolist()
    return pa.table({"code": shard["code"], "found": pa.array([data[i:j] for i, j in zip(ends, ends[1:], strict=False)], pa.binary())})


def without_words(text: str, stays: np.ndarray) -> str:
    """The text without the words that don't stay and the white space after each of them."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = ~space & np.append(True, space[:-1])[: len(data)]
    word = np.cumsum(begins)  # 0 for white space before the first word, which stays
    return data[np.append(True, stays)[word]].tobytes().decode("utf-8")


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                             as_written: bool = False) -> DataFrame:
    """Every document without its repeated passages: key, n_words, n_removed, kept.

    ``kept`` holds the remaining words joined by one space or, ``as_written``, each with the white space
    that followed it, line breaks included. Windows are judged on the texts as they
    come, so all places of a passage are removed. Keys may be null or repeated: rows are told apart by
    key and text. A row that comes twice repeats all its windows, so both lose them. A null text has no
    words, and an empty table gives an empty result. ``window`` is a multiple of 5 words, at least 10.
    """
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    # Two hashes of the row. Finding candidates takes one; what is removed from a row must match both.
    docs = docs.select("key", "text", F.xxhash64("key", "text").alias("id"), F.xxhash64(F.lit(1), "text", "key").alias("proof"))
    anchors = stored(_count_anchors(docs.select("id", "text"), window), "anchors")
    often = anchors.groupBy("anchor").agg(F.sum("n").alias("total")).where("total > 1")
    known = anchors.join(often, "anchor").groupBy("id").agg(
        F.collect_set("anchor").alias("repeated"), F.collect_set(F.when(F.col("total") > HOT_ANCHOR, F.col("anchor"))).alias("hot"))
    passages = stored(_passages(docs.join(known, "id"), window), "passages")
    size = passages.agg(F.sum(F.length("content"))).first()[0] or 0
    different = passages.groupBy("code").agg(
        F.count("*").alias("copies"), F.min("deal").alias("deal"), F.min("content").alias("content"))
    shards = different.withColumn("shard", F.pmod(F.xxhash64("deal"), F.lit(size // SHARD_BYTES + 1)))
    found = shards.groupBy("shard").applyInArrow(lambda t: _search_shard(t, window), "code long, found binary")
    repeats = passages.select("id", "proof", "start", "code").join(found, "code").groupBy("id", "proof").agg(
        F.collect_set(F.struct("start", "found")).alias("repeats"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for content, marks in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = (content or "").encode("utf-8").split()  # splits at the six ASCII spaces
                change = np.zeros(len(words) + 1, np.int64)
                for mark in marks or []:
                    starts = mark["start"] + np.flatnonzero(np.frombuffer(mark["found"], np.uint8))
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + window, -1)
                stays = np.cumsum(change[:-1]) == 0
                kept = np.flatnonzero(stays).tolist() if marks else range(len(words))
                rest = without_words(content or "", stays) if as_written else b" ".join([words[i] for i in kept] if marks else words).decode("utf-8")
                out.append((len(words), len(words) - len(kept), rest))
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in zip(*out, strict=True))],
                                                 [key, "n_words", "n_removed", "kept"])

    return docs.join(repeats, ["id", "proof"], "left").select("key", "text", "repeats").mapInArrow(
        remove, f"`{key}` {kind}, n_words long, n_removed long, kept string")
