"""Joins documents whose sets of word n-grams are alike (Jaccard similarity), by MinHash prefixes.

Every set gets a MinHash signature, laid out as the labels of several prefix tries: a label is a
row of MinHash values. Two sets share a value with a probability equal to their similarity. All tries
are read at one depth, the deepest at which a pair of the wanted similarity is found with the wanted
probability; sets that share a longer prefix meet there too. Sets that meet at a node and have similar
signatures are tied into a group, and all sets of a group are compared in full.

Large nodes and groups are dealt to blocks, and every two blocks are compared in a task of their own.
A task counts the links of each text and returns only as many of them as hold the texts together, so
the rows do not grow with the number of pairs.

Documents with equal sets are one text here, so copies cost one row each and no pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.llm.graph import connected_groups
from triagekit.llm.storage import stored
from triagekit.llm.textarrays import Words, chunks, distinct, mix, ranges

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.998
TREES = 16
#: MinHash values in a label; each gives one byte of a 64-bit number, the first the highest.
DEPTH = 8
#: Signatures that agree less than this below the wanted similarity do not tie two texts into a group:
#: four standard errors of an estimate from 128 values.
SLACK = 0.14
#: Signatures in a block of a node.
BLOCK_SIGNATURES = 1000
#: Characters in a block of a group. Each text counts for TEXT_CHARS more, which bounds the texts in it.
BLOCK_CHARS, TEXT_CHARS = 2_000_000, 1000
#: An n-gram in more texts of a block than this is counted by matrix products, a rarer one by its pairs.
RARE = 16


def shortest_prefix(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix at which some trie brings a pair together with the wanted probability."""
    return max(k for k in range(1, DEPTH + 1) if k == 1 or 1 - (1 - similarity**k) ** TREES >= recall)


def ngram_sets(texts: list[str | None], n: int = NGRAM_WORDS) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text, sorted. A shorter text is one n-gram, if it has a word."""
    words = Words(texts)
    at, codes = words.window_hashes(n)
    edges = np.searchsorted(at, words.first)
    out = [distinct(codes[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
    for i in np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < n)).tolist():
        whole = words.hash[words.first[i]: words.first[i + 1]]
        out[i] = mix(np.bitwise_xor.reduce(whole * np.arange(1, 2 * len(whole), 2, dtype=np.uint64), keepdims=True))
    return out


def _labels(sets: list[np.ndarray]) -> np.ndarray:
    """The label of each nonempty set in every trie."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((len(sets), TREES), np.uint64)
    for tree in range(TREES):
        for place in range(DEPTH):
            factor = np.uint64((tree * DEPTH + place) * 0x9E3779B97F4A7C16 + 0xD1342543DE82EF95 & (1 << 64) - 1 | 1)
            turned = values * factor  # another order of the same evenly spread values
            lowest = np.minimum.reduceat(turned ^ (turned >> np.uint64(32)), starts)
            out[:, tree] = out[:, tree] << np.uint64(8) | mix(lowest) & np.uint64(255)
    return out.astype(np.int64)


def signatures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with a word: id, content (a hash of its n-gram set), labels and chars."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in chunks(texts):
                sets = ngram_sets(texts[a:b])
                some = [i for i, s in enumerate(sets) if len(s)]
                if not some:
                    continue
                sets = [sets[i] for i in some]
                content = np.array([mix(np.add.reduce(mix(s), keepdims=True))[0] for s in sets]).astype(np.int64)
                labels = _labels(sets)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.array(some) + a)), pa.array(content),
                    pa.ListArray.from_arrays(np.arange(0, labels.size + 1, TREES, dtype=np.int32), labels.ravel()),
                    pa.array([len(texts[a + i]) for i in some])], ["id", "content", "labels", "chars"])

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(sign, "id long, content long, labels array<long>, chars long")


def in_blocks(rows: DataFrame, group: str, size: Column, most: int) -> DataFrame:
    """Deals the ids of every group of two and more to blocks of about ``most``: id, group, block, one, other.

    An id is repeated for each block of its group; ``one`` and ``other`` are the two blocks to compare.
    """
    blocks = rows.groupBy(group).agg(F.count("*").alias("n"), F.ceil(F.sum(size) / most).alias("blocks")).where("n > 1")
    return (rows.join(blocks, group).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
            .select("id", group, "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("with"))
            .select("id", group, "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other")))


def tied_to(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each member, one it is linked to, so that these links hold together what all links do; the
    first of each group has itself. ``linked(i, others)`` marks the others that i is linked to."""
    out = np.arange(size)
    left, found = np.arange(size), []
    while len(left):
        if not found:
            found, left = [left[0]], left[1:]
        i = found.pop()
        new = linked(i, left)
        out[left[new]] = i
        found.extend(left[new].tolist())
        left = left[~new]
    return out


def likely_groups(texts: DataFrame, prefix: int, least: float) -> DataFrame:
    """Groups of ids (id, group) that meet at the first ``prefix`` values of some trie and agree in at
    least this share of their signatures."""
    def tie(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        values = table["labels"].combine_chunks().flatten().to_numpy().view(np.uint8).reshape(len(ids), -1)
        to = tied_to(len(ids), lambda i, others: (values[others] == values[i]).sum(axis=1) >= least * TREES * DEPTH)
        tied = to != np.arange(len(ids))
        return pa.table({"a": ids[tied], "b": ids[to[tied]]})

    nodes = texts.select("id", F.posexplode("labels").alias("tree", "label")).select(
        "id", F.xxhash64("tree", F.shiftrightunsigned("label", 8 * (DEPTH - prefix))).alias("node"))
    met = in_blocks(nodes, "node", F.lit(1), BLOCK_SIGNATURES)
    return connected_groups(met.join(texts.select("id", "labels"), "id").groupBy("node", "one", "other").applyInArrow(tie, "a long, b long"))


def common_ngrams(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set of ``one`` has in common with each of ``other``."""
    def postings(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        codes = np.concatenate(sets)
        order = np.argsort(codes)
        return codes[order], np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]

    (codes, row), (others, column) = postings(one), postings(other)
    first = np.searchsorted(others, codes)
    n = np.searchsorted(others, codes, side="right") - first
    out = np.zeros(len(one) * len(other), np.float32)
    rare = np.flatnonzero((n > 0) & (n <= RARE))
    for part in np.array_split(rare, len(rare) // 500_000 + 1):
        out += np.bincount(np.repeat(row[part], n[part]) * len(other) + column[ranges(first[part], n[part])], minlength=len(out))
    out = out.reshape(len(one), len(other))
    often = distinct(codes[n > RARE])
    for k in range(0, len(often), 2048):
        sides = []
        for values, owner, size in ((codes, row, len(one)), (others, column, len(other))):
            a, b = np.searchsorted(values, often[k]), np.searchsorted(values, often[k: k + 2048][-1], side="right")
            place = np.minimum(np.searchsorted(often, values[a:b]), len(often) - 1)
            own = often[place] == values[a:b]
            side = np.zeros((size, 2048), np.float32)
            side[owner[a:b][own], place[own] - k] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out


def compare(groups: DataFrame, docs: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """Compares all texts of each group (id, group, chars) by their full n-gram sets.

    Returns rows of id, other and n: over all rows of an id, the n add up to the number of texts that
    reach the similarity with it, and the links to ``other`` hold together all that are linked.
    """
    def count(table: pa.Table) -> pa.Table:
        own: dict[int, tuple[int, str]] = {}
        for i, block, t in zip(*(table[c].to_pylist() for c in ("id", "block", "text")), strict=True):
            own[i] = max(own.get(i, (block, "")), (block, t or ""))  # a repeated key is one text
        ids = np.array(sorted(own, key=lambda i: (own[i][0], i)), np.int64)
        texts = [own[i][1] for i in ids.tolist()]
        sets = [s for a, b in chunks(texts) for s in ngram_sets(texts[a:b])]
        size = np.array([len(s) for s in sets])
        alike = np.zeros((len(ids), len(ids)), bool)
        within = table["one"][0] == table["other"][0]
        edge = 0 if within else sum(own[i][0] == table["one"][0].as_py() for i in own)
        rows, columns = (slice(None), slice(None)) if within else (slice(edge), slice(edge, None))
        if len(sets[rows]) and len(sets[columns]):
            common = common_ngrams(sets[rows], sets[columns]).astype(float)
            alike[rows, columns] = common / np.maximum(size[rows, None] + size[columns] - common, 1) >= similarity
        alike |= alike.T
        np.fill_diagonal(alike, False)
        return pa.table({"id": ids, "other": ids[tied_to(len(ids), lambda i, others: alike[i, others])], "n": alike.sum(axis=1)})

    dealt = in_blocks(groups, "group", F.col("chars") + TEXT_CHARS, BLOCK_CHARS)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return dealt.join(texts, "id").groupBy("group", "one", "other").applyInArrow(count, "id long, other long, n long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The class of every document: key, class_id, n_copies and n_links.

    Documents are in one class if links lead from one to the other; ``class_id`` is the lowest key
    in it. ``n_copies`` counts the documents with the same n-gram set, itself included, and
    ``n_links`` its links: to those copies, and to each different text of its group that is similar. Keys are integers and not null; rows that repeat a key share its result. A
    document without words is alone in its class.
    """
    signed = stored(signatures(docs, key, text), "signatures")
    texts = signed.groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("n_copies"),
                                          F.min("labels").alias("labels"), F.max("chars").alias("chars"))
    texts = stored(texts, "texts")
    likely = likely_groups(texts, shortest_prefix(similarity, recall), similarity - SLACK)
    compared = stored(compare(likely.join(texts.select("id", "chars"), "id"), docs, key, text, similarity), "compared")
    groups = connected_groups(compared.select(F.col("id").alias("a"), F.col("other").alias("b")))
    degree = compared.groupBy("id").agg(F.sum("n").alias("degree"))
    texts = (texts.drop("labels").join(groups, "id", "left").join(degree, "id", "left")
             .select("content", F.coalesce("group", "id").alias("class_id"), "n_copies",
                     (F.col("n_copies") - 1 + F.coalesce("degree", F.lit(0))).alias("n_links")))
    classes = signed.select("id", "content").join(texts, "content").drop("content").dropDuplicates(["id"])
    ids = docs.select(F.col(key), F.col(key).cast("long").alias("id"))
    return ids.join(classes, "id", "left").select(
        key, F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the lowest key of their class, with the columns they came with.

    Of rows that repeat both key and text one stays. Rows with one key and different texts are kept or
    dropped together, since a text is not lost for its key.
    """
    repeated = docs.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)
    once = docs.join(repeated, key, "left_anti").unionByName(docs.join(repeated, key, "left_semi").dropDuplicates([key, text]))
    classes = near_duplicates(docs, key, text)
    dropped = classes.where(F.col("class_id") != F.col(key)).select(key).distinct()
    return once.join(dropped, key, "left_anti").select(docs.columns)
