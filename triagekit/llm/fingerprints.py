"""Document fingerprints from prefix polynomial hashes.

``PrefixHashes`` keeps, for every position of some texts, the hash of everything before it, modulo
2^64. The hash of any span then takes two look-ups, spans can be compared without reading them, and
the longest common extension of two positions is found by binary search.

A fingerprint is the sorted list of a text's lowest span hashes, over all spans of a few characters.
Which hashes are lowest depends on the content alone, so the share of hashes that two fingerprints
have in common estimates how much of their texts is the same, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.llm.textarrays import distinct, mix, prefix_sums, span_hashes

SPAN_CHARS = 8
#: Hashes in a fingerprint. The likeness of two long texts is off by about 0.03.
SIZE = 256
CHUNK_CHARS = 600_000


class PrefixHashes:
    """The texts' characters in one array, ready to hash any span; text i is [begin[i], begin[i + 1])."""

    def __init__(self, texts: list[str]):
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.begin = np.cumsum([0, *map(len, texts)])
        self.values = mix(chars.astype(np.uint64) + np.uint64(1))

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of every span: the same for the same characters, wherever they stand."""
        return span_hashes(self.values, start, end)

    def common_extension(self, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many characters from two positions on are the same, up to ``most``, for whole arrays."""
        sums, inverse = prefix_sums(self.values)
        low, high = np.zeros(len(one), np.int64), most.astype(np.int64)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = ((sums[one + middle] - sums[one]) * inverse[one]
                    == (sums[other + middle] - sums[other]) * inverse[other])
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def fingerprints(self) -> list[np.ndarray]:
        """The lowest distinct span hashes of each text. A shorter text than one span is one span; an
        empty text has none."""
        end = np.repeat(self.begin[1:], np.diff(self.begin))
        start = np.arange(len(end))
        whole = (start + SPAN_CHARS <= end) | (start == np.repeat(self.begin[:-1], np.diff(self.begin)))
        start = start[whole]
        codes = self.spans(start, np.minimum(start + SPAN_CHARS, end[whole]))
        edges = np.searchsorted(start, self.begin)
        return [distinct(codes[a:b])[:SIZE] for a, b in zip(edges, edges[1:], strict=False)]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of spans two texts have in common, 0 to 1, from their fingerprints."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    full = [f[-1] for f in (one, other) if len(f) == SIZE]
    if full:  # above the end of a full fingerprint nothing is known
        one, other = (f[f <= min(full)] for f in (one, other))
    common = len(np.intersect1d(one, other, assume_unique=True))
    return common / (len(one) + len(other) - common)


def as_text(fingerprint: np.ndarray) -> str:
    """16 hexadecimal digits for each hash."""
    return fingerprint.astype(">u8").tobytes().hex()


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document beside the next one's text in ascending key order; the first follows the last.

    The keys are cut into ranges at approximate quantiles. A range also gets the first document of
    the range after it, so each range is worked on alone and texts are moved once. Columns: bucket,
    key, text (null counts as empty) and ``guest``, true for the document that only closes a range.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    steps = [i / parts for i in range(1, parts)] or [0.5]
    bounds = docs.agg(F.percentile_approx("key", steps, 10_000)).first()[0] or []
    bucket = F.size(F.filter(F.lit(sorted(set(bounds))), lambda b: b < F.col("key"))) if bounds else F.lit(0)
    docs = docs.withColumn("bucket", bucket)
    firsts = sorted((r["first"], r["bucket"]) for r in docs.groupBy("bucket").agg(F.min("key").alias("first")).collect())
    ranges = [b for _, b in firsts]
    guests = spark.createDataFrame(
        [(first, ranges[i - 1]) for i, (first, _) in enumerate(firsts)], f"key {docs.schema['key'].dataType.simpleString()}, guest_of int")
    # One key for each shuffle partition at most.
    closing = docs.join(F.broadcast(guests), "key").select("key", "text", F.col("guest_of").alias("bucket"), F.lit(True).alias("guest"))
    return (docs.select("key", "text", "bucket", F.lit(False).alias("guest")).unionByName(closing)
            .repartition(parts, "bucket").sortWithinPartitions("bucket", "guest", "key"))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike the fingerprints are.

    The edited copy ends with the next document's beginning: its last quarter (rounded down) is
    replaced by as many first characters of the next text, or all of a shorter one. Columns: key,
    n_chars, edited (the text), fingerprint, edited_fingerprint, near_edited, near_next, and
    common_start: the characters the text and its edited copy share from the start. Keys are unique
    and not null; a null text counts as empty. A single document follows itself.
    """
    names = [key, "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "common_start"]

    def judge(keys: list, texts: list[str], following: list[int]) -> pa.RecordBatch:
        """Texts without a successor at hand (-1) are only there as one."""
        own = [i for i, j in enumerate(following) if j >= 0]
        edited = [texts[i][: len(texts[i]) - len(texts[i]) // 4] + texts[following[i]][: len(texts[i]) // 4] for i in own]
        hashes = PrefixHashes(texts + edited)
        marks = hashes.fingerprints()
        begin = hashes.begin[:-1]
        most = np.minimum([len(texts[i]) for i in own], [len(e) for e in edited])
        start = hashes.common_extension(begin[own], begin[len(texts):], most)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (
            [keys[i] for i in own], [len(texts[i]) for i in own], edited, [as_text(marks[i]) for i in own],
            [as_text(m) for m in marks[len(texts):]],
            [likeness(marks[i], m) for i, m in zip(own, marks[len(texts):], strict=True)],
            [likeness(marks[i], marks[following[i]]) for i in own], start)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, following, chars, last = [], [], [], 0, None
        for batch in batches:
            for bucket, own_key, own, guest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if last == bucket:
                    following[-1] = len(texts)
                keys.append(own_key)
                texts.append(own)
                following.append(-1)
                chars += len(own)
                if chars > CHUNK_CHARS and len(texts) > 1:
                    if any(j >= 0 for j in following):
                        yield judge(keys, texts, following)
                    keys, texts, following, chars = [own_key], [own], [-1], len(own)
                last = None if guest else bucket
        if any(j >= 0 for j in following):
            yield judge(keys, texts, following)

    kind = docs.schema[key].dataType.simpleString()
    return with_next_text(docs, key, text).select("bucket", "key", "text", "guest").mapInArrow(
        compare, f"`{key}` {kind}, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double, common_start long")
