"""Packs tokenized documents into training sequences of a fixed length with little padding.

Documents are cut into full sequences and one rest. Choosing which rests share a sequence is a
cutting-stock problem: its input is the histogram of rest lengths, however many documents there
are. A linear program over patterns (how many rests of each length fill one sequence) is solved by
column generation, a knapsack over the lengths finding the next useful pattern. Whole uses of each
pattern are then given to documents by their rank among those of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from triagekit.llm.byte_bpe import ByteBpe
from triagekit.llm.storage import stored
from triagekit.llm.textarrays import chunks, ranges

SEQUENCE_TOKENS = 2048
#: Lengths are planned in units of this many tokens.
UNIT_TOKENS = 16
#: The plan stops improving within this share of the fewest possible sequences.
GAP = 0.0005


def token_pieces(docs: DataFrame, bpe: ByteBpe, capacity: int = SEQUENCE_TOKENS, end_id: int = 1,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents' ids, each document followed by ``end_id``, in pieces of at most ``capacity``.

    One row per piece: key, start (the document's ids before it), length, ids (unsigned 32-bit
    little-endian) and doc_tokens. A null text counts as empty and leaves the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in chunks(texts, 3_000_000):
                counts, ids = shared.value.encode(texts[a:b])
                total = counts + 1
                flat = np.full(total.sum(), end_id, "<u4")
                flat[ranges(np.cumsum(total) - total, counts)] = ids
                pieces = -(-total // capacity)
                doc = np.repeat(np.arange(b - a), pieces)
                start = ranges(np.zeros(b - a, np.int64), pieces) * capacity
                length = np.minimum(capacity, total[doc] - start)
                ends = np.append(0, np.cumsum(length) * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a).take(pa.array(doc)), pa.array(start), pa.array(length),
                    pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(flat)]),
                    pa.array(total[doc])], [key, "start", "length", "ids", "doc_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string")).mapInArrow(
        cut, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long")


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The fullest-priced choice of sizes within the capacity: an unbounded knapsack."""
    worth = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        worth[room] = worth[room - 1]
        if fits:
            gains = worth[room - sizes[:fits]] + prices[:fits]
            best = int(gains.argmax())
            if gains[best] > worth[room]:
                worth[room], choice[room] = gains[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return worth[capacity], pattern


def plan_patterns(demand: dict[int, int], capacity: int, gap: float = GAP) -> list[tuple[dict[int, int], int]]:
    """Patterns covering ``demand`` (pieces by size) exactly: (pieces of each size, times used).

    Solves the linear program over patterns, uses each pattern a whole number of times, and fills
    the few pieces left over first-fit, longest first.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), np.int64)
    if not len(sizes):
        return []
    wanted = np.array([demand[s] for s in sizes.tolist()], float)
    basis = np.diag(capacity // sizes).astype(float)  # one column a pattern
    inverse, uses = np.diag(1.0 / (capacity // sizes)), wanted / (capacity // sizes)
    for _ in range(50 * len(sizes)):
        prices = inverse.sum(axis=0)
        worth, pattern = _best_pattern(prices, sizes, capacity)
        if worth <= 1 + gap:  # no plan needs less than the present sum / worth
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        uses = np.maximum(uses - step * change, 0)
        uses[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        basis[:, out] = pattern
    times = np.floor(uses + 1e-6).astype(np.int64)
    while ((basis @ times) > wanted).any():  # rounding noise
        over = int(np.flatnonzero((basis @ times) > wanted)[0])
        times[np.flatnonzero((basis[over] > 0) & (times > 0))[0]] -= 1
    plan = [({int(sizes[i]): int(basis[i, p]) for i in np.flatnonzero(basis[:, p])}, int(times[p]))
            for p in np.flatnonzero(times)]
    left = (wanted - basis @ times).round().astype(np.int64)
    bins: list[tuple[int, Counter]] = []
    for size, n in zip(sizes[::-1].tolist(), left[::-1].tolist(), strict=True):
        for _ in range(n):
            at = next((i for i, (room, _) in enumerate(bins) if room >= size), None)
            if at is None:
                bins.append((capacity, Counter()))
                at = len(bins) - 1
            bins[at][1][size] += 1
            bins[at] = (bins[at][0] - size, bins[at][1])
    return plan + [(dict(items), 1) for _, items in bins]


def assign_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, unit: int = UNIT_TOKENS) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in a sequence of ``capacity``.

    ``pieces`` has a ``length`` of 1 to ``capacity``; other columns stay, but for earlier ones of
    the names ``sequence_id`` and ``offset``. Sequences are numbered from 0, and a sequence's
    pieces lie gapless from offset 0. No pieces give no rows.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("piece"),
        F.ceil(F.col("length") / unit).cast("int").alias("size"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row_id")), "pieces")
    # A piece's rank among those of its size: its rank within its part, after all earlier parts.
    shares = rows.groupBy("size", "part").agg(F.count("*").alias("n"))
    before = shares.select("size", "part", (F.sum("n").over(W.partitionBy("size").orderBy("part")) - F.col("n")).alias("before"))
    demand = {r["size"]: r["n"] for r in rows.groupBy("size").agg(F.count("*").alias("n")).collect()}
    uses, first, taken = [], 0, Counter()
    for pattern, times in plan_patterns(demand, capacity // unit):
        for size, each in pattern.items():
            uses.append((size, taken[size], taken[size] + each * times, each, first))
            taken[size] += each * times
        first += times
    spark = pieces.sparkSession
    plan = spark.createDataFrame(uses, "size int, low long, high long, each long, first long")
    in_part = F.row_number().over(W.partitionBy("size", "part").orderBy("row_id")) - 1
    rank = F.col("in_part") + F.col("before")
    placed = (rows.withColumn("in_part", in_part).join(before, ["size", "part"])
              .select("piece", "row_id", "size", rank.alias("rank"))
              .join(F.broadcast(plan), "size")  # at most a few rows for each of capacity / unit sizes
              .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
              .select("piece", "row_id", (F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("each"))).alias("sequence_id")))
    earlier = W.partitionBy("sequence_id").orderBy("row_id").rowsBetween(W.unboundedPreceding, -1)
    return placed.select(
        "piece.*", "sequence_id", F.coalesce(F.sum("piece.length").over(earlier), F.lit(0)).cast("long").alias("offset"))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """Training rows from placed pieces that still carry their ``ids``: sequence_id, ids, length."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return placed.groupBy("sequence_id").agg(
        F.unhex(F.array_join(F.transform(parts, lambda p: p["ids"]), "")).alias("ids"),
        F.sum("length").alias("length"))
