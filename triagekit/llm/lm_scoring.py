"""Language-model scores by logistic mixing of bit predictors with hashed contexts.

A text is a sequence of words and one end. All of it is spelled bit by bit: every word's bytes and a
space, and a further space for the end. Several predictors say how likely the next bit is a one: each
has counted zeros and ones after the last 0 to 5 bytes, hashed with the byte's bits so far. These
bytes may lie in earlier words. Their predictions are mixed on the logistic scale. A gate, the number
of predictors that lean to either side, chooses the weights, which are learned online over all
steps of the training texts. A last table corrects the mixed prediction by how such
predictions turned out.

A word's count in training and a text's own earlier words predict the next word too. How much they
count is settled as the text goes on: the score is the mean probability over several shares, so the
best share soon decides.

While learning, a step is left out of the counts it is predicted from. Scoring changes nothing in
the model, whose size is fixed, so equal texts have equal scores.

Word counts can outgrow any one machine: texts are gathered in pages, each page asks for the counts
of its different words, and the counts come back to the page. They also give the base score, that
of a unigram model over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.llm.storage import stored
from triagekit.llm.textarrays import Words, chunks, distinct, mix

#: Bytes that each predictor looks back on, and places for its counts; contexts that share a place share its counts.
LOOK_BACK = {0: 1 << 14, 1: 1 << 17, 2: 1 << 18, 3: 1 << 19, 5: 1 << 21}
PREDICTORS = len(LOOK_BACK)
LONGEST = max(LOOK_BACK)
SLOTS = sum(LOOK_BACK.values())
BLOCK_SLOTS = 1 << 15
PAGE_CHARS = 500_000
#: Different words counted by one task, about.
BUCKET_WORDS = 500_000
#: Characters that a task takes apart at a time to count steps, and the counts that it gathers before it adds them up.
STEP_CHARS, MOST_STEPS = 250_000, 1_600_000
#: Counted steps that a task hands to Spark at a time.
SENT_STEPS = 1 << 16
#: Steps whose probability is kept while scoring; a power of two. They take 16 bytes each.
KEPT_STEPS = 1 << 20
#: Shares of a prediction that the word's count in training can have; spelling has the rest.
COUNT_SHARES = (0.1, 0.5, 0.9)
#: Shares of a prediction that a text's own earlier words can have.
OWN_SHARES = (0.0, 0.1, 0.5, 0.9)
RATE = 0.1
STEPS = 32
#: The byte that closes a word; no word holds it.
SPACE = 32


def spelling(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The steps in which texts are spelled, and the first step of each token: a text's words and its end.

    A step is one number: its lowest byte is the next one, those above are the bytes before it in the text.
    """
    texts = len(words.first) - 1
    length = np.zeros(len(words.hash) + texts, np.int64)
    length[np.arange(len(words.hash)) + words.text] = words.end - words.start
    close = np.cumsum(length + 1)
    inside = np.ones(close[-1] if len(close) else 0, bool)
    inside[close - 1] = False
    data = np.full(len(inside), SPACE, np.uint64)
    data[inside] = words.data[(words.data != 32) & ((words.data < 9) | (words.data > 13))]
    step = data.copy()
    for k in range(1, LONGEST + 1):
        step[k:] |= data[:-k] << np.uint64(8 * k)
    end = close[words.first[1:] + np.arange(texts)]
    begin = np.append(0, end)[:texts]
    for k in range(LONGEST):  # nothing comes before a text
        step[(begin + k)[begin + k < end]] &= np.uint64((1 << 8 * (k + 1)) - 1)
    return step, close - length - 1


def bits(steps: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit of the steps' next bytes: the places of its contexts (predictor, step) and its value."""
    byte = (steps & np.uint64(255)).astype(np.int64)
    contexts = [mix((steps >> np.uint64(8) & np.uint64((1 << 8 * back) - 1)) + np.uint64((back + 1) << 48)) for back in LOOK_BACK]
    first = np.cumsum([0, *LOOK_BACK.values()])
    for bit in range(8):
        node = np.uint64(0x9E3779B97F4A7C15) * (byte >> (8 - bit) | 1 << bit).astype(np.uint64)
        yield (np.stack([(mix(c + node) & np.uint64(size - 1)).astype(np.int64) + at
                         for c, size, at in zip(contexts, LOOK_BACK.values(), first, strict=False)]),
               byte >> (7 - bit) & 1)


class MixingModel:
    """Each place's log odds of a one, mixing weights by gate, and the correction table."""

    def __init__(self):
        self.odds = np.zeros(SLOTS, np.float32)
        self.weights = 0.2 * np.tri(PREDICTORS + 1, k=-1) + 0.4 * np.eye(PREDICTORS + 1, k=-1)  # the longest context counts most
        self.fixed = np.tile(1 / (1 + np.exp(-np.linspace(-12, 12, STEPS + 1))), (PREDICTORS + 1, 1))

    def mixed(self, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mixed log odds of the predictors' own, and the gate."""
        gate = (odds != 0).sum(axis=0)
        total = self.weights[gate, PREDICTORS]
        for i, row in enumerate(odds):
            total += self.weights[gate, i] * row
        return np.clip(total, -11.99, 11.99), gate

    def corrected(self, mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """The probability of a one: halfway to that read between the two nearest steps of the table."""
        at = (mixed + 12) * (STEPS / 24)
        low = at.astype(np.int64)
        part = at - low
        learned = self.fixed[gate, low] * (1 - part) + self.fixed[gate, low + 1] * part
        return (learned + 1 / (1 + np.exp(-mixed))) / 2

    def learn(self, steps: np.ndarray, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Moves the weights towards the bits of some steps, each seen n times. Returns, by gate and
        size of the mixed prediction, how often a bit came and how often it was one."""
        out = np.zeros((2, (PREDICTORS + 1) * (STEPS + 1)))
        for slots, value in bits(steps):
            odds = log_odds(np.maximum(counts[0][slots] - (value == 0), 0), np.maximum(counts[1][slots] - value, 0))
            mixed, gate = self.mixed(odds)
            cell = gate * (STEPS + 1) + np.rint((mixed + 12) * (STEPS / 24)).astype(np.int64)
            for k, weight in enumerate((n, n * value)):
                out[k] += np.bincount(cell, weights=weight, minlength=out.shape[1])
            error = (value - 1 / (1 + np.exp(-mixed))) * n
            total = np.maximum(np.bincount(gate, weights=n, minlength=PREDICTORS + 1), 1)
            for i, row in enumerate([*odds, 1.0]):
                self.weights[:, i] += RATE * np.bincount(gate, weights=error * row, minlength=PREDICTORS + 1) / total
        return out

    def log(self, steps: np.ndarray) -> np.ndarray:
        """The logarithm of each step's probability."""
        total = np.zeros(len(steps))
        for at in range(0, len(steps), 1 << 15):  # few enough for the processor's cache
            part = slice(at, at + (1 << 15))
            for slots, value in bits(steps[part]):
                one = self.corrected(*self.mixed(self.odds[slots]))
                total[part] += np.log(np.where(value == 1, one, 1 - one))
        return total


class StepLogs:
    """The logarithm of each step's probability. Most steps come again in later texts, so those worked out
    last are kept, each in the place of its hash. When broadcast, it serves all tasks of a Python worker."""

    def __init__(self, model: MixingModel):
        self.model = model
        self.steps = self.logs = None  # made where they are used

    def find(self, steps: np.ndarray) -> np.ndarray:
        if self.steps is None:
            self.steps, self.logs = np.full(KEPT_STEPS, np.iinfo(np.uint64).max), np.zeros(KEPT_STEPS)  # no step is that large
        place = (mix(steps) & np.uint64(KEPT_STEPS - 1)).astype(np.int64)
        out = self.logs[place]
        new = np.flatnonzero(self.steps[place] != steps)
        if len(new):
            different, step = np.unique(steps[new], return_inverse=True)
            out[new] = self.model.log(different)[step]
            self.steps[place[new]], self.logs[place[new]] = steps[new], out[new]
        return out


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))


def _counted(steps: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different steps, and the sum of each one's counts."""
    order = np.argsort(steps)
    steps = steps[order]
    new = np.flatnonzero(np.append(True, steps[1:] != steps[:-1])[: len(steps)])
    return steps[new], np.add.reduceat(n[order], new) if len(new) else n


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one by one, so that the texts of a single page are unpacked at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def packed(docs: pa.RecordBatch) -> bytes:
    """Some rows as compressed bytes. Spark keeps several copies of the pages that it reads, joins and
    sends, so whole texts would take much of an executor's memory."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)) as out:
        out.write_batch(docs)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data, options=pa.ipc.IpcReadOptions(use_threads=False)).read_next_batch()


def training_steps(pages: DataFrame) -> DataFrame:
    """The steps in which the training texts of some pages are spelled (``step``), and how often each comes (``n``).

    Steps of neighbouring texts are added up. They are in no order, so that those learned from together differ.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[np.ndarray, np.ndarray]] = []
        rng = np.random.default_rng(0)

        def add_up() -> None:
            joined = [np.concatenate(x) for x in zip(*gathered, strict=True)]
            gathered.clear()
            gathered.append(_counted(*joined))

        def rows() -> Iterator[pa.RecordBatch]:
            steps, n = gathered.pop()
            order = rng.permutation(len(steps))
            for at in range(0, len(order), SENT_STEPS):
                part = order[at: at + SENT_STEPS]
                yield pa.RecordBatch.from_arrays([pa.array(steps[part].view(np.int64)), pa.array(n[part])], ["step", "n"])

        for row in _rows(batches):
            docs = unpacked(row["docs"])
            texts = docs["text"].filter(docs["training"]).to_pylist()
            for a, b in chunks(texts, STEP_CHARS):
                gathered.append(np.unique(spelling(Words(texts[a:b], lower=True))[0], return_counts=True))
                if sum(len(s) for s, _ in gathered) > MOST_STEPS:
                    add_up()
                    if len(gathered[0][0]) > MOST_STEPS // 2:
                        yield from rows()
        if gathered:
            add_up()
            yield from rows()

    return pages.select("docs").mapInArrow(gather, "step long, n long")


def train(steps: DataFrame) -> MixingModel:
    """Learns to spell from all steps of the training texts. Without any, every bit is even."""
    steps = stored(steps, "steps")
    arrays = lambda batch: (batch.column(0).to_numpy().astype(np.uint64), batch.column(1).to_numpy())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((2, SLOTS), np.uint32)
        for batch in batches:
            own, n = arrays(batch)
            for slots, value in bits(own):
                for k in range(2):
                    np.add.at(table[k], slots[:, value == k].ravel(), np.tile(n[value == k].astype(np.uint32), PREDICTORS))
        for block in range(0, SLOTS, BLOCK_SLOTS):
            part = table[:, block: block + BLOCK_SLOTS].ravel()
            if part.any():  # all lowest bytes first: the others are mostly zero, which takes little room when compressed
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([part.view(np.uint8).reshape(-1, 4).T.tobytes()], pa.binary())], ["block", "n"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(n.as_py(), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel().astype(np.float64) for n in table["n"])
        return pa.table({"block": table["block"][:1], "counts": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    counts = np.zeros((2, SLOTS), np.float32)
    blocks = steps.mapInArrow(place, "block long, n binary").groupBy("block").applyInArrow(add, "block long, counts binary")
    for row in blocks.toLocalIterator():  # the model's fixed size: 24 MB
        counts[:, row.block: row.block + BLOCK_SLOTS] = np.frombuffer(row.counts, np.float32).reshape(2, -1)
    shared = steps.sparkSession.sparkContext.broadcast(counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = MixingModel()
        outcomes, total = np.zeros(2 * (PREDICTORS + 1) * (STEPS + 1)), 0.0
        for batch in batches:
            some, n = arrays(batch)
            outcomes += own.learn(some, n, shared.value).ravel()
            total += n.sum()
        if total:
            yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([own.weights.tobytes()], pa.binary()),
                                              pa.array([outcomes.tobytes()], pa.binary())], ["n", "weights", "outcomes"])

    model = MixingModel()
    learned = steps.mapInArrow(learn, "n double, weights binary, outcomes binary").collect()  # a few kB a task
    if learned:
        model.odds = log_odds(*counts)
        model.weights = (sum(r.n * np.frombuffer(r.weights) for r in learned) / sum(r.n for r in learned)).reshape(PREDICTORS + 1, -1)
        came, one = sum(np.frombuffer(r.outcomes) for r in learned).reshape(2, PREDICTORS + 1, -1)
        model.fixed = (one + 4 * model.fixed) / (came + 4)
    return model


def _earlier_share(words: Words, word: np.ndarray) -> np.ndarray:
    """For each word, its share of the words before it in its text."""
    order = np.argsort(words.text * (int(word.max(initial=0)) + 1) + word, kind="stable")
    new = np.append(True, (word[order][1:] != word[order][:-1]) | (words.text[order][1:] != words.text[order][:-1]))[: len(order)]
    at = np.arange(len(order))
    seen = np.zeros(len(order))
    seen[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return seen / np.maximum(at - words.first[words.text], 1)


def _text_scores(words: Words, word: np.ndarray, share: np.ndarray, logs: StepLogs) -> np.ndarray:
    """The log10 probability of each text. ``word`` numbers the different words from 1, the end being 0,
    and ``share`` holds their shares of all training tokens."""
    steps, first = spelling(words)
    spelled = np.add.reduceat(logs.find(steps), first)
    at = np.arange(len(word)) + words.text  # the words among all tokens
    text, token, earlier = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first) + 1), np.zeros(len(first), np.int64), np.zeros(len(first))
    token[at], earlier[at] = word, _earlier_share(words, word)
    scores = []
    with np.errstate(divide="ignore"):  # the logarithm of no share is minus infinity
        counted, earlier = np.log(share)[token], np.log(earlier)
        for part in COUNT_SHARES if share.any() else (0.0,):
            learned = np.logaddexp(np.log(part) + counted, np.log(1 - part) + spelled)
            scores += [np.bincount(text, np.logaddexp(np.log(own) + earlier, np.log(1 - own) + learned)) for own in OWN_SHARES]
    return (np.logaddexp.reduce(np.array(scores)) - np.log(len(scores))) / np.log(10)


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every text by the mixing model and by a unigram model, both learned where ``training`` holds.

    Columns: key, training, n_tokens, n_known, train_tokens, base_score and score (log10
    probabilities). A-Z are read as a-z. A text's tokens are its words and one end token; a null
    text counts as empty, and a text for which ``training`` is null is not learned from. Repeated rows
    and keys are texts of their own; an empty table gives an empty result. The unigram model gives a token
    seen c times (c + 1) / (N + V + 1), N being all tokens and V the different ones in training.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    end = np.uint64(0)  # the end token in lists of word hashes

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in chunks(texts, PAGE_CHARS):
                page = TaskContext.get().partitionId() << 32 | number
                yield pa.RecordBatch.from_arrays([pa.array([page]), pa.array([sum(map(len, texts[a:b]))]),
                                                  pa.array([packed(batch.slice(a, b - a))], pa.binary())], ["page", "chars", "docs"])
                number += 1

    kind = docs.schema["key"].dataType.simpleString()
    pages = stored(docs.mapInArrow(gather, "page long, chars long, docs binary"), "pages")

    def page_words(own: pa.RecordBatch) -> tuple[Words, np.ndarray]:
        """A page's words and the different hashes, the end token first."""
        words = Words(own["text"].to_pylist(), lower=True)
        return words, np.append(end, distinct(words.hash))

    size = pages.agg(F.sum("chars")).first()[0] or 0
    buckets = size // (6 * BUCKET_WORDS) + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = unpacked(row["docs"])
            words, different = page_words(own)
            trained = own["training"].to_numpy(zero_copy_only=False)
            n = np.bincount(np.searchsorted(different, words.hash[trained[words.text]]), minlength=len(different))
            n[0] += trained.sum()
            edges = np.searchsorted(different, np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)).tolist()
            spans = [(bucket, i, j) for bucket, (i, j) in enumerate(zip(edges, [*edges[1:], len(different)], strict=True)) if j > i]
            yield pa.RecordBatch.from_arrays([pa.array([row["page"]] * len(spans)), pa.array([bucket for bucket, _, _ in spans]), *(
                pa.array([x[i:j].tobytes() for _, i, j in spans], pa.binary()) for x in (different, n))], ["page", "bucket", "words", "n"])

    def answer(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(w, np.uint64) for w in table["words"].to_pylist()]
        n = np.concatenate([np.frombuffer(c, np.int64) for c in table["n"].to_pylist()])
        _, word = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(word, weights=n).astype(np.int64)
        edges = np.cumsum([0, *map(len, words)])
        found = [total[word[i:j]].tobytes() for i, j in zip(edges, edges[1:], strict=False)]
        first = [True] + [False] * (len(words) - 1)  # what holds for the whole bucket is told once
        return pa.table({"page": table["page"], "bucket": table["bucket"], "counts": pa.array(found, pa.binary()),
                         "tokens": np.where(first, total.sum(), 0), "different": np.where(first, (total > 0).sum(), 0)})

    answers = stored(pages.select("page", "docs").mapInArrow(ask, "page long, bucket long, words binary, n binary").groupBy("bucket").applyInArrow(
        answer, "page long, bucket long, counts binary, tokens long, different long"), "counts")
    shared = docs.sparkSession.sparkContext.broadcast(StepLogs(train(training_steps(pages))))
    tokens, vocabulary = (int(x or 0) for x in answers.agg(F.sum("tokens"), F.sum("different")).first())
    counts = answers.groupBy("page").agg(F.collect_list(F.struct("bucket", "counts")).alias("counts"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = unpacked(row["docs"])
            words, different = page_words(own)
            count = np.concatenate([np.frombuffer(c["counts"], np.int64) for c in sorted(row["counts"], key=lambda c: c["bucket"])])
            word = np.searchsorted(different, words.hash)
            seen = count[word]
            total = lambda x, last: np.bincount(words.text, weights=x, minlength=own.num_rows) + last
            log = lambda c: np.log10((c + 1) / (tokens + vocabulary + 1))
            score = _text_scores(words, word, count / max(tokens, 1), shared.value)
            yield pa.RecordBatch.from_arrays([
                own["key"], own["training"], pa.array(np.diff(words.first) + 1),
                pa.array(total(seen > 0, count[0] > 0).astype(np.int64)), pa.array(np.full(own.num_rows, tokens)),
                pa.array(total(log(seen), log(count[0]))), pa.array(score)],
                [key, "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return pages.select("page", "docs").join(counts, "page").mapInArrow(
        score, f"`{key}` {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
