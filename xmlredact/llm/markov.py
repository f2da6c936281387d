"""Scoring texts with a hidden Markov language model.

Latent states emit word classes, and a class emits its words by their smoothed counts.
Frequent words are classes of their own; other words share a class with those that end in
the same two bytes.  Baum-Welch counts are summed over all partitions, and a scaled
forward recursion over a whole text gives its exact probability.

Words are what white space separates, with A-Z in lower case; every text closes with an
end token.  Word counts cover every training document.  The most frequent words, a fixed
number, are broadcast; all other words of the documents are joined to their counts.

Texts are turned into word classes once.  Every round of Baum-Welch reads the classes of
all training documents, and so does the scoring of all documents at the end.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from xmlredact.llm.common import binary_array, stored, texts_of
from xmlredact.sources.batches import slices

END = b"\n"
STATES = 8
#: Words with a class of their own, and classes of all other words.
OWN, ENDINGS = 2000, 256
#: Words whose counts are broadcast.
FREQUENT = 200_000
SMOOTH = 0.1
#: Baum-Welch sees documents in stretches of so many words.
STRETCH = 128
#: Rounds of Baum-Welch, each over all training documents.
ROUNDS = 7
#: Distinct words counted in a task before their counts are passed on.
COUNTED = 500_000
#: Words whose forward recursions run side by side.
TOGETHER = 4_000_000


def words_of(text: str) -> list[bytes]:
    return [*text.encode().lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``times`` over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush():
            out = pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "times"])
            seen.clear()
            return out

        for batch in slices(batches, "text", 1 << 20):
            for text in texts_of(batch):
                seen.update(words_of(text))
            if len(seen) > COUNTED:
                yield flush()
        yield flush()

    return docs.select("text").mapInArrow(run, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times"))


class _Known(dict):
    """Numbers of words; -1 for words it doesn't hold."""

    def __missing__(self, word):
        return -1


@dataclass
class Words:
    """What every task knows: the frequent words, and the sizes of all classes."""

    names: list[bytes]
    times: np.ndarray
    class_times: np.ndarray
    class_words: np.ndarray

    def __post_init__(self):
        self.known = _Known(zip(self.names, range(len(self.names))))

    def classes(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, and its class."""
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        classes = numbers.astype(np.int16, copy=True)
        for i in np.flatnonzero((numbers < 0) | (numbers >= OWN)):
            classes[i] = OWN + zlib.crc32(words[i][-2:]) % ENDINGS
        return numbers, classes

    @property
    def class_log(self) -> np.ndarray:
        """log10 of what the smoothed counts of a class sum up to, one unseen word included."""
        return np.log10(self.class_times + SMOOTH * (self.class_words + 1))


def learn_words(vocabulary: DataFrame) -> Words:
    top = vocabulary.orderBy(F.desc("times"), "word").limit(FREQUENT).toArrow()
    names = [bytes(w) for w in top.column("word").to_pylist()]
    own = vocabulary.sparkSession.createDataFrame([(bytearray(w), i) for i, w in enumerate(names[:OWN])], "word binary, class int")
    ending = F.lit(OWN) + F.crc32(F.substring("word", -2, 2)) % ENDINGS
    classed = vocabulary.join(F.broadcast(own), "word", "left").groupBy(F.coalesce("class", ending).cast("int").alias("class"))
    times, words = np.zeros(OWN + ENDINGS), np.zeros(OWN + ENDINGS)
    for r in classed.agg(F.sum("times").alias("times"), F.count("*").alias("words")).collect():  # a row for each class
        times[r["class"]], words[r["class"]] = r["times"], r["words"]
    return Words(names, top.column("times").to_numpy().astype(float), times, words)


@dataclass
class Model:
    start: np.ndarray  # of a text, and of a later stretch
    move: np.ndarray
    emit: np.ndarray  # state, class

    @staticmethod
    def from_counts(counts: np.ndarray, classes: np.ndarray) -> Model:
        """Probabilities from expected counts; ``classes`` smooths the emissions."""
        k = STATES
        start, move, emit = np.split(counts, [2 * k, 2 * k + k * k])
        share = lambda a: a / a.sum(axis=1, keepdims=True)
        emit = share(emit.reshape(k, -1) + 1e-9)
        return Model(share(start.reshape(2, k) + 0.1), share(move.reshape(k, k) + 0.1), 0.999 * emit + 0.001 * classes)

    @staticmethod
    def first(classes: np.ndarray) -> Model:
        """States that differ at random in which classes they favour."""
        noise = np.random.default_rng(0).gamma(1.0, size=(STATES, len(classes)))
        emit = classes * noise
        k = STATES
        return Model(np.full((2, k), 1 / k), np.full((k, k), 0.2 / k) + 0.8 * np.eye(k), emit / emit.sum(axis=1, keepdims=True))

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of each sequence of classes, by scaled forward recursion."""
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")
        begins = (np.cumsum(sizes) - sizes)[order]
        flat, emit = np.concatenate(texts), np.ascontiguousarray(self.emit.T)
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max()), "left")
        out, state = np.zeros(len(texts)), None
        for t, n in enumerate(active):
            state = (self.start[:1] if t == 0 else state[:n] @ self.move) * emit[flat[begins[:n] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            out[:n] += np.log10(scale)
        back = np.empty_like(out)
        back[order] = out
        return back

    def expected(self, stretches: np.ndarray, sizes: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of stretches (class, padded), by decreasing size."""
        k, emit = STATES, np.ascontiguousarray(self.emit.T)
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
        forward, scales = [], []
        for t, n in enumerate(active):
            state = (self.start[later] if t == 0 else forward[-1][:n] @ self.move) * emit[stretches[:n, t]]
            scales.append(state.sum(axis=1, keepdims=True))
            forward.append(state / scales[-1])
        move, gammas = np.zeros((k, k)), []
        back = np.ones((len(sizes), k))
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            gammas.append(forward[t] * back[:n])
            ahead = emit[stretches[:n, t]] * back[:n] / scales[t]
            if t:
                move += forward[t - 1][:n].T @ ahead
                back[:n] = ahead @ self.move.T
        start = np.stack([gammas[-1][~later.astype(bool)].sum(axis=0), gammas[-1][later.astype(bool)].sum(axis=0)])
        gamma = np.concatenate(gammas[::-1])
        seen = np.concatenate([stretches[:n, t] for t, n in enumerate(active)])
        emitted = [np.bincount(seen, g, self.emit.shape[1]) for g in gamma.T]
        return np.concatenate([start.ravel(), (move * self.move).ravel(), *emitted])


def _classes_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and the classes of all, one text after another."""
    column = batch.column("classes")
    return pc.binary_length(column).to_numpy() // 2, np.frombuffer(b"".join(column.to_pylist()), "<i2")


def _baum_welch(classed: DataFrame, model: Model) -> np.ndarray:
    """Expected counts over all documents, summed across partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * STATES + STATES**2 + STATES * (OWN + ENDINGS))
        for batch in slices(batches, "classes", 1 << 20):
            counts, flat = _classes_of(batch)
            parts = -(-counts // STRETCH)
            before = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)  # stretches of the same text
            sizes = np.minimum(np.repeat(counts, parts) - before * STRETCH, STRETCH)
            padded = np.zeros((len(sizes), STRETCH), np.int16)
            padded[np.arange(STRETCH) < sizes[:, None]] = flat
            order = np.argsort(-sizes, kind="stable")
            total += model.expected(padded[order], sizes[order], (before > 0).astype(np.int64)[order])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["slot", "n"])

    summed = classed.select("classes").mapInArrow(run, "slot long, n double").groupBy("slot").agg(F.sum("n").alias("n"))
    out = np.zeros(2 * STATES + STATES**2 + STATES * (OWN + ENDINGS))
    for r in summed.collect():  # a row for each parameter
        out[r["slot"]] = r["n"]
    return out


def _classify(docs: DataFrame, words) -> DataFrame:
    """What the scores need of each text: its word classes, sums over its frequent words, and its other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = words.value
        log_times, class_log = np.log10(np.append(w.times, 0) + SMOOTH), w.class_log
        for batch in slices(batches, "text", 1 << 20):
            kinds, rare, sums = [], [], []
            for text in texts_of(batch):
                own = words_of(text)
                numbers, classes = w.classes(own)
                frequent = numbers[numbers >= 0]
                kinds.append(classes.astype("<i2"))
                rare.append([own[i] for i in np.flatnonzero(numbers < 0)])
                sums.append((len(own), len(frequent), float(log_times[frequent].sum()), float(-class_log[classes].sum())))
            classes = binary_array(np.array([k.nbytes for k in kinds]), np.concatenate(kinds).tobytes())
            columns = [*(batch.column(c) for c in names[:3]), *(pa.array(list(c)) for c in zip(*sums)), pa.array(rare, pa.list_(pa.binary())), classes]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "log_times", "class_log", "rare", "classes"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, log_times double, class_log double, rare array<binary>, classes binary"
    return docs.select("row", "doc_id", "held_out", "text").mapInArrow(run, schema)


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probabilities of all whole texts, from a model of those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (independent words with smoothed counts) and
    ``score``.  A null text counts as empty and holds only the end token.  Repeated rows
    count and are scored each.  With no training documents all words are unknown.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"))
    train = docs.where("not held_out")
    vocabulary = stored(count_words(train), "words")
    size = vocabulary.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    known = learn_words(vocabulary)
    words = context.broadcast(known)
    classed = stored(_classify(docs.withColumn("row", F.monotonically_increasing_id()), words), "classed")
    classes = (known.class_times + SMOOTH) / (known.class_times + SMOOTH).sum()
    model = Model.first(classes)
    for _ in range(ROUNDS):
        model = Model.from_counts(_baum_welch(classed.where("not held_out"), model), classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "classes", 2 * TOGETHER):
            counts, flat = _classes_of(batch)
            chain = model.log10(np.split(flat, np.cumsum(counts)[:-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(chain)], [*batch.schema.names[:-1], "chain"])

    passed = classed.drop("rare")
    scored = passed.mapInArrow(run, StructType([*passed.schema.fields[:-1], StructField("chain", DoubleType())]))
    rare = classed.select("row", F.explode("rare").alias("word")).join(vocabulary, "word", "left")
    rare = rare.groupBy("row").agg(F.count("times").alias("more_known"), F.sum(F.log10(F.coalesce("times", F.lit(0)) + SMOOTH)).alias("more_log"))
    both = scored.join(rare, "row", "left").na.fill(0, ["more_known", "more_log"])
    log_times = F.col("log_times") + F.col("more_log")
    return both.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"), F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        (log_times - F.col("n_tokens") * float(np.log10(size["tokens"] + SMOOTH * (size["words"] + 1)))).alias("base_score"),
        (log_times + F.col("class_log") + F.col("chain")).alias("score"),
    )
