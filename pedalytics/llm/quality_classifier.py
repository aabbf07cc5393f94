"""Learned quality score: random-indexing word vectors pooled per document, then a small neural network."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.operators.lineage import checkpointed

#: Words share this many slots by hash.
SLOTS = 2048
#: Length of a word vector.
SIZE = 64
#: Neighbours on either side that make a word's context.
REACH = 2
SEED = 7
#: Words, numbers and runs of punctuation.
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


@lru_cache(maxsize=500_000)
def _slot(token: str) -> int:
    """Slot of a token; all words in capitals share one, and so do all numbers, and case doesn't count otherwise."""
    token = "<capitals>" if len(token) > 1 and token.isupper() else "<number>" if token.isdigit() else token.lower()
    return zlib.crc32(token.encode("utf-8", "surrogatepass")) % SLOTS


def slots(text: str | None) -> np.ndarray:
    """Slot of every token of a text, in order."""
    return np.fromiter(map(_slot, TOKEN.findall(text or "")), np.int64)


@lru_cache(maxsize=1)
def index_vectors() -> np.ndarray:
    """A sparse random vector for every slot: a few entries of plus or minus one."""
    random = np.random.default_rng(SEED)
    vectors = np.zeros((SLOTS, SIZE))
    for row in vectors:
        row[random.choice(SIZE, 6, replace=False)] = random.choice([-1.0, 1.0], 6)
    return vectors


def word_vectors(docs: DataFrame, groups: int = 32) -> np.ndarray:
    """Word vectors from all texts: the sum of the index vectors of the words around each occurrence.

    A task counts which slots meet in its texts and returns one matrix of
    fixed size. The matrices are summed in two steps, first within
    ``groups`` groups of tasks, so no task sums more than a share of them.
    Vectors are scaled to length one.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        together = np.zeros(SLOTS * SLOTS, np.int64)
        for frame in batches:
            for at in range(0, len(frame), 1_000):
                each = [slots(t) for t in frame["text"].iloc[at : at + 1_000]]
                words = np.concatenate(each)
                doc = np.repeat(np.arange(len(each)), [len(e) for e in each])
                for step in range(1, REACH + 1):
                    same = doc[:-step] == doc[step:]
                    together += np.bincount((words[:-step] * SLOTS + words[step:])[same], minlength=SLOTS * SLOTS)
        pairs = together.reshape(SLOTS, SLOTS)
        total = pairs @ index_vectors() + pairs.T @ index_vectors()
        yield pd.DataFrame({"part": [TaskContext.get().partitionId() % groups], "total": [total.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for frame in batches:
            for part, total in zip(frame["part"], frame["total"]):
                totals[part] = totals.get(part, 0) + np.frombuffer(total)
        yield pd.DataFrame({"part": [0] * len(totals), "total": [t.tobytes() for t in totals.values()]})

    schema = "part int, total binary"
    counted = docs.select("text").mapInPandas(count, schema)
    sums = counted.repartition("part").mapInPandas(add, schema).collect()  # at most ``groups`` matrices
    total = sum((np.frombuffer(row["total"]) for row in sums), np.zeros(SLOTS * SIZE)).reshape(SLOTS, SIZE)
    return total / np.maximum(np.linalg.norm(total, axis=1), 1e-9)[:, None]


def pool(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``(doc_id, pooled)``: the mean of the word vectors of each text; zeros if it has no word."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)  # of fixed size

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            pooled = []
            for text in frame["text"]:
                words = slots(text)
                counts = np.bincount(words, minlength=SLOTS)
                pooled.append((counts @ shared.value / max(len(words), 1)).astype(np.float32))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "pooled": pooled})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, "doc_id long, pooled array<float>")


class Network:
    """Two layers: tanh units, then a logistic output divided by a temperature."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, rounds: int = 400):
        """Fit on four fifths of the rows and the temperature on the rest."""
        random = np.random.default_rng(SEED)
        inputs = _with_length(inputs)
        self.mean, self.spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
        self.weights = [random.normal(0, SIZE**-0.5, (inputs.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        held = random.permutation(len(inputs)) % 5 == 0
        if held.all() or not held.any():
            held = np.zeros(len(inputs), bool)
        x, y = (inputs[~held] - self.mean) / self.spread, labels[~held]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, rounds + 1):  # Adam with weight decay, over batches drawn anew
            rows = random.integers(0, len(x), min(len(x), 512))
            units = np.tanh(x[rows] @ self.weights[0] + self.weights[1])
            error = (_logistic(units @ self.weights[2] + self.weights[3]) - y[rows]) / len(rows)
            back = error[:, None] * self.weights[2] * (1 - units**2)
            for k, slope in enumerate((x[rows].T @ back, back.sum(axis=0), units.T @ error, error.sum(keepdims=True))):
                slope = slope + 1e-4 * self.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                self.weights[k] = self.weights[k] - 0.01 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        rest = held if held.any() else ~held
        output, truth = self._output(inputs[rest]), labels[rest]
        loss = lambda t: np.logaddexp(0, np.where(truth > 0, -output, output) / t).mean()
        self.temperature = min(np.geomspace(0.25, 8, 61), key=loss)

    def _output(self, inputs: np.ndarray) -> np.ndarray:
        return np.tanh((inputs - self.mean) / self.spread @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def score(self, inputs: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return _logistic(self._output(_with_length(inputs)) / self.temperature)


def _with_length(pooled: np.ndarray) -> np.ndarray:
    """Pooled vectors and their length, which grows as a text repeats itself."""
    return np.column_stack([pooled, np.linalg.norm(pooled, axis=1)])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def score_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000, threshold: float = 0.3) -> DataFrame:
    """Probability that a text is of good quality, for every row: ``doc_id, score, predicted``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with neither
    are left out. Word vectors come from all texts of ``docs``. The network
    is fitted to at most ``max_training_rows`` labelled documents, chosen
    by a hash of their id. Only the text counts for a score. Null and empty
    texts are scored like a text of average vectors of zero. ``predicted``
    is 1 from ``threshold`` on. With no usable label, every score is 0.5;
    repeated rows each get a result, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pooled = checkpointed(pool(docs, word_vectors(docs)), "pooled_vectors")
    usable = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    sample = usable.orderBy(F.xxhash64(F.lit(SEED), "doc_id"), "doc_id").limit(max_training_rows)
    rows = pooled.join(sample, "doc_id").orderBy("doc_id").limit(max_training_rows).toPandas()
    network = Network(np.stack(rows["pooled"]).astype(float), rows["quality"].to_numpy(float)) if len(rows) else None

    @F.pandas_udf("double")
    def score(vectors: pd.Series) -> pd.Series:
        if network is None or not len(vectors):
            return pd.Series(0.5, index=vectors.index)
        return pd.Series(network.score(np.stack(vectors).astype(float)))

    scored = pooled.select("doc_id", score("pooled").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
