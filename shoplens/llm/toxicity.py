"""Toxicity from subword vectors, so that misspellings score like the words they resemble.

Every word is a bag of character runs of three to five bytes, and every run has a vector. A text
is the average of its vectors, and a softmax layer on it is trained together with the vectors.
One insult in a long text would vanish in that average, so scoring takes the passage of a few
words with the highest average, and a last step fits how that maximum relates to the labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType

from . import common, labelled
from .trees import sigmoid

#: Labelled rows that the vectors are learnt from at most.
TRAINING_ROWS = 4_000
BITS, WIDTH, RATE = 18, 8, 0.3
ROUNDS, WHOLE_TEXT_ROUNDS = 9, 2
SIZES, PASSAGE = (3, 4, 5), 4


def subwords(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character runs at every byte, one row per size, and where each word begins.

    Runs that would cross a word's end get the last bucket, whose weight stays zero. The second
    array has one more entry than there are words.
    """
    found = common.words((text or "").lower())
    raw = np.frombuffer(b" " + b" ".join(found) + b" " + b" " * SIZES[-1], np.uint8).astype(np.uint32)
    n = len(raw) - SIZES[-1]
    space = raw == 32
    value, crossed = raw[:n].copy(), np.zeros(n, bool)
    rows = []
    for k in range(1, SIZES[-1]):
        value = value * np.uint32(0x01000193) + raw[k : k + n]
        if k + 1 in SIZES:
            bucket = ((value ^ (value >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
            bucket[crossed] = 1 << BITS
            rows.append(bucket.astype(np.int32))
        crossed |= space[k : k + n]
    return np.stack(rows), np.flatnonzero(space[:n]) if found else np.zeros(1, np.int64)


def _loudest(buckets: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> tuple[float, int]:
    """The highest average word of any ``PASSAGE`` consecutive words, and the first of them."""
    n = len(starts) - 1
    if n < 1:
        return 0.0, 0
    sums = np.concatenate([[0.0], np.cumsum(weights[buckets].sum(0, dtype=np.float64))])[starts]
    each = np.diff(sums) / np.diff(starts)
    width = min(PASSAGE, n)
    total = np.concatenate([[0.0], np.cumsum(each)])
    passages = total[width:] - total[:-width]
    best = int(passages.argmax())
    return float(passages[best] / PASSAGE), best


def loudest(text: str | None, weights: np.ndarray) -> float:
    return _loudest(*subwords(text), weights)[0]


def train(texts: list[str], y: np.ndarray, seed: int = 3) -> tuple[np.ndarray, float, float]:
    """One weight per bucket (its vector times the softmax layer), and the final scale and offset.

    The first rounds average whole texts. Later rounds average only the passage of each text that
    scores highest so far, in toxic and clean texts alike.
    """
    if len(y) == 0 or y.min() == y.max():
        return np.zeros((1 << BITS) + 1, np.float32), 1.0, float(4 * y.mean() - 2) if len(y) else -2.0
    rng = np.random.default_rng(seed)
    read = [subwords(x) for x in texts]
    vectors = rng.normal(0, 0.01, ((1 << BITS) + 1, WIDTH)).astype(np.float32)
    layer, offset = rng.normal(0, 0.5, (WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32)
    balance = np.sqrt(np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean())))
    weights = np.zeros((1 << BITS) + 1, np.float32)
    for round_ in range(ROUNDS):
        if round_ < WHOLE_TEXT_ROUNDS:
            bags = [np.unique(b) for b, _ in read]
        else:
            at = [_loudest(b, s, weights)[1] for b, s in read]
            bags = [np.unique(b[:, s[i] : s[min(i + PASSAGE, len(s) - 1)]]) for (b, s), i in zip(read, at)]
        bags = [b[b < 1 << BITS] for b in bags]
        for i in np.concatenate([rng.permutation(len(y)) for _ in range(1 if round_ < WHOLE_TEXT_ROUNDS else 3)]):
            if not len(bag := bags[i]):
                continue
            scale = 1 / np.sqrt(len(bag))
            mean = vectors[bag].sum(0) * scale
            logits = mean @ layer + offset
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[int(y[i])] -= 1
            error *= balance[i] * RATE
            vectors[bag] -= (layer @ error) * scale
            layer -= 0.1 * np.outer(mean, error)
            offset -= 0.1 * error
        weights = (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32)
        weights[-1] = 0
    top = np.array([_loudest(b, s, weights)[0] for b, s in read])
    center, spread = top.mean(), top.std() + 1e-9
    z, a, b = (top - center) / spread, 1.0, 0.0
    for _ in range(3000):
        error = sigmoid(a * z + b) - y
        a, b = a - 2 * (error * z).mean(), b - 2 * error.mean()
    return weights, float(a / spread), float(b - a * center / spread)


def score_toxicity(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """``documents`` with ``score``, from 0 to 1; higher means more likely toxic.

    Learns from ``labels.toxic`` on at most ``most`` rows. Null and empty texts have no passage
    and get the score of a text without any signal.
    """
    rows = labelled.training_rows(documents.select("doc_id", "text"), labels, "toxic", most).select("text", "label").toPandas()
    model = documents.sparkSession.sparkContext.broadcast(train(rows["text"].tolist(), rows["label"].to_numpy(float)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, scale, offset = model.value
        for batch in batches:
            score = sigmoid(np.array([loudest(x, weights) for x in batch.column("text").to_pylist()]) * scale + offset)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())], [*batch.schema.names, "score"])

    documents = documents.drop("score")
    return documents.mapInArrow(run, common.widened(documents, "score", DoubleType()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score and whether it counts as toxic."""
    scored = score_toxicity(common.table(spark, folder, "documents").select("doc_id", "text"), common.table(spark, folder, "labels"))
    return scored.select("doc_id", labelled.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
