"""Document quality from a sparse ensemble of rules over text statistics.

Shallow trees suggest conjunctions such as "many capitals and few distinct words"; a lasso
logistic regression keeps the few that matter. The kept rules become one Spark column
expression, so scoring is a sum of comparisons and a reader can print what the model does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from . import common, labelled, trees

#: Labelled rows that the rules are learnt from at most.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 40, 3, 0.002
STATISTICS = ("words", "word_length", "capitals", "digits", "symbols", "stops", "exclamations", "bars", "non_ascii", "distinct_words", "distinct_lines", "words_per_line", "common_word")

_CLASSES = np.zeros((256, 7))
for _i, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+/<=>@\\^_`{}~", b".,;:", b"!", b"|", bytes(range(128, 256)))):
    _CLASSES[list(_bytes), _i] = 1


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; all zero for an empty one."""
    found = common.words(text)
    if not found:
        return [0.0] * len(STATISTICS)
    raw = np.frombuffer(b"".join(found), np.uint8)
    shares = np.bincount(raw, minlength=256) @ _CLASSES / len(raw)
    lines = text.split("\n")
    distinct = len(set(found))
    return [float(np.log1p(len(found))), len(raw) / len(found), *shares.tolist(), distinct / len(found), len(set(lines)) / len(lines), len(found) / len(lines), found.count(found[0]) / len(found)]


def with_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with an array column ``stats``; the text is read once."""
    documents = documents.drop("stats")
    schema = common.widened(documents, "stats", ArrayType(DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(x) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(stats, pa.list_(pa.float64()))], [*batch.schema.names, "stats"])

    return documents.mapInArrow(run, schema)


Rule = tuple[tuple[int, bool, float], ...]


def _paths(tree, path: Rule = ()) -> list[Rule]:
    here = [path] if path else []
    if not isinstance(tree, trees.Split):
        return here
    return here + _paths(tree.low, (*path, (tree.feature, True, tree.threshold))) + _paths(tree.high, (*path, (tree.feature, False, tree.threshold)))


def _holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(x[:, f] <= at) == low for f, low, at in rule])


def _lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic weights with an L1 penalty, by accelerated proximal steps; the constant is free."""
    x = np.hstack([x, np.ones((len(x), 1))])
    size = 4 * len(x) / max(np.linalg.norm(x, 2) ** 2, 1e-9)
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        new = ahead - size * x.T @ (trees.sigmoid(x @ ahead) - y) / len(x)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - size * penalty, 0)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def fit_rules(x: np.ndarray, y: np.ndarray, seed: int = 7) -> tuple[list[tuple[Rule, float]], float]:
    """Weighted rules and a constant. With one class or no rows there are no rules."""
    if len(y) == 0 or y.min() == y.max():
        return [], float(4 * y.mean() - 2) if len(y) else 0.0
    rng, cuts, found = np.random.default_rng(seed), trees.cut_points(x), {}
    score = np.zeros(len(y))
    for _ in range(TREES):
        rows = rng.random(len(y)) < 0.6
        p = trees.sigmoid(score)
        tree = trees.grow(x[rows], (p - y)[rows], (p * (1 - p))[rows], cuts, DEPTH, features=rng.permutation(x.shape[1])[: x.shape[1] // 2])
        score += 0.2 * trees.predict(tree, x)
        found |= dict.fromkeys(_paths(tree))
    rules = list(found)
    if not rules:
        return [], float(np.log(y.mean() / (1 - y.mean())))
    weights, constant = _lasso(np.stack([_holds(r, x) for r in rules], 1).astype(float), y, PENALTY)
    return [(r, float(w)) for r, w in zip(rules, weights) if w], constant


def compile_rules(rules: list[tuple[Rule, float]], constant: float, stats: Column) -> Column:
    """The probability of good quality as a column expression over the statistics."""
    total = F.lit(constant)
    for rule, weight in rules:
        test = F.lit(True)
        for feature, low, at in rule:
            test = test & (stats[feature] <= at if low else stats[feature] > at)
        total = total + F.when(test, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """``documents`` with ``score``, from 0 to 1; higher means better.

    Learns from ``labels.quality`` on at most ``most`` rows. Null and empty texts are scored by their
    zero statistics. No other column of ``documents`` is read.
    """
    rows = with_statistics(labelled.training_rows(documents.select("doc_id", "text"), labels, "quality", most)).select("stats", "label").toPandas()
    x = np.array(rows["stats"].tolist()).reshape(-1, len(STATISTICS))
    rules, constant = fit_rules(x, rows["label"].to_numpy(float))
    return with_statistics(documents).withColumn("score", compile_rules(rules, constant, F.col("stats"))).drop("stats")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score and whether it passes."""
    scored = score_quality(common.table(spark, folder, "documents").select("doc_id", "text"), common.table(spark, folder, "labels"))
    return scored.select("doc_id", labelled.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
