"""Quality scores by Bradley-Terry ranking of labelled texts.

Every pair of a good and a poor text is a preference; the chance that one is preferred is the
logistic function of the difference of their scores, and a score is linear in text features.
Weights are fitted on all pairs of all labelled texts.  The scores' quantile at the share of poor texts
among the labelled ones becomes the threshold.

Pairs are never listed.  Each step of the fit adds up the features and their products over the texts
whose scores lie within `WIDTH` of each other, good and poor ones apart, and then lets these groups meet.

Defined results for odd input: a null text counts as empty and gets the score of a text without
words; repeated rows score alike; rows with a null label are not learned from; with labels of only
one kind every score is that label's side of the threshold.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.llm.common import staged
from graphload.operators.paging import global_row_number

THRESHOLD = 0.3
WIDTH = 1 / 16
# Groups on either side of the mean score; beyond them a preference is as good as certain.
GROUPS = 480
FEATURES = (
    "length", "word_length", "distinct_words", "repeated_neighbours", "capitals", "symbols", "digits",
    "exclamations", "stops", "lone_marks", "repeated_lines", "lines",
)

_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#*$%&|<>{}[]\\^~=_@/+"
_DIGITS = b"0123456789"
_EXCLAMATIONS = b"!?"
_STOPS = b".,;:"


def features(text: bytes | None) -> list[float]:
    """Numbers that describe how a text is written, not what it says; shares enter as square roots."""
    words = text.split() if text else []
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    size = sum(map(len, words))
    count = lambda chars: len(text) - len(text.translate(None, chars))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        np.log1p(n), np.log1p(size / n), np.log1p(len(set(words))) / np.log1p(n),
        (sum(map(bytes.__eq__, words, words[1:])) / n) ** 0.5,
        *((count(chars) / size) ** 0.5 for chars in (_CAPITALS, _SYMBOLS, _DIGITS, _EXCLAMATIONS, _STOPS)),
        (sum(len(w) == 1 and not w.isalnum() for w in words) / n) ** 0.5,
        ((len(lines) - len(set(lines))) / len(lines)) ** 0.5, np.log1p(len(lines)) / np.log1p(n),
    ]


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without the text, with its features as one array column."""
    kept = [f for f in docs.schema.fields if f.name not in (text, "features")]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(v.as_buffer().to_pybytes() if v.is_valid else None) for v in batch.column(text)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + [pa.array(rows, pa.list_(pa.float64()))], names=[f.name for f in kept] + ["features"])

    return docs.mapInArrow(describe, T.StructType([*kept, T.StructField("features", T.ArrayType(T.DoubleType()))]))


@dataclass(frozen=True)
class Ranker:
    """Weights and offset of the score: logistic(offset + weights . features)."""

    weights: np.ndarray
    offset: float


def grouped(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per group of texts of like score and label: label (1: good), number of texts, and the sums of their
    scaled features and of the products of any two of these."""
    first, second = np.triu_indices(len(mean))
    width = 1 + len(mean) + len(first)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * (2 * GROUPS + 1), width))
        for batch in batches:
            x = (batch.column(0).flatten().to_numpy().reshape(-1, len(mean)) - mean) / scale
            group = np.clip(np.rint(x @ weights / WIDTH), -GROUPS, GROUPS).astype(int) + GROUPS
            np.add.at(sums, 2 * group + batch.column(1).to_numpy(zero_copy_only=False), np.hstack([np.ones((len(x), 1)), x, x[:, first] * x[:, second]]))
        held = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(held), *(pa.array(c) for c in sums[held].T)], names=["cell", *(f"s{i}" for i in range(width))])

    parts = rows.mapInArrow(add_up, ", ".join(["cell long", *(f"s{i} double" for i in range(width))]))
    found = parts.groupBy("cell").agg(*[F.sum(f"s{i}") for i in range(width)]).orderBy("cell").collect()
    return np.array([(r[0] % 2, *r[1:]) for r in found])


def newton_step(groups: np.ndarray, weights: np.ndarray, ridge: float) -> np.ndarray:
    """The step towards the weights that minimise the mean logistic loss of preferring every good text to
    every poor one."""
    k = len(weights)
    sides = []
    for label in (1, 0):
        side = groups[groups[:, 0] == label]
        products = np.zeros((len(side), k, k))
        first, second = np.triu_indices(k)
        products[:, first, second] = products[:, second, first] = side[:, 2 + k:]
        sides.append((side[:, 1], side[:, 2:2 + k], products))
    (n, x, xx), (m, y, yy) = sides
    p = 1 / (1 + np.exp(-np.clip((x @ weights / n)[:, None] - (y @ weights / m), -30, 30)))
    pairs, bend = n.sum() * m.sum(), p * (1 - p)
    slope = ((p - 1) @ m @ x - n @ (p - 1) @ y) / pairs + ridge * weights
    cross = x.T @ bend @ y
    curve = (np.tensordot(bend @ m, xx, 1) + np.tensordot(n @ bend, yy, 1) - cross - cross.T) / pairs + ridge * np.eye(k)
    return np.linalg.solve(curve, slope)


def preferences(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, ridge: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Weights of the scaled features under which the good ones of `rows` (features, good) are preferred."""
    weights = np.zeros(len(mean))
    for _ in range(steps):
        step = newton_step(grouped(rows, mean, scale, weights), weights, ridge)
        weights = weights - step
        if np.abs(step).max() < 1e-3 * max(1, np.abs(weights).max()):
            break
    return weights


def weighted(weights: np.ndarray, offset: float = 0.0) -> Column:
    """offset + weights . features"""
    return functools.reduce(lambda total, i: total + F.get("features", F.lit(i)) * float(weights[i]), range(len(weights)), F.lit(float(offset)))


def fit(described: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", threshold: float = THRESHOLD) -> Ranker:
    """A ranker learned from all described rows that have a label."""
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), (F.col(label) == 1).alias("good"))
    rows = staged(described.join(known, F.col(key) == F.col("_key")).select("features", "good", "_key"), "labelled-features")
    each = [F.get("features", F.lit(i)) for i in range(len(FEATURES))]
    n, good, *spread = rows.agg(F.count("*"), F.count_if("good"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    edge = float(np.log(threshold / (1 - threshold)))
    if good in (0, n):
        return Ranker(np.zeros(len(FEATURES)), edge + (2.0 if good == n else -2.0))
    mean, deviation = np.array(spread, float).reshape(2, -1)
    scale = np.where(deviation > 1e-9, deviation, 1.0)
    weights = preferences(rows, mean, scale) / scale
    # Halfway between the last score below the quantile and the first one above it.
    placed = global_row_number(rows.select(weighted(weights).alias("score"), "_key"), [F.col("score").asc(), F.col("_key").asc()], name="place")
    level = placed.where(F.col("place").isin(n - good, n - good + 1)).agg(F.avg("score")).first()[0]
    return Ranker(weights, edge - level)


def scored(described: DataFrame, ranker: Ranker, threshold: float = THRESHOLD) -> DataFrame:
    """`described` with score (0 to 1) and predicted, 1 from the threshold on."""
    return described.withColumn("score", 1 / (1 + F.exp(-weighted(ranker.weights, ranker.offset)))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def rank(docs: DataFrame, labels: DataFrame, learn_from, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """`docs` without the text, scored by a ranker that learns only from rows where `learn_from` holds."""
    described = staged(with_features(docs, text), "text-features")
    return scored(described, fit(described.where(learn_from), labels, key, label)).drop("features")
