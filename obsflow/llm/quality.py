"""Quality scores from a regularised quadratic discriminant.

Each class of labelled documents is a normal distribution over a few transformed
statistics of the text.  A text scores by the difference of its log densities:
the Mahalanobis distance to each class, from Cholesky factors computed once.
Covariances are shrunk towards their diagonal, so that few labels suffice.

The class moments are sums, so all labelled documents count, whatever their
number, and only one row per class reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.tables import add_columns, texts

#: Bytes of the passages whose worst one counts beside the whole text.
PASSAGE = 200
#: Shares of a text are taken as if it had one more passage of so many words,
#: without any marks: a single repeated word says little about a short text.
PASSAGE_WORDS = 20
#: A covariance keeps this share of itself; the rest comes from its diagonal.
SHRINKAGE = 0.05
#: Statistics within this distance are alike, which keeps variances above 0.
NOISE = 0.05

SPACE, LOWER, UPPER, DIGIT, STOP, SYMBOL = range(6)


def _kind(b: int) -> int:
    c = chr(b)
    if b >= 128 or c.islower():
        return LOWER
    if c.isupper():
        return UPPER
    return SPACE if c.isspace() or b < 32 else DIGIT if c.isdigit() else STOP if c in ".,;:?'\"-()" else SYMBOL


KINDS = np.array([_kind(b) for b in range(256)], np.uint8)
STATISTICS = (
    "words", "word_bytes", "variety", "repeated", "worst_repeated",
    "upper", "digits", "stops", "symbols", "worst_upper", "worst_stops", "worst_symbols",
)


def _worst(marks: np.ndarray, size: int) -> float:
    """The largest share of marks in ``size`` neighbours, in steps of half of them."""
    if len(marks) <= size:
        return int(marks.sum()) / size
    halves = np.add.reduceat(marks, np.arange(0, len(marks) - size // 2 + 1, size // 2), dtype=np.int64)
    return float((halves[:-1] + halves[1:])[: len(marks) // (size // 2) - 1].max() / size)


def statistics(text: bytes) -> np.ndarray:
    """The ``STATISTICS`` of a text; shares enter as logarithms, where they differ most near 0."""
    words = text.lower().split()
    kinds = KINDS[np.frombuffer(text, np.uint8)]
    counts = np.bincount(kinds, minlength=6)
    solid = len(text) - int(counts[SPACE])
    repeated = np.fromiter(map(bytes.__eq__, words, words[1:]), np.uint8, max(0, len(words) - 1))
    shares = [
        repeated.sum() / (len(words) + PASSAGE_WORDS), _worst(repeated, PASSAGE_WORDS),
        *(counts[[UPPER, DIGIT, STOP, SYMBOL]] / (solid + PASSAGE)),
        *(_worst(kinds == kind, PASSAGE) for kind in (UPPER, STOP, SYMBOL)),
    ]
    variety = (len(set(words)) + PASSAGE_WORDS) / (len(words) + PASSAGE_WORDS)
    plain = [np.log1p(len(words)), np.log((solid + PASSAGE) / (len(words) + PASSAGE_WORDS)), np.log(variety)]
    return np.concatenate((plain, np.log(np.array(shares) + 0.01)))


@dataclass
class QualityModel:
    """One mean, Cholesky factor (inverted) and log prior for each class, bad and good."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the good class, on a flatter curve that leaves 0.5 in place.

        Log densities of many statistics differ by hundreds; divided by their
        number, the scores still tell such texts apart.
        """
        apart = np.einsum("cij,rcj->rci", self.factors, rows[:, None, :] - self.means)
        densities = self.offsets - (apart**2).sum(axis=2) / 2
        return 1 / (1 + np.exp(np.clip((densities[:, 0] - densities[:, 1]) / rows.shape[1], -500, 500)))


def fit_moments(moments: list[tuple[int, np.ndarray, np.ndarray]], shrinkage: float = SHRINKAGE) -> QualityModel:
    """A model from the (number, sum, sum of outer products) of the bad and the good class.

    An empty class takes the moments of the other; without any, every text scores 0.5.
    """
    size = len(STATISTICS)
    total = sum(n for n, _, _ in moments)
    means, factors, offsets = [], [], []
    for i, moment in enumerate(moments):
        n, sums, products = moment if moment[0] else moments[1 - i]
        mean = sums / max(1, n)
        spread = products / max(1, n) - np.outer(mean, mean)
        spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + NOISE**2 * np.eye(size)
        lower = np.linalg.cholesky(spread)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log((moment[0] + 1) / (total + 2)) - np.log(np.diag(lower)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(offsets))


def measure(docs: DataFrame, text: str, column: str = "statistics") -> DataFrame:
    """``docs`` with the ``STATISTICS`` of each text; a null text counts as empty."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([statistics(t) for t in texts(batch, text)], pa.list_(pa.float64()))]

    return add_columns(docs, f"`{column}` array<double>", compute)


def fit_quality(measured: DataFrame, labels: DataFrame, key: str, label: str, column: str = "statistics") -> QualityModel:
    """Learn a model from measured documents that ``labels`` marks with 1 (good) or 0 (bad).

    Other labels are left out.  Of several labels of one key, the highest counts.
    """
    marked = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key")).agg(F.max(label).alias("_good"))
    rows = measured.select(F.col(key).alias("_key"), F.col(column).alias("_s")).join(marked, "_key")
    size = len(STATISTICS)
    value = lambda i: F.get("_s", F.lit(i))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.groupBy("_good").agg(
        F.count("*"), *[F.sum(value(i)) for i in range(size)], *[F.sum(value(i) * value(j)) for i, j in pairs]
    )
    moments = {good: (0, np.zeros(size), np.zeros((size, size))) for good in (0, 1)}
    for good, n, *values in sums.collect():
        products = np.zeros((size, size))
        for (i, j), product in zip(pairs, values[size:]):
            products[i, j] = products[j, i] = product
        moments[good] = n, np.array(values[:size]), products
    return fit_moments([moments[0], moments[1]])


def score_quality(measured: DataFrame, model: QualityModel, score: str = "quality", column: str = "statistics") -> DataFrame:
    """Measured documents with a column ``score`` from 0 to 1, higher for better texts.

    An existing column of that name is replaced.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        values = batch.column(column).flatten().to_numpy().reshape(len(batch), len(STATISTICS))
        return [pa.array(model.scores(values))]

    return add_columns(measured, f"`{score}` double", compute)
