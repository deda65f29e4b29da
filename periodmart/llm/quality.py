"""Document quality by regularised quadratic discriminant analysis.

Every text becomes a short vector of transformed statistics (sizes on a log scale,
shares on a square-root scale). Each class is a Gaussian whose covariance is shrunk
towards the pooled variances; a document's score comes from the difference of the two
log densities, computed from Mahalanobis distances with cached Cholesky factors.

Two passes over the texts, both map-side: one gathers class moments of the labelled
documents (the fitted model is a few hundred numbers), one scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "log_words", "log_distinct_words", "log_word_length", "capitals", "digits",
    "marks", "symbols", "repeated_neighbours", "repeated_lines",
)
#: Weight of the pooled variances in each class covariance.
SHRINKAGE = 0.1
#: Characters without any marks that are added to each text, so that the shares of short ones mean little.
STEADY = 40
#: Standard deviations beyond which a statistic counts as no more unusual.
CLIP = 8.0

_BYTE_KINDS = np.zeros((256, 6))
for _byte in range(256):
    _char = chr(_byte)
    _kind = (
        0 if _byte >= 128 or _char.islower() else 1 if _char.isupper() else 2 if _char.isdigit()
        else 3 if _char in ".,;:'\"?-()" else 4 if _char.isspace() else 5
    )
    _BYTE_KINDS[_byte, _kind] = 1


def text_statistics(texts: pd.Series) -> np.ndarray:
    """One row of ``STATISTICS`` per text, over the whole text; null counts as empty."""
    rows = np.zeros((len(texts), len(STATISTICS)))
    for row, text in zip(rows, texts):
        if not isinstance(text, str) or not text:
            continue
        raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        small, capital, digit, mark, space, symbol = np.bincount(raw, minlength=256) @ _BYTE_KINDS
        words = text.split()
        lines = [line for line in text.split("\n") if line]
        filled = max(1.0, len(raw) - space)
        n = max(1, len(words))
        row[:] = (
            math.log1p(len(words)),
            math.log1p(len(set(words))),
            math.log1p(filled / n),
            math.sqrt(capital / (capital + small + STEADY)),
            math.sqrt(digit / (filled + STEADY)),
            math.sqrt(mark / (filled + STEADY)),
            math.sqrt(symbol / (filled + STEADY)),
            math.sqrt(sum(a == b for a, b in pairwise(words)) / (n + STEADY / 10)),
            math.sqrt((len(lines) - len(set(lines))) / (len(lines) + STEADY / 10)),
        )
    return rows


@dataclass(frozen=True)
class QualityModel:
    """Two Gaussians over standardised statistics; ``constant`` replaces them if a class is missing."""

    centre: np.ndarray
    scale: np.ndarray
    means: tuple[np.ndarray, ...] = ()
    inverse_factors: tuple[np.ndarray, ...] = ()
    log_weights: tuple[float, ...] = ()
    constant: float | None = None

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability-like score in 0..1 that a text has label 1."""
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        x = np.clip((text_statistics(texts) - self.centre) / self.scale, -CLIP, CLIP)
        low, high = (
            w - 0.5 * np.square((x - m) @ f.T).sum(axis=1)
            for m, f, w in zip(self.means, self.inverse_factors, self.log_weights)
        )
        # Divided by the number of statistics, so that scores keep their order instead of all reaching 0 or 1.
        return 1 / (1 + np.exp(-np.clip((high - low) / len(STATISTICS), -500, 500)))


def fit_quality(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality") -> QualityModel:
    """Fit on every document with a label 0 or 1 in ``labels``.

    With labels of one class only, every text scores as that class; with none at all, 1.
    """
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"_id": batch["_id"], "_x": list(text_statistics(batch["_text"]))})

    d = len(STATISTICS)
    rows = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    rows = rows.where("_id is not null").mapInPandas(gather, f"_id {dict(rows.dtypes)['_id']}, _x array<double>")
    known = labels.select(F.col(doc_id).alias("_label_id"), F.col(label).alias("_label")).where("_label in (0, 1)")
    rows = rows.join(known, F.col("_id") == F.col("_label_id"))
    x = [F.get("_x", i) for i in range(d)]
    moments = rows.groupBy("_label").agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(a) for a in x]).alias("s"),
        F.array(*[F.sum(x[i] * x[j]) for i in range(d) for j in range(i + 1)]).alias("ss"),
    )
    found = {r["_label"]: r for r in moments.collect()}
    if len(found) < 2:
        constant = 1.0 if not found else float(next(iter(found)))
        return QualityModel(np.zeros(d), np.ones(d), constant=constant)

    total = sum(r["n"] for r in found.values())
    centre = sum(np.array(r["s"]) for r in found.values()) / total
    lower = np.tril_indices(d)

    def second(r) -> np.ndarray:
        full = np.zeros((d, d))
        full[lower] = r["ss"]
        return full + np.tril(full, -1).T

    scale = np.sqrt(np.maximum(np.diag(sum(second(r) for r in found.values())) / total - centre**2, 1e-6))
    means, covariances = [], []
    for k in (0, 1):
        n, mean = found[k]["n"], np.array(found[k]["s"]) / found[k]["n"]
        means.append((mean - centre) / scale)
        covariances.append((second(found[k]) / n - np.outer(mean, mean)) / np.outer(scale, scale))
    weights = [found[k]["n"] / total for k in (0, 1)]
    pooled = np.diag(sum(w * np.diag(c) for w, c in zip(weights, covariances)))
    factors = [np.linalg.cholesky((1 - SHRINKAGE) * c + SHRINKAGE * pooled + 1e-3 * np.eye(d)) for c in covariances]
    return QualityModel(
        centre, scale, tuple(means), tuple(np.linalg.inv(f) for f in factors),
        tuple(math.log(w) - float(np.log(np.diag(f)).sum()) for w, f in zip(weights, factors)),
    )


def quality_score(model: QualityModel, text: Column) -> Column:
    """A column with the model's score of each whole text; null and empty texts are scored too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return score(text)
