"""Toxicity by a factorisation machine over hashed terms.

A text is the set of its hashed words. The machine adds to the usual linear weights a
short vector per term, and the product of two vectors is the weight of their meeting:
an insult beside the mention of a group can weigh more than both apart.

It is fitted on a bounded, documented sample of the distinct labelled texts
(``SAMPLE_ROWS``), over all their terms; scoring reads every whole text.
"""

from __future__ import annotations

import re
import tempfile
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodmart.llm.common import hashed_sample, written

TERM_SPACE = 1 << 20
SAMPLE_ROWS = 20_000
FACTORS = 4
#: Steps of the fit, at most; it ends earlier once the loss stands still.
STEPS = 30
#: How strongly factors are held near zero, against linear weights.
FACTOR_PENALTY = 4.0
#: Letters of a word's beginning that are a term of their own.
BEGINNING = 4
_WORD = re.compile(r"\w+")


def word_terms(word: str) -> tuple[int, int]:
    """The hashed terms of a word: itself, and its beginning, which inflected forms share."""
    return zlib.crc32(word.encode()) % TERM_SPACE, zlib.crc32(b"^" + word[:BEGINNING].encode()) % TERM_SPACE


def hashed_terms(text: str | None) -> set[int]:
    """The terms of a text's distinct lower-cased words; none for null."""
    return {t for w in set(_WORD.findall(text.lower())) for t in word_terms(w)} if text else set()


#: Terms of a sparse matrix multiplied at a time.
_BLOCK = 1 << 20


@dataclass(frozen=True)
class TermRows:
    """A matrix of term presence that holds only the terms of each row, one row after another."""

    terms: np.ndarray
    ends: np.ndarray
    width: int
    turned: bool = False

    @property
    def shape(self) -> tuple[int, int]:
        return (self.width, len(self.ends)) if self.turned else (len(self.ends), self.width)

    @property
    def T(self) -> TermRows:
        return replace(self, turned=not self.turned)

    def __matmul__(self, columns: np.ndarray) -> np.ndarray:
        out = np.zeros((self.shape[0], columns.shape[1]), dtype=np.float32)
        row = begin = 0
        while row < len(self.ends):
            upto = max(row + 1, int(np.searchsorted(self.ends, begin + _BLOCK, "right")))
            ends = self.ends[row:upto] - begin
            terms, sizes = self.terms[begin : begin + ends[-1]], np.diff(ends, prepend=0)
            if self.turned:
                for j in range(columns.shape[1]):
                    out[:, j] += np.bincount(terms, np.repeat(columns[row:upto, j], sizes), self.width)
            elif len(terms):
                filled = sizes > 0
                out[row:upto][filled] = np.add.reduceat(columns[terms], (ends - sizes)[filled], axis=0)
            row, begin = upto, begin + int(ends[-1])
        return out


@dataclass(frozen=True)
class ToxicityModel:
    terms: dict[int, int]
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, x: np.ndarray | TermRows) -> np.ndarray:
        """Log odds for rows of term presence."""
        single = self.linear - 0.5 * (self.factors**2).sum(axis=1)
        sums = x @ np.column_stack([single, self.factors])
        return self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2).sum(axis=1)

    def score(self, texts: pd.Series) -> np.ndarray:
        known = self.terms
        rows = [np.zeros(0, dtype=np.int32)]
        words: dict[str, tuple[int, ...]] = {}
        for text in texts:
            found: set[int] = set()
            for word in set(_WORD.findall(text.lower())) if text else ():
                at = words.get(word)
                if at is None:
                    at = words[word] = tuple(known[t] for t in word_terms(word) if t in known)
                found.update(at)
            rows.append(np.fromiter(found, np.int32, len(found)))
        x = TermRows(np.concatenate(rows), np.cumsum([len(r) for r in rows[1:]], dtype=np.int64), len(self.linear))
        return 1 / (1 + np.exp(-np.clip(self.margins(x).astype(np.float64), -500, 500)))


def _minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], at: np.ndarray, steps: int, held: int = 4) -> np.ndarray:
    """L-BFGS: ``loss`` returns its value and gradient; the last ``held`` steps shape the next."""
    value, slope = loss(at)
    past: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(steps):
        way, shares = slope.copy(), []
        for moved, turned, scale in reversed(past):
            shares.append(scale * (moved @ way))
            way -= shares[-1] * turned
        way *= 1 / (past[-1][2] * (past[-1][1] @ past[-1][1])) if past else 1 / max(1e-12, np.abs(slope).max())
        for (moved, turned, scale), share in zip(past, reversed(shares)):
            way += (share - scale * (turned @ way)) * moved
        length, fall = 1.0, slope @ way
        while True:
            new, new_slope = loss(at - length * way)
            if new <= value - 1e-4 * length * fall:
                break
            length /= 3
            if length < 1e-6:
                return at
        moved, turned, gain = -length * way, new_slope - slope, value - new
        at, value, slope = at + moved, new, new_slope
        if moved @ turned > 1e-10 * (turned @ turned):
            past = [*past, (moved, turned, 1 / (moved @ turned))][-held:]
        if gain < 1e-6 * value:
            break
    return at


def _fit(x: np.ndarray | TermRows, y: np.ndarray, seed: int = 7) -> tuple[float, np.ndarray, np.ndarray]:
    """Logistic loss with L2 penalties, minimised over the whole sample.

    Every term has a linear weight and factors. A linear weight is the freer the better
    its term alone tells the classes apart (a log-likelihood ratio), so that the many
    chance terms don't outweigh the telling ones. Factors are free of that: they are fitted
    to presence less its mean, where a pair shows even if neither term does alone.
    """
    n, y = len(y), y.astype(np.float32)
    rate = float(np.clip(y.mean(), 1e-4, 1 - 1e-4))
    docs, hits = (x.T @ np.column_stack([np.ones(n), y]).astype(np.float32)).astype(np.float64).T
    share = np.clip(hits / np.maximum(docs, 1), 1e-12, 1 - 1e-12)
    gain = hits * np.log(share / rate) + (docs - hits) * np.log((1 - share) / (1 - rate))
    mean = (docs / n).astype(np.float32)[:, None]
    free = np.hstack([np.sqrt(np.maximum(gain, 0))[:, None] / 3, np.minimum(1, 2 * np.sqrt(mean)).repeat(FACTORS, axis=1)])
    free = free.astype(np.float32)

    start = np.zeros((x.shape[1] + 1, 1 + FACTORS), dtype=np.float32)  # the last row holds the bias
    start[-1, 0] = np.log(rate / (1 - rate))
    start[:-1, 1:] = np.random.default_rng(seed).normal(0, 0.01, (x.shape[1], FACTORS))
    penalty = np.array([1, *[FACTOR_PENALTY] * FACTORS], dtype=np.float32) / n

    def loss(flat: np.ndarray) -> tuple[float, np.ndarray]:
        params = flat.reshape(start.shape)
        weights = params[:-1] * free
        v = weights[:, 1:]
        square = (v**2).sum(axis=1, keepdims=True)
        sums = x @ np.hstack([weights[:, :1] - 0.5 * square * (1 - 2 * mean), v])
        meet = sums[:, 1:] - (mean * v).sum(axis=0)
        margin = params[-1, 0] + sums[:, 0] + 0.5 * ((meet**2).sum(axis=1) - (square * mean**2).sum())
        error = ((1 / (1 + np.exp(-np.clip(margin, -50, 50))) - y) / n).astype(np.float32)[:, None]
        by_term = x.T @ np.hstack([error, error * meet])
        by_term[:, 1:] -= mean * (error * meet).sum(axis=0) + v * ((1 - 2 * mean) * by_term[:, :1] + mean**2 * error.sum())
        slope = np.zeros_like(params)
        slope[:-1] = penalty * params[:-1] + by_term * free
        slope[-1, 0] = error.sum()
        value = np.mean(np.logaddexp(0, margin) - y * margin) + 0.5 * (penalty * params[:-1] ** 2).sum()
        return float(value), slope.ravel()

    params = _minimise(loss, start.ravel(), STEPS).reshape(start.shape)
    # The same machine, for presence itself instead of presence less its mean.
    weights = params[:-1] * free
    v = weights[:, 1:]
    square, middle = (v**2).sum(axis=1), (mean * v).sum(axis=0)
    bias = params[-1, 0] + 0.5 * (middle @ middle - square @ mean[:, 0] ** 2)
    return float(bias), weights[:, 0] - v @ middle + mean[:, 0] * square, v


def fit_toxicity(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``sample_rows`` distinct labelled texts, chosen by a hash of the text.

    Equal texts count once, with the mean of their labels. Without labelled documents,
    or with one class only, every text scores the share of label 1 seen (0 if none).
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).alias("_label")).where("_id is not null and _label in (0, 1)")
    distinct = (
        documents.select(F.col(doc_id).alias("_doc"), F.xxhash64(text).alias("_key"))
        .join(known, F.col("_doc") == F.col("_id"))
        .groupBy("_key").agg(F.min("_id").alias("_id"), F.avg("_label").alias("_label"))
    )
    sample = hashed_sample(distinct, "_key", sample_rows)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [np.array(sorted(hashed_terms(t)), dtype=np.int32).tobytes() for t in batch["_text"]]
            yield pd.DataFrame({"_key": batch["_key"], "_label": batch["_label"], "_terms": terms})

    rows = (
        documents.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text"), F.xxhash64(text).alias("_hash"))
        .join(F.broadcast(sample), (F.col("_doc") == F.col("_id")) & (F.col("_hash") == F.col("_key")))  # sample_rows rows at most
        .select("_key", "_label", "_text")
        .mapInPandas(gather, "_key long, _label double, _terms binary")
        .dropDuplicates(["_key"])
    )
    rows = written(rows, "toxicity-sample")
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0.0))).first()
    if toxic in (0, n):
        share = toxic / n if n else 0.0
        return ToxicityModel({}, 500.0 if share else -500.0, np.zeros(0), np.zeros((0, FACTORS)))

    # The terms go through a file, so that long texts don't fill the memory.
    with tempfile.TemporaryFile() as file:
        column, sizes, y = np.full(TERM_SPACE, -1, dtype=np.int32), [], []
        terms: dict[int, int] = {}
        for row in rows.select("_label", "_terms").toLocalIterator():
            own = np.frombuffer(row["_terms"], dtype=np.int32)
            new = own[column[own] < 0]
            column[new] = np.arange(len(terms), len(terms) + len(new))
            terms.update(zip(new.tolist(), column[new].tolist()))
            file.write(column[own].tobytes())
            sizes.append(len(own))
            y.append(row["_label"])
        file.flush()
        held = np.memmap(file, dtype=np.int32, mode="r") if terms else np.zeros(0, dtype=np.int32)
        return ToxicityModel(terms, *_fit(TermRows(held, np.cumsum(sizes), len(terms)), np.array(y)))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """A column with the model's score of each whole text; null and empty texts are scored too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts).astype("float64"))

    return score(text)
