"""Language identification with interpolated Kneser-Ney character models.

One character model per language, over words: the history of a character starts at the
beginning of its word. N-grams of all languages share one sorted array of 64-bit hashes
per order, with a column of log probabilities per language, so one binary search serves
all of them. A text takes the language with the lowest cross-entropy per character;
``accepted`` tells whether that is within what held-back texts of the language show.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodmart.llm.common import in_slices, written

ORDER = 4
DISCOUNT = 0.75
#: Documents learned from, at most, per language.
SAMPLE_PER_LANGUAGE = 1500
#: Nats that a character outside every model costs.
UNSEEN = np.log(1 / 50_000)
#: Share of held-back texts of a language that its cross-entropy limit lets through.
ACCEPTED_SHARE = 0.995
#: How steeply the score rises with the lead over the second language, per character.
SHARPNESS = 8.0
_CACHED_WORDS = 200_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def letters_of(word: str) -> str:
    """The word's letters and inner marks, lower-cased; digits and outer punctuation go."""
    word = word.lower().strip(".,;:!?\"'()")
    return word if word.isalpha() else "".join(c for c in word if c.isalpha())


def _grams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the 0- to ORDER-grams that end at each character of the padded words.

    Each word is led by ORDER spaces and closed by one; also returns, per character
    position, the word it belongs to (-1 for the leading spaces).
    """
    padded = (" " * ORDER).join(["", *(w + " " for w in words)]) if words else ""
    codes = np.frombuffer(padded.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    hashes = [np.zeros(len(codes), dtype=np.uint64)]
    for k in range(ORDER):
        shifted = np.concatenate([np.full(k, 32, dtype=np.uint64), codes[: len(codes) - k]])
        mixed = (shifted + np.uint64(k + 1)) * (_MIX + np.uint64(2 * k * 0x632BE59B))
        hashes.append(hashes[-1] + (mixed ^ (mixed >> np.uint64(29))) * _MIX)
    lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)
    owner = np.full(len(codes), -1, dtype=np.int64)
    if len(words):
        begins = np.cumsum(lengths + ORDER) - lengths
        inside = np.repeat(begins - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        owner[inside] = np.repeat(np.arange(len(words)), lengths)
    return hashes, owner


@dataclass(frozen=True)
class _Order:
    """N-grams of one order: sorted hashes with a log probability per language, and
    sorted hashes of their histories with the log weight left to the shorter order."""

    grams: np.ndarray
    log_p: np.ndarray
    histories: np.ndarray
    log_rest: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), dtype=bool)


def _log_p(orders: list[_Order], hashes: list[np.ndarray], at: np.ndarray, languages: int) -> np.ndarray:
    """Log probability per language of the characters at positions ``at``."""
    out = np.zeros((len(at), languages))
    left = np.arange(len(at))
    for k in range(len(orders), 0, -1):
        order = orders[k - 1]
        place, hit = _find(order.grams, hashes[k][at[left]])
        out[left[hit]] += order.log_p[place[hit]]
        left = left[~hit]
        if not len(left):
            return out
        place, hit = _find(order.histories, hashes[k - 1][at[left] - 1])
        out[left[hit]] += order.log_rest[place[hit]]
    out[left] += UNSEEN
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    orders: list[_Order]
    limits: np.ndarray | None = None

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Nats per language that each word costs, its end included."""
        hashes, owner = _grams(words)
        at = np.flatnonzero(owner >= 0)
        log_p = _log_p(self.orders, hashes, at, len(self.languages))
        begins = np.searchsorted(owner[at], np.arange(len(words)))
        return -np.add.reduceat(log_p, begins, axis=0) if len(words) else np.zeros((0, len(self.languages)))

    def identify(self, batches: Iterator[pd.Series]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per slice of texts: cross-entropy per character and language, and letters read."""
        known: dict[str, int] = {}
        costs, sizes = np.zeros((0, len(self.languages))), np.zeros(0)
        for texts in in_slices(batches):
            if len(known) > _CACHED_WORDS:
                known, costs, sizes = {}, costs[:0], sizes[:0]
            counts = [Counter(t.split()) if t else Counter() for t in texts]
            new = [w for w in dict.fromkeys(w for c in counts for w in c) if w not in known]
            plain = [letters_of(w) for w in new]
            distinct = list(dict.fromkeys(w for w in plain if w))
            of = dict(zip(distinct, range(1, len(distinct) + 1))) | {"": 0}
            at = np.array([of[w] for w in plain], dtype=np.int64)
            fresh = np.vstack([np.zeros((1, costs.shape[1])), self.word_costs(distinct)])
            known.update(zip(new, range(len(costs), len(costs) + len(new))))
            costs = np.vstack([costs, fresh[at]])
            sizes = np.concatenate([sizes, np.array([len(w) + bool(w) for w in plain], dtype=float)])
            entropy, letters = np.zeros((len(texts), costs.shape[1])), np.zeros(len(texts))
            for i, c in enumerate(counts):
                if c:
                    words = np.fromiter(map(known.__getitem__, c), np.int64, len(c))
                    times = np.fromiter(c.values(), np.float64, len(c))
                    letters[i] = times @ sizes[words]
                    entropy[i] = times @ costs[words] / max(1.0, letters[i])
            yield entropy, letters


def _kneser_ney(counts: dict[str, tuple[list[str], np.ndarray]]) -> LanguageModel:
    """Build the shared sorted arrays from each language's words and their counts."""
    languages = sorted(counts)
    tables: list[list[tuple]] = [[] for _ in range(ORDER)]
    for language in languages:
        words, times = counts[language]
        hashes, owner = _grams(words)
        at = np.flatnonzero(owner >= 0)
        top, first, group = np.unique(hashes[ORDER][at], return_index=True, return_inverse=True)
        at, weight = at[first], np.bincount(group, weights=times[owner[at]], minlength=len(top))
        levels = [(top, at, weight)]
        for k in range(ORDER - 1, 0, -1):  # a shorter gram counts the distinct longer grams that end in it
            grams, first, weight = np.unique(hashes[k][levels[0][1]], return_index=True, return_counts=True)
            levels.insert(0, (grams, levels[0][1][first], weight.astype(float)))
        below = None
        for k, (grams, at, weight) in enumerate(levels, 1):
            histories, group = np.unique(hashes[k - 1][at - 1], return_inverse=True)
            total, kinds = np.bincount(group, weights=weight), np.bincount(group)
            rest = DISCOUNT * kinds / total
            shorter = np.exp(UNSEEN) if below is None else below[1][np.searchsorted(below[0], hashes[k - 1][at])]
            p = np.maximum(weight - DISCOUNT, 0) / total[group] + rest[group] * shorter
            tables[k - 1].append((grams, np.log(p), histories, np.log(rest), at, hashes))
            below = (grams, p)

    orders: list[_Order] = []
    for k, parts in enumerate(tables, 1):
        histories = np.unique(np.concatenate([p[2] for p in parts]))
        log_rest = np.zeros((len(histories), len(languages)))
        for j, part in enumerate(parts):
            log_rest[np.searchsorted(histories, part[2]), j] = part[3]
        grams = np.unique(np.concatenate([p[0] for p in parts]))
        log_p = np.full((len(grams), len(languages)), np.nan)
        for j, part in enumerate(parts):
            log_p[np.searchsorted(grams, part[0]), j] = part[1]
        # A gram that one language lacks falls back there to its history's rest and the shorter gram.
        for part in parts:
            place = np.searchsorted(grams, part[0])
            short = _log_p(orders, part[5], part[4], len(languages)) if orders else np.full((len(place), len(languages)), UNSEEN)
            at, hit = _find(histories, part[5][k - 1][part[4] - 1])
            fallback = short + np.where(hit[:, None], log_rest[at], 0)
            log_p[place] = np.where(np.isnan(log_p[place]), fallback, log_p[place])
        orders.append(_Order(grams, log_p, histories, log_rest))
    return LanguageModel(languages, orders)


def fit_languages(documents: DataFrame, text: str = "text", language: str = "lang", doc_id: str = "doc_id",
                  sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``sample`` documents per language, chosen by a hash of the id.

    Rows with a null text or language are not learned from. One in five chosen
    documents is held back to set the acceptance limits.
    """
    rank = F.row_number().over(Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id"))
    chosen = (
        documents.select(F.col(doc_id).alias("_id"), F.col(language).alias("_lang"))
        .where("_id is not null and _lang is not null")
        .withColumn("_rank", rank).where(F.col("_rank") <= sample)
    )
    rows = written(
        documents.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text")).where("_text is not null")
        .join(chosen, F.col("_doc") == F.col("_id")).select("_lang", "_text", (F.col("_rank") % 5 == 0).alias("_held")),
        "language-sample",
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("_lang")["_text"]:
                words = Counter(w for t in texts for w in t.split())
                yield pd.DataFrame({"_lang": lang, "word": [letters_of(w) for w in words], "n": list(words.values())})

    words = (
        rows.where("not _held").select("_lang", "_text").mapInPandas(count, "_lang string, word string, n long")
        .where("word != ''").groupBy("_lang", "word").agg(F.sum("n").alias("n"))
    )
    learned = {
        lang: (part["word"].tolist(), part["n"].to_numpy(dtype=float))
        for lang, part in words.orderBy("_lang", "word").toPandas().groupby("_lang")
    }
    if not learned:
        return LanguageModel([], [])
    model = _kneser_ney(learned)

    def costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            entropy, letters = next(model.identify(iter([batch["_text"]])))
            yield pd.DataFrame({"lang": batch["_lang"], "best": entropy.min(axis=1)})[letters > 0]

    limits = dict(
        rows.where("_held").select("_lang", "_text").mapInPandas(costs, "lang string, best double")
        .groupBy("lang").agg(F.percentile_approx("best", ACCEPTED_SHARE, 10_000)).collect()
    )
    model.limits = np.array([limits.get(x, np.inf) for x in model.languages])
    return model


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct per whole text: ``lang, score, accepted``.

    ``und`` with score 0 if the text is null or has no letter, or nothing was learned.
    """
    @F.pandas_udf("lang string, score double, accepted boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if not model.languages:
            for texts in batches:
                yield pd.DataFrame({"lang": ["und"] * len(texts), "score": 0.0, "accepted": False})
            return
        names = np.array(model.languages, dtype=object)

        def read() -> Iterator[tuple]:
            for entropy, letters in model.identify(batches):
                best = entropy.argmin(axis=1)
                lead = np.exp(-SHARPNESS * (entropy - entropy.min(axis=1, keepdims=True)))
                found = letters > 0
                yield pd.DataFrame({
                    "lang": np.where(found, names[best], "und"),
                    "score": np.where(found, 1 / lead.sum(axis=1), 0.0),
                    "accepted": found & (entropy.min(axis=1) <= model.limits[best]),
                })

        yield from read()

    return identify(text)
