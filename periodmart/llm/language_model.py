"""Language-model scoring with a hashed maximum-entropy model.

The probability of a token is factored into two softmaxes. The first gives its class, from
the classes before it: that of the previous token, that of the last short token before that
(a skip feature), and both together. Classes are hashes of short tokens and of how longer
ones end. The second gives the token within its class, from hashed word n-grams: the token
itself, the token after the previous one, and the token after the previous two.

Both learn from the whole corpus. The class softmax is trained by steps whose gradients are
summed over the tasks. The n-gram weights grow with the corpus and stay distributed: every
token is sent once to the task of the word before it, where the weights of that word's
n-grams are counted and trained, and the token's probability is computed. Only sums per
document come back.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodmart.llm.common import written

#: Token classes; class 0 is the end of a text and also stands before its first token.
CLASSES = 64
SHORT_CLASSES = 31
PAIR_FEATURES = 1024
STEPS = 12
#: Step length, in units of a gradient scaled by how often its feature occurs. Four features
#: are active at a time; up to 2 every step raises the likelihood.
RATE = 2.0
HEAD_TOKENS = 250_000
_HELD_TOKENS = 500_000
#: Tokens whose contexts are learned together in one task.
BUCKET = 1 << 20
#: A word before more tokens than this is told apart by the word before it as well.
COMMON = 1 << 19
#: Gradient steps of the n-gram weights, from where each alone would end.
TOKEN_STEPS = 2
_DOCS = 1 << 15
_RARE = 255
_ODD = np.uint64(0x9E3779B97F4A7C15)
END = b""


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, then one end token."""
    return [*text.encode("utf-8", "replace").lower().split(), END] if text else [END]


def token_key(token: bytes) -> int:
    """The signed 64-bit hash that stands for a token."""
    value = xxhash.xxh64_intdigest(token)
    return value - (1 << 64) if value >= 1 << 63 else value


def token_class(token: bytes) -> int:
    """Short tokens, mostly function words, have their own classes; others go by their ending."""
    if len(token) <= 3:
        return 1 + zlib.crc32(token) % SHORT_CLASSES if token else 0
    return 1 + SHORT_CLASSES + zlib.crc32(token[-3:]) % (CLASSES - SHORT_CLASSES - 1)


def _transitions(classes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Per token, the cell ``(last short token before that, last, own)`` in a cube of classes.

    ``begins`` are the positions where texts begin; class 0 stands for what is before them.
    """
    at = np.arange(len(classes))
    begin = np.zeros(len(classes), dtype=np.int64)
    begin[begins] = begins
    begin = np.maximum.accumulate(begin)
    last = np.where(at > begin, classes[at - 1], 0)
    short = np.maximum.accumulate(np.where((classes > 0) & (classes <= SHORT_CLASSES), at, -1))[np.maximum(at - 2, 0)]
    before = np.where((at > begin + 1) & (short >= begin), classes[short], 0)
    return (before * CLASSES + last) * CLASSES + classes


class _Classes(dict):
    """Classes of tokens, computed on first sight."""

    def __missing__(self, token: bytes) -> int:
        self[token] = found = token_class(token)
        return found


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Token counts (``class`` >= 0) and transition counts (``class`` -1, cell as key)."""
    classes, counts, cells = _Classes(), Counter(), np.zeros(CLASSES**3, dtype=np.int64)

    def counted() -> pd.DataFrame:
        return pd.DataFrame({
            "key": np.fromiter(map(token_key, counts), np.int64, len(counts)),
            "class": np.fromiter(map(token_class, counts), np.int32, len(counts)),
            "n": np.fromiter(counts.values(), np.int64, len(counts)),
        })

    for batch in batches:
        own, begins = [], []
        for text in batch["_text"]:
            tokens = tokens_of(text)
            counts.update(tokens)
            begins.append(len(own))
            own.extend(map(classes.__getitem__, tokens))
            if len(own) > 2_000_000:
                cells += np.bincount(_transitions(np.array(own), np.array(begins)), minlength=len(cells))
                own, begins = [], []
            if len(counts) > _HELD_TOKENS:
                yield counted()
                counts.clear()
                classes.clear()
        if own:
            cells += np.bincount(_transitions(np.array(own), np.array(begins)), minlength=len(cells))
    yield counted()
    filled = np.flatnonzero(cells)
    yield pd.DataFrame({"key": filled, "class": np.int32(-1), "n": cells[filled]})


def _pair_feature(context: np.ndarray) -> np.ndarray:
    return (context * 2654435761 >> 7) % PAIR_FEATURES


@dataclass
class ClassWeights:
    """Weights of the features of the class softmax, one row per feature value."""

    bias: np.ndarray
    last: np.ndarray
    before: np.ndarray
    pair: np.ndarray

    @staticmethod
    def zeros() -> ClassWeights:
        return ClassWeights(*(np.zeros((n, CLASSES)) for n in (1, CLASSES, CLASSES, PAIR_FEATURES)))

    def log_p(self, context: np.ndarray) -> np.ndarray:
        """Natural log probabilities of all classes after each context (two classes)."""
        logits = self.bias + self.last[context % CLASSES] + self.before[context // CLASSES] + self.pair[_pair_feature(context)]
        logits = logits - logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def train_classes(transitions: DataFrame, steps: int = STEPS) -> ClassWeights:
    """Fit the class softmax to ``context, class, n`` by distributed gradient steps.

    Every step runs one job: partitions compute observed and expected feature counts,
    their sums (a bounded array, whatever the corpus) update the weights, each scaled
    by how often its feature occurs.
    """
    weights = ClassWeights.zeros()
    sizes = (1, CLASSES, CLASSES, PAIR_FEATURES)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros((2, n, CLASSES)) for n in sizes]
        for batch in batches:
            context, group = np.unique(batch["context"].to_numpy(), return_inverse=True)
            observed = np.zeros((len(context), CLASSES))
            np.add.at(observed, (group, batch["class"].to_numpy()), batch["n"].to_numpy())
            expected = np.exp(weights.log_p(context)) * observed.sum(axis=1, keepdims=True)
            for s, at in zip(sums, (context * 0, context % CLASSES, context // CLASSES, _pair_feature(context))):
                np.add.at(s[0], at, observed)
                np.add.at(s[1], at, expected)
        yield pd.DataFrame({"sums": [np.concatenate([s.reshape(2, -1) for s in sums], axis=1).tobytes()]})

    for step in range(steps):
        total = sum(np.frombuffer(r["sums"]) for r in transitions.mapInPandas(gather, "sums binary").toLocalIterator())
        observed, expected = total.reshape(2, -1) if np.ndim(total) else np.zeros((2, sum(sizes) * CLASSES))
        if not step:  # begin where a model of the previous class alone would end
            single, pairs = observed[:CLASSES] + 1e-3, observed[CLASSES : CLASSES * (CLASSES + 1)].reshape(CLASSES, CLASSES)
            share = single / single.sum()
            after = (pairs + 2 * share) / (pairs.sum(axis=1, keepdims=True) + 2)
            weights.bias, weights.last = np.log(share)[None, :], np.log(after / share)
            continue
        change = np.split(RATE / len(sizes) * (observed - expected) / (observed + expected + 1), np.cumsum(sizes)[:-1] * CLASSES)
        parts = (weights.bias, weights.last, weights.before, weights.pair)
        weights = ClassWeights(*(w + c.reshape(w.shape) for w, c in zip(parts, change)))
    return weights


@dataclass
class CorpusModel:
    """What every task needs for scoring, of bounded size: totals, the most frequent tokens,
    and the trained class softmax."""

    train_tokens: int
    distinct_tokens: int
    head_keys: np.ndarray
    head_counts: np.ndarray
    rare_weight: np.ndarray
    class_weight: np.ndarray
    cell_log10: np.ndarray


def _level(counts: np.ndarray) -> np.ndarray:
    """A token's own weight, in eighths of a doubling of its count."""
    return np.minimum(np.round(8 * np.log2(counts + 1.0)), _RARE - 1).astype(np.int64)


def fit_language_model(documents: DataFrame, text: str = "text", steps: int = STEPS) -> CorpusModel:
    """Count every document's tokens and train on their class transitions.

    A null text counts as empty, which is one end token. No documents: every token is
    unknown and all classes are equally likely.
    """
    raw = documents.select(F.col(text).alias("_text")).mapInPandas(_count, "key long, class int, n long")
    counts = written(raw.groupBy("key", "class").agg(F.sum("n").alias("n")), "token-counts")
    tokens = counts.where("class >= 0")
    by_class = {r["class"]: r for r in tokens.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}

    # The count from which on tokens travel to the tasks: as low as HEAD_TOKENS allows.
    often = tokens.groupBy(F.least("n", F.lit(10_000)).alias("n")).agg(F.count("*").alias("v")).orderBy(F.desc("n")).collect()
    least, held = None, 0
    for row in often:
        held += row["v"]
        if held > HEAD_TOKENS:
            break
        least = row["n"]
    head = tokens.where(F.col("n") >= (least if least is not None else 1 << 62)).orderBy("key").toPandas()

    cells = counts.where("class < 0").select(
        F.expr(f"key div {CLASSES}").alias("context"), (F.col("key") % CLASSES).cast("int").alias("class"), "n"
    )
    cells = written(cells.repartition(3, "context"), "class-transitions")  # CLASSES cubed rows at most
    log_p = train_classes(cells, steps).log_p(np.arange(CLASSES**2)) / np.log(10)

    # Tokens that do not travel weigh the mean of their class; one more stands for all unknown ones.
    total, distinct = (np.array([by_class[k][c] if k in by_class else 0 for k in range(CLASSES)]) for c in ("n", "v"))
    of, n = head["class"].to_numpy(dtype=np.int64), head["n"].to_numpy(dtype=np.int64)
    rare = distinct - np.bincount(of, minlength=CLASSES) + 1
    rare_weight = (total - np.bincount(of, weights=n, minlength=CLASSES) + rare) / rare
    class_weight = np.bincount(of, weights=2 ** (_level(n) / 8), minlength=CLASSES) + rare * rare_weight
    return CorpusModel(int(total.sum()), int(distinct.sum()), head["key"].to_numpy(dtype=np.int64), n, rare_weight, class_weight, log_p.ravel())


def token_log10(context: np.ndarray, before: np.ndarray, token: np.ndarray, share: np.ndarray, count: np.ndarray,
                steps: int = TOKEN_STEPS) -> np.ndarray:
    """Log10 probabilities of tokens within their classes after two words.

    Rows are distinct and sorted by ``context`` (previous word and class of the token),
    ``token``, ``before`` (the word before the previous). ``share`` is the token's share of its
    class without a context, ``count`` how often the corpus holds the row; 0 asks only. For
    every context and word before it, the probabilities of all tokens of the class add up
    to one. A weight is held back the more, the more different tokens follow its context.
    """
    new = np.concatenate([[True], (context[1:] != context[:-1]) | (token[1:] != token[:-1])])
    pair, starts = np.cumsum(new) - 1, np.flatnonzero(new)
    share, n = share[starts], np.add.reduceat(count, starts).astype(float)
    one = np.unique(context[starts], return_inverse=True)[1]
    two, group = np.unique(one[pair] << 16 | before, return_inverse=True)
    held_one = np.maximum(1, np.bincount(one, weights=n > 0))
    held_two = np.maximum(1, np.bincount(group, weights=count > 0))
    seen = np.bincount(group, weights=count)

    def single() -> np.ndarray:
        return share * np.exp(first) / (1 + np.bincount(one, weights=share * np.expm1(first)))[one]

    def double() -> np.ndarray:
        return 1 + np.bincount(group, weights=p[pair] * np.expm1(second))

    first = np.log1p(n / (held_one[one] * share))
    p = single()
    second = np.log1p(count / (held_two[group] * p[pair]))
    total = double()
    for _ in range(steps):
        each = seen / total
        expected = p * np.bincount(two >> 16, weights=each)[one]
        expected += np.bincount(pair, weights=each[group] * p[pair] * np.expm1(second))
        prior = held_one[one]
        first += 0.5 * (n + prior * share - expected - prior * p) / (n + prior * share + expected + prior * p)
        first = np.where(n > 0, first, 0.0)
        p = single()
        total = double()
        after = p[pair] * np.exp(second) / total[group]
        prior = held_two[group]
        wanted, got = count + prior * p[pair], (seen[group] + prior) * after
        second = np.where(count > 0, second + 0.5 * (wanted - got) / (wanted + got), 0.0)
        total = double()
    return (np.log(p[pair]) + second - np.log(total[group])) / np.log(10)


_SENT = {"bucket": pa.int64(), "chunk": pa.int64(), **{c: pa.binary() for c in ("words", "runs", "rare", "tokens", "before", "docs", "sums")}}


def _batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """One row with the given values and nulls elsewhere."""
    return pa.RecordBatch.from_pylist([columns], schema=schema)


def _sent(model: CorpusModel, buckets: int):
    """A function that sends every token, packed, to the bucket of the word before it."""
    unit = np.log10(model.train_tokens + model.distinct_tokens + 1.0)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chunk, schema = {}, TaskContext.get().partitionId() << 32, None
        key_of, code_of, count_of = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        ids, sums, held = [], [], []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal chunk
            yield _batch(schema, bucket=chunk % buckets, chunk=chunk, ids=ids, sums=np.concatenate(sums).tobytes())
            word, rare, token, before, doc = (np.concatenate(c) for c in zip(*held))
            order = np.lexsort([token, word])
            word, rare, token, before, doc = (c[order] for c in (word, rare, token, before, doc))
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            runs = np.diff(np.append(first, len(word)))
            bucket = ((word[first] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)  # ascends with the word
            cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
            ends = np.append(first, len(word))
            for b in np.flatnonzero(np.diff(cuts)):
                own, all_ = slice(cuts[b], cuts[b + 1]), slice(ends[cuts[b]], ends[cuts[b + 1]])
                yield _batch(
                    schema, bucket=int(b), chunk=chunk, words=word[first][own].tobytes(), runs=runs[own].astype("<u4").tobytes(),
                    rare=rare[first][own].tobytes(), tokens=token[all_].astype("<u4").tobytes(),
                    before=before[all_].astype("<u2").tobytes(), docs=doc[all_].astype("<u2").tobytes(),
                )
            chunk += 1
            ids.clear(), sums.clear(), held.clear()

        for batch in batches:
            schema = schema or pa.schema({**_SENT, "ids": pa.list_(batch.schema.field("doc_id").type)})
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                if len(known) > _HELD_TOKENS:
                    known.clear()
                    key_of, code_of, count_of = key_of[:0], code_of[:0], count_of[:0]
                texts = [tokens_of(t) for t in some["text"].to_pylist()]
                new = [t for t in dict.fromkeys([END, *(t for tokens in texts for t in tokens)]) if t not in known]
                known.update(zip(new, range(len(known), len(known) + len(new))))
                keys = np.fromiter(map(token_key, new), np.int64, len(new))
                count = np.zeros(len(new), np.int64)
                if len(model.head_keys):
                    at = np.minimum(np.searchsorted(model.head_keys, keys), len(model.head_keys) - 1)
                    count = np.where(model.head_keys[at] == keys, model.head_counts[at], 0)
                level = np.where(count > 0, _level(count), _RARE)
                code = np.fromiter(map(token_class, new), np.int64, len(new)) << 24 | level << 16 | keys & 0xFFFF
                key_of, code_of = np.concatenate([key_of, keys.view(np.uint64)]), np.concatenate([code_of, code])
                count_of = np.concatenate([count_of, count])

                sizes = np.array([len(t) for t in texts])
                begins, doc = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts)), sizes)
                at = np.fromiter((known[t] for tokens in texts for t in tokens), np.int64, len(doc))
                last = np.concatenate([[0], at[:-1]])
                last[begins] = known[END]
                before = np.concatenate([[0], last[:-1]])
                before[begins] = known[END]
                frequent = count_of[at] > 0
                base = np.where(frequent, np.log10(count_of[at] + 1.0), 0.0)
                given = model.cell_log10[_transitions(code_of[at] >> 24, begins)]
                total = [np.bincount(doc, weights=w, minlength=len(texts)) for w in (frequent, base, given)]
                sums.append(np.stack([sizes, total[0], total[1] - sizes * unit, total[2]], axis=1))
                place = doc + len(ids) | np.repeat(some["learned"].to_numpy(zero_copy_only=False), sizes).astype(np.int64) << 15
                ids.extend(some["doc_id"].to_pylist())
                beside = (key_of[before] >> np.uint64(16) & np.uint64(0xFFFF)).astype(np.int64)
                turn = (beside % (1 + count_of[last] // COMMON)).astype(np.uint64)
                held.append((key_of[last] + turn * _ODD, count_of[last] == 0, code_of[at], beside, place))
                if sum(len(h[0]) for h in held) > BUCKET or len(ids) > _DOCS - 500:
                    yield from flush()
        if ids:
            yield from flush()

    return send


def _learned(model: CorpusModel):
    """A function that learns from the tokens of each bucket and returns sums per document."""
    unlike = 2.0 ** (np.arange(256) / 8)

    def scores(rows: list[dict]) -> Iterator[tuple[int, bytes, np.ndarray]]:
        lengths = [len(r["docs"]) // 2 for r in rows]
        runs = np.concatenate([np.frombuffer(r["runs"], "<u4") for r in rows])
        word = np.repeat(np.concatenate([np.frombuffer(r["words"], "<u8") for r in rows]), runs)
        rare = np.repeat(np.concatenate([np.frombuffer(r["rare"], bool) for r in rows]), runs)
        token, before, doc = (np.concatenate([np.frombuffer(r[c], t) for r in rows]).astype(np.int64)
                              for c, t in (("tokens", "<u4"), ("before", "<u2"), ("docs", "<u2")))
        learned, doc = doc >> 15, (doc & (_DOCS - 1)) + _DOCS * np.repeat(np.arange(len(rows)), lengths)
        word = np.unique(word, return_inverse=True)[1]
        order = np.lexsort([before, token, word])
        w, t, b = word[order], token[order], before[order]
        first = np.flatnonzero(np.concatenate([[True], (w[1:] != w[:-1]) | (t[1:] != t[:-1]) | (b[1:] != b[:-1])]))
        of, level = t[first] >> 24, t[first] >> 16 & 255
        share = np.where(level == _RARE, model.rare_weight[of], unlike[level]) / model.class_weight[of]
        found = token_log10(w[first] * CLASSES + of, b[first], t[first], share, np.add.reduceat(learned[order], first))
        value = np.empty(len(order))
        value[order] = np.repeat(found, np.diff(np.append(first, len(order))))
        # A word is before another exactly once, so a rare one's count is known here.
        count = np.bincount(word, weights=learned)[word]
        places, at = np.unique(doc, return_inverse=True)
        sums = np.stack([np.bincount(at, weights=x) for x in (rare & (count > 0), np.where(rare, np.log10(count + 1), 0), value)], axis=1)
        cuts = np.searchsorted(places, np.arange(len(rows) + 1) * _DOCS)
        for i, row in enumerate(rows):
            own = slice(cuts[i], cuts[i + 1])
            yield row["chunk"], (places[own] % _DOCS).astype("<u2").tobytes(), sums[own]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held, schema = None, [], None

        def settle() -> Iterator[pa.RecordBatch]:
            for chunk, docs, sums in scores(held):
                some = np.flatnonzero(sums[:, 1])
                yield _batch(schema, chunk=chunk, docs=docs, scores=sums[:, 2].astype("<f4").tobytes(), rare=some.astype("<u2").tobytes(),
                             sums=sums[some, :2].tobytes())
            held.clear()

        for batch in batches:
            schema = schema or pa.schema({"chunk": pa.int64(), **{c: pa.binary() for c in ("docs", "scores", "rare", "sums")},
                                          "ids": batch.schema.field("ids").type})
            for i in range(batch.num_rows):
                if batch["ids"][i].is_valid:
                    yield pa.RecordBatch.from_arrays(
                        [batch[f.name].slice(i, 1) if f.name in ("chunk", "sums", "ids") else pa.nulls(1, f.type) for f in schema], schema=schema)
                    continue
                row = {c: batch[c][i].as_py() for c in ("bucket", "chunk", "words", "runs", "rare", "tokens", "before", "docs")}
                if row["bucket"] != bucket and held:
                    yield from settle()
                bucket = row["bucket"]
                held.append(row)
        if held:
            yield from settle()

    return learn


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document from rows sorted by chunk, that with the documents' ids first."""
    ids, sums, names = None, None, ["doc_id", "n_tokens", "n_known", "base_score", "score"]

    def out() -> pa.RecordBatch:
        whole = [pa.array(np.rint(sums[:, i]).astype(np.int64)) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([ids, *whole, pa.array(sums[:, 2]), pa.array(sums[:, 3])], names=names)

    for batch in batches:
        for i in range(batch.num_rows):
            if batch["ids"][i].is_valid:
                if ids is not None:
                    yield out()
                ids, sums = batch["ids"][i].values, np.frombuffer(batch["sums"][i].as_py()).reshape(-1, 4).copy()
                continue
            docs = np.frombuffer(batch["docs"][i].as_py(), "<u2")
            sums[docs, 3] += np.frombuffer(batch["scores"][i].as_py(), "<f4")
            sums[docs[np.frombuffer(batch["rare"][i].as_py(), "<u2")], 1:3] += np.frombuffer(batch["sums"][i].as_py()).reshape(-1, 2)
    if ids is not None:
        yield out()


def score_texts(model: CorpusModel, documents: DataFrame, learned: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: ``doc_id, n_tokens, n_known, base_score, score``.

    ``learned`` is true for the documents that ``model`` was fitted on, which must be among
    these; the n-gram weights are learned from them. ``score`` is the model's log10
    probability of the whole text, ``base_score`` that of a unigram model with add-one
    smoothing. Null and empty texts hold one end token.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    id_type = dict(rows.dtypes)["doc_id"]
    buckets = max(1, -(-model.train_tokens // BUCKET))
    columns = "chunk long, docs binary, {} sums binary, ids array<" + id_type + ">"
    sent = "bucket long, chunk long, words binary, runs binary, rare binary, tokens binary, before binary, docs binary, sums binary, ids array<" + id_type + ">"
    dealt = rows.mapInArrow(_sent(model, buckets), sent).repartition(buckets, "bucket").sortWithinPartitions("bucket")
    parts = dealt.mapInArrow(_learned(model), columns.format("scores binary, rare binary,"))
    back = parts.repartition("chunk").sortWithinPartitions("chunk", F.col("ids").isNull())
    return back.mapInArrow(_summed, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double")
