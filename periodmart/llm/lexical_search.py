"""Ranked lexical search: the best documents for each query by weighted term frequency.

Documents are reduced to the terms of the queries. Each task orders those terms from the
most frequent down and puts its documents in a tree, where documents that begin with the
same terms share a path. A node keeps the highest frequency of every term below it and the
shortest length below it; together they bound the score of all documents there. For every
query the tree is searched depth first, best bound first, and a node is left out once its
bound is below the worst result kept. The tasks' results are then ranked together.

All counts cover all documents. Queries are taken in blocks of bounded size, each against
all documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodmart.llm.common import written

#: Bytes of query text taken against all documents at a time.
BLOCK_BYTES = 1 << 20
#: Cells (documents by terms) of one tree.
_CELLS = 8 << 20
#: Documents that are scored together instead of being split further.
_TOGETHER = 48

_SEPARATE = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and all characters beyond ASCII, A-Z lower-cased; null has none."""
    return text.encode("utf-8", "replace").translate(_SEPARATE).split() if text else []


def term_weight(documents: int, containing: int) -> int:
    """How much a rare term counts, in thousandths."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * containing + 1)))


def _part(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A term's share of a score: grows with its frequency, falls with the text's length."""
    return (1_000_000_000 * tf) // (1000 * tf + 20 * length)


def _counted(terms: dict[bytes, int]):
    """A function that turns texts into their number of terms and frequencies of ``terms``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                lengths, found, times = [], [], []
                for text in some["text"].to_pylist():
                    words = terms_of(text)
                    counts = Counter([terms[w] for w in words if w in terms])
                    lengths.append(len(words))
                    found.append(list(counts.keys()))
                    times.append(list(counts.values()))
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                    names=["doc_id", "length", "terms", "times"],
                )

    return read


class DocumentTree:
    """Documents in a tree of shared leading terms; rows of ``times``, most frequent term first."""

    def __init__(self, times: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((~np.packbits(times > 0, axis=1)).T[::-1]) if times.shape[1] else np.arange(len(times))
        self.rows, self.times, self.lengths = order, times[order], lengths[order]
        held = self.times > 0
        self.children: list[list[int]] = []
        spans = []
        stack = [(0, len(order), 0, -1)]
        while stack:
            begin, end, depth, parent = stack.pop()
            node = len(spans)
            spans.append((begin, end))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if end - begin <= _TOGETHER:
                continue
            apart = np.flatnonzero(held[begin, depth:] != held[end - 1, depth:])
            if not len(apart):  # equal in all terms
                continue
            depth += int(apart[0])
            # Below here the paths part: one branch for each next term.
            following = held[begin:end, depth:].argmax(axis=1)
            following[~held[begin:end, depth:].any(axis=1)] = held.shape[1]
            cuts = np.flatnonzero(np.diff(following)) + 1
            edges = [0]
            for a, b in zip(cuts, [*cuts[1:], end - begin]):
                if a - edges[-1] >= _TOGETHER or b - a >= _TOGETHER:  # small branches stay together
                    edges.append(int(a))
            if len(edges) == 1:
                edges.append(int(cuts[len(cuts) // 2]))
            stack += [(begin + a, begin + b, depth, node) for a, b in zip(edges, [*edges[1:], end - begin])]
        self.spans = spans
        self.highest = np.stack([self.times[a:b].max(axis=0) for a, b in spans])
        self.shortest = np.array([self.lengths[a:b].min() for a, b in spans])

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list, limit: int, before: int) -> None:
        """Add to the heap ``best`` (score, minus the place in order) what belongs there.

        ``before`` documents came earlier; of equal scores the earlier document counts more.
        """
        bounds = (_part(self.highest[:, terms].astype(np.int64), self.shortest[:, None]) * weights).sum(axis=1)
        stack = [0]
        while stack:
            node = stack.pop()
            least = best[0][0] if len(best) == limit else 1
            if bounds[node] < least:
                continue
            below = self.children[node]
            if below:
                stack += sorted(below, key=bounds.__getitem__)
                continue
            begin, end = self.spans[node]
            scores = (_part(self.times[begin:end, terms].astype(np.int64), self.lengths[begin:end, None]) * weights).sum(axis=1)
            for i in np.flatnonzero(scores >= least):
                entry = (int(scores[i]), -(before + int(self.rows[begin + i])))
                if len(best) < limit:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def _searched(queries: list[tuple[int, list[int]]], place: np.ndarray, weights: np.ndarray, documents: int, total: int, limit: int):
    """A function that returns the best documents of its rows, which come in order of id.

    ``place`` gives each term's position in the order of frequency, which all else follows.
    """
    asked = [(number, np.array(terms), weights[terms]) for number, terms in queries if terms]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {number: [] for number, _, _ in asked}
        kept, seen, id_type = {}, 0, None
        rows = max(16, _CELLS // max(1, len(weights)))
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for at in range(0, batch.num_rows, rows):
                some = batch.slice(at, rows)
                times = np.zeros((some.num_rows, len(weights)), dtype=np.int32)
                found = some["terms"]
                owner = np.repeat(np.arange(some.num_rows), np.diff(found.offsets.to_numpy()))
                times[owner, place[found.flatten().to_numpy()]] = some["times"].flatten().to_numpy()
                length = 50 + 50 * some["length"].to_numpy() * documents // total
                tree = DocumentTree(times, length)
                for number, terms, weight in asked:
                    tree.search(terms, weight, best[number], limit, seen)
                wanted = {-place for heap in best.values() for _, place in heap}
                kept = {p: i for p, i in kept.items() if p in wanted}
                fresh = sorted(p for p in wanted if p >= seen)
                kept |= dict(zip(fresh, some["doc_id"].take(pa.array([p - seen for p in fresh], pa.int64())).to_pylist()))
                seen += some.num_rows
        found = [(number, kept[-place], score) for number, heap in best.items() for score, place in heap]
        if found:
            numbers, ids, scores = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int32()), pa.array(ids, id_type), pa.array(scores, pa.int64())], names=["number", "doc_id", "score"]
            )

    return search


def ranked_documents(documents: DataFrame, queries: DataFrame, limit: int = 50, doc_id: str = "doc_id", text: str = "text",
                     query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``limit`` best documents of each query row.

    Only scores above 0 count; equal ones go by document id, null last. Repeated rows each
    take a rank. A query that is null or without terms gets no rows; query rows that share
    an id are ranked each by itself.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).alias("item_id"), F.col(query_text).alias("text"))
    id_type = dict(texts.dtypes)["doc_id"]
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    asked = written(asked.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), "queries")
    results = []
    for block in range(blocks):
        items = asked.where(F.col("block") == block).select("item_id", "text").collect()
        own = [sorted(set(terms_of(i["text"]))) for i in items]
        names = {term: n for n, term in enumerate(sorted(set().union(*own)))}
        counted = texts.mapInArrow(_counted(names), f"doc_id {id_type}, length long, terms array<int>, times array<int>")
        counted = written(counted, "term-counts")
        found = counted.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
        containing = np.zeros(len(names), dtype=np.int64)
        for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            containing[term] = count
        order = np.argsort(-containing, kind="stable")
        place = np.argsort(order, kind="stable")
        weights = np.array([term_weight(found[0], int(c)) for c in containing[order]], dtype=np.int64)
        numbered = [(n, [int(place[names[t]]) for t in terms]) for n, terms in enumerate(own)]
        rows = counted.where(F.size("terms") > 0).sortWithinPartitions(F.asc_nulls_last("doc_id"))
        search = _searched(numbered, place, weights, found[0], found[1] or 1, limit)
        hits = rows.mapInArrow(search, f"number int, doc_id {id_type}, score long")
        best = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        hits = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
        ids = queries.sparkSession.createDataFrame([(n, i["item_id"]) for n, i in enumerate(items)], f"number int, item_id {dict(asked.dtypes)['item_id']}")
        results.append(hits.join(F.broadcast(ids), "number").select("item_id", "rank", "doc_id", "score"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
