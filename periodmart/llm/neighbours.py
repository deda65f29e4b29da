"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (sign flips and Hadamard transforms, three times) turns a unit
vector, and its hash is the signed axis that it then lies nearest to. Every table has a
rotation of its own. A query looks into the buckets of its nearest axes in each table, and
what it finds there is ranked exactly.

How many axes a query needs depends on how close neighbours are in the data. So a sample of
queries is searched exactly first, and the number is the least that finds the wanted share
of their neighbours.

Buckets are cut into blocks by their size, so that no task holds more than
``BLOCK_ROWS`` vectors, and a task returns only each query's best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodmart.llm.common import written

TABLES = 8
RECALL = 0.95
SAMPLE_QUERIES = 200
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 2_000


def pseudo_rotation(vectors: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform, in n log n steps."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        out *= flip
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def nearest_axes(vectors: np.ndarray, table: int, probes: int | None) -> np.ndarray:
    """The ``probes`` nearest signed axes of each rotated vector (None: all), nearest first."""
    turned = pseudo_rotation(vectors, table)
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products in double precision, summed in the order of the components, so
    that equal vectors get equal scores in every task."""
    out = np.zeros((len(queries), len(vectors)))
    for a, b in zip(queries.T.astype(np.float64), vectors.T.astype(np.float64)):
        out += a[:, None] * b[None, :]
    return out


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best among ``rows``, itself left out; ties go to smaller ids."""
    if rows.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    scores = inner_products(np.stack(queries["vector"]), np.stack(rows["vector"]))
    scores[own[:, None] == ids[None, :]] = -np.inf
    keep = min(k, len(ids))
    least = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep]
    query, found = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
    out = pd.DataFrame({"query_id": own[query], "vec_id": ids[found], "score": scores[query, found]})
    out = out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return out[out.groupby("query_id").cumcount() < k]


def _probes_needed(pairs: pd.DataFrame, tables: int, recall: float) -> int:
    """The least number of axes to probe in each table that finds the share ``recall`` of
    ``pairs`` of a query and its neighbour."""
    first = []
    for _, part in pairs.groupby(pairs["query"].map(len)):
        queries, found = np.stack(part["query"]), np.stack(part["found"])
        places = [np.argmax(nearest_axes(queries, table, None) == nearest_axes(found, table, 1), axis=1) for table in range(tables)]
        first.append(np.min(places, axis=0))
    places = np.sort(np.concatenate(first))
    return int(places[max(0, int(np.ceil(recall * len(places))) - 1)]) + 1


def _blocks(sizes: dict[int, int], most: int) -> dict[int, int]:
    """In how many blocks each bucket is cut; those that need one block are left out."""
    return {bucket: -(-n // most) for bucket, n in sizes.items() if n > most}


def _dealt(buckets: Callable, own: dict[int, int], others: dict[int, int], as_query: bool) -> Callable:
    """Deal vectors to the blocks of their buckets: each vector is in one block of its own
    side and meets all blocks of the other side."""
    def go(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bucket, part in buckets(batch):
                mine = part["vec_id"].to_numpy() * 2654435761 // 65536 % own.get(bucket, 1)
                for other in range(others.get(bucket, 1)):
                    block, chunk = (other, mine) if as_query else (mine, other)
                    yield pd.DataFrame({"bucket": bucket, "block": block, "chunk": chunk,
                                        "vec_id": part["vec_id"], "vector": part["vector"]})
    return go


def _search(rows: DataFrame, queries: DataFrame, k: int, row_buckets: Callable, query_buckets: Callable) -> DataFrame:
    """Each query's ``k`` best among the rows it shares a bucket with."""
    def sizes(df: DataFrame, buckets: Callable) -> dict[int, int]:
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [(bucket, len(part)) for bucket, part in buckets(batch)]
                yield pd.DataFrame(found, columns=["bucket", "n"])
        return dict(df.mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect())

    blocks = _blocks(sizes(rows, row_buckets), BLOCK_ROWS)
    chunks = _blocks(sizes(queries, query_buckets), BLOCK_QUERIES)
    schema = f"bucket int, block int, chunk int, vec_id long, vector {dict(rows.dtypes)['vector']}"
    key = ["bucket", "block", "chunk"]
    left = queries.mapInPandas(_dealt(query_buckets, chunks, blocks, True), schema).groupBy(key)
    right = rows.mapInPandas(_dealt(row_buckets, blocks, chunks, False), schema).groupBy(key)

    def best(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return _best(queries, rows, k)

    found = left.cogroup(right).applyInPandas(best, "query_id long, vec_id long, score double")
    # The same neighbour from two buckets has one score, so it takes one rank.
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).distinct()


def nearest(embeddings: DataFrame, every: int = 20, k: int = 20, tables: int = TABLES, recall: float = RECALL,
            sample: int = SAMPLE_QUERIES, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest by inner product: ``query_id, rank, vec_id, score``.

    Queries are the vectors whose id ``every`` divides. Null and zero vectors, vectors
    with null or non-finite components, and rows without an id take no part; a repeated
    id is one vector; vectors of unlike dimension don't meet. ``recall`` is the share of
    neighbours to find, as measured on ``sample`` queries, chosen by a hash of their id. Queries whose buckets hold
    fewer than ``k`` others are compared with all vectors, in blocks.
    """
    ok = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(F.col(vector), lambda x: x != 0)
    rows = embeddings.where(F.col(vec_id).isNotNull() & ok & some).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector")
    )
    rows = written(rows.dropDuplicates(["vec_id"]), "vectors")
    queries = rows.where(F.col("vec_id") % every == 0)
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    total, shortest, longest = rows.agg(F.count("*"), F.min(square), F.max(square)).first()
    unlike = total > 0 and shortest < 0.999 * longest

    def levelled(vectors: pd.Series, as_query: bool) -> np.ndarray:
        """If lengths differ, vectors get a component that makes them as long as the longest
        and that queries lack, so inner products stay as they are."""
        x = np.stack(vectors).astype(np.float64)
        if unlike:
            rest = np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))
            x = np.column_stack([x, np.zeros(len(x)) if as_query else rest])
        return x

    def hashed(count: int, as_query: bool) -> Callable:
        def buckets(batch: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
            for size, part in batch.groupby(batch["vector"].map(len)):
                x = levelled(part["vector"], as_query)
                for table in range(tables):
                    axes = nearest_axes(x, table, count)
                    for axis in np.unique(axes):
                        yield int(axis * tables + table + size * 100_003), part[(axes == axis).any(axis=1)]
        return buckets

    def by_size(batch: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
        yield from batch.groupby(batch["vector"].map(len))

    chosen = written(queries.orderBy(F.xxhash64("vec_id")).limit(sample), "sampled-queries")
    exact = _search(rows, chosen, k, by_size, by_size).select("query_id", "vec_id")
    pairs = exact.join(rows.withColumnRenamed("vector", "found"), "vec_id").join(
        chosen.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id").toPandas()
    for size, part in pairs.groupby(pairs["query"].map(len)):
        for side in "query", "found":
            pairs.loc[part.index, side] = pd.Series(list(levelled(part[side], side == "query")), index=part.index)
    probes = _probes_needed(pairs, tables, recall) if len(pairs) else 1

    found = written(_search(rows, queries, k, hashed(1, False), hashed(probes, True)), "neighbours")
    full = found.where(F.col("rank") == min(k, total - 1)).select(F.col("query_id").alias("vec_id"))
    few = written(queries.join(full, "vec_id", "left_anti"), "queries-with-few-neighbours")
    if total > 1 and not few.isEmpty():
        rest = _search(rows, few, k, by_size, by_size)
        found = found.join(few.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(rest)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
