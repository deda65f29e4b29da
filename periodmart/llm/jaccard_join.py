"""Groups of documents whose sets of word n-grams overlap, by adaptive prefixes.

Two documents link when their Jaccard similarity reaches a threshold. A set that can have
a partner shares at least ``needed`` n-grams with it, so of any common order of n-grams the
first ``size - needed + m`` of both sets share at least ``m``. The join looks for partners
only among such prefixes, rare n-grams first. Where a document's prefix runs through long
lists of documents, it is lengthened, and partners must then share more of it before their
whole sets are compared.

1. A first pass over a quarter of the n-grams, the lowest by hash, finds the documents that
   can have a partner. Of their n-grams a second pass keeps those in more than one document.
   Each set is then moved as a whole, not once per partner.
2. Documents whose shortest prefixes meet form a neighbourhood, by one link per n-gram.
3. Each neighbourhood is joined in one task; a large one is cut into slices, which share a
   few documents. What these leave outside the main group meets every slice again.

Only links that connect groups are kept, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodmart.llm.common import row_marks, with_marks, written
from periodmart.llm.components import components

#: N-grams that are counted together in one task.
BUCKET = 2 << 20
#: Bits of the filter that leads the second pass to the documents found by the first. However
#: many there are, it stays this large; a full filter lets more documents through.
_FILTER_BITS = 1 << 26
#: N-grams gathered from documents before they are sent on.
_CHUNK = 2 << 20
#: N-grams in more documents than this are all equally common.
_COMMON = 100_000
#: N-grams joined in one task, and documents that all slices of a neighbourhood share.
TOGETHER = 1 << 17
_SHARED = 16

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


class _WordHashes(dict):
    """64-bit hashes of words, kept for the next text."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def ngram_set(text: str | None, size: int = 4, hashes: dict | None = None) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams.

    Words lie between ASCII white space, A-Z lower-cased. A text of fewer words is one
    n-gram; null and texts without words give an empty set.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.zeros(0, dtype=np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), len(words))], dtype=np.uint64)
    hashes = _WordHashes() if hashes is None else hashes
    each = np.fromiter((hashes[w] for w in words), dtype=np.uint64, count=len(words))
    grams = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        grams = (grams ^ (grams >> np.uint64(29))) * _ODD[0] + each[i : i + len(grams)] * _ODD[1 + i % 3]
    return np.unique(grams ^ (grams >> np.uint64(32)))


def _needed(size, percent: int):
    """The fewest n-grams a set of ``size`` shares with any partner."""
    return -(-percent * size // 100)


def _rows(count: int, schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A record batch with the given columns and nulls in all others."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type) for f in schema], schema=schema
    )


_PACKED = {"bucket": pa.int64(), "doc": pa.int64(), "rows": pa.binary(), "low": pa.binary(), "high": pa.binary(),
           "digest": pa.binary(), "size": pa.int64()}
_GRAMS = {"doc": pa.int64(), "gram": pa.int64(), "shared": pa.int64(), "digest": pa.binary(), "size": pa.int64()}


def _more(size):
    """How many n-grams beyond the shortest prefix the first pass reads."""
    return np.maximum(1, size // 10)


def _gathered(buckets: int, size: int, percent: int, wanted: Broadcast | None = None):
    """A function that turns texts into one row per document and packed n-grams per bucket.

    Without ``wanted``, the n-grams of each set's prefix by hash; else all n-grams of the
    sets that this filter holds.
    """

    def sent(grams: np.ndarray, digest: bytes) -> np.ndarray:
        if wanted is None:
            return grams[: len(grams) - _needed(len(grams), percent) + _more(len(grams))]
        bit = int.from_bytes(digest[:8], "big") % _FILTER_BITS
        return grams if wanted.value[bit >> 6] >> np.uint64(bit & 63) & np.uint64(1) else grams[:0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, hashes, schema = TaskContext.get().partitionId() << 38, _WordHashes(), None
        seen: dict[bytes, int] = {}
        docs, sets, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal base, held
            ids, at, digests, sizes = zip(*docs)
            doc = base + np.array(at)
            yield _rows(len(doc), schema, bucket=doc % buckets, doc=doc, doc_id=ids, digest=digests, size=sizes)
            if held:
                grams = np.concatenate(sets)
                row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                # Bits 16 to 47 choose the bucket, which then stands for those not sent, from bit 47 down.
                bucket = ((grams >> np.uint64(16) & np.uint64(0xFFFFFFFF)) * np.uint64(buckets)) >> np.uint64(32)
                order = np.argsort(bucket, kind="stable")
                grams, row = grams[order], row[order]
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                found = np.flatnonzero(np.diff(cuts))
                for b in found:
                    part = slice(cuts[b], cuts[b + 1])
                    yield _rows(1, schema, bucket=[b], doc=[base], rows=[np.diff(row[part], prepend=0).astype("<u2").tobytes()],
                                low=[grams[part].astype("<u4").tobytes()],
                                high=[(grams[part] >> np.uint64(48)).astype("<u2").tobytes()])
            base += 1 << 16
            held = 0
            docs.clear(), sets.clear(), seen.clear()

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            schema = schema or pa.schema({**_PACKED, "doc_id": id_type})
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"].to_pylist()):
                    grams = ngram_set(text, size, hashes)
                    digest = xxhash.xxh3_128_digest(grams.tobytes())
                    place = seen.setdefault(digest, len(sets))
                    if place == len(sets):  # equal sets of a chunk are sent once
                        sets.append(sent(grams, digest))
                        held += len(sets[-1])
                    docs.append((doc_id, place, digest, len(grams)))
                    if held >= _CHUNK or len(sets) == 1 << 16 or len(docs) == 1 << 18:
                        yield from flush()
        if docs:
            yield from flush()

    return read


def _repeated(grams: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries whose n-gram occurs more than once, with its number of documents."""
    order = np.argsort(grams, kind="stable")
    grams, docs = grams[order], docs[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts = np.diff(np.append(first, len(grams)))
    counts = np.repeat(counts, counts)
    many = counts > 1
    return grams[many], docs[many], counts[many]


def _without_single(counts: bool):
    """A function that returns, of rows sorted by bucket, the documents and every n-gram in more
    than one of them, or only how many such n-grams each document has.

    An n-gram's leading bits tell how common it is, so rare ones come first in order. What is
    held stays small also for an n-gram of very many documents: beyond ``_COMMON`` its entries
    leave at once.
    """
    none = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def out(schema: pa.Schema, bucket: int, gram: np.ndarray, doc: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        if counts:
            doc, shared = np.unique(doc, return_counts=True)
            return _rows(len(doc), schema, doc=doc, shared=shared)
        gram = gram + np.uint64(bucket * int(_ODD[0]) % (1 << 64))  # apart from those of other buckets
        gram = (np.frexp(docs)[1].astype(np.uint64) << np.uint64(58)) | (gram >> np.uint64(6))
        return _rows(len(gram), schema, doc=doc, gram=gram.view(np.int64))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held, grams, docs, common, schema = None, 0, [], [], none[0], None

        def settle(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal common, held
            gram, doc = np.concatenate([none[0], *grams]), np.concatenate([none[1], *docs])
            grams.clear(), docs.clear()
            found, owner, count = _repeated(gram, doc)
            common = np.concatenate([common, np.unique(found[count >= _COMMON])])
            known = np.isin(gram, common)
            yield out(schema, bucket, gram[known], doc[known], np.full(known.sum(), _COMMON))
            if last:
                rare = ~np.isin(found, common)
                yield out(schema, bucket, found[rare], owner[rare], count[rare])
            else:
                grams.append(gram[~known]), docs.append(doc[~known])
            held = 0

        for batch in batches:
            schema = schema or pa.schema({**_GRAMS, "doc_id": batch.schema.field("doc_id").type})
            packed, people = batch.filter(batch["size"].is_null()), batch.filter(batch["size"].is_valid())
            if people.num_rows:
                yield _rows(people.num_rows, schema, **{c: people[c] for c in ("doc", "doc_id", "digest", "size")})
            for row in packed.select(["bucket", "doc", "rows", "low", "high"]).to_pylist():
                if row["bucket"] != bucket:
                    if bucket is not None:
                        yield from settle(True)
                    bucket, common = row["bucket"], none[0]
                high = np.frombuffer(row["high"], "<u2").astype(np.uint64) << np.uint64(32)
                grams.append(np.frombuffer(row["low"], "<u4").astype(np.uint64) | high)
                docs.append(row["doc"] + np.cumsum(np.frombuffer(row["rows"], "<u2"), dtype=np.int64))
                held += len(high)
                if held > 4 * _CHUNK:
                    yield from settle(False)
        if bucket is not None:
            yield from settle(True)

    return keep


def linked(sets: list[np.ndarray], sizes: np.ndarray, percent: int, probes: np.ndarray | None = None,
           groups: np.ndarray | None = None) -> np.ndarray:
    """For each set, one that it is linked with directly or through others, or itself.

    ``sizes`` are the sets' whole sizes; n-grams of no other set may be missing from
    ``sets``. With ``probes`` only their links are sought; sets of one of ``groups`` are
    known to be linked.
    """
    count = len(sets)
    root = np.arange(count)
    if groups is not None:
        _, first, inverse = np.unique(groups, return_index=True, return_inverse=True)
        root = first[inverse]
    lengths = np.array([len(s) for s in sets])
    if count < 2 or not lengths.sum():
        return root
    _, grams, docs = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(count), lengths)
    order = np.lexsort([grams, docs[grams], owner])
    grams = grams[order]
    begins = np.concatenate([[0], np.cumsum(lengths)])
    needed = _needed(sizes, percent)

    # The prefix of each set: as many n-grams more as make listing and comparing cheapest.
    cost = np.concatenate([[0], np.cumsum(docs[grams] - 1)])
    shared, best = np.ones(count, dtype=np.int64), np.full(count, np.inf)
    more = 1
    while more <= needed.max():
        length = lengths - needed + more
        usable = (length > 0) & (more <= needed)
        listed = cost[begins[:-1] + np.where(usable, length, 0)] - cost[begins[:-1]]
        total = np.where(usable, listed + sizes * (listed // more), np.inf)
        better = total < best
        shared[better], best[better] = more, total[better]
        more *= 2
    prefix = np.where(best < np.inf, lengths - needed + shared, 0)

    place = np.arange(len(grams)) - np.repeat(begins[:-1], lengths) < np.repeat(prefix, lengths)
    listed, members = grams[place], owner[place]
    order = np.argsort(listed, kind="stable")
    members = members[order]
    lists = np.searchsorted(listed[order], np.arange(len(docs) + 1))
    marks = np.zeros(len(docs), dtype=bool)

    def top(a: int) -> int:
        while root[a] != a:
            root[a] = root[root[a]]
            a = root[a]
        return a

    for a in range(count) if probes is None else np.flatnonzero(probes):
        mine = grams[begins[a] : begins[a] + prefix[a]]
        if not len(mine):
            continue
        near, times = np.unique(np.concatenate([members[lists[g] : lists[g + 1]] for g in mine]), return_counts=True)
        fits = (times >= np.minimum(shared[a], shared[near])) & (near != a)
        fits &= (100 * sizes[near] >= percent * sizes[a]) & (100 * sizes[a] >= percent * sizes[near])
        if probes is None:
            fits &= near < a
        near = near[fits][np.argsort(-times[fits], kind="stable")]
        marks[grams[begins[a] : begins[a + 1]]] = True
        block = 4
        while len(near):
            near = near[np.array([top(b) for b in near]) != top(a)]  # those of its group need no check
            now, near = near[:block], near[block:]
            block *= 2
            for b in now:
                both = int(marks[grams[begins[b] : begins[b + 1]]].sum())
                if 100 * both >= percent * (sizes[a] + sizes[b] - both):
                    x, y = top(a), top(b)
                    root[max(x, y)] = min(x, y)
        marks[grams[begins[a] : begins[a + 1]]] = False
    return np.array([top(a) for a in range(count)])


def _join_parts(percent: int):
    """Links within each part, of rows sorted by it."""

    def links(part: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(part).drop_duplicates("doc")
        docs = rows["doc"].to_numpy()
        probes = None if rows["probe"].all() else rows["probe"].to_numpy()
        root = linked([np.asarray(g) for g in rows["grams"]], rows["size"].to_numpy(), percent, probes, rows["group"].to_numpy())
        apart = root != np.arange(len(root))
        return pd.DataFrame({"a": docs[apart], "b": docs[root[apart]]})

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held = None, []
        for batch in batches:
            for part, rows in batch.groupby(["area", "part"], sort=False):
                if part != key and held:
                    yield links(held)
                    held = []
                key = part
                held.append(rows)
        if held:
            yield links(held)

    return join


def _joined(rows: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links found among the rows of each ``area`` and ``part``; probes first."""
    rows = rows.select("area", "part", "doc", "size", "grams", "group", "probe")
    dealt = rows.repartition("area", "part").sortWithinPartitions("area", "part", F.col("probe").desc())
    return dealt.mapInPandas(_join_parts(percent), "a long, b long")


def _parts(weight: Column) -> Column:
    return F.ceil(weight / TOGETHER).cast("int")


def similar_documents(documents: DataFrame, ngram: int = 4, percent: int = 85, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document row.

    Documents link when their sets of ``ngram`` words have a Jaccard similarity of at least
    ``percent`` hundredths. ``component_id`` is the smallest id reachable over links, the
    document's own included. Documents without words (null, empty) have size 0 and link
    with nothing. Repeated rows share a group; a row without an id gets its group's
    smallest id, or null if nobody in it has one. N-grams are compared by hashes of at least
    48 bits.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = dict(rows.dtypes)["doc_id"]
    packed = f"bucket long, doc long, rows binary, low binary, high binary, digest binary, size long, doc_id {id_type}"

    def shared_grams(count: int, counts: bool, wanted: Broadcast | None = None) -> DataFrame:
        buckets = max(1, -(-count // BUCKET))
        dealt = rows.mapInArrow(_gathered(buckets, ngram, percent, wanted), packed).repartition(buckets, "bucket")
        return dealt.sortWithinPartitions("bucket").mapInArrow(
            _without_single(counts), f"doc long, gram long, shared long, digest binary, size long, doc_id {id_type}"
        )

    # Sets that share enough of their prefix by hash with others, as bits of a filter.
    length = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    needed = F.ceil(F.col("size") * percent / 100)
    first = shared_grams(length // 20, True).groupBy("doc").agg(
        F.max("digest").alias("digest"), F.max("size").alias("size"), F.sum("shared").alias("shared")
    ).where(F.col("shared") >= F.greatest(F.lit(1), F.floor(needed / 10)))
    bit = F.pmod(F.conv(F.hex(F.substring("digest", 1, 8)), 16, 10).cast("decimal(20,0)"), F.lit(_FILTER_BITS)).cast("long")
    found = written(first.select("size", bit.alias("bit")), "partnered-sets")
    words = found.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas()
    wanted = np.zeros(_FILTER_BITS >> 6, dtype=np.uint64)
    wanted[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    wanted = rows.sparkSession.sparkContext.broadcast(wanted)

    # One row per set and chunk of documents, with n-grams if enough of them are shared.
    enough = F.count("gram") >= F.greatest(F.ceil(F.max("size") * percent / 100), F.lit(1))
    sets = written(shared_grams(found.agg(F.sum("size")).first()[0] or 0, False, wanted).groupBy("doc").agg(
        F.max("digest").alias("digest"), F.max("size").alias("size"),
        F.collect_list(F.when(F.col("size").isNotNull(), F.struct("doc_id"))).alias("members"),
        F.when(enough, F.sort_array(F.collect_list("gram"))).alias("grams"),
    ), "ngram-sets")
    first = written(sets.where("size > 0").groupBy("digest").agg(F.min("doc").alias("first")), "distinct-sets")

    # Neighbourhoods: sets that meet in the shortest prefix of both.
    least = needed.cast("int")
    kept = sets.where("grams is not null").select("doc", "size", "grams")
    prefix = kept.select("doc", F.size("grams").alias("weight"), F.slice("grams", 1, F.size("grams") - least + 1).alias("grams"))
    prefix = written(prefix.join(first.select(F.col("first").alias("doc")), "doc", "left_semi"), "prefixes")
    entries = prefix.select("doc", F.explode("grams").alias("gram"))
    heads = entries.groupBy("gram").agg(F.min("doc").alias("b"), F.count("*").alias("docs")).where("docs > 1")
    areas = components(entries.join(heads, "gram").select(F.col("doc").alias("a"), "b")).select(F.col("node").alias("doc"), F.col("root").alias("area"))
    areas = written(areas.join(prefix.select("doc", "weight"), "doc"), "neighbourhoods")
    weights = areas.groupBy("area").agg(_parts(F.sum("weight")).alias("parts"))
    areas = written(areas.join(weights, "area").select("doc", "area", "parts"), "neighbourhoods")
    # Only n-grams of sets in a neighbourhood move from here on.
    kept = with_marks(kept, "doc", row_marks(areas, "doc"), "near").where("near").drop("near")
    near = kept.join(areas, "doc").withColumn("group", F.col("doc"))

    own = F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")
    dealt = near.withColumn("part", own)
    large = areas.where("parts > 1")
    several = not large.isEmpty()
    if several:
        turn = F.pmod(F.xxhash64("doc", F.lit(1)), F.lit(_SHARED))
        shared = large.groupBy("area", turn).agg(F.min("doc").alias("doc"), F.max("parts").alias("parts"))
        places = F.concat(F.array(own), F.when(F.col("_all"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array()))
        marked = written(areas.join(shared.select("doc", F.lit(True).alias("_all")), "doc", "left"), "places")
        dealt = kept.join(marked, "doc").withColumn("group", F.col("doc")).withColumn("part", F.explode(F.array_distinct(places)))
    links = written(_joined(dealt.withColumn("probe", F.lit(True)), percent), "links")
    groups = components(links)
    if several:
        # What lies outside a neighbourhood's main group meets all its slices.
        now = large.join(groups.withColumnRenamed("node", "doc"), "doc", "left").join(prefix.select("doc", "weight"), "doc")
        now = written(now.withColumn("group", F.coalesce("root", "doc")).drop("root"), "sliced")
        sizes = now.groupBy("area", "group").agg(F.count("*").alias("docs"), F.sum("weight").alias("weight"))
        main = sizes.groupBy("area").agg(F.max_by("group", F.struct("docs", "group")).alias("main"), F.sum("weight").alias("weight"),
                                         F.max_by("weight", F.struct("docs", "group")).alias("inside"))
        main = main.select("area", "main", _parts(F.col("weight") - F.col("inside")).alias("outer")).where("outer > 0")
        both = now.join(main, "area")
        outside = both.where("group != main").withColumn("i", F.pmod(F.xxhash64("doc", F.lit(2)), F.col("outer")).cast("int"))
        every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        probes = outside.withColumn("j", every).withColumn("probe", F.lit(True))
        others = both.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("outer") - 1))).withColumn("j", own).withColumn("probe", F.lit(False))
        again = probes.unionByName(others).select("doc", "area", "group", "probe", (F.col("i") * F.col("parts") + F.col("j")).alias("part"))
        links = links.unionByName(_joined(kept.join(again, "doc"), percent))
        groups = components(links)

    named = first.join(groups.select(F.col("node").alias("first"), "root"), "first", "left").select("digest", F.coalesce("root", "first").alias("root"))
    people = sets.select("digest", "size", F.explode("members").alias("m")).select("digest", "size", "m.doc_id")
    smallest = people.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("low")).join(named, "digest")
    lowest = smallest.groupBy("root").agg(F.min("low").alias("low"))
    named = smallest.select("digest", "root").join(lowest, "root").select("digest", "low")
    return people.join(named, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("low")).otherwise(F.col("doc_id")).alias("component_id")
    )
