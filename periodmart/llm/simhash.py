"""SimHash near-duplicates by a self-join of binary tries.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of the text's
word shingles. Fingerprints within ``distance`` bits are linked, and linked documents form
groups.

Two such fingerprints are equal in at least one of ``distance + 1`` bands of bits, so the
distinct fingerprints are dealt out once per band, by the band's value. Those that agree
on a band form a binary trie over the other bits, which is joined with itself: pairs of
nodes are followed down together, their differing bits add up, and a pair is dropped as
soon as they exceed the distance. A task returns its groups as stars, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.llm.common import free_name, keyed_rows, row_marks, with_marks, written
from periodmart.llm.components import components

SEED = 42
BITS = 64
#: Fingerprints that agree on a band and are joined in one task.
TOGETHER = 100_000
#: Node pairs followed down at a time.
_PAIRS = 1 << 20


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included, as an unsigned number.

    Words lie between ASCII white space, A-Z lower-cased. A text of fewer words is one
    shingle; one without words, or null, has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = np.concatenate([[0], ends[:-1]])
    last = ends[min(shingle, len(words)) - 1 :] - 1
    votes, shingles = np.zeros(BITS, dtype=np.int64), len(last)
    for k in range(0, shingles, 1 << 16):  # a block at a time, for very long texts
        part = zip(begins[k : k + (1 << 16)].tolist(), last[k : k + (1 << 16)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in part], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > shingles).tobytes(), "big")


def near_pairs(values: np.ndarray, groups: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints in one group within ``distance`` bits.

    ``values`` are distinct within a group and sorted by group, then value. A trie node is
    a range of them that share their leading bits; ranges are split where the next bit
    turns to 1.
    """
    if not len(values):
        return
    begins = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    ends = np.concatenate([begins[1:], [len(values)]])
    many = ends - begins > 1
    stack = [(BITS - 1, np.stack([begins[many], ends[many], begins[many], ends[many], np.zeros(many.sum(), dtype=np.int64)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a, a_end, b, b_end, differ = pairs
        single = (a_end - a == 1) & (b_end - b == 1) & (a != b)
        if single.any():
            left, right = a[single], b[single]
            near = np.bitwise_count(values[left] ^ values[right]) <= distance
            yield left[near], right[near]
            a, a_end, b, b_end, differ = pairs[:, ~single]
        if bit < 0 or not len(a):
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        cut_a, cut_b = a_end - ones[a_end] + ones[a], b_end - ones[b_end] + ones[b]
        two = a != b  # a node joined with itself has one mixed pair of children, not two
        below = []
        for p, p_end, q, q_end, d, use in (
            (a, cut_a, b, cut_b, differ, differ <= distance),
            (cut_a, a_end, cut_b, b_end, differ, differ <= distance),
            (a, cut_a, cut_b, b_end, differ + 1, differ < distance),
            (cut_a, a_end, b, cut_b, differ + 1, (differ < distance) & two),
        ):
            use = use & (p < p_end) & (q < q_end) & ~((p == q) & (p_end - p == 1))
            below.append(np.stack([x[use] for x in (p, p_end, q, q_end, d)]))
        below = np.concatenate(below, axis=1)
        if below.shape[1]:
            stack.append((bit - 1, below))


def _stars(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` nodes the smallest one its pairs lead to."""
    root = np.arange(size)
    for a, b in pairs:
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document row.

    ``component_id`` is the smallest id reachable over links of at most ``distance``
    bits, the document's own included. Repeated rows share one; rows without an id get
    their group's smallest id, or null if nobody in it has one.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["_text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["_doc"], "print": prints.view(np.int64)})

    rows = documents.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text"))
    prints = written(rows.mapInPandas(read, f"doc_id {dict(rows.dtypes)['_doc']}, print long"), "fingerprints")
    owners = written(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")

    # Bands of bits: two fingerprints within the distance agree on one of them at least.
    cuts = np.linspace(0, BITS, distance + 2).astype(int)
    bands = F.array(*[
        F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("print", int(a)).bitwiseAND(F.lit((1 << int(b - a)) - 1)).alias("value"))
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
    ])
    banded = owners.select("print", F.explode(bands).alias("_b")).select("print", "_b.band", "_b.value")
    # A value that very many fingerprints share is cut into shares; every two shares meet in a task.
    large = banded.groupBy("band", "value").count().where(F.col("count") > TOGETHER).select(
        "band", "value", F.ceil(F.col("count") / TOGETHER * 2).cast("int").alias("shares")
    )
    large = written(large, "large-bands")
    if large.isEmpty():
        dealt = banded.withColumn("part", F.lit(0))
    else:
        own = F.pmod(F.xxhash64("print"), F.col("shares")).cast("int")
        meets = F.transform(F.sequence(F.lit(0), F.col("shares") - 1), lambda j: F.least(j, own) * F.col("shares") + F.greatest(j, own))
        dealt = banded.join(large, ["band", "value"], "left").select(
            "print", "band", "value", F.explode(F.when(F.col("shares").isNull(), F.array(F.lit(0))).otherwise(meets)).alias("part")
        )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if not held:
            return
        rows = pd.concat(held)
        values = rows["print"].to_numpy().view(np.uint64)
        key = rows[["band", "value", "part"]].to_numpy()
        order = np.lexsort([values, key[:, 2], key[:, 1], key[:, 0]])
        values, key = values[order], key[order]
        groups = np.concatenate([[0], np.cumsum((key[1:] != key[:-1]).any(axis=1))])
        root = _stars(len(values), near_pairs(values, groups, distance))
        linked = root != np.arange(len(root))
        yield pd.DataFrame({"a": values[linked].view(np.int64), "b": values[root[linked]].view(np.int64)})

    links = dealt.repartition("band", "value", "part").mapInPandas(link, "a long, b long")
    groups = components(links)
    members = owners.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    smallest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    members = members.select("print", "root").join(smallest, "root").select(F.col("print").alias("_print"), "component_id")
    return prints.join(members, F.col("print") == F.col("_print")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3, doc_id: str = "doc_id") -> DataFrame:
    """Keep one row of each group, that with the smallest id, with all its columns.

    Rows are told apart by a key of their own: repeated rows and rows without an id are
    reduced like others, and different texts that share an id are judged each by itself.
    """
    rows, key = keyed_rows(documents, "keyed-documents")
    groups = near_duplicates(rows, shingle, distance, key).select(F.col("doc_id").alias("_member"), "component_id")
    ids = rows.select(F.col(key).alias("_key"), F.col(doc_id).alias("_id"))
    first = F.min(F.struct(F.col("_id").isNull(), "_id", "_key"))["_key"]
    kept = groups.join(ids, F.col("_member") == F.col("_key")).groupBy("component_id").agg(first.alias("kept"))
    chosen = free_name(rows, "_kept")
    return with_marks(rows, key, row_marks(kept, "kept"), chosen).where(F.col(chosen)).select(*documents.columns)
