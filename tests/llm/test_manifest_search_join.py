"""Similar documents, dataset manifests and ranked search against plain computations.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from periodmart.llm import jaccard_join, lexical_search, manifest

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Columns whose names clash with the operators' own.
DOCS = "doc_id long, text string, rank string, digest string, size string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "r", "d", "s") for i, t in rows], DOCS)


def prose(rng, words):
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(60)}" for _ in range(words))


def edited(rng, text, words):
    parts = text.split()
    for _ in range(words):
        parts[rng.randrange(len(parts))] = f"new{rng.randrange(10**6)}"
    return " ".join(parts)


def overlapping_texts(rng):
    """Near copies on both sides of the threshold, chains of them, a passage that most
    texts share, and odd rows."""
    texts = []
    for length in (6, 7, 12, 40, 200):
        first = prose(rng, length)
        texts += [first, first.upper(), first + " end", edited(rng, first, 1), edited(rng, first, 2)]
    hub = prose(rng, 150)
    texts += [edited(rng, hub, rng.randint(0, 4)) for _ in range(60)]
    passage = prose(rng, 30)
    texts += [prose(rng, n) + " " + passage for n in (3, 4, 5, 6, 50, 90)]
    chain = texts[-1]
    for _ in range(6):
        chain = edited(rng, chain, 1)
        texts.append(chain)
    return texts + ["", None, " \t\n", "one", "ONE", "one two three", "one two three four", "\x85 É é", "é é", hub]


def brute_groups(rows):
    sets = {}
    for n, (_, text) in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[n] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {n: {n} for n in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[b]:
                    group[member] = group[a]
    lowest = {n: min((rows[m][0] for m in group[n] if rows[m][0] is not None), default=None) for n in sets}
    return collections.Counter((rows[n][0], len(sets[n]), lowest[n]) for n in sets)


@pytest.mark.parametrize("together", [jaccard_join.TOGETHER, 700])
def test_similar_documents_equal_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(jaccard_join, "TOGETHER", together)  # the second cuts neighbourhoods into slices
    rng = random.Random(5)
    texts = overlapping_texts(rng)
    rng.shuffle(texts)
    rows = list(enumerate(texts, 2**60)) + [(None, texts[3]), (None, None), (2**60 + 3, texts[3]), (7, texts[5])]
    found = jaccard_join.similar_documents(documents(spark, rows)).collect()
    assert collections.Counter(tuple(r) for r in found) == brute_groups(rows)


def test_lengthened_prefixes_lose_no_link():
    """The in-memory join with long lists of one n-gram, where prefixes are lengthened."""
    rng = random.Random(8)
    sets = [jaccard_join.ngram_set(prose(rng, 5) + " " + " ".join(f"w{i}" for i in range(rng.randint(10, 40)))) for _ in range(300)]
    sizes = np.array([len(s) for s in sets])
    root = jaccard_join.linked([s.view(np.int64) for s in sets], sizes, 85)
    plain = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 85 * (sizes[a] + sizes[b] - both) and plain[a] != plain[b]:
                low, high = sorted((plain[a], plain[b]))
                plain = [low if p == high else p for p in plain]
    assert root.tolist() == plain


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(digests):
    """The top digest and, for each leaf, what lies left and right of it level by level."""
    beside, own = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        up, owners = [], []
        for k in range(0, len(digests), 8):
            run = digests[k : k + 8]
            for j in range(len(run)):
                for leaf in own[k + j]:
                    beside[leaf].append(("".join(run[:j]), "".join(run[j + 1 :])))
            up.append(sha(*run))
            owners.append(sum(own[k : k + 8], []))
        digests, own = up, owners
    return digests[0], beside


@pytest.mark.parametrize("sizes", [{"en": 73, None: 9, "de": 1, "": 8}, {"en": 65}, {"en": 1}, {c: 1 for c in "abcdefghij"}])
def test_manifest_equals_plain_tree(spark, sizes):
    rows = [(lang, i % 40 if i != 5 else None, sha(str(lang), str(i % 50))) for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").withColumn("path", F.lit("other")).repartition(5)
    built = manifest.build_manifest(table.drop("path"), "lang", "doc_id")
    proofs = manifest.prove(built).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("path")))
    wrong = manifest.folded_root(F.sha2(F.col("leaf"), 256), F.col("path"))
    found = proofs.withColumn("wrong", wrong).withColumn("proof", manifest.proof_digest(F.col("path"))).collect()

    groups = {}
    for lang in sorted(sizes, key=lambda v: (v is not None, v or "")):
        own = sorted((r for r in rows if r[0] == lang), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        groups[lang] = own, *brute_tree([r[2] for r in own])
    root, tops = brute_tree([g[1] for g in groups.values()])
    assert built.root == root
    expected = collections.Counter()
    for top, (lang, (own, subroot, beside)) in zip(tops, groups.items()):
        for row, path in zip(own, beside):
            expected[(*row, subroot, sha(*[left + right for left, right in path + top]))] += 1
    assert collections.Counter((r["lang"], r["doc_id"], r["leaf"], r["subroot"], r["proof"]) for r in found) == expected
    assert all(r["folded"] == root != r["wrong"] for r in found)


def test_row_digest_keeps_nulls_and_fields_apart(spark):
    rows = [("a", None), (None, "a"), ("a", "-"), ("a", ""), ("é", None), ("1:a", None)]
    table = spark.createDataFrame(rows, "x string, y string").select("x", "y", manifest.row_digest([F.col("x"), F.col("y")]).alias("d"))
    found = {(r["x"], r["y"]): r["d"] for r in table.collect()}
    assert len(set(found.values())) == len(rows)
    assert found["é", None] == sha("2:é-") and found["a", ""] == sha("1:a0:")


def brute_search(rows, queries, limit):
    counts = [(i, collections.Counter(TERMS.findall((t or "").translate(LOWER)))) for i, t in rows]
    counts = [(i, c) for i, c in counts if c]
    total = sum(sum(c.values()) for _, c in counts)
    found = []
    for item, text in queries:
        scores = []
        for doc, c in counts:
            length = 50 + 50 * sum(c.values()) * len(counts) // total
            score = 0
            for term in set(TERMS.findall((text or "").translate(LOWER))):
                holding = sum(term in other for _, other in counts)
                weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding + 1)))
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * length))
            scores.append((-score, doc is None, doc or 0, doc))
        best = [s for s in sorted(scores, key=lambda s: s[:3]) if s[0] < 0][:limit]
        found += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(best, 1)]
    return collections.Counter(found)


@pytest.mark.parametrize("cells,block", [(lexical_search._CELLS, lexical_search.BLOCK_BYTES), (1, 60)])
def test_search_equals_brute_force(spark, monkeypatch, cells, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)  # the second takes queries in several blocks
    rng = random.Random(3)
    rows = [(2**60 + i, prose(rng, rng.randint(1, 80))) for i in range(400)]
    rows += [(i, rows[0][1]) for i in (None, 3, 4, 4, None)] + [(9, None), (10, ""), (11, "?! --"), (12, "É é a1 A1 " * 5000)]
    queries = [(f"q{i}", prose(rng, n)) for i, n in enumerate((1, 5, 30, 60))]
    queries += [("empty", ""), ("null", None), ("none", "absent words"), ("odd", "É, a1!"), ("q0", "a1 b2"), (None, "c3")]
    table = spark.createDataFrame(queries, "item_id string, text string").withColumn("rank", F.lit(1))
    found = lexical_search.ranked_documents(documents(spark, rows).repartition(3), table, limit=7).collect()
    assert collections.Counter(tuple(r) for r in found) == brute_search(rows, queries, 7)


def test_tree_bounds_hold():
    rng = np.random.default_rng(1)
    times = (rng.random((3000, 40)) < np.linspace(0.9, 0.01, 40)).astype(np.int32) * rng.integers(1, 9, (3000, 40)).astype(np.int32)
    lengths = rng.integers(50, 300, 3000)
    tree = lexical_search.DocumentTree(times, lengths)
    assert sorted(tree.rows) == list(range(3000)) and len(tree.spans) > 30
    for node, below in enumerate(tree.children):
        begin, end = tree.spans[node]
        assert (tree.highest[node] >= tree.times[begin:end]).all() and tree.shortest[node] <= tree.lengths[begin:end].min()
        assert not below or sorted(x for b in below for x in range(*tree.spans[b])) == list(range(begin, end))


def test_empty_tables(spark):
    none = documents(spark, [])
    assert jaccard_join.similar_documents(none).count() == 0
    built = manifest.build_manifest(none.select("doc_id", F.col("rank").alias("lang"), F.lit("x").alias("leaf")), "lang", "doc_id")
    assert built.root == "" and manifest.prove(built).count() == 0
    queries = spark.createDataFrame([("q", "a b")], "item_id string, text string")
    assert lexical_search.ranked_documents(none, queries).count() == 0
    assert lexical_search.ranked_documents(documents(spark, [(1, "a")]), queries.limit(0)).count() == 0
