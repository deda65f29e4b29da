"""Benchmark decontamination by winnowed word fingerprints.

A document shares a *window* with a benchmark item when ten consecutive words are
equal (an item of fewer words is one window of its own length). The documents'
5-word grams are hashed, and of every six consecutive grams - exactly the grams of
one window - the smallest hash is kept. Two equal windows keep the same gram at the
same place, so joining the kept fingerprints finds every shared window. Each joined
fingerprint carries the gram hashes around it; a hit is extended over the windows
that contain it by comparing those neighbours pairwise, two 64-bit hashes a window.

Everything is built-in Spark functions: one pass over the texts, no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodmart.llm.common import ascii_lower, free_name, keyed_rows, row_marks, with_marks, written

WINDOW = 10
GRAM = 5
GRAMS_IN_WINDOW = WINDOW - GRAM + 1
#: What lies between words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The low bits of a packed gram hold its position: texts have fewer words than this.
POSITION_BITS = 28
#: Benchmark fingerprints up to this number (about 150 bytes each) are broadcast.
BROADCAST_FINGERPRINTS = 500_000

FINGERPRINT = "struct<position:int,key:bigint,near:array<bigint>,span:int>"


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of letters a-z, digits and characters beyond ASCII."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), GAP), "")


def _counting(n: Column) -> Column:
    """The numbers from 0 to ``n`` - 1; none if ``n`` is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _window_fingerprints(rows: DataFrame) -> DataFrame:
    """Add ``prints``: the kept grams of ``words``, each with the grams around it."""
    grams = F.transform(
        _counting(F.size("words") - (GRAM - 1)), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(GRAM)])
    )
    rows = rows.withColumn("grams", grams)
    mask = (1 << POSITION_BITS) - 1
    packed = F.transform("grams", lambda h, i: h.bitwiseAND(F.lit(~mask)).bitwiseOR(i.cast("long")))
    rows = rows.withColumn("packed", packed)
    kept = F.array_distinct(
        F.transform(
            _counting(F.size("packed") - (GRAMS_IN_WINDOW - 1)),
            lambda i: F.least(*[F.get("packed", i + k) for k in range(GRAMS_IN_WINDOW)]),
        )
    )
    rows = rows.withColumn("kept", kept)

    def fingerprint(packed_gram: Column) -> Column:
        at = packed_gram.bitwiseAND(F.lit(mask)).cast("int")
        return F.struct(
            at.alias("position"),
            F.get("grams", at).alias("key"),
            F.array(*[F.get("grams", at + k) for k in range(1 - GRAMS_IN_WINDOW, GRAMS_IN_WINDOW)]).alias("near"),
            F.lit(WINDOW).alias("span"),
        )

    return rows.withColumn("prints", F.transform("kept", fingerprint).cast(f"array<{FINGERPRINT}>"))


def _whole_spans(span: int) -> Column:
    """A fingerprint for every run of ``span`` words, for items of just so many."""
    return F.transform(
        _counting(F.size("words") - (span - 1)),
        lambda i: F.struct(
            i.alias("position"),
            F.xxhash64(F.lit(span), *[F.get("words", i + k) for k in range(span)]).alias("key"),
            F.lit(None).cast("array<bigint>").alias("near"),
            F.lit(span).alias("span"),
        ),
    ).cast(f"array<{FINGERPRINT}>")


def benchmark_fingerprints(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``item, key, near, span`` of every item; items without words have none."""
    items = benchmark.select(F.col(item_id).alias("item"), words_of(F.col(text)).alias("words"))
    short = F.lit(None).cast(f"array<{FINGERPRINT}>")
    for span in range(1, WINDOW):
        short = F.when(F.size("words") == span, _whole_spans(span)).otherwise(short)
    prints = _window_fingerprints(items).withColumn("prints", F.coalesce(short, "prints"))
    return (
        prints.select("item", F.explode_outer("prints").alias("print")).where("print is not null")
        .select("item", "print.key", "print.near", "print.span")
        .distinct()
    )


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per document row: its words, the words hit, and the items they come from.

    Returns ``doc_id, n_words, n_hit, items`` (``items``: sorted ids as strings).
    A null or wordless text has no words and no hits; repeated document rows are
    each answered; an empty benchmark hits nothing; other columns are ignored.
    """
    items = written(benchmark_fingerprints(benchmark, item_id, item_text), "benchmark-fingerprints")
    summary = items.agg(F.count("*"), F.array_sort(F.collect_set("span"))).first()
    found = items.select("item", F.col("key").alias("item_key"), F.col("near").alias("item_near"), F.col("span").alias("item_span"))
    if summary[0] <= BROADCAST_FINGERPRINTS:
        found = F.broadcast(found)

    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc"), words_of(F.col(text)).alias("words")
    )
    rows = _window_fingerprints(rows)
    short = [_whole_spans(span) for span in summary[1] if span < WINDOW]
    # explode_outer, because Spark guards a plain explode with a filter that computes the array again.
    # One more row a document, with a key of its own, brings documents without hits through the join.
    itself = F.array(
        F.struct(F.lit(-1), F.xxhash64("row"), F.lit(None).cast("array<bigint>"), F.lit(0)).cast(FINGERPRINT)
    )
    rows = rows.select(
        "row", "doc", F.size("words").alias("n_words"), F.explode_outer(F.concat(itself, "prints", *short)).alias("print")
    ).select("row", "doc", "n_words", "print.*")

    joined = rows.join(found, (F.col("key") == F.col("item_key")) & (F.col("span") == F.col("item_span")), "left")
    reach = GRAMS_IN_WINDOW - 1

    def same(t: Column) -> Column:
        return F.get("near", t) == F.get("item_near", t)

    extended = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(reach)), lambda t: same(t) & same(t + reach)),
        lambda t: F.col("position") - reach + t,
    )
    starts = F.when(F.col("near").isNull(), F.array("position")).otherwise(extended)
    hits = joined.where((F.col("position") < 0) | F.col("item_span").isNotNull()).select(
        "row", "doc", "n_words", "item", "span",
        F.when(F.col("item_span").isNotNull(), starts).alias("starts"),
    ).where((F.col("span") == 0) | (F.size("starts") > 0))

    per_document = hits.groupBy("row").agg(
        F.first("doc").alias("doc"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"),
        F.collect_set(F.when(F.col("starts").isNotNull(), F.struct("starts", "span"))).alias("runs"),
    )
    intervals = F.array_sort(
        F.array_distinct(
            F.flatten(F.transform("runs", lambda r: F.transform(r["starts"], lambda s: F.struct(s.alias("s"), (s + r["span"]).alias("e")))))
        )
    )
    covered = F.aggregate(
        "intervals",
        F.struct(F.lit(0).alias("upto"), F.lit(0).alias("total")),
        lambda acc, x: F.struct(
            F.greatest(acc["upto"], x["e"]).alias("upto"),
            (acc["total"] + F.greatest(F.lit(0), x["e"] - F.greatest(acc["upto"], x["s"]))).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    return per_document.withColumn("intervals", intervals).select(
        F.col("doc").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        covered.cast("long").alias("n_hit"),
        "items",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns.

    Every row is judged by its own text, whatever its id.
    """
    rows, key = keyed_rows(documents, "keyed-documents")
    hits = contamination(rows, benchmark, key).where("n_hit > 0").select(F.col("doc_id").alias("hit"))
    hit = free_name(rows, "_hit")
    return with_marks(rows, key, row_marks(hits, "hit"), hit).where(~F.col(hit)).select(*documents.columns)
