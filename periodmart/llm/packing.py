"""Best-fit packing of documents into training sequences of fixed length.

Texts are tokenised once. Whole-length pieces fill sequences alone; the rest are packed
in synchronous rounds: all pieces of one length, longest first, are matched together to
the smallest gaps that hold them, ties between equal pieces are settled by rank, and the
gaps shrink before the next round. A round depends only on how many pieces have each
length, so rounds are planned on those counts (one per length, whatever the corpus) and
every piece finds its place from its length and rank, in parallel.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from periodmart.llm.common import written

#: Closes each document.
END_ID = 0
#: Equal pieces are ranked in shares of this many, or of a ``MOST_SHARES``-th of all pieces if that is more.
RANKED_TOGETHER = 500
MOST_SHARES = 10_000
_CACHED_WORDS = 600_000
_PARTS = re.compile(r"[ \n]+")


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokens(dict):
    """Token ids (little-endian 32-bit) of words, each tokenised on first sight.

    For vocabularies that split at white space, the ids of a text are those of its
    words in order. Words of Latin letters skip the tokenizer's slow general normaliser.
    """

    def __init__(self, file: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(file)
        self.model = self.tokenizer.model
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.ends = {mark: self._whole(mark) for mark in ".,"}

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _plain(self, word: str) -> bytes:
        """The ids of lower-case letters."""
        if not word.isascii():
            word = self.bytes.pre_tokenize_str(word)[0][0]
        return np.array([t.id for t in self.model.tokenize(word)], dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        # Lower-cased, some letters gain a mark (İ), which the tokenizer keeps with a sign after it.
        if len(word) > 1 and word[-1] in self.ends and word[:-1].isalpha() and word.lower()[:-1].isalpha():
            ids = self[word[:-1]] + self.ends[word[-1]]
        elif word.isalpha() and (word.isascii() or max(word) < "\u0250"):
            low = unicodedata.normalize("NFC", word).lower() if not word.isascii() else word.lower()
            ids = self._plain(word) if low == word else self[low]
        else:
            ids = self._whole(word)
        if len(word) <= 40:
            self[word] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """The text's ids and the closing one."""
        if len(self) > _CACHED_WORDS:
            self.clear()
        return b"".join([*map(self.__getitem__, _PARTS.split(text)), _END]) if text else _END


_END = np.array([END_ID], dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def _word_tokens(file: str) -> WordTokens:
    """Kept by a Python worker between its tasks."""
    return WordTokens(file)


def tokenised_pieces(documents: DataFrame, file: str, length: int = 2048, doc_id: str = "doc_id",
                     text: str = "text", with_ids: bool = False) -> DataFrame:
    """Every document's tokens in pieces of at most ``length``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``. A
    null or empty text is one piece with the closing id.
    """
    step = 4 * length

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _word_tokens(file)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["_doc"], batch["_text"]):
                ids = words.ids(text)
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part), np.frombuffer(part, "<i4") if with_ids else None))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])[names]

    rows = documents.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text"))
    schema = f"doc_id {dict(rows.dtypes)['_doc']}, piece int, start long, length long, ids_crc32 long"
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    return rows.mapInPandas(cut, schema + ", ids array<int>" * with_ids)


@dataclass(frozen=True)
class Runs:
    """Where pieces go, in runs: the ``size`` pieces of one length from rank ``rank`` on
    fill sequences from ``sequence`` on, ``per`` in each, starting at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    per: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks (from 0)."""
        wide = np.int64(1) << 40
        run = np.searchsorted(self.length * wide + self.rank, length * wide + rank, side="right") - 1
        nth = rank - self.rank[run]
        return self.sequence[run] + nth // self.per[run], self.offset[run] + nth % self.per[run] * length


def plan_best_fit(counts: dict[int, int], capacity: int) -> Runs:
    """Best fit, longest pieces first, for ``counts[length]`` pieces of each length.

    Sequences that have been filled alike are one group; a round splits at most one
    group, so there are few more groups than lengths.
    """
    gaps: list[tuple[int, int, int]] = []  # gap left, first sequence, sequences
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(gaps, (length, -1, 0))
            if at < len(gaps):
                gap, first, size = gaps.pop(at)
            else:
                gap, first, size = capacity, opened, -(-left // (capacity // length))
                opened += size
            per = min(gap // length, -(-left // size)) if gap == capacity else 1
            used = min(size, -(-left // per))
            placed = min(left, used * per)
            runs.append((length, rank, first, per, capacity - gap))
            if used < size:
                insort(gaps, (gap, first + used, size - used))
            whole = placed // per
            if whole and gap > per * length:
                insort(gaps, (gap - per * length, first, whole))
            if whole < used:  # the last sequence of the round may hold fewer
                insort(gaps, (gap - (placed - whole * per) * length, first + whole, 1))
            left, rank = left - placed, rank + placed
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    return Runs(*table.T)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences are gapless from offset 0 and hold no more than ``capacity`` tokens.
    ``pieces`` is read twice, so pass a written table.
    """
    groups = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = plan_best_fit(groups, capacity)

    # Ranks within a length: equal pieces are dealt to shares that one task can sort, and each
    # share's ranks begin where those of the shares before it end.
    together = max(RANKED_TOGETHER, sum(groups.values()) // MOST_SHARES)
    cut = {length: -(-n // together) for length, n in groups.items() if n > together}
    shares = F.lit(1)
    if cut:
        of_length = F.create_map(*[F.lit(x).cast("long") for pair in cut.items() for x in pair])
        shares = F.coalesce(of_length[F.col("length")], shares)
    share = F.pmod(F.xxhash64("doc_id", "piece"), shares)
    dealt = pieces.withColumn("_share", share.cast("int"))
    begins: dict[tuple[int, int], int] = {}
    last, total = None, 0
    for r in dealt.groupBy("length", "_share").agg(F.count("*").alias("n")).orderBy("length", "_share").collect():
        total = total if r["length"] == last else 0
        last = r["length"]
        if total:
            begins[last, r["_share"]] = total
        total += r["n"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, own: pd.Series, rank: pd.Series) -> pd.DataFrame:
        start = np.array([begins.get(key, 0) for key in zip(length, own)], dtype=np.int64)
        sequence, offset = runs.place(length.to_numpy(), rank.to_numpy() - 1 + start)
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    rank = F.row_number().over(Window.partitionBy("length", "_share").orderBy("doc_id", "piece")).cast("long")
    placed = dealt.withColumn("_rank", rank).withColumn("_place", place("length", "_share", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(documents: DataFrame, file: str, capacity: int = 2048, doc_id: str = "doc_id",
                   text: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise and pack whole documents; longer ones are cut into full pieces."""
    pieces = written(tokenised_pieces(documents, file, capacity, doc_id, text, with_ids), "token-pieces")
    return pack(pieces, capacity)
