"""Benchmark decontamination: find the words of documents that lie in passages of a test set.

Both sides are cut into overlapping windows of 13 words. To find shared windows cheaply, each side
keeps winnowed fingerprints: the smallest hash among the five-word grams of every window. Two equal
windows always keep the same gram, so a document gram that matches no test fingerprint needs no
further look. Matches are then extended: every window around them is compared whole.

The test set is small beside the corpus, so its index is broadcast, and the documents are read in
one pass without a shuffle. A test set larger than ``block_bytes`` is indexed in several blocks, with
a pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import map_arrow
from eventide.llm.words import LETTERS_AND_DIGITS, SortedKeys, Words, blocks, find_words

WINDOW_WORDS = 13
GRAM_WORDS = 5
BLOCK_BYTES = 64 << 20


def winnowed(words: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are smallest in a window beginning at ``starts``."""
    grams = words.windows(GRAM_WORDS)
    each = [starts + i for i in range(WINDOW_WORDS - GRAM_WORDS + 1)]
    low = np.full(len(starts), np.iinfo(np.uint64).max, np.uint64)
    for at in each:
        np.minimum(low, grams[at], out=low)
    chosen = np.zeros(len(grams), bool)
    for at in each:
        chosen[at[grams[at] == low]] = True
    positions = np.flatnonzero(chosen)
    return positions, grams[positions]


@dataclass
class PassageIndex:
    """The windows of a block of test items: by length in words, sorted hashes and their items."""

    ids: list[str]
    marks: SortedKeys
    windows: dict[int, tuple[SortedKeys, np.ndarray, np.ndarray]] = field(default_factory=dict)

    @staticmethod
    def build(ids: list[str], texts: list[str]) -> PassageIndex:
        marks, found = [], {}
        for row, data, offsets in blocks(pa.array(texts, pa.large_string())):
            words = find_words(data, offsets, LETTERS_AND_DIGITS)
            sizes = np.minimum(np.diff(words.first), WINDOW_WORDS)
            for size in np.unique(sizes[sizes > 0]):
                fits = np.repeat(sizes == size, np.diff(words.first)) & words.window_starts(size)
                starts = np.flatnonzero(fits)
                items = np.searchsorted(words.first, starts, "right") - 1 + row
                found.setdefault(int(size), []).append((words.windows(size)[starts], items))
                if size == WINDOW_WORDS:
                    marks.append(winnowed(words, starts)[1])
        index = PassageIndex(ids, SortedKeys(np.unique(np.concatenate([np.zeros(0, np.uint64), *marks]))))
        for size, parts in found.items():
            hashes, items = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((items, hashes))
            distinct, first = np.unique(hashes[order], return_index=True)
            index.windows[size] = SortedKeys(distinct), np.append(first, len(order)), items[order]
        return index

    def candidates(self, words: Words, size: int) -> np.ndarray:
        """Where windows of ``size`` words may match: around shared fingerprints, or all short ones."""
        inside = words.window_starts(size)
        if size < WINDOW_WORDS:
            return np.flatnonzero(inside)
        positions, grams = winnowed(words, np.flatnonzero(inside))
        near = np.zeros(len(inside), bool)
        hits = positions[self.marks.find(grams) >= 0]
        for back in range(WINDOW_WORDS - GRAM_WORDS + 1):
            near[hits[hits >= back] - back] = True
        return np.flatnonzero(near & inside)

    def find(self, words: Words) -> list[tuple[list[dict], list[str]]]:
        """Per text, the hit word spans ``[begin, end)`` and the ids of the items found in it."""
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        pairs = []
        for size, (hashes, first, items) in self.windows.items():
            starts = self.candidates(words, size)
            at = hashes.find(words.windows(size)[starts])
            starts, at = starts[at >= 0], at[at >= 0]
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + size, -1)
            rows = np.searchsorted(words.first, starts, "right") - 1
            for row, window in np.unique(np.stack([rows, at], 1), axis=0) if len(rows) else ():
                pairs.append((row, items[first[window]:first[window + 1]]))
        result = [([], set()) for _ in words.first[1:]]
        for row, own in pairs:
            result[row][1].update(own.tolist())
        hit = np.cumsum(edges)[:-1] > 0
        for row in {row for row, _ in pairs}:
            a, b = words.first[row], words.first[row + 1]
            turns = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]))).tolist()
            result[row][0].extend({"begin": x, "end": y} for x, y in zip(turns[::2], turns[1::2]))
        return [(spans, [self.ids[i] for i in own]) for spans, own in result]


_SPANS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))


def _finder(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch.column(1)):
                words = find_words(data, offsets, LETTERS_AND_DIGITS)
                found = index.value.find(words)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(found)), batch.column(2).slice(row, len(found)),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array([x[0] for x in found], _SPANS), pa.array([x[1] for x in found], pa.list_(pa.string())),
                ], ["id", "content", "n_words", "spans", "items"])
    return run


def words_in(spans: Column) -> Column:
    """How many words the sorted, perhaps overlapping ``spans`` cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda seen, s: F.struct(
        F.greatest(seen["end"], s["end"]).alias("end"),
        (seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["end"], s["begin"]))).alias("n")),
        lambda seen: seen["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", percent: int = 5,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit``, ``items``, ``spans`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared without the case of
    A-Z. A word is hit if it lies in 13 consecutive words that also occur in a test item; an item of
    fewer words must occur whole. ``spans`` are the hit word ranges, ``items`` the sorted ids (as
    strings) of the items found. A document is contaminated when hits make up ``percent`` of its
    words. A null or empty text has no words and is clean. Test items without an id or without words
    match nothing. Each input row gives one row, repeated ones too; other columns are ignored.
    """
    spark = docs.sparkSession
    tests = benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    content = F.xxhash64(text_col) if n_blocks > 1 else F.lit(0).cast("long")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), content.alias("content"))
    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, content long, n_words long, "
              "spans array<struct<begin:int,end:int>>, items array<string>")
    found = None
    for i in range(n_blocks):
        rows = tests.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == i).collect()
        index = spark.sparkContext.broadcast(PassageIndex.build([r["item"] for r in rows], [r["text"] for r in rows]))
        part = map_arrow(texts, _finder(index), schema)
        found = part if found is None else found.union(part)
    if n_blocks > 1:
        found = (found.groupBy("id", "content", "n_words").agg(
            F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"),
            (F.count("*") / n_blocks).cast("int").alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))
    found = found.withColumn("spans", F.array_sort("spans"))
    found = found.withColumn("n_hit", words_in(F.col("spans")))
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit",
                        F.array_sort(F.array_distinct("items")).alias("items"), "spans",
                        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))).alias("contaminated"))
