"""Importance resampling: draw the documents that are most like a target corpus, with some chance.

Documents and target texts are compared by their features, runs of up to ``longest`` words, counted in
hashed buckets. A bucket that is commoner in the target than among the documents speaks for a document.

A feature's bucket comes from the CRC-32 of its bytes. Each block of texts has a dictionary of its
distinct words, every one with a space on both sides, in an Aho-Corasick automaton. One scan over the
block gives the words in order, each with the checksum and length that its dictionary entry carries. The
checksum of a longer run is composed from those of its neighbouring words, without reading them again.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import map_arrow, stored
from eventide.llm.words import LETTERS_AND_DIGITS, blocks
from eventide.operators.timeops import sort_positions
from eventide.session import run_dir

BLOCK_BYTES = 1 << 22
# What each byte of a text counts as: A-Z like a-z, and a space for all that is not part of a word.
_PLAIN = bytes(ord(chr(b).lower()) if b < 128 and LETTERS_AND_DIGITS[b] else b if LETTERS_AND_DIGITS[b] else 32
               for b in range(256))


@functools.cache
def _shift_tables() -> list[np.ndarray]:
    """For 1, 2, 4, ... following bytes, how each byte of a CRC-32 changes: arrays of 4 x 256 values."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(0xEDB88320), np.uint32(0))
    values = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [(values >> 8) ^ step[values & 255]]
    while len(tables) < 31:
        tables.append(_apply(tables[-1], tables[-1]))
    return tables


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


def joined_crc(first: np.ndarray, second: np.ndarray, second_size: np.ndarray) -> np.ndarray:
    """The CRC-32 of two byte strings after one another, from those of each and the second's length."""
    for bit, table in enumerate(_shift_tables()[:int(second_size.max(initial=0)).bit_length()]):
        first = np.where(second_size >> bit & 1, _apply(table, first), first)
    return first ^ second


def scan_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a plain text (see ``_PLAIN``) in order: where they end, their CRC-32 and their length."""
    words = list(set(text.split()))
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.int64)
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, word in enumerate(words):
        dictionary.add_word(f" {word.decode('latin-1')} ", number)
    dictionary.make_automaton()
    found = itertools.chain.from_iterable(dictionary.iter(f" {text.decode('latin-1')} "))
    ends, number = np.fromiter(found, np.int64).reshape(-1, 2).T
    return (ends - 1, np.fromiter(map(zlib.crc32, words), np.uint32, len(words))[number],
            np.fromiter(map(len, words), np.int64, len(words))[number])


def _scan_block(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block of texts, cut between words into parts of bounded size, and each word's text."""
    text = np.insert(data, offsets[1:-1], 32).tobytes().translate(_PLAIN)
    found, begin = [], 0
    while begin < len(text):
        stop = text.find(b" ", begin + BLOCK_BYTES)
        stop = len(text) if stop < 0 else stop
        ends, crcs, sizes = scan_words(text[begin:stop])
        found.append((ends + begin, crcs, sizes))
        begin = stop + 1
    ends, crcs, sizes = (np.concatenate(x) for x in zip(*found)) if found else scan_words(b"")
    spaces = offsets[1:-1] + np.arange(len(offsets) - 2)  # those put between the texts
    return np.searchsorted(spaces, ends, "left"), crcs, sizes


def features(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of a block of texts: each one's text and bucket, and the number of words per text."""
    owner, crcs, sizes = _scan_block(data, offsets)
    rows, found = [owner], [crcs % buckets]
    run, space = crcs, np.uint32(zlib.crc32(b" "))
    for words in range(2, longest + 1):
        run = run[:-1]
        after = len(crcs) - len(run)
        run = joined_crc(joined_crc(run, space, np.ones(len(run), np.int64)), crcs[after:], sizes[after:])
        whole = owner[:len(run)] == owner[after:]
        rows.append(owner[:len(run)][whole])
        found.append(run[whole] % buckets)
    return np.concatenate(rows), np.concatenate(found), np.bincount(owner, minlength=len(offsets) - 1)


def _finder(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch.column(1), BLOCK_BYTES):
                owner, found, words = features(data, offsets, longest, buckets)
                stops = np.append(0, np.cumsum(np.bincount(owner, minlength=len(words)))).astype(np.int32)
                lists = pa.ListArray.from_arrays(stops, found[np.argsort(owner, kind="stable")].astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(words)), pa.array(words), lists],
                                                 ["id", "n_words", "buckets"])
    return run


def feature_buckets(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """The bucket of every feature of the texts ``(id, text)``, with their number of words."""
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, buckets array<int>"
    return map_arrow(texts, _finder(longest, buckets), schema)


def _counter(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten(), minlength=buckets)
        used = np.flatnonzero(total)
        if len(used):
            yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})
    return run


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket, one number per bucket."""
    parts = map_arrow(found.select("buckets"), _counter(buckets), "bucket long, n long")
    sums = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[sums["bucket"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of how much commoner it is in the target, rounded down."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def chance(seed: int, doc_id: object) -> int:
    """A document's draw, the same in every run: 1000 times a Gumbel-distributed number, rounded down."""
    draw = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def _scorer(gains, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words, found = batch.columns
            stops = found.offsets.to_numpy()
            counts = np.diff(stops).astype(np.int64)
            total = np.append(0, np.cumsum(gains.value[found.flatten().to_numpy()]))[stops - stops[0]]
            weight = np.diff(total) // np.maximum(counts, 1)
            draws = np.fromiter((chance(seed, i) for i in ids.to_pylist()), np.int64, len(ids))
            yield pa.RecordBatch.from_arrays([ids, words, pa.array(counts), pa.array(weight), pa.array(weight + draws)],
                                             ["id", "n_words", "n_features", "weight", "score"])
    return run


def resample(docs: DataFrame, target: DataFrame, percent: int, min_words: int = 20, longest: int = 2, buckets: int = 10_000,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared without the case of A-Z.
    Features are all runs of one to ``longest`` words. ``weight`` is the mean gain of a document's
    features (0 without any), and ``score`` adds the document's draw, which depends on ``seed`` and its id
    alone. Of the documents with ``min_words`` words or more, the ``percent`` with the highest scores are
    drawn; ``rank`` numbers them from 1, equal scores by id, and is null for all others. Null texts have no
    words. Repeated rows count and come back each; other columns are ignored. An empty target favours
    no text for its likeness to it, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "importance")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = stored(feature_buckets(rows, longest, buckets), folder, "features")
    wanted = feature_buckets(target.select(F.lit(0).alias("id"), F.col(target_text_col).alias("text")), longest, buckets)
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets)))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_features long, weight long, score long"
    scored = stored(map_arrow(found, _scorer(gains, seed), schema), folder, "scored")
    fit = F.col("n_words") >= min_words
    drawn = scored.where(fit).count() * percent // 100
    ranked = sort_positions(scored.where(fit), [F.col("score").desc(), F.col("id")], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.withColumn("rank", rank).unionByName(
        scored.where(~fit).withColumn("rank", F.lit(None).cast("long"))).withColumnRenamed("id", id_col)
