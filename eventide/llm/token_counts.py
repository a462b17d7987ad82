"""Token counts of whole tables for SentencePiece BPE models, by merging many words at once.

A text is cut wherever no piece of the vocabulary holds the two neighbouring characters, so no merge
ever crosses a cut. The distinct stretches between cuts lie one after another in one array of symbols.
Every step finds each stretch's best-ranked pair of neighbours and merges it in all stretches together,
until no pair is left. The symbols that survive are the tokens; nothing but their number is kept.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import map_arrow
from eventide.llm.words import SortedKeys, mixed, runs

SPACE = "▁"
BLOCK_BYTES = 1 << 20
_POINTS = 0x110000
_BASE = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """The merges of a SentencePiece BPE model, as arrays: what every pair of symbols becomes, and when."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.by_bytes = any(map(library.is_byte, ids))
        special = (library.is_unknown, library.is_control, library.is_byte, library.is_unused)
        pieces = [(library.id_to_piece(i), library.get_score(i)) for i in ids if not any(test(i) for test in special)]
        if library.normalize(" a  ﬁ ") != f"{SPACE * 2}a{SPACE * 2}ﬁ{SPACE}" or not self.by_bytes:
            raise ValueError("only models that leave the text as it is and know every byte can be used")
        pieces.sort(key=lambda p: (len(p[0]) > 1, -p[1]))
        symbol = {text: i for i, (text, _) in enumerate(pieces)}
        # Of equal scores the pair further left merges first, so equal scores share a rank.
        scores = np.array([-score for _, score in pieces])
        self.rank = np.append(np.unique(scores, return_inverse=True)[1], len(pieces)).astype(np.int32)
        merged = [text for text, _ in pieces if len(text) > 1]
        shared = Counter(self.rank[[symbol[text] for text in merged]].tolist())
        self.tied = np.zeros(len(pieces) + 1, bool)
        self.tied[[rank for rank, times in shared.items() if times > 1]] = True

        self.symbols = np.full(_POINTS, len(pieces), np.int32)  # of single characters; the last one is unknown
        self.kind = np.zeros(_POINTS, np.int16)  # numbers the characters that occur in longer pieces
        for text, i in symbol.items():
            if len(text) == 1:
                self.symbols[ord(text)] = i
        inner = sorted({ord(c) for text in merged for c in text})
        self.kind[inner] = np.arange(1, len(inner) + 1)
        self.beside = np.zeros((len(inner) + 1, len(inner) + 1), bool)
        for a, b in {pair for text in merged for pair in zip(text, text[1:])}:
            self.beside[self.kind[ord(a)], self.kind[ord(b)]] = True

        pairs = {}
        for text in merged:
            for cut in range(1, len(text)):
                left, right = symbol.get(text[:cut]), symbol.get(text[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = symbol[text]
        keys = mixed(np.fromiter(pairs, np.uint64, len(pairs)))
        order = np.argsort(keys)
        self.pairs, self.result = SortedKeys(keys[order]), np.fromiter(pairs.values(), np.int32, len(pairs))[order]

        # Merging all places of a pair in one step is exact only if every piece arises from its own merges.
        points = np.frombuffer("".join(merged).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, merged), np.int64, len(merged))
        self.steady = bool((self.survivors(points, np.cumsum(sizes) - sizes, leftmost=True) == 1).all())

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair of symbols merges into, or -1."""
        found = self.pairs.find(mixed(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)))
        return np.where(found >= 0, self.result[found], -1) if len(self.result) else found

    def survivors(self, points: np.ndarray, first: np.ndarray, leftmost: bool = False) -> np.ndarray:
        """How many symbols are left of each stretch of characters; ``first`` holds where they begin.

        With ``leftmost``, a step merges one place in each stretch and not every place of its best pair.
        """
        left = np.diff(np.append(first, len(points)))
        rows = np.flatnonzero(left > 1)
        inside = np.repeat(left > 1, left)
        symbols, sizes = self.symbols[points[inside]], left[rows]
        never = len(self.rank) - 1
        merged = np.full(len(symbols), -1, np.int32)
        merged[:-1] = self._join(symbols[:-1], symbols[1:])
        while len(rows):
            stop = np.cumsum(sizes)
            merged[stop - 1] = -1
            rank = self.rank[merged]
            rank[merged < 0] = never
            best = np.minimum.reduceat(rank, stop - sizes)
            at = np.flatnonzero((rank == np.repeat(best, sizes)) & (merged >= 0))
            # Of places that overlap, every other one merges, from the left.
            order = np.arange(len(at))
            chain = np.append(True, np.diff(at) > 1)[:len(at)]
            chosen = (order - np.maximum.accumulate(np.where(chain, order, 0))) % 2 == 0
            owner = np.searchsorted(stop, at, "right")
            single = self.tied[best[owner]] | leftmost
            chosen &= ~single | np.append(True, np.diff(owner) > 0)[:len(at)]
            at, owner = at[chosen], owner[chosen]

            symbols[at] = merged[at]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            sizes = sizes - np.bincount(owner, minlength=len(sizes))
            left[rows] = sizes
            stays &= np.repeat(best < never, np.diff(np.append(0, stop)))
            fresh = np.zeros(len(symbols), bool)
            fresh[at] = True
            symbols, merged, fresh = symbols[stays], merged[stays], fresh[stays]
            rows, sizes = rows[best < never], sizes[best < never]
            fresh[:-1] |= fresh[1:]
            changed = np.flatnonzero(fresh[:-1])
            merged[changed] = self._join(symbols[changed], symbols[changed + 1])
        return left

    def cut_before(self, text: str) -> int:
        """The last place in the text that no merge can cross, or 0."""
        kinds = self.kind[np.frombuffer(text.replace(" ", SPACE).encode("utf-32-le"), np.uint32)]
        cuts = np.flatnonzero(~self.beside[kinds[:-1], kinds[1:]])
        return int(cuts[-1]) + 1 if len(cuts) else 0

    def parts(self, text: str, size: int) -> Iterator[str]:
        """A text as the model reads it, with a space before it, in parts that bound the memory needed."""
        text = f" {text}" if text else ""
        begin = 0
        while len(text) - begin > size:
            at, reach = 0, size
            while not at and begin + reach < len(text):
                at, reach = self.cut_before(text[begin:begin + reach + 1]), 2 * reach
            if not at:
                break
            yield text[begin:begin + at]
            begin += at
        yield text[begin:]

    def _count_parts(self, parts: list[str]) -> np.ndarray:
        """The number of tokens in each part."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        points = np.frombuffer("".join(parts).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        if not len(points):
            return np.zeros(len(parts), np.int64)
        kinds = self.kind[points]
        begins = np.append(True, ~self.beside[kinds[:-1], kinds[1:]])
        ends = np.cumsum(sizes)
        begins[ends[ends < len(points)]] = True
        first = np.flatnonzero(begins)
        length = np.diff(np.append(first, len(points)))
        place = np.arange(len(points)) - np.repeat(first, length)
        keys = np.add.reduceat(mixed((points.astype(np.uint64) + np.uint64(1)) * _BASE + place.astype(np.uint64)), first)
        _, chosen, which = np.unique(keys, return_index=True, return_inverse=True)
        own = length[chosen]
        at = np.repeat(first[chosen] - (np.cumsum(own) - own), own) + np.arange(own.sum())
        counts = self.survivors(points[at], np.cumsum(own) - own, leftmost=not self.steady)[which]
        # A character outside the vocabulary is a token for each of its bytes.
        odd = np.flatnonzero(self.symbols[points] == len(self.rank) - 1)
        more = np.zeros(len(points) + 1, np.int64)
        more[odd + 1] = (points[odd] > 0x7F).astype(np.int64) + (points[odd] > 0x7FF) + (points[odd] > 0xFFFF)
        total = np.append(0, np.cumsum(counts))
        reached = np.searchsorted(first, np.append(0, ends))
        return np.diff(total[reached]) + np.diff(np.cumsum(more)[np.append(0, ends)])

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens in each text."""
        parts, owners = [], []
        total, size = np.zeros(len(texts), np.int64), 0
        for row, text in enumerate(texts):
            for part in self.parts(text, BLOCK_BYTES):
                parts.append(part)
                owners.append(row)
                size += len(part)
                if size >= BLOCK_BYTES:
                    np.add.at(total, owners, self._count_parts(parts))
                    parts, owners, size = [], [], 0
        if parts:
            np.add.at(total, owners, self._count_parts(parts))
        return total


@functools.lru_cache(maxsize=1)
def merge_table(model: bytes) -> MergeTable:
    """The merges of a model file's content, read once per Python worker."""
    return MergeTable(model)


def _counter(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = merge_table(model.value)
        for batch in batches:
            for row, stop in runs(batch.column(1), BLOCK_BYTES):
                texts = batch.column(1).slice(row, stop - row).fill_null("")
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, stop - row), pc.binary_length(texts).cast(pa.int64()),
                    pa.array(merges.count(texts.to_pylist()), pa.int64())], ["id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, model: bytes, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    ``model`` is the content of a SentencePiece BPE model file. Whole texts are counted, without start
    and end marks; the names of special tokens inside a text are ordinary text. Null and empty texts
    have no bytes and no tokens. Repeated rows each come back; other columns are ignored.
    """
    source = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long"
    return map_arrow(rows, _counter(source), schema).select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
