"""SentencePiece encoding and decoding of whole tables, by a batched Viterbi search in numpy.

A text is cut into units at spaces, which no piece crosses. The distinct units of a batch are solved
together: units of equal length form a matrix of characters, hashes of all their substrings are
looked up among the sorted hashes of the pieces, and the best way to reach each character position is
found for all units at once, with a back pointer to where its last piece begins.

For a unigram model the best way has the highest sum of piece scores. A BPE model allows exactly one
way: the one its merges produce. A piece may follow another only if no merge would have joined
characters across their border before both were complete; this is checked for all units at once by
undoing the merges next to the border, latest first.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import map_arrow
from eventide.llm.words import SortedKeys, mixed, runs

SPACE = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
CACHED_UNITS = 400_000
CELLS = 1 << 18
TEXT_BYTES = 1 << 21
DECODED_ROWS = 500
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, message[at:at + size]
            at += size


class PieceModel:
    """A SentencePiece model file (unigram or BPE), ready to encode and decode many texts."""

    def __init__(self, model: bytes):
        pieces, trainer, normalizer = [], {}, {}
        for number, value in _fields(model):
            if number == 1:
                own = dict(_fields(value))
                score = float(np.frombuffer(own.get(2, b"\0" * 4), "<f4")[0])
                pieces.append((own.get(1, b"").decode(), score, own.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
        self.bpe = trainer.get(3, 1) == 2
        if trainer.get(3, 1) not in (1, 2) or normalizer.get(2) or normalizer.get(4, 1):
            raise ValueError("only unigram and BPE models that leave the text as it is can be used")
        self.prefix = " " if normalizer.get(3, 1) else ""
        self.unknown = next((i for i, p in enumerate(pieces) if p[2] == UNKNOWN), 0)
        self.bytes = {int(p[0][3:-1], 16): i for i, p in enumerate(pieces) if p[2] == BYTE}
        self.texts = [bytes([int(t[3:-1], 16)]) if kind == BYTE else t.replace(SPACE, " ").encode()
                      if kind in (NORMAL, USER_DEFINED) else b"" for t, _, kind in pieces]

        # Single characters come first, then merged pieces in the order in which they are merged.
        usable = [(t.replace(SPACE, " "), s, i) for i, (t, s, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED)]
        usable.sort(key=lambda p: (len(p[0]) > 1, -p[1]))
        self.ids = np.array([i for _, _, i in usable] + [-1], np.int64)
        self.scores = np.array([s for _, s, _ in usable] + [min((s for _, s, _ in usable), default=0) - 10])
        self.longest = max((len(t) for t, _, _ in usable), default=1)
        hashes = np.array([self._hash(t) for t, _, _ in usable], np.uint64)
        self.place = np.argsort(hashes)
        self.hashes = SortedKeys(hashes[self.place])
        crossed = any(" " in t.lstrip(" ") or (len(t) > 1 and "\n" in t) for t, _, _ in usable)
        # No piece has these marks after a letter, so a word and its mark can be solved apart.
        inside = {b for t, _, _ in usable for a, b in zip(t, t[1:]) if a.isalpha()}
        apart = "".join(re.escape(c) for c in map(chr, range(33, 127)) if not c.isalnum() and c not in inside)
        word = rf" *[^\W\d_]++(?=[{apart}])|" if apart else ""
        self.unit = re.compile(r"(?s).+" if crossed else word + r" *[^ \n]+|\n| +")
        if self.bpe:
            self._learn_merges([t for t, _, _ in usable])
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _hash(text: str) -> int:
        value = np.zeros(1, np.uint64)
        for c in text:
            value = (value + np.uint64(ord(c) + 1)) * _BASE
        return mixed(value)[0]

    def _learn_merges(self, texts: list[str]) -> None:
        """For each piece the two parts that merge into it last, and for each pair of parts its piece."""
        order = {t: i for i, t in enumerate(texts)}
        nothing = len(texts)
        self.left, self.right = (np.arange(nothing + 1) for _ in range(2))
        self.whole = np.ones(nothing + 1, bool)
        pairs = {}
        for piece, text in enumerate(texts):
            for cut in range(1, len(text)):
                a, b = order.get(text[:cut]), order.get(text[cut:])
                if a is not None and b is not None:
                    pairs[a * (nothing + 1) + b] = piece
            parts = list(text)
            while len(parts) > 1:
                merged, at = min((order.get(a + b, nothing), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if merged == nothing:
                    break
                self.left[piece], self.right[piece] = order.get(parts[at], nothing), order.get(parts[at + 1], nothing)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.whole[piece] = len(parts) == 1
        keys = mixed(np.array(list(pairs), np.uint64))
        self.merged = np.array(list(pairs.values()), np.int64)[np.argsort(keys)]
        self.pairs = SortedKeys(np.sort(keys))
        self.answers = np.full(1 << 20, -1)

    def _may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_border_stays`` of each pair, with the latest answers remembered in a fixed-size table."""
        pair = a * len(self.ids) + b
        slot = (pair.astype(np.uint64) * _BASE >> np.uint64(44)).view(np.int64)
        answer = self.answers[slot]
        new = np.flatnonzero(answer >> 1 != pair)
        if len(new):
            answer[new] = pair[new] * 2 + self._border_stays(a[new], b[new])
            self.answers[slot[new]] = answer[new]
        return answer & 1 == 1

    def _border_stays(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves a border between piece ``a`` and the piece ``b`` after it."""
        never = len(self.ids)
        fine = np.ones(len(a), bool)
        rows = np.arange(len(a))
        a_until, b_until = np.full(len(a), never), np.full(len(a), never)
        while len(rows):
            at = self.pairs.find(mixed((a * never + b).astype(np.uint64)))
            joined = np.where(at >= 0, self.merged[at], never)
            # Of two merges of the same piece, the one further left happens first.
            crossed = (joined < a_until) & (joined <= b_until) & (at >= 0)
            fine[rows[crossed]] = False
            undo_a = (a > b) & (self.left[a] != a)
            undo_b = ~undo_a & (self.left[b] != b)
            a_until, b_until = np.where(undo_a, a, a_until), np.where(undo_b, b, b_until)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_b, self.left[b], b)
            go = (undo_a | undo_b) & ~crossed
            rows, a, b, a_until, b_until = (x[go] for x in (rows, a, b, a_until, b_until))
        return fine

    def _solve(self, units: Sequence[str]) -> list[bytes]:
        """The ids (as 32-bit integers) of units that all have the same length."""
        n, size = len(units), len(units[0])
        chars = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, size)
        nothing = len(self.ids) - 1
        found, value = [], np.zeros((n, size), np.uint64)
        for length in range(1, min(size, self.longest) + 1):
            value = (value[:, :size - length + 1] + chars[:, length - 1:] + np.uint64(1)) * _BASE
            at = self.hashes.find(mixed(value).ravel()).reshape(value.shape)
            found.append(np.where(at >= 0, self.place[at], nothing if length == 1 else -1))
        best = np.full((n, size + 1), -np.inf)
        best[:, 0] = 0
        last = np.full((n, size + 1), nothing)
        begin = np.zeros((n, size + 1), np.int64)
        for end in range(1, size + 1):
            for length in range(min(end, self.longest), 0, -1):
                start = end - length
                piece = found[length - 1][:, start]
                if self.bpe:
                    rows = np.flatnonzero((piece >= 0) & (best[:, end] < 0) & (best[:, start] == 0))
                    rows = rows[self.whole[piece[rows]]]
                    if start:
                        rows = rows[self._may_follow(last[rows, start], piece[rows])]
                    score = np.zeros(len(rows))
                else:
                    rows = np.flatnonzero(piece >= 0)
                    score = best[rows, start] + self.scores[piece[rows]]
                    better = score > best[rows, end]
                    rows, score = rows[better], score[better]
                best[rows, end], last[rows, end], begin[rows, end] = score, piece[rows], start
        ids = np.full((n, size), -1, np.int64)
        used = np.zeros((n, size), bool)
        rows, end = np.arange(n), np.full(n, size)
        while len(rows):
            start = begin[rows, end]
            ids[rows, start] = self.ids[last[rows, end]]
            used[rows, start] = True
            rows, end = rows[start > 0], start[start > 0]
        stops = np.append(0, np.cumsum(used.sum(axis=1)) * 4).tolist()
        flat = ids[used].astype(np.int32).tobytes()
        solved = [flat[a:b] for a, b in zip(stops, stops[1:])]
        for row in np.flatnonzero((used & (ids < 0)).any(axis=1)):
            solved[row] = self._with_unknown(units[row], ids[row], used[row])
        return solved

    def _with_unknown(self, unit: str, ids: np.ndarray, used: np.ndarray) -> bytes:
        """Ids of a unit with characters outside the model: their bytes, or one unknown id per run."""
        out: list[int] = []
        for at in np.flatnonzero(used):
            if ids[at] >= 0:
                out.append(int(ids[at]))
            elif self.bytes:
                out.extend(self.bytes[b] for b in unit[at].encode())
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return np.array(out, np.int32).tobytes()

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The piece ids of each text."""
        split = [self.unit.findall(self.prefix + t) if t else [] for t in texts]
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > CACHED_UNITS:
            self.known = {}
            new = set().union(*split)
        by_size: dict[int, list[str]] = {}
        for unit in new:
            by_size.setdefault(len(unit), []).append(unit)
        for size, units in by_size.items():
            step = max(1, CELLS // (size * min(size, self.longest)))
            for i in range(0, len(units), step):
                self.known.update(zip(units[i:i + step], self._solve(units[i:i + step])))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, units)), np.int32) for units in split]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of a list of piece ids."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[len(self.prefix):] if text.startswith(self.prefix) else text


@functools.lru_cache(maxsize=1)
def piece_model(model: bytes) -> PieceModel:
    """The model of a model file's content, built once per Python worker."""
    return PieceModel(model)


def _encoder(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model.value)
        for batch in batches:
            for row, stop in runs(batch.column(1), TEXT_BYTES):
                texts = batch.column(1).slice(row, stop - row)
                ids = pieces.encode([t or "" for t in texts.to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)), mask=texts.is_null())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, stop - row), lists], ["id", "pieces"])
    return run


def _decoder(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model.value)
        for batch in batches:
            for row in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(row, DECODED_ROWS)
                texts = [None if ids is None else pieces.decode(ids) for ids in
                         (x.values.to_numpy().tolist() if x.is_valid else None for x in part.column(1))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "pieces", "text"])
    return run


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_pieces`` and ``pieces``, the ids of its SentencePiece pieces.

    ``model`` is the content of a model file. Whole texts are encoded, without start and end ids. A
    null text has null pieces and an empty one has none. Repeated rows each come back; other columns
    are ignored.
    """
    source = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, pieces array<int>"
    return map_arrow(rows, _encoder(source), schema).select(
        F.col("id").alias(id_col), F.when(F.col("pieces").isNotNull(), F.size("pieces")).alias("n_pieces"), "pieces")


def decode_pieces(encoded: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """The documents ``(id, pieces)`` with ``text``, what their pieces stand for.

    Decoding gives back exactly the text that was encoded. Null pieces give a null text.
    """
    source = encoded.sparkSession.sparkContext.broadcast(model)
    rows = encoded.select(F.col(id_col).alias("id"), "pieces")
    schema = f"id {encoded.schema[id_col].dataType.simpleString()}, pieces array<int>, text string"
    return map_arrow(rows, _decoder(source), schema).withColumnRenamed("id", id_col)
