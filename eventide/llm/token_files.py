"""Token ids of a corpus in compact binary files: write them in id order, and read them back.

A token file holds the ids of consecutive documents as one sequence of 32-bit integers. Fixed-size
chunks of it are cut into planes (all first bytes, all second bytes, and so on, or single bits), and
each plane is compressed by itself: the upper planes are nearly constant and vanish. Layout::

    plane, plane, ... of each chunk, one after another, each a zstandard frame
    document table: ids, then lengths, 64-bit integers in one zstandard frame
    footer: JSON with the chunk index (for each chunk its id count and the size of each plane), the
            size of the document table, the document count and the bits per plane
    length of the footer (8 bytes), then the mark TOKFILE1

The chunk index gives every chunk's place in the file and in the sequence, so a reader can fetch any
range of ids without the rest.
"""

from __future__ import annotations

import functools
import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import map_arrow
from eventide.llm.words import runs
from eventide.session import local_path

CHUNK_IDS = 1 << 18
MARK = b"TOKFILE1"
CACHED_WORDS = 600_000
TEXT_BYTES = 1 << 21


class TokenEncoder:
    """Encodes texts with a ``tokenizers`` file, each distinct word once where words are independent."""

    def __init__(self, config: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(config)
        self.pattern = self._word_pattern(json.loads(self.tokenizer.to_str()))
        # Printable ASCII without ``<``, which may begin a special token, and accented Latin letters:
        # lower-casing them and splitting at the pattern is all that the tokenizer does before its
        # merges. Other words take the tokenizer's full way.
        self.plain = re.compile(r"[!-;=-~À-ÖØ-öø-ÿ]+")
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        self.shown = {b: 256 + i for i, b in enumerate(hidden)}  # how byte-level models write a byte
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}

    @staticmethod
    def _word_pattern(config: dict):
        """The split pattern, if the tokenizer treats words between spaces independently."""
        steps = [s["type"] for s in (config["normalizer"] or {}).get("normalizers", ())]
        splits = (config["pre_tokenizer"] or {}).get("pretokenizers", ())
        if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
            return None
        split, level = splits
        drops_space = split["behavior"] == "Removed" and split["invert"] and r"\s" in split["pattern"].get("Regex", "")
        plain_level = not level["add_prefix_space"] and not level["use_regex"]
        return regex.compile(split["pattern"]["Regex"]) if drops_space and plain_level else None

    def _word(self, word: str) -> bytes:
        parts = self.pattern.findall(word.lower())
        for part in parts:
            if part not in self.parts:
                text = part if part.isascii() else part.encode().decode("latin-1").translate(self.shown)
                self.parts[part] = array("I", [t.id for t in self.tokenizer.model.tokenize(text)]).tobytes()
        return b"".join([self.parts[part] for part in parts])

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        if self.pattern is None:
            return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split) - self.words.keys()
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words, self.parts = {"": b""}, {}
            new = set().union(*split) - {""}
        odd = [w for w in new if not self.plain.fullmatch(w)]
        self.words.update((w, self._word(w)) for w in new.difference(odd))
        self.words.update((w, np.array(e.ids, np.uint32).tobytes()) for w, e in
                          zip(odd, self.tokenizer.encode_batch(odd, add_special_tokens=False)))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.uint32) for words in split]


@functools.lru_cache(maxsize=1)
def token_encoder(config: str) -> TokenEncoder:
    """The encoder of a tokenizer file's content. A Python worker keeps it, and the words it knows,
    from task to task."""
    return TokenEncoder(config)


def to_planes(ids: np.ndarray, bits: int = 8) -> list[bytes]:
    """The 32-bit ids cut into planes of ``bits`` (8 or 1) each, lowest first."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 8:
        return [plane.tobytes() for plane in table.T]
    return [plane.tobytes() for plane in np.packbits(np.unpackbits(table, axis=1, bitorder="little").T, axis=1)]


def from_planes(planes: Sequence[bytes], count: int, bits: int = 8) -> np.ndarray:
    """The ``count`` ids that ``to_planes`` cut up."""
    table = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if bits == 1:
        table = np.packbits(np.unpackbits(table, axis=1, count=count).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(table.T).view("<u4").reshape(-1)


class TokenFileWriter:
    """Writes documents, in the order given, to one token file."""

    def __init__(self, target, bits: int = 8):
        self.target, self.bits = target, bits
        self.chunks: list[dict] = []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.zstd = zstandard.ZstdCompressor(level=1)

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= CHUNK_IDS:
            self._flush(CHUNK_IDS)

    def _flush(self, least: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        at = 0
        while len(ids) - at >= least and at < len(ids):
            chunk = ids[at:at + CHUNK_IDS]
            planes = [self.zstd.compress(p) for p in to_planes(chunk, self.bits)]
            self.chunks.append({"ids": len(chunk), "planes": [self.target.write(p) and len(p) for p in planes]})
            at += len(chunk)
        self.waiting, self.n_waiting = [ids[at:]], len(ids) - at

    def close(self) -> None:
        self._flush(1)
        table = self.zstd.compress(np.array([self.doc_ids, self.lengths], "<i8").tobytes())
        self.target.write(table)
        footer = json.dumps({"chunks": self.chunks, "table": len(table), "docs": len(self.doc_ids),
                             "bits": self.bits}).encode()
        self.target.write(footer + len(footer).to_bytes(8, "little") + MARK)
        self.target.close()


def read_token_file(source) -> Iterator[tuple[int, np.ndarray]]:
    """The documents of a token file, one after another: id and token ids. Holds one chunk at a time."""
    size = source.size()
    source.seek(size - 16)
    tail = source.read(16)
    if tail[8:] != MARK:
        raise ValueError("not a complete token file")
    length = int.from_bytes(tail[:8], "little")
    source.seek(size - 16 - length)
    footer = json.loads(source.read(length))
    source.seek(size - 16 - length - footer["table"])
    unzip = zstandard.ZstdDecompressor().decompress
    doc_ids, lengths = np.frombuffer(unzip(source.read(footer["table"])), "<i8").reshape(2, -1).tolist()
    source.seek(0)
    chunks = iter(footer["chunks"])
    left = np.zeros(0, np.uint32)
    for doc_id, n in zip(doc_ids, lengths):
        parts, have = [left], len(left)
        while have < n:
            chunk = next(chunks)
            parts.append(from_planes([unzip(source.read(p)) for p in chunk["planes"]], chunk["ids"], footer["bits"]))
            have += chunk["ids"]
        ids = np.concatenate(parts) if len(parts) > 1 else left
        yield doc_id, ids[:n]
        left = ids[n:]


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    local = local_path(folder)
    return (fs.LocalFileSystem(), local) if local is not None else fs.FileSystem.from_uri(folder)


def _writer(config, folder: str, end_id: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        encoder = writer = None
        for batch in batches:
            for row, stop in runs(batch.column(1), TEXT_BYTES):
                if writer is None:
                    # A repeated task writes a file of its own; only files named in the result count.
                    place = TaskContext.get().partitionId()
                    name = f"tokens-{place:06d}-{uuid.uuid4().hex[:8]}.tok"
                    files.create_dir(root, recursive=True)
                    writer = TokenFileWriter(files.open_output_stream(f"{root}/{name}"), bits)
                    encoder = token_encoder(config.value)
                texts = batch.column(1).slice(row, stop - row).to_pylist()
                for doc_id, ids in zip(batch.column(0).slice(row, stop - row).to_pylist(),
                                       encoder.encode([t or "" for t in texts])):
                    writer.add(doc_id, np.append(ids, np.uint32(end_id)))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"place": [place], "file": [name], "n_docs": [len(writer.doc_ids)],
                                              "n_ids": [writer.n_ids]})
    return run


def write_token_files(docs: DataFrame, config: str, folder: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", bits: int = 8) -> list[dict]:
    """Encodes every text, ends it with ``end_id`` and writes token files in ascending id order.

    ``config`` is the content of a ``tokenizers`` file. Returns the files in order, with ``file``,
    ``start`` (ids in the files before), ``n_docs`` and ``n_ids``. Ids must be integers; rows without
    one are left out. A null or empty text gives just the end id. Rows that repeat an id are all
    written, ordered by text. An empty table gives no files. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(config)
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    written = map_arrow(ordered, _writer(shared, folder, end_id, bits), "place long, file string, n_docs long, n_ids long")
    files, start = [], 0
    for one in sorted(written.collect()):
        files.append({"file": f"{folder}/{one['file']}", "start": start, "n_docs": one["n_docs"], "n_ids": one["n_ids"]})
        start += one["n_ids"]
    return files


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for one in batch.to_pylist():
            files, path = _file_system(one["file"])
            start, out = one["start"], []
            with files.open_input_file(path) as source:
                for doc_id, ids in read_token_file(source):
                    out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark, files: Sequence[dict]) -> DataFrame:
    """What the token files hold, per document: doc_id, start in the whole sequence, n_tokens and
    ids_crc32 (of its ids as little-endian 32-bit integers). Each file is read by one task."""
    rows = spark.createDataFrame([(f["file"], f["start"]) for f in files], "file string, start long")
    return map_arrow(rows.repartition(max(1, len(files))), _reader, "doc_id long, start long, n_tokens long, ids_crc32 long")

