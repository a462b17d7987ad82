"""Near-duplicate groups of documents: MinHash bands propose pairs, full word sets confirm them.

1. Every text becomes its set of five-word shingles (64-bit hashes). Texts with equal sets form a
   class, and one row per class goes on, so exact copies cost nothing further.
2. A class gets many universal-hash minima, cut into bands. Classes that share a band form a bucket.
3. Each member of a bucket is compared with the bucket's smallest id only. Confirmed links give
   first groups. Where a bucket's members still lie in several groups, the members outside its
   largest group are compared with all others, in cells of bounded size. The first step drops pairs
   whose minima disagree too often; both confirm links on whole sets.
4. Groups are the connected components of all links, by alternating large-star and small-star.

With 32 bands of 4 minima, a pair at similarity 0.75 shares no bucket with probability 5e-6.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import map_arrow, stored
from eventide.llm.words import BETWEEN_SPACES, Words, blocks, find_words
from eventide.session import run_dir

SHINGLE_WORDS = 5
BANDS = 32
ROWS = 4
CELL = 200  # texts on either side of a comparison in one piece
SLACK = 0.19  # five standard deviations of a similarity estimated from 128 minima


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    hashes = words.windows(size)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            yield np.unique(hashes[a:b - size + 1])
        elif b > a:
            yield Words(None, None, words.hashes[a:b], None).windows(b - a)[:1]
        else:
            yield np.zeros(0, np.uint64)


def sets_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text of a column."""
    for _, data, offsets in blocks(texts):
        yield from shingle_sets(find_words(data, offsets, BETWEEN_SPACES))


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of each of ``count`` universal hash functions over the shingles."""
    rng = np.random.default_rng(20240229)
    factor = rng.integers(1, 1 << 63, count, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 1 << 63, count, np.uint64)[:, None]
    low = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(low, (factor * shingles[None, at:at + 512] + shift).min(axis=1), out=low)
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _profiles(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch.column(1)):
                sets = list(shingle_sets(find_words(data, offsets, BETWEEN_SPACES)))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([minima(s, count) if len(s) else None for s in sets], pa.list_(pa.int32())),
                ], ["id", "n_shingles", "content", "minima"])
    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(sets_of(batch.column(2)), sets_of(batch.column(3))):
                # A pair whose set sizes alone rule out the similarity needs no intersection.
                fits = 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
                both = len(np.intersect1d(a, b, assume_unique=True)) if fits else 0
                linked.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))
    return run


def confirm_links(pairs: DataFrame, texts: DataFrame, sketches: DataFrame, percent: int,
                  count: int) -> DataFrame:
    """The pairs ``(a, b)`` whose texts' shingle sets reach ``percent`` similarity."""
    least = int(count * (percent / 100 - SLACK))
    left = sketches.select(F.col("node").alias("a"), F.col("minima").alias("of_a"))
    right = sketches.select(F.col("node").alias("b"), F.col("minima").alias("of_b"))
    agree = F.size(F.filter(F.zip_with("of_a", "of_b", lambda x, y: x == y), lambda same: same))
    likely = pairs.join(left, "a").join(right, "b").where(agree >= least).select("a", "b")
    with_texts = (likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                  .select("a", "b", "text_a", "text_b"))
    return map_arrow(with_texts, _confirmed(percent), likely.schema)


def _linked_in_cells(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for row in range(len(batch)):
                few, whole = ([x for x in batch.column(name)[row].as_py() if x] for name in ("few", "all"))
                if not few or not whole:
                    continue
                sets = list(sets_of(pa.array([x["text"] for x in few + whole], pa.large_string())))
                _, codes = np.unique(np.concatenate(sets), return_inverse=True)
                ends = np.cumsum([len(s) for s in sets])
                starts = ends - [len(s) for s in sets]
                first = len(few)
                sizes, others = (ends - starts)[first:], codes[starts[first]:]
                for i, one in enumerate(few):
                    own = np.zeros(len(codes), np.int64)
                    own[codes[starts[i]:ends[i]]] = 1
                    both = np.add.reduceat(own[others], starts[first:] - starts[first])
                    close = np.flatnonzero(100 * both >= percent * (ends[i] - starts[i] + sizes - both))
                    # One link to each part is enough to join it.
                    for part, other in {whole[k]["part"]: whole[k]["node"] for k in close}.items():
                        if part != one["part"]:
                            a.append(one["node"])
                            b.append(other)
            kind = batch.schema.field("main").type
            yield pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], ["a", "b"])
    return run


def links_across(grouped: DataFrame, texts: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links between different parts among the members of shared buckets.

    ``grouped`` has one row per bucket and member, with the part (group) it is in so far. Buckets with
    the same largest part are taken together. Their members outside that part are compared with all
    their members, on whole sets, in cells of about ``CELL`` by ``CELL`` texts. So a bucket of any size
    is spread over many tasks, and only links leave a cell.
    """
    parts = grouped.groupBy("band", "part").agg(F.count("*").alias("n"))
    split = stored(parts.groupBy("band").agg(F.max_by("part", "n").alias("main"), F.count("*").alias("parts"))
                   .where("parts > 1").select("band", "main"), folder, "split")
    members = stored(grouped.join(split, "band").select("main", "node", "part").distinct(), folder, "open")
    sizes = stored(members.groupBy("main").agg(
        F.ceil(F.count("*") / CELL).cast("int").alias("rows"),
        F.ceil(F.count_if(F.col("part") != F.col("main")) / CELL).cast("int").alias("columns")), folder, "sizes")
    full = members.join(sizes, "main").join(texts.toDF("node", "text"), "node")
    entry = F.struct("node", "part", "text")
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    few = full.where("part != main").select("main", own("columns").alias("i"), every("rows").alias("j"), entry.alias("few"), F.lit(None).alias("all"))
    whole = full.select("main", every("columns").alias("i"), own("rows").alias("j"), F.lit(None).alias("few"), entry.alias("all"))
    cells = few.union(whole).groupBy("main", "i", "j").agg(F.collect_list("few").alias("few"), F.collect_list("all").alias("all"))
    kind = grouped.schema["node"].dataType.simpleString()
    return map_arrow(cells.select("main", "few", "all"), _linked_in_cells(percent), f"a {kind}, b {kind}")


def components(links: DataFrame, folder: str) -> DataFrame:
    """Connected components of the links ``(a, b)``: one row ``(node, component)`` per linked node.

    Alternates large-star (a node's larger neighbours move to its smallest neighbour) and small-star
    (its smaller ones do) until nothing changes. Then every link joins a node to the smallest id of
    its component. No step gathers the neighbours of a node.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), folder, "edges-0")
    before, step = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = state, step + 1
        both = edges.union(edges.select("b", "a"))
        lows = stored(both.groupBy("a").agg(F.min("b").alias("low")), folder, f"large-{step}")
        large = stored(both.join(lows, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct(), folder, f"large-edges-{step}")
        lows = stored(large.groupBy("a").agg(F.min("b").alias("low")), folder, f"small-{step}")
        moved = large.join(lows, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(moved.union(lows).distinct(), folder, f"edges-{step}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Words are split at white space and compared without the case of A-Z. Documents whose sets of
    five-word shingles share at least ``percent`` of their union are linked, and ``component_id`` is
    the smallest id that links lead to. One document per group has ``kept`` true. Null, empty and
    blank texts are linked with nothing. Rows that repeat an id count as one document and each come
    back; a row without an id is never linked, has no component and is kept. An empty table gives an
    empty result. Other columns are ignored.
    """
    folder = run_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_shingles long, content binary, minima array<int>"
    profiles = stored(map_arrow(texts, _profiles(bands * rows), schema), folder, "profiles")
    classes = stored(profiles.where("n_shingles > 0 AND id IS NOT NULL").groupBy("content").agg(
        F.min("id").alias("node"), F.first("minima").alias("minima")), folder, "classes")

    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                       lambda i: F.xxhash64(i, F.slice("minima", i * rows + 1, F.lit(rows))))
    members = stored(classes.select("node", F.explode(keys).alias("band")), folder, "bands")
    hubs = stored(members.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
                  .where("hub != last").select("band", "hub"), folder, "hubs")
    shared = stored(members.join(hubs, "band"), folder, "buckets")
    pairs = shared.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    links = stored(confirm_links(pairs, texts, classes, percent, bands * rows), folder, "links-hub")
    groups = components(links, f"{folder}/hub")

    grouped = stored(shared.join(groups, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("part")), folder, "grouped")
    more = stored(links_across(grouped, texts, percent, folder), folder, "links-across")
    if not more.isEmpty():
        groups = components(links.union(more), f"{folder}/all")

    named = profiles.join(classes.select("content", "node"), "content", "left").join(groups, "node", "left")
    linked = F.col("n_shingles") > 0
    component = F.when(linked, F.coalesce("component", "node", "id")).otherwise(F.col("id"))
    result = named.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
