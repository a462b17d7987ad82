"""Language identification: the nearest of several centroids per language, by letter trigrams.

A text becomes the counts of its letter trigrams in hashed slots, weighted by how rare each slot is
among the training documents, and scaled to length one. Each language is described by several
centroids, since its texts are not all alike (prose, tables, shouted lines). A text takes the language
of the centroid with the highest cosine, and is rejected when even that one is far away, measured
against the training texts around the same centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import map_arrow
from eventide.llm.words import runs

SLOTS = 1 << 12
CENTROIDS = 4
SAMPLE = 1500
TEXT_BYTES = 1 << 20
TEXTS = 256  # each has SLOTS numbers while it is compared
LONG_TEXT = 500  # trigrams
UNDETERMINED = "und"
# For every code point of the basic plane: itself for letters, a space for all else.
_LETTERS = np.array([c if chr(c).isalpha() else 32 for c in range(1 << 16)], np.uint32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the text's letter trigrams in ``SLOTS`` hashed slots, without case."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letters = np.where(points < 1 << 16, _LETTERS[np.minimum(points, 0xFFFF)], points)
    codes = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77)
             + letters[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    codes = codes[(letters[1:-1] != 32)]
    return np.bincount(codes >> np.uint32(20), minlength=SLOTS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    limits: np.ndarray  # the lowest cosine accepted for each centroid, for long texts
    rarity: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.rarity)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Per text the language, the cosine and whether it is near enough to be accepted."""
        clear = np.array([has_letter(t) for t in texts], bool)
        names, score, accepted = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        at = np.flatnonzero(clear)
        if len(at) and self.languages:
            counts = np.stack([trigram_counts(texts[i]) for i in at])
            cosines = self.vectors(counts) @ self.centroids.T
            best = cosines.argmax(axis=1)
            score[at] = np.clip(cosines[np.arange(len(at)), best], 0, 1)
            # A short text shows few of its language's trigrams, so less is asked of it.
            accepted[at] = score[at] >= self.limits[best] * np.minimum(1, np.sqrt(counts.sum(axis=1) / LONG_TEXT))
            for i, b in zip(at, best):
                names[i] = self.languages[b]
        return names, score, accepted


def clustered(vectors: np.ndarray, count: int, turns: int = 12) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means; the first is the mean, the next lie farthest."""
    centres = [_unit(vectors.mean(axis=0))]
    while len(centres) < min(count, len(vectors)):
        centres.append(vectors[(vectors @ np.stack(centres).T).max(axis=1).argmin()])
    centres = np.stack(centres)
    for _ in range(turns):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.stack([_unit(vectors[nearest == k].mean(axis=0)) if (nearest == k).any() else centres[k]
                            for k in range(len(centres))])
    return centres


def _slot_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the task's texts use each slot, and in the last slot how many texts there are."""
    total = np.zeros(SLOTS + 1, np.int64)
    for batch in batches:
        for row, stop in runs(batch.column(0), TEXT_BYTES):
            for text in batch.column(0).slice(row, stop - row).to_pylist():
                total[:-1] += trigram_counts(text) > 0
                total[-1] += 1
    if total[-1]:
        yield pa.RecordBatch.from_pydict({"slot": np.arange(SLOTS + 1), "docs": total})


def _fitter(rarity: np.ndarray, centroids: int, slack: float):
    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        model = LanguageModel([], np.zeros((0, SLOTS)), np.zeros(0), rarity)
        vectors = model.vectors(np.stack([trigram_counts(t) for t in sample["text"]]))
        centres = clustered(vectors, centroids)
        cosines = vectors @ centres.T
        nearest = cosines.argmax(axis=1)
        limits = [slack * np.quantile(cosines[nearest == k, k], 0.05) if (nearest == k).any() else 0.0 for k in range(len(centres))]
        return pd.DataFrame({"lang": sample["lang"].iloc[0], "centroid": list(centres.astype("f8")), "near": limits})
    return fit


def train(labelled: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS, slack: float = 0.5) -> LanguageModel:
    """A model from the rows ``(text, lang)``.

    Slot rarity counts all rows. The centroids of each language come from about ``sample`` of its
    texts, picked by hash; that bounds the memory of fitting. A text is rejected later when its cosine
    is below ``slack`` times what 95 % of the training texts reach with the same centroid. Rows with
    null, or with no letter in the text, teach nothing.
    """
    rows = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = map_arrow(rows.select("text"), _slot_documents, "slot long, docs long").groupBy("slot").agg(
        F.sum("docs").alias("docs")).toPandas()
    used = np.zeros(SLOTS + 1)
    used[counts["slot"].to_numpy()] = counts["docs"].to_numpy()
    rarity = (np.log((1 + used[-1]) / (1 + used[:-1])) + 1).astype(np.float32)
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample / size)).otherwise(share)
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["lang", "text"])
    fitted = picked.groupBy("lang").applyInPandas(
        _fitter(rarity, centroids, slack), "lang string, centroid array<double>, near double").toPandas()
    fitted = fitted.sort_values(["lang", "near"])
    centres = np.array(fitted["centroid"].tolist(), np.float32).reshape(len(fitted), SLOTS)
    return LanguageModel(fitted["lang"].tolist(), centres, fitted["near"].to_numpy(), rarity)


def _predictor(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop in runs(batch.column(1), TEXT_BYTES, TEXTS):
                names, score, accepted = model.value.predict(batch.column(1).slice(row, stop - row).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, stop - row), pa.array(names), pa.array(score),
                                                  pa.array(accepted)], ["id", "lang_pred", "score", "accepted"])
    return run


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred``, ``score`` (the cosine) and ``accepted``.

    Null texts and texts without a letter are ``und`` with score 0, and not accepted. Whole texts are
    read; repeated rows each come back; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, accepted boolean"
    return map_arrow(rows, _predictor(shared), schema).withColumnRenamed("id", id_col)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from its id alone: crc32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
