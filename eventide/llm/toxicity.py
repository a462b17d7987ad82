"""Toxicity scores: gradient-boosted trees over a few dense features, with isotonic calibration.

The features of a text are how dense words of an insult lexicon are, how often they stand near a word
that addresses the reader, and its shares of capitals, punctuation, exclamation marks and obfuscated
words (``id!ot``). The lexicon is learned from the labelled texts: words that far more toxic than
clean documents have. It needs no word list per language.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import map_arrow, stored
from eventide.llm.words import runs
from eventide.session import run_dir

SAMPLE = 20_000
LEXICON_WORDS = 1_000
LEAST_DOCUMENTS = 5
LEAST_ODDS = 2.5  # natural logarithm: a lexicon word is 12 times as likely in a toxic document
NEAR_WORDS = 5
TEXT_BYTES = 1 << 20
_WORD = re.compile(r"[^\W\d_]+")
_HIDDEN = re.compile(r"(?<!\S)[^\W\d_]+(?:[*@$!01345#.][^\W\d_]+)+")
# Words that address the reader, in English, German, French and Spanish.
ADDRESS = frozenset("you your yours yourself u du dich dir dein deine sie ihr euch tu te toi ton ta vous votre usted ustedes ti tus su".split())


def _words(text: str) -> list[str]:
    """The text's letter words in lower case; hidden words count in full (``id!ot`` as ``idot``)."""
    lowered = text.lower()
    return _WORD.findall(_HIDDEN.sub(lambda m: re.sub(r"[^\w]|[\d_]", "", m[0]), lowered))


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The dense features of one text; all zero for an empty one."""
    words = _words(text)
    n, size = max(1, len(words)), max(1, len(text))
    hits: list[int] = []
    if not lexicon.keys().isdisjoint(words):
        hits = [i for i, w in enumerate(words) if w in lexicon]
    near = sum(not ADDRESS.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    letters = sum(map(len, words))
    marks = size - letters - text.count(" ")
    capitals = len(re.findall(r"[A-ZÀ-ÖØ-Þ]", text))
    return [len(hits) / n, math.log1p(len(hits)), max((lexicon[words[i]] for i in hits), default=0.0), near / n,
            capitals / size, marks / size, text.count("!") / size, len(_HIDDEN.findall(text)) / n]


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: object  # None if the training rows have only one label
    calibration: object
    base: float  # share of toxic training rows


def _word_documents(known: frozenset[str] | None):
    """Per task, in how many texts each word occurs: all words, or only ``known`` ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                own = set(_words(text))
                found.update(own if known is None else own & known)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "docs"])
    return run


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_WORDS) -> dict[str, float]:
    """Words with the log odds that a toxic rather than a clean text of ``(text, toxic)`` has them.

    The ``size`` commonest words with high odds are kept, out of the ``50 * size`` commonest of toxic texts.
    """
    def counts(label: int, known: frozenset[str] | None) -> DataFrame:
        texts = labelled.where(F.col("toxic") == label).select("text")
        return map_arrow(texts, _word_documents(known), "word string, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))

    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    common = counts(1, None).where(F.col("docs") >= LEAST_DOCUMENTS).orderBy(F.desc("docs"), "word").limit(50 * size)
    toxic = {r["word"]: r["docs"] for r in common.collect()}
    clean = {r["word"]: r["docs"] for r in counts(0, frozenset(toxic)).collect()} if toxic else {}
    odds = {w: math.log((n + 0.5) / (sizes.get(1, 0) + 1)) - math.log((clean.get(w, 0) + 0.5) / (sizes.get(0, 0) + 1))
            for w, n in toxic.items()}
    chosen = sorted((w for w in odds if odds[w] >= LEAST_ODDS), key=lambda w: (-toxic[w], w))[:size]
    return {w: odds[w] for w in chosen}


def _featured(lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lexicon.value
        for batch in batches:
            for row, stop in runs(batch.column(1), TEXT_BYTES):
                rows = [features(t or "", known) for t in batch.column(1).slice(row, stop - row).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, stop - row), pa.array(rows, pa.list_(pa.float64()))],
                                                 ["id", "features"])
    return run


def with_features(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """The rows ``(id, text)`` as ``(id, features)``, a vector for the trees."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)
    kind = rows.schema["id"].dataType.simpleString()
    found = map_arrow(rows.select("id", "text"), _featured(shared), f"id {kind}, features array<double>")
    return found.select("id", array_to_vector("features").alias("features"))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", sample: int = SAMPLE, lexicon_words: int = LEXICON_WORDS) -> ToxicityModel:
    """A model learned from about ``sample`` labelled documents, picked by a hash of their id.

    Equal texts count once. Null labels and texts teach nothing; other columns are ignored. A fifth of the
    sample is kept from the trees and the lexicon, which has up to ``lexicon_words`` words, and calibrates them.
    """
    folder = run_dir(docs.sparkSession, "toxicity")
    marked = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("toxic"))
    share = min(1.0, sample / max(1, marked.count()))
    picked = marked.where(F.pmod(F.xxhash64("label_id"), F.lit(1 << 20)) < share * (1 << 20))
    # The labels picked are bounded by the sample size, so they are sent to the documents.
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("label_id"), F.col(text_col).alias("text"))
    rows = stored(texts.join(F.broadcast(picked), "label_id").groupBy(F.xxhash64("text").alias("id")).agg(
        F.first("text").alias("text"), F.max("toxic").alias("toxic")), folder, "training")
    base = rows.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < base < 1:
        return ToxicityModel({}, None, None, base)
    held = F.pmod(F.col("id"), F.lit(5)) == 0
    lexicon = learn_lexicon(rows.where(~held), lexicon_words)
    table = stored(with_features(rows, lexicon).join(rows.select("id", F.col("toxic").cast("double").alias("toxic")), "id"),
                   folder, "features")
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(table.where(~held))
    raw = trees.transform(table.where(held)).select(vector_to_array("probability")[1].alias("raw"), "toxic")
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(raw) if raw.head(1) else None
    return ToxicityModel(lexicon, trees, calibration, base)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.5 on).

    Whole texts are read. Null and empty texts have all features zero and get the score of such a
    text. Repeated rows each come back; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if model.trees is None:
        scored = rows.select("id", F.lit(float(model.base)).alias("score"))
    else:
        scored = model.trees.transform(with_features(rows, model.lexicon)).select(
            "id", vector_to_array("probability")[1].alias("raw"))
        scored = model.calibration.transform(scored) if model.calibration else scored.withColumnRenamed("raw", "score")
    bounded = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score")))
    return scored.select(F.col("id").alias(id_col), bounded.alias("score"), (bounded >= 0.5).cast("int").alias("predicted"))
