"""The corpus pipeline: from raw documents to token ids, in stages that each write their result.

Every stage is a function ``(spark, docs, sf_dir)``. Its result is written as Parquet and read again
as the next stage's documents, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import jobs, language
from eventide.llm.contamination import contamination
from eventide.llm.frames import only_ids, stored
from eventide.llm.line_runs import drop_repeated_runs
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.pieces import decode_pieces, encode_pieces
from eventide.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter and those unlike every known language."""
    found = language.identify(docs, language.train(docs))
    return only_ids(docs, found.where(~F.col("accepted")).select("doc_id"), "doc_id", keep=False)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes later copies of repeated runs of lines, and documents that consisted of nothing else."""
    kept = drop_repeated_runs(docs).where(F.coalesce("text", F.lit("")) != "")
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    found = near_duplicates(docs)
    return only_ids(docs, found.where(~F.col("kept")).select("doc_id"), "doc_id", keep=False)


def without_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    found = contamination(docs, jobs.table(spark, sf_dir, "benchmark"))
    return only_ids(docs, found.where("contaminated").select("doc_id"), "doc_id", keep=False)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, with the text that they decode to."""
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    return decode_pieces(encode_pieces(docs, model), model)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("test passages", without_test_passages),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder; returns what the last one makes."""
    folder = run_dir(spark, "corpus")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"{number}-{name.replace(' ', '-')}")
    return docs
