"""Ready-made corpus jobs over a table folder; each is ``job(spark, root)`` and reads whole tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import language, toxicity
from eventide.llm.contamination import contamination
from eventide.llm.importance import resample
from eventide.llm.line_runs import drop_repeated_runs
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.pieces import decode_pieces, encode_pieces
from eventide.llm.pseudonyms import pseudonymize
from eventide.llm.quality import quality
from eventide.llm.token_counts import count_tokens
from eventide.llm.token_files import read_token_files, write_token_files
from eventide.llm.url_rules import ALLOW, BLOCK, judge_urls
from eventide.session import run_dir

# Which pages to crawl on: host, path and verdict.
PAGE_RULES = [("com", "/", ALLOW), ("example.com", "/en/", BLOCK), ("www.example.com", "/en/", ALLOW),
              ("net", "/es/", BLOCK), ("net", "/fr/", BLOCK)]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """The content of a tokenizer's file in the folder that the variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_round_trip(spark: SparkSession, root: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again: doc_id, pieces and text."""
    content = tokenizer_file(model)
    return decode_pieces(encode_pieces(table(spark, root, "documents"), content), content)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document its near-duplicate group (the smallest doc_id in it) and whether it is kept."""
    return near_duplicates(table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document how many words lie in benchmark passages, which items, and the verdict.

    ``items_sha256`` is the digest of the comma-joined sorted item ids.
    """
    found = contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def token_file_contents(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json",
                        end_id: int = 2) -> DataFrame:
    """Writes all documents as token files in id order, and returns per document what they hold."""
    files = write_token_files(table(spark, root, "documents"), tokenizer_file(tokenizer).decode(),
                              run_dir(spark, "token-files"), end_id)
    return read_token_files(spark, files)


def pseudonymized_documents(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by keyed pseudonyms of the same format.

    The secret key is ``key`` or the variable PSEUDONYM_KEY. Without either, each run draws a key of its own,
    so its pseudonyms link values within the run only and nobody can undo them.
    """
    return pseudonymize(table(spark, root, "documents"), key or os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document the counts and verdict of the quality rules, without its text."""
    return quality(table(spark, root, "documents")).drop("text")


def documents_without_repeated_runs(spark: SparkSession, root: str) -> DataFrame:
    """The documents with later copies of repeated runs of lines deleted."""
    return drop_repeated_runs(table(spark, root, "documents"))


def language_model(spark: SparkSession, root: str) -> language.LanguageModel:
    """A language model of the labelled documents outside the held-out third."""
    docs = table(spark, root, "documents")
    return language.train(docs.where(language.fold("doc_id", 3) != 1))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document its predicted language, and whether it was held out from training."""
    docs = table(spark, root, "documents")
    found = language.identify(docs, language_model(spark, root))
    return found.select("doc_id", (language.fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per page whether its url may be used, by the page rules."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, root, "pages"), rules)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document its toxicity score, and whether it was held out from training."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = toxicity.train(docs, labels.where(language.fold("doc_id", 5) != 0))
    found = toxicity.score(docs, model)
    return found.select("doc_id", (language.fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document its likeness to the benchmark's words, and its rank if it is among the tenth drawn."""
    found = resample(table(spark, root, "documents"), table(spark, root, "benchmark"), percent=10, longest=1)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def document_token_counts(spark: SparkSession, root: str, model: str = "piece_bpe_32k.model", limit: int = 4096) -> DataFrame:
    """Per document its size in bytes and SentencePiece tokens, and whether it is over a context's limit."""
    return count_tokens(table(spark, root, "documents"), tokenizer_file(model), limit)
