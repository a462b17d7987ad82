"""The stages of the corpus pipeline on rows made up for the test: odd rows, empty tables, what each keeps."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, wanted_id long, run_id string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A table folder with a benchmark and documents of two made-up languages, each odd in its own way."""
    rng = random.Random(12)
    parts = {"aa": ["tion", "the", "ing", "er"], "bb": ["ung", "sch", "keit", "ß"]}
    prose = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    texts = [(prose("aa" if i % 2 else "bb", 80), "aa" if i % 2 else "bb") for i in range(60)]
    passage, lines = prose("aa", 40), "\n".join(prose("aa", 20) for _ in range(4))
    texts += [(texts[0][0], "bb"), (f"{texts[1][0]} {passage}", "aa"), (f"{prose('aa', 30)}\n{lines}", "aa"), (f"{prose('aa', 30)}\n{lines}", "aa"),
              (None, None), ("", "aa"), ("½ 12", None), (prose("bb", 60_000), None)]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or ""), 1, "x") for i, (t, lang) in enumerate(texts)], SCHEMA)
    root = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.parametrize(("name", "gone"), [("language", {64, 65, 66}), ("repeated lines", {60, 64, 65}), ("near duplicates", {60}), ("test passages", {61})])
def test_stage_drops_only_its_own_cases(spark, folder, name, gone):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = STAGES[name](spark, docs, folder)
    assert kept.columns == docs.columns
    rows = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert set(range(docs.count())) - rows.keys() == gone
    changed = {r["doc_id"] for r in docs.collect() if r["doc_id"] in rows and rows[r["doc_id"]] != r["text"]}
    assert changed == ({63} if name == "repeated lines" else set())


@pytest.mark.parametrize("name", list(STAGES))
def test_stage_on_an_empty_table(spark, folder, name):
    assert STAGES[name](spark, spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False)), folder).count() == 0


def test_whole_pipeline(spark, folder):
    done = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in done.collect()} == set(range(68)) - {60, 61, 64, 65, 66}
