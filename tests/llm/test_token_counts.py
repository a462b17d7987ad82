"""Token counts against the sentencepiece library. All texts are made up for the test."""

import os
import random

import pytest
import sentencepiece

from eventide.llm import token_counts
from eventide.llm.token_counts import MergeTable, count_tokens


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    letters = "ABCDEFabcdefghijklmnopqrstuvwxyz0123456789+/"
    return ["", " ", "  a  b ", "\n\n hello\nworld ", "a" * 50, "日本語 😀 ok\t\ttabs", " " * 4000 + "x", "<s> <0x41> ▁x </s>", "x\0y",
            "ACGT" * 3000, "=-" * 500, "." * 1001, "".join(rng.choices(letters, k=20_000)),
            *("".join(rng.choices("abcdeé  tions.,\n", k=150)) for _ in range(300)), *("".join(rng.choices("aab ", k=150)) for _ in range(300))]


@pytest.mark.parametrize("block", [1 << 20, 100])
def test_counts_equal_the_library(monkeypatch, model, texts, block):
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", block)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    merges = MergeTable(model)
    assert merges.count(texts).tolist() == list(map(len, library.encode(texts)))
    for text in texts:
        assert "".join(merges.parts(text, block)) == (f" {text}" if text else "")


def test_table_with_null_empty_and_repeated_rows(spark, model, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate([None, *texts, texts[3], texts[3]])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, id string, n_tokens int")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = count_tokens(docs.union(docs.where("doc_id = 5")), model, 100).orderBy("doc_id").collect()
    assert len(got) == len(rows) + 1 and got[5] == got[6]
    for row in got:
        text = rows[row["doc_id"]][1] or ""
        n = len(library.encode(text))
        assert tuple(row)[1:] == (len(text.encode()), n, n > 100)
    assert count_tokens(docs.limit(0), model, 100).count() == 0
