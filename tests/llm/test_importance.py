"""Importance resampling against a plain recomputation. All texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from eventide.llm import importance
from eventide.llm.importance import resample
from eventide.llm.words import blocks

SCHEMA = "doc_id long, text string, id string, rank int, bucket string"


def plain_resample(docs, target, percent, min_words, longest, buckets, seed):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def found(text):
        own = words(text)
        runs = (" ".join(own[i:i + n]) for n in range(1, longest + 1) for i in range(len(own) - n + 1))
        return [zlib.crc32(run.encode()) % buckets for run in runs]

    features = {i: found(text) for i, text in docs}
    s, t = Counter(b for own in features.values() for b in own), Counter(b for text in target for b in found(text))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out = {}
    for i, text in docs:
        weight = math.floor(sum(gain[b] for b in features[i]) / len(features[i])) if features[i] else 0
        draw = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(words(text)), len(features[i]), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None]
    fit = sorted((i for i in out if out[i][0] >= min_words), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(fit[:percent * len(fit) // 100], 1):
        out[i][4] = rank
    return out


@pytest.mark.parametrize(("longest", "block"), [(1, 1 << 22), (3, 64)])
def test_resample_equals_plain_recomputation(spark, monkeypatch, longest, block):
    rng = random.Random(longest)
    texts = [None, "", " - ", "One one ONE", "É é\x00a-b", "日本 x", "word " * 5000]
    texts += [" ".join(rng.choices(["red", "Green", "blue,", "x\n", "ñu", "no-one"], k=rng.randrange(60))) for _ in range(150)]
    target = [None, "", "Red ñu red ñu", "blue"]
    docs = list(enumerate(texts))
    got = resample(spark.createDataFrame([(*row, "x", 1, "y") for row in docs], SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"),
                   percent=30, min_words=5, longest=longest, buckets=97, seed=7).collect()
    assert {r["doc_id"]: list(r)[1:] for r in got} == plain_resample(docs, target, 30, 5, longest, 97, 7)
    monkeypatch.setattr(importance, "BLOCK_BYTES", block)
    for _, data, offsets in blocks(pa.array(texts), 1000):
        cut = importance.features(data, offsets, longest, 97)
        monkeypatch.setattr(importance, "BLOCK_BYTES", 1 << 22)
        assert all((a == b).all() for a, b in zip(cut, importance.features(data, offsets, longest, 97)))
        monkeypatch.setattr(importance, "BLOCK_BYTES", block)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c " * 9, "", 0, "")] * 3 + [(2, "d e f " * 9, "", 0, "")], SCHEMA)
    none = docs.limit(0)
    assert resample(none, docs, 10).count() == 0
    rows = resample(docs, none, 50).collect()
    assert len(rows) == 4 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
    assert len({tuple(r)[:-1] for r in rows if r["doc_id"] == 1}) == 1
