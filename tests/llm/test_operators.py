"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made here."""

import datetime
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.llm import language, toxicity
from eventide.llm.contamination import contamination
from eventide.llm.line_runs import drop_repeated_runs
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.pieces import PieceModel, decode_pieces, encode_pieces
from eventide.llm.pseudonyms import pseudonymize
from eventide.llm.quality import quality
from eventide.llm.token_files import from_planes, read_token_files, to_planes, write_token_files
from eventide.llm.url_rules import judge_urls
from eventide.session import run_dir

# Extra columns named like the ones that the operators use inside.
SCHEMA = "doc_id long, text string, source string, id string, row string, node long, hash string, lang string"


def documents(spark, texts, lang=None):
    rows = [(i, t, None if i % 7 == 3 else f"host{i % 2}", "x", "y", 1, None, lang[i] if lang else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: near and exact copies, shared runs of lines, and odd rows."""
    rng = random.Random(5)
    base = [made_up_words(rng, 120) for _ in range(6)]
    out = [None, "", "  \n\t ", "One", "one", "a b c d", "\n\n", "x " * 3000]
    for words in base:
        out.append(" ".join(words))
        for changes in (0, 1, 3, 6, 12, 40):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(9999)}"
            out.append(" ".join(copy).upper() if changes == 1 else " ".join(copy))
    shared = [" ".join(made_up_words(rng, 20)) for _ in range(5)]
    for i in range(6):
        out.append("\n".join([f"own line {i}", *shared[i % 3:], "", shared[0], f"end {i}", shared[0]]))
    return out


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_contamination_equals_window_search(spark, texts, block_bytes):
    rng = random.Random(9)
    long = [t for t in texts if t and len(t) > 400][:4]
    items = [" ".join(t.split()[10:10 + n]) for t, n in zip(long, (13, 30, 5, 60))] + ["", None, "Own Line", " ".join(made_up_words(rng, 20))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for i, item in enumerate(items):
        words = split(item)
        size = min(13, len(words))
        for at in range(len(words) - size + 1) if size else ():
            windows[tuple(words[at:at + size])].add(str(i))
    want = []
    for text in texts:
        words, hit, found = split(text), set(), set()
        for window, own in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= own
        want.append((len(words), len(hit), sorted(found)))
    got = {r["doc_id"]: r for r in contamination(documents(spark, texts), benchmark, block_bytes=block_bytes).collect()}
    assert [(got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) for i in range(len(texts))] == want
    assert any(hits for _, hits, _ in want)


def test_repeated_runs_equal_search_of_all_runs(spark, texts):
    rng = random.Random(11)
    pool = [" ".join(made_up_words(rng, n)) for n in (60, 20, 5, 30, 10, 30, 70, 55, 1, 49, 12, 3, 80, 8)]
    texts = [*texts, "\n".join(pool), "\n".join(pool[:2]), "\n" + "\n\n\n".join(pool[6:9]) + "\n\n"]
    for i in range(40):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            at = rng.randrange(len(pool))
            parts += [*pool[at:at + rng.randrange(1, 7)], *rng.choice([[], [""], ["", " "], [f"own line {i}"]])]
        texts.append("\n".join(parts))
    seen, want = set(), []
    for text in texts:
        own, gone = (text or "").split("\n"), set()
        for at in range(len(own)):
            size, run = 0, ()
            for stop in range(at, len(own) if words_of(own[at]) else at):
                if words_of(own[stop]):
                    size += len(words_of(own[stop]))
                    run += (own[stop].strip(" "),)
                    if size >= 50:
                        if run in seen:
                            gone.update(range(at, stop + 1))
                        seen.add(run)
        stretches = [[]]
        for k, line in enumerate(own):
            if k in gone:
                stretches.append([])
            else:
                stretches[-1].append(line)
        left = [line for part in stretches if words_of(" ".join(part)) for line in part]
        want.append("\n".join(left) if gone else text)
    docs = documents(spark, texts)
    got = drop_repeated_runs(docs)
    assert got.columns == docs.columns
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == want
    assert want.count("") > texts.count("") + 2


def test_quality_counts_and_furniture(spark, texts):
    got = {r["doc_id"]: r for r in quality(documents(spark, texts), line_docs=2, line_share=0.0).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words, places = words_of(text), defaultdict(list)
        for at in range(len(words) - 2):
            places[tuple(words[at:at + 3])].append(at)
        repeated = {at + k for own in places.values() if len(own) > 1 for at in own for k in range(3)}
        full = [x for x in text.split("\n") if words_of(x)]
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["n_dup_lines"] == len(full) - len(set(full))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row["base_failed"] and row["kept"])
    menu = ["menu " * 30 + "\n" + " ".join(f"t{i}x{k}" for k in range(60 if i < 6 else 10)) for i in range(12)]
    rows = quality(spark.createDataFrame([(i, t, "h") for i, t in enumerate(menu)], "doc_id long, text string, source string"),
                   line_docs=5, max_repeated=1.0, max_lost=0.6, min_words=5).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [i < 6 for i in range(12)]
    assert "menu" not in rows[0]["text"] and "t0x1" in rows[0]["text"]


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # All numbers, addresses and dates here are made up for the test.
    text = ("card 4785380592391139 or 4785-3805-9239-1139, not 4785380592391138; +1 (152) 555-3824; Ab.12@mail.example.com; "
            "10.0.255.3 but 300.1.1.1; 1987-02-28 but 1987-02-30; 123-45-6789")
    first, again, none, empty = (r for r in pseudonymize(documents(spark, [text, "see ab.12@mail.example.com", None, ""]), "k").orderBy("doc_id").collect())
    new = first["text"]
    shape = lambda t: re.sub("[a-z]", "a", re.sub(r"\d", "0", t.lower()))
    assert re.sub(r"0+\.0+\.0+\.0+", "ip", shape(new)) == re.sub(r"0+\.0+\.0+\.0+", "ip", shape(text))
    plain, dashed = re.search(r"card (\d+) or ([\d-]+)", new).groups()
    assert plain == dashed.replace("-", "") != "4785380592391139"
    assert sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(plain))) % 10 == 0
    assert "4785380592391138" in new and "300.1.1.1" in new and "1987-02-30" in new and first["n_replaced"] == 7
    assert re.search(r"\S+@mail\.example\.com", new)[0] == again["text"][4:] != "ab.12@mail.example.com"
    assert (none["text"], none["n_replaced"], empty["text"]) == (None, 0, "")


def test_pseudonyms_of_cards_next_to_other_numbers(spark):
    # All numbers here are made up for the test.
    plain, spaced, short = "4785380592391139", "4785 3805 9239 1139", "3782 822463 10005"
    forms = [f"{plain}", f"{spaced} 05/27", f"{plain} 123", f"order 12 {plain}", f"1234 {spaced} 05/27", f"{plain}-123 1",
             f"{short} 1234", f"7 {short}", f"{plain} {short}", f"{spaced} 10.0.255.3", f"{spaced} 152-555-3824"]
    rows = pseudonymize(documents(spark, forms), "k").orderBy("doc_id").collect()
    new = rows[0]["text"]
    new_spaced = " ".join(new[i:i + 4] for i in range(0, 16, 4))
    new_short = rows[7]["text"][2:]
    assert new != plain and new_short != short
    assert [r["text"] for r in rows[:9]] == [
        t.replace(plain, new).replace(spaced, new_spaced).replace(short, new_short) for t in forms[:9]]
    assert [r["n_replaced"] for r in rows] == [1] * 8 + [2] * 3
    for row, other in zip(rows[9:], ("10.0.255.3", "152-555-3824")):
        assert row["text"].startswith(new_spaced + " ") and other not in row["text"]


def test_pseudonyms_of_european_dates_and_numbers(spark):
    # All dates and numbers here are made up for the test.
    formats = {"%Y-%m-%d": [], "%d.%m.%Y": [], "%m/%d/%Y": [], "%d/%m/%Y": []}
    days = [datetime.date(1600, 2, 1) + datetime.timedelta(days=97 * i) for i in range(2200)]
    values = [(form, day.strftime(form)) for form in formats for day in days if form != "%d/%m/%Y" or day.day > 12]
    rows = pseudonymize(spark.createDataFrame([(i, v) for i, (_, v) in enumerate(values)], "doc_id long, text string"), "k").orderBy("doc_id").collect()
    for (form, old), row in zip(values, rows, strict=True):
        formats[form].append(datetime.datetime.strptime(row["text"], form))
    new = [r["text"] for r in rows]
    assert len(set(new)) == len(set(v for _, v in values)) and sum(a == v for a, (_, v) in zip(new, values)) < 40
    text = "+49 30 1234567, +33 1 42 68 53 00, +44 (0)20 7946 0958, 31.02.1999, 31/31/1999, 3+4 12345"
    changed = pseudonymize(documents(spark, [text]), "k").first()
    assert re.sub(r"\d", "0", changed["text"]) == re.sub(r"\d", "0", text) and changed["n_replaced"] == 3
    assert changed["text"].startswith("+49 3") and changed["text"].endswith("31.02.1999, 31/31/1999, 3+4 12345")


def test_pseudonyms_never_collide(spark):
    rows = [(i, f"{i // 65536 + 1}.7.{i // 256 % 256}.{i % 256}") for i in range(0, 200_000, 97)]
    found = pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "k")
    assert found.select("text").distinct().count() == len(rows)


@pytest.fixture(scope="module")
def piece_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_equal_the_library(piece_file):
    import sentencepiece

    rng = random.Random(3)
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
    odd = ["", " ", "  a  b ", "\n\n hello\nworld ", "a" * 50, "日本語 😀 ok\t\ttabs", " " * 40 + "x", "<s> <0x41>"]
    odd += ["".join(rng.choices("abcdeé  tions.,\n", k=150)) for _ in range(200)]
    model = PieceModel(piece_file)
    assert [ids.tolist() for ids in model.encode(odd)] == library.encode(odd)
    assert [model.decode(ids.tolist()) for ids in model.encode(odd)] == odd


def test_piece_round_trip_of_a_table(spark, texts, piece_file):
    encoded = encode_pieces(documents(spark, texts), piece_file)
    assert [r["text"] for r in decode_pieces(encoded, piece_file).orderBy("doc_id").collect()] == texts


@pytest.mark.parametrize("bits", [1, 8])
def test_token_files_hold_the_library_ids_in_order(spark, texts, bits):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        config = file.read()
    more = [*texts, "It's É ÑANDÚ ΑΣ İx <|endoftext|> é 日本", "a<|startoftext|>b\x0b\x85c"]
    docs = documents(spark, more).repartition(3)
    files = write_token_files(docs, config, run_dir(spark, "token-test"), 2, bits=bits)
    got = read_token_files(spark, files).orderBy("doc_id").collect()
    library, start = Tokenizer.from_str(config), 0
    import zlib

    import numpy as np
    for row, text in zip(got, more, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    ids = np.arange(1001, dtype=np.uint32) * 77
    assert (from_planes(to_planes(ids, bits), len(ids), bits) == ids).all()


def test_url_rules_equal_a_plain_search(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    urls = [None, "", "no scheme", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/1?q", "http://a.example.com/en/", "http://notexample.com/en/x",
            "https://x.net/es/#top", "https://x.net/e", "ftp://example.com?x/en/", "http://example.com/en/a://b"] * 5
    rng = random.Random(2)
    urls += [f"http://{rng.choice(['', 'www.', 'm.'])}example.{rng.choice(['com', 'net'])}/{rng.choice(['en', 'es'])}/{i % 9}" for i in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).orderBy("page_id").collect()
    for url, row in zip(urls, got, strict=True):
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert tuple(row)[1:] == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    parts = {"aa": ["tion", "the", "ing", "er"], "bb": ["ung", "sch", "keit", "ß"], "cc": ["ció", "ñ", "llo", "que"]}
    lang = [("aa", "bb", "cc")[i % 3] for i in range(240)]
    rows = [" ".join("".join(rng.choices(parts[x], k=3)) for _ in range(60)) for x in lang]
    model = language.train(documents(spark, rows[:150], lang))
    odd = [None, "", "½ ² Ⅷ 3", "Тест " * 200]
    got = language.identify(documents(spark, rows[150:] + odd), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got[:90]] == lang[150:] and all(r["accepted"] for r in got[:90])
    assert [(r["lang_pred"], r["score"]) for r in got[90:93]] == [("und", 0.0)] * 3
    assert not any(r["accepted"] for r in got[90:])


def test_toxicity_of_held_out_texts(spark):
    # The insults are invented words.
    rng = random.Random(6)
    toxic = [int(i % 4 == 0) for i in range(400)]
    rows = [" ".join(made_up_letters(rng, 40) + (["you", rng.choice(["blorg", "snarf"])] if t else ["you"])) for t in toxic]
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 300] + [(300, None)], "doc_id long, toxic int")
    docs = documents(spark, rows + [None, ""]).withColumn("toxic", F.lit("x")).withColumn("label_id", F.lit(1))
    got = toxicity.score(docs, toxicity.train(docs, labels)).orderBy("doc_id").collect()
    assert sum(r["predicted"] == t for r, t in zip(got[300:400], toxic[300:])) >= 97
    assert all(0 <= r["score"] <= 1 for r in got) and got[400]["predicted"] == 0


def made_up_letters(rng, n):
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


def test_empty_and_repeated_rows(spark, piece_file):
    """Empty tables give empty results; repeated rows each come back alike."""
    none = documents(spark, ["x"]).limit(0)
    tests = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    operators = [near_duplicates, lambda d: contamination(d, tests), drop_repeated_runs, quality, lambda d: pseudonymize(d, "k"),
                 lambda d: encode_pieces(d, piece_file)]
    twice = documents(spark, ["one line " * 30, None]).union(documents(spark, ["one line " * 30, None]))
    for operator in operators:
        assert operator(none).count() == 0
        rows = operator(twice).where(F.col("doc_id") == 0).collect()
        assert len(rows) == 2 and rows[0] == rows[1]
