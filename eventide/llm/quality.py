"""Quality rules for documents: counts within each text, and lines that a host repeats everywhere.

The rules run as column functions. Repeated words inside a text come from its three-word windows,
whose hashes and positions are sorted as one array of numbers per document. Across documents, every
distinct line of a host is counted once per document; lines above the limits are page furniture
(menus, notices) and leave the text, and a document that was mostly furniture is rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import stored
from eventide.session import run_dir

SPACES = "\t\n\v\f\r"  # and the space itself
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3


def with_repeated_words(df: DataFrame, name: str) -> DataFrame:
    """Adds how many words lie in three-word windows that occur at least twice in the array ``words``.

    Each window becomes one number, a hash in the upper part and its position in the lower, so one
    sort of plain numbers puts equal windows side by side. Hashes keep about 2**62 / n values for n
    windows; some two different windows of a 500-word text share one with probability 1e-11.
    """
    def joined(hashes: Column, place: int) -> Column:
        later = F.slice("hashes", F.lit(place + 1), F.col("n").cast("int"))
        return F.zip_with(hashes, later, lambda a, b: a.bitwiseXOR(F.shiftleft(b, place)))

    df = df.withColumn("n", F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)).cast("long"))
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    df = df.withColumn("numbered", joined(joined(F.slice("hashes", F.lit(1), F.col("n").cast("int")), 1), 2))
    df = df.withColumn("spread", F.floor(F.lit(2**62) / F.greatest("n", F.lit(1))))
    df = df.withColumn("numbered", F.sort_array(F.transform(
        "numbered", lambda x, i: F.pmod(x, F.col("spread")) * F.col("n") + i)))

    def repeated(x: Column, i: Column) -> Column:
        base = x - x % F.col("n")
        return (F.get("numbered", i + 1) < base + F.col("n")) | (F.get("numbered", i - 1) >= base)

    df = df.withColumn("places", F.sort_array(F.transform(F.filter("numbered", repeated), lambda x: x % F.col("n"))))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate("places", start, lambda s, p: F.struct(
        (p + WINDOW).alias("end"), (s["n"] + WINDOW - F.greatest(F.lit(0), s["end"] - p)).alias("n")), lambda s: s["n"])
    return df.withColumn(name, F.coalesce(covered, F.lit(0))).drop("n", "spread", "places", "numbered", "hashes")


def _spaced(text: Column) -> Column:
    """``text`` with every white-space character between words as a plain space."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), SPACES, text)


def _has_word(line: Column) -> Column:
    return F.trim(_spaced(line)) != ""


def _line_hash(line: Column) -> Column:
    """Lines are compared without case and outer spaces."""
    return F.xxhash64("host", F.lower(F.trim(line)))


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
            min_words: int = 50, max_repeated: float = 0.5, line_docs: int = 20, line_share: float = 0.01,
            max_lost: float = 0.5) -> DataFrame:
    """One row per document: id, counts, the verdict and the text without furniture lines.

    ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words`` describe the text; ``base_failed`` marks fewer
    than ``min_words`` words or more than ``max_repeated`` of them repeated. A line is furniture if
    more than ``line_docs`` documents and more than ``line_share`` of the documents of its host have
    it; ``n_lost_chars`` are the characters in such lines. ``kept`` is false for ``base_failed`` documents
    and for those that lose more than ``max_lost`` of their characters.

    A null text counts as empty. Documents without a host form a host of their own. Rows that repeat
    an id count as one document for line counts and each come back; rows without an id have no lines
    counted. An empty table gives an empty result. Other columns are ignored.
    """
    folder = run_dir(docs.sparkSession, "quality")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"))
    lines = (texts.where("id IS NOT NULL").select("id", "host", F.explode(F.split("text", "\n")).alias("line"))
             .where(_has_word(F.col("line")))
             .select("id", "host", _line_hash(F.col("line")).alias("hash"), F.length("line").alias("chars")))
    per_doc = stored(lines.groupBy("hash", "id").agg(F.sum("chars").alias("chars"), F.first("host").alias("host")), folder, "lines")
    hosts = texts.groupBy("host").agg(F.count("*").alias("host_docs"))
    frequent = stored(per_doc.groupBy("hash").agg(F.count("*").alias("docs"), F.first("host").alias("host"))
                      .where(F.col("docs") > line_docs).join(hosts, "host")
                      .where(F.col("docs") > line_share * F.col("host_docs")).select("hash"), folder, "frequent")
    lost = stored(per_doc.join(frequent, "hash").groupBy("id").agg(
        F.sum("chars").alias("n_lost_chars"), F.collect_set("hash").alias("furniture")), folder, "lost")

    split = texts.withColumn("spaced", _spaced(F.col("text"))).select(
        "*", F.array_remove(F.split("spaced", " "), "").alias("words"),
        F.filter(F.split("text", "\n"), _has_word).alias("full_lines"))
    counted = with_repeated_words(split, "n_repeat_words").select(
        "id", "text", "host", F.length("text").alias("n_chars"), F.size("words").cast("long").alias("n_words"),
        F.length(F.replace("spaced", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    whole = counted.join(lost, "id", "left").withColumn("n_lost_chars", F.coalesce("n_lost_chars", F.lit(0)))
    cleaned = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("furniture", _line_hash(x))), "\n")
    return whole.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_chars",
        failed.alias("base_failed"), (~failed & (F.col("n_lost_chars") <= max_lost * F.col("n_chars"))).alias("kept"),
        F.when(F.col("furniture").isNull(), F.col("text")).otherwise(cleaned).alias("text"))
