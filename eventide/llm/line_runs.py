"""Runs of lines that repeat across documents: keep the first, delete the later ones.

A run counts from ``min_words`` words on, over however many lines. Every line has two windows: the
shortest runs with enough words that begin and that end with it. Winnowing picks the smallest line hash
of each window as its fingerprint: equal windows always pick the same one, so only windows whose
fingerprint line occurs in several places can repeat. Their positions are joined by fingerprint and then
compared whole. Each window that occurred earlier marks its lines. A line of a repeated run has enough
words from it to the run's end, or from the run's start to it, or lies in the window that begins the run;
so the windows together mark the run from its first line to its last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventide.llm.frames import stored
from eventide.session import run_dir

WORD = r"[^\x20\x09-\x0D]+"


def windows(docs: DataFrame, min_words: int) -> DataFrame:
    """The windows of every line of the documents ``(id, text)``, those that begin and that end with it.

    ``at`` and ``end`` are line numbers, ``content`` the hash of the whole window, ``mark`` and
    ``mark_at`` its fingerprint and the fingerprint's line. Lines without words are passed over.
    """
    lines = (docs.select("id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .select("id", "at", F.xxhash64(F.trim("line")).alias("hash"), F.regexp_count("line", F.lit(WORD)).alias("words"))
             .where("words > 0").groupBy("id", "at").agg(F.first("hash").alias("hash"), F.first("words").alias("words")))
    by_line = Window.partitionBy("id").orderBy("at")
    lines = lines.withColumn("after", F.sum("words").over(by_line.rowsBetween(Window.unboundedPreceding, 0)))
    lines = lines.withColumn("before", F.col("after") - F.col("words"))
    # Lines that begin less than min_words words after a line begins make up the window from it, and
    # lines that end less than min_words words before it ends the window up to it.
    ahead = Window.partitionBy("id").orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy("id").orderBy("after").rangeBetween(1 - min_words, 0)

    def window(frame: WindowSpec, spare: Column) -> Column:
        return F.struct(F.min("at").over(frame).alias("at"), F.max("at").over(frame).alias("end"),
                        F.xxhash64(F.collect_list("hash").over(frame)).alias("content"),
                        F.min(F.struct("hash", "at")).over(frame).alias("low"),
                        (F.sum("words").over(frame) - spare).alias("words"))

    # A window up to a line that is too short without this line is also the window from its first line.
    both = lines.select("id", F.array(window(ahead, F.lit(0)), window(behind, F.col("words"))).alias("both"))
    return both.select("id", F.inline(F.filter("both", lambda w: w["words"] >= min_words))).select(
        "id", "at", "end", "content", F.col("low.hash").alias("mark"), F.col("low.at").alias("mark_at"))


def repeated_runs(docs: DataFrame, min_words: int, folder: str) -> DataFrame:
    """Per document with repeats: ``runs``, the sorted separate line ranges ``[at, end]`` to delete."""
    found = stored(windows(docs, min_words), folder, "windows")
    marks = stored(found.groupBy("mark", "id", "mark_at").agg(F.lit(1).alias("one")).groupBy("mark").agg(
        F.count("*").alias("places")).where("places > 1").select("mark"), folder, "marks")
    candidates = stored(found.join(marks, "mark").select("id", "at", "end", "content"), folder, "candidates")
    first = stored(candidates.groupBy("content").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("places"))
                   .where("places > 1").select("content", "first"), folder, "first")
    later = candidates.join(first, "content").where(F.struct("id", "at") > F.col("first")).select("id", "at", "end")
    by_line = Window.partitionBy("id").orderBy("at")
    reached = F.max("end").over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    joined = later.withColumn("new", F.coalesce(F.col("at") > reached, F.lit(True)).cast("int"))
    joined = joined.withColumn("run", F.sum("new").over(by_line))
    return stored(joined.groupBy("id", "run").agg(F.min("at").alias("at"), F.max("end").alias("end")).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("at", "end"))).alias("runs")), folder, "runs")


def without_lines(text: Column, runs: Column) -> Column:
    """``text`` without the line ranges ``runs``: the stretches between them that have words, joined again."""
    lines = F.split(text, "\n")
    gap_start = F.concat(F.array(F.lit(0)), F.transform(runs, lambda r: r["end"] + 1))
    gap_stop = F.concat(F.transform(runs, lambda r: r["at"]), F.array(F.size(lines)))
    gaps = F.zip_with(gap_start, gap_stop, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.array_join(F.flatten(F.transform(F.array(lines), lambda whole: F.flatten(F.filter(
        F.transform(gaps, lambda g: F.slice(whole, g["a"] + 1, g["b"] - g["a"])),
        lambda part: F.exists(part, lambda line: line.rlike(WORD)))))), "\n")


def drop_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """The documents, all columns kept, with every later copy of a run of lines deleted from the text.

    A run is any number of consecutive lines with ``min_words`` words or more together; lines are
    compared without outer spaces, and lines without words do not count. Of equal runs the one in the
    document with the smallest id, nearest its top, stays; a run that overlaps its own copy, like ten equal
    lines, keeps only the lines before the copy. Lines without words go too where nothing
    else is left between deleted runs, or between one and an end of the text; so a document whose lines
    were all copies is left with an empty text. Null and empty texts and rows without an id pass unchanged. Rows that
    repeat an id must be copies; they count as one document and each come back.
    """
    folder = run_dir(docs.sparkSession, "line-runs")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    runs = repeated_runs(texts, min_words, folder).toDF("run_id", "run_lines")
    # The row travels as one column, so its own column names cannot clash with the ones added here.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    # The runs grow with the documents, so both sides are shuffled at every size.
    edited = rows.join(runs.hint("merge"), F.col(f"row.`{id_col}`") == F.col("run_id"), "left")
    text = F.col(f"row.`{text_col}`")
    new = F.when(F.col("run_lines").isNull(), text).otherwise(without_lines(text, F.col("run_lines")))
    return edited.select(*((new if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
