"""Word tokens and word counts.

The tokenizer lower-cases a line with full Unicode case mapping and splits it at every run of
characters other than ASCII letters, ASCII digits and underscore, dropping empty pieces. This is the
ASCII-only ``\\W`` of Java regular expressions, so accented and non-Latin letters separate words:
``"Wish'd café_1"`` gives ``wish``, ``d``, ``caf``, ``_1``. Everything runs as JVM column
expressions; no row reaches Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Separator runs: everything that is not an ASCII letter, ASCII digit or underscore.
TOKEN_SEPARATOR = "[^A-Za-z0-9_]+"


def token_array(text: str | Column) -> Column:
    """The non-empty lower-case tokens of ``text`` as an array; null text gives null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(col), TOKEN_SEPARATOR), lambda t: t != F.lit(""))


def tokenize(df: DataFrame, text: str = "line", keep: tuple[str, ...] = ("line_id",),
             word: str = "word", pos: str = "pos") -> DataFrame:
    """One row per token: the ``keep`` columns, the token's 0-based position and the token.

    Null, empty and blank lines give no rows. Works on streams as well as tables.
    """
    return df.select(*keep, F.posexplode(token_array(text)).alias(pos, word))


def word_count(df: DataFrame, text: str = "line", word: str = "word", out: str = "count") -> DataFrame:
    """Total occurrences of every token over all rows; repeated rows count each time."""
    tokens = df.select(F.explode(token_array(text)).alias(word))
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias(out))


def top_words(df: DataFrame, group: str, n: int = 5, text: str = "line") -> DataFrame:
    """The ``n`` most frequent tokens of every ``group``, ties broken by ascending word.

    Counting is a partial-then-final hash aggregate on ``(group, word)``; the ranking window only
    sees one row per distinct word of a group, and Spark pushes the rank limit below the shuffle.
    """
    tokens = df.select(group, F.explode(token_array(text)).alias("word"))
    counts = tokens.groupBy(group, "word").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(group, F.col("rank").cast("int"), "word", "count")


def heavy_words(df: DataFrame, share: float = 0.001, text: str = "line") -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their exact counts.

    The total is a scalar subquery over the counted words, so both stay distributed and the
    threshold is applied without joining or collecting anything.
    """
    counts = word_count(df, text)
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(share) * total)
