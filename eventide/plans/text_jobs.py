"""Word jobs over ``text_lines`` and ``word_rows``: tokens, counts, top words, heavy words.

Each job takes a session and the folder holding the tables. The ``*_SQL`` constants state the same
results in DuckDB SQL over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import keyed, text
from eventide.sources.tables import load

# DuckDB lower-cases U+0130 (capital I with dot) to a plain 'i'; full Unicode case mapping, as in
# Spark, gives 'i' and a combining dot, which ends the token. The replace makes both agree.
_DUCK_TOKENS = ("list_filter(regexp_split_to_array(lower(replace(line, 'İ', 'i̇')), "
                "'[^A-Za-z0-9_]+'), lambda x: x <> '')")

LINE_TOKENS_SQL = f"""
SELECT line_id, pos::INTEGER AS pos, word FROM (
  SELECT line_id, unnest(t) AS word, unnest(generate_series(0, len(t) - 1)) AS pos
  FROM (SELECT line_id, {_DUCK_TOKENS} AS t FROM text_lines))
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_DUCK_TOKENS}) AS word FROM text_lines)
GROUP BY word
"""

WORD_VALUE_COUNT_SQL = """
SELECT word, count(word)::BIGINT AS count FROM word_rows GROUP BY word
"""

TOP_WORDS_PER_DOC_SQL = f"""
SELECT doc_name, rank::INTEGER AS rank, word, count FROM (
  SELECT doc_name, word, count,
         row_number() OVER (PARTITION BY doc_name ORDER BY count DESC, word ASC) AS rank
  FROM (SELECT doc_name, word, count(*)::BIGINT AS count
        FROM (SELECT doc_name, unnest({_DUCK_TOKENS}) AS word FROM text_lines)
        GROUP BY doc_name, word))
WHERE rank <= 5
"""

HEAVY_WORDS_SQL = f"""
WITH c AS (SELECT word, count(*)::BIGINT AS count
           FROM (SELECT unnest({_DUCK_TOKENS}) AS word FROM text_lines) GROUP BY word)
SELECT word, count FROM c WHERE count >= 0.001 * (SELECT sum(count) FROM c)
"""

STREAMING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos)::BIGINT AS running_count
FROM ({LINE_TOKENS_SQL})
"""


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every line with its 0-based position in the line."""
    return text.tokenize(load(spark, root, "text_lines"), "line", ("line_id",))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token over all lines (word, count)."""
    return text.word_count(load(spark, root, "text_lines"))


def word_value_count(spark: SparkSession, root: str) -> DataFrame:
    """Count of each exact word value, no tokenizing or case folding; the null group counts 0."""
    return keyed.group_count(load(spark, root, "word_rows"), "word")


def top_words_per_doc(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent tokens of every source file."""
    return text.top_words(load(spark, root, "text_lines"), "doc_name", 5)


def heavy_words(spark: SparkSession, root: str) -> DataFrame:
    """Tokens making up at least one in a thousand of all tokens, with their counts."""
    return text.heavy_words(load(spark, root, "text_lines"), 0.001)


def running_word_counts(lines: DataFrame, bucket_width: int = keyed.DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each token occurrence with the running count of its word in (line_id, pos) order."""
    tokens = text.tokenize(lines, "line", ("line_id",))
    out = keyed.running_count(tokens, "word", ["line_id", "pos"], "running_count", bucket_width)
    return out.select("line_id", "pos", "word", F.col("running_count").cast("long"))
