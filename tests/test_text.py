from pyspark.sql import functions as F

from eventide.operators import text
from eventide.plans import text_jobs
from tests.conftest import assert_same


def test_tokenizer_splits_on_ascii_word_characters(spark):
    df = spark.createDataFrame([(1, "To be, or not to be"), (2, "--Wish'd café_1 小明 Straße"), (3, ""),
                                (4, None), (5, "   ")], "line_id long, line string")
    got = [(r.line_id, r.pos, r.word) for r in text.tokenize(df).orderBy("line_id", "pos").collect()]
    assert got == [(1, 0, "to"), (1, 1, "be"), (1, 2, "or"), (1, 3, "not"), (1, 4, "to"), (1, 5, "be"),
                   (2, 0, "wish"), (2, 1, "d"), (2, 2, "caf"), (2, 3, "_1"), (2, 4, "stra"), (2, 5, "e")]


def test_word_count_matches_sql(spark, odd):
    assert_same(text_jobs.word_count(spark, odd), odd, text_jobs.WORD_COUNT_SQL)


def test_line_tokens_match_sql(spark, odd):
    assert_same(text_jobs.line_tokens(spark, odd), odd, text_jobs.LINE_TOKENS_SQL)


def test_word_value_count_matches_sql(spark, odd):
    assert_same(text_jobs.word_value_count(spark, odd), odd, text_jobs.WORD_VALUE_COUNT_SQL)


def test_top_words_match_sql(spark, odd):
    assert_same(text_jobs.top_words_per_doc(spark, odd), odd, text_jobs.TOP_WORDS_PER_DOC_SQL)


def test_heavy_words_match_sql(spark, odd):
    assert_same(text_jobs.heavy_words(spark, odd), odd, text_jobs.HEAVY_WORDS_SQL)


def test_running_word_counts_match_sql_with_small_buckets(spark, odd):
    lines = spark.read.parquet(f"{odd}/text_lines.parquet")
    for width in (1 << 20, 7):
        assert_same(text_jobs.running_word_counts(lines, width), odd, text_jobs.STREAMING_WORD_COUNT_SQL)


def test_running_counts_with_two_level_offsets(spark, odd):
    from eventide.operators import keyed

    lines = spark.read.parquet(f"{odd}/text_lines.parquet")
    tokens = text.tokenize(lines, "line", ("line_id",))
    out = keyed.running_agg(tokens, "word", ["line_id", "pos"], F.lit(1).cast("long"), "sum", "running_count",
                            bucket_width=300, fanout=3)
    assert_same(out.select("line_id", "pos", "word", "running_count"), odd, text_jobs.STREAMING_WORD_COUNT_SQL)
