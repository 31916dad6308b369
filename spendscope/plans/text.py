"""Word and line counts over a text read line by line.

Lines are tokenised with built-in split/filter/lower expressions and the
words counted with a grouped count, whose map-side partial aggregation
absorbs very frequent words before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.text import unicode_words, words, words_keep_empty
from spendscope.operators.heavy_hitters import frequent_values
from spendscope.operators.tables import top_k
from spendscope.sources.files import read_table, spread

TOP_K = 20


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    # Tokenising dominates these jobs, so a narrow input is spread first.
    return spread(read_table(spark, data_dir, "book_lines").select("value"))


def explode_words(lines: DataFrame, tokens: Column) -> DataFrame:
    """One row per word of every line."""
    return lines.select(F.explode(tokens).alias("word"))


def count_words(lines: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Occurrences of each word."""
    tokens = words("value") if tokens is None else tokens
    return explode_words(lines, tokens).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def run_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased non-empty ASCII word counts, rarest first."""
    return count_words(_lines(spark, data_dir)).orderBy("count", "word")


def run_word_count_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts that also count the empty word Java's split leaves."""
    return count_words(_lines(spark, data_dir), words_keep_empty("value")).orderBy("count", "word")


def run_word_count_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts where letters of any script belong to words."""
    return count_words(_lines(spark, data_dir), unicode_words("value"))


def run_top_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent words, ties broken by the word."""
    counts = count_words(_lines(spark, data_dir))
    ranked = top_k(counts, [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "count")


def run_distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and distinct number of words, from per-word counts."""
    counts = count_words(_lines(spark, data_dir))
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("n_words"),
        F.count(F.lit(1)).alias("n_distinct"),
    )


def run_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines, empty and repeated lines included."""
    return read_table(spark, data_dir, "book_lines").agg(F.count(F.lit(1)).alias("n_lines"))


def run_approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct words and the exact word total."""
    w = explode_words(_lines(spark, data_dir), words("value"))
    return w.agg(
        F.approx_count_distinct("word", 0.01).alias("approx_distinct"),
        F.count(F.lit(1)).alias("n_words"),
    )


def approx_top_words(lines: DataFrame, k: int = TOP_K, counters: int = 1000) -> DataFrame:
    """The ``k`` most frequent words with counts of bounded error.

    Words are counted per partition into Misra-Gries summaries of
    ``counters`` entries, which are summed across partitions; every
    reported count is at most ``N / (counters + 1)`` below the true count (N
    words in all), and every word whose true count exceeds the true k-th
    count by more than twice that bound is reported.  Only ``counters`` rows
    per partition are shuffled, whatever the vocabulary size.
    """
    estimates = frequent_values(explode_words(lines, words("value")), "word", counters)
    ranked = top_k(estimates, [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "word", F.col("count").alias("approx_count")
    )


def run_approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate twenty most frequent words."""
    return approx_top_words(_lines(spark, data_dir))


# Reference SQL (DuckDB over book_lines) stating what the jobs return.
ASCII_WORDS_SQL = """
SELECT w AS word FROM (
  SELECT lower(unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+'))) AS w FROM book_lines
) WHERE w <> ''
"""
WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({ASCII_WORDS_SQL}) GROUP BY word"
WORD_COUNT_KEEP_EMPTY_SQL = f"""
SELECT word, count(*) AS count FROM (
  {ASCII_WORDS_SQL}
  UNION ALL
  SELECT '' AS word FROM book_lines
  WHERE value = '' OR (regexp_matches(value, '^[^A-Za-z0-9_]') AND regexp_matches(value, '[A-Za-z0-9_]'))
) GROUP BY word
"""
TOP_WORDS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank FROM ({WORD_COUNT_SQL})
) WHERE rank <= 20
"""
DISTINCT_WORD_COUNT_SQL = f"""
SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS n_words, count(*) AS n_distinct FROM ({WORD_COUNT_SQL})
"""
WORD_COUNT_UNICODE_SQL = """
SELECT w AS word, count(*) AS count FROM (
  SELECT lower(unnest(regexp_split_to_array(value, '[^\\p{L}\\p{M}\\p{Nd}_]+'))) AS w FROM book_lines
) WHERE w <> '' GROUP BY w
"""
LINE_COUNT_SQL = "SELECT count(*) AS n_lines FROM book_lines"
