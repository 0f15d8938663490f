"""Word-count jobs over the quotes table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from contrail.operators import words
from contrail.operators.sketches import frequent_words
from contrail.plans.oracle_sql import CLEAN_FIRST_TOKENS_CTE
from contrail.session import fresh_folder
from contrail.sources.csv_files import null_marker, read_quotes_csv, write_quotes_csv
from contrail.sources.lines import register_csv_table
from contrail.sources.schemas import QUOTES_CSV
from contrail.sources.tables import read_quotes

WORD_COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("count", LongType())])


def write_word_counts(counts: DataFrame, path: str) -> None:
    """``word,count`` rows as headerless CSV (words hold no separators or quotes after cleaning)."""
    (counts.write.mode("overwrite").option("header", False).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(WORD_COUNT_SCHEMA).option("header", False).option("escape", '"')
            .option("nullValue", null_marker()).csv(path))


def word_count_clean_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-first word count of the quotes, written as ``word,count`` CSV and read back."""
    quotes = read_quotes(spark, data_dir).select("author", "quote")
    out = fresh_folder(spark, "word-count-clean-first")
    write_word_counts(words.word_count_clean_first(quotes), out)
    return read_word_counts(spark, out)


WORD_COUNT_CLEAN_FIRST_JOB_SQL = CLEAN_FIRST_TOKENS_CTE + """
SELECT word, CAST(COUNT(*) AS BIGINT) AS count FROM words GROUP BY word
"""


def word_count_split_first_job(spark: SparkSession, data_dir: str, table_name: str = "word_count_quotes") -> DataFrame:
    """Split-first word count over the quotes registered as a named table; counts the empty word."""
    read_quotes(spark, data_dir).select("author", "quote").createOrReplaceTempView(table_name)
    out = fresh_folder(spark, "word-count-split-first")
    write_word_counts(words.word_count_split_first(spark.table(table_name)), out)
    return read_word_counts(spark, out)


WORD_COUNT_SPLIT_FIRST_JOB_SQL = r"""
WITH tokens AS (
  SELECT UNNEST(regexp_split_to_array(quote, '[\s\x0b\x1c-\x1f\x85\p{Z}]+')) AS token
  FROM quotes WHERE quote IS NOT NULL
)
SELECT translate(lower(token), '",;.?!():', '') AS word, CAST(COUNT(*) AS BIGINT) AS count
FROM tokens WHERE token <> '' GROUP BY 1
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent clean-first words, ties by word."""
    return words.top_words(words.word_count_clean_first(read_quotes(spark, data_dir)))


TOP_WORDS_SQL = CLEAN_FIRST_TOKENS_CTE + """
, counts AS (SELECT word, CAST(COUNT(*) AS BIGINT) AS count FROM words GROUP BY word)
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
  FROM counts) WHERE rank <= 10
"""


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words above 0.5% of all clean-first tokens, found with bounded-memory summaries."""
    return frequent_words(words.clean_first_tokens(read_quotes(spark, data_dir)), support=0.005)


def quotes_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes written as headerless CSV into a fresh folder and read back with the declared schema."""
    out = fresh_folder(spark, "quotes-csv")
    write_quotes_csv(read_quotes(spark, data_dir), out)
    return read_quotes_csv(spark, out)


QUOTES_CSV_ROUNDTRIP_SQL = "SELECT author, quote FROM quotes"


def author_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words set each author apart."""
    return words.author_word_weights(read_quotes(spark, data_dir))


AUTHOR_WORD_WEIGHTS_SQL = CLEAN_FIRST_TOKENS_CTE.replace("AS word\n", "AS word, author\n").replace(
    "SELECT word FROM tokens", "SELECT word, author FROM tokens").replace("quote IS NOT NULL", "quote IS NOT NULL AND author IS NOT NULL") + """
, counts AS (SELECT author, word, CAST(COUNT(*) AS BIGINT) AS count FROM words GROUP BY 1, 2)
SELECT author, word, count, CAST(COUNT(*) OVER (PARTITION BY word) AS BIGINT) AS authors,
       count / SUM(count) OVER (PARTITION BY author)
         * ln((SELECT COUNT(DISTINCT author) FROM counts) / COUNT(*) OVER (PARTITION BY word)) AS weight
FROM counts
"""


def word_count_from_quotes_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-first word count of quotes CSV files that are registered as a table; written as CSV."""
    out = fresh_folder(spark, "quotes-file")
    write_quotes_csv(read_quotes(spark, data_dir), f"{out}/quotes")
    quotes = register_csv_table(spark, "quotes_file", f"{out}/quotes", QUOTES_CSV)
    write_word_counts(words.word_count_split_first(quotes), f"{out}/counts")
    return read_word_counts(spark, f"{out}/counts")


WORD_COUNT_FROM_QUOTES_FILE_SQL = WORD_COUNT_SPLIT_FIRST_JOB_SQL
