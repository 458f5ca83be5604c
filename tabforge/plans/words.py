"""Word reports over text lines. The word count splits on every single space
(empty tokens kept, nothing normalised) and keeps words seen at least a minimum
number of times; the keywords of a file are the words that set it apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.session import run_dir
from tabforge.sources.files import read_table, write_lines

MIN_COUNT = 3
KEYWORDS = 10
# From a token's first letter or digit to its last.
CORE = r"(?s)[\p{L}\p{N}](?:.*[\p{L}\p{N}])?"


def tokens(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per token: ``split`` on a literal space with no limit keeps
    empty tokens from leading, trailing and repeated spaces."""
    return lines.select(F.explode(F.split(F.col(column), " ", -1)).alias("word"))


def word_counts(lines: DataFrame, min_count: int = MIN_COUNT, column: str = "value") -> DataFrame:
    """(word, count) for words occurring at least ``min_count`` times. The
    count is a partial aggregate, so frequent words (and the empty token)
    collapse before the shuffle."""
    counts = tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= min_count)


def count_and_save(lines: DataFrame, out_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Save (word, count) pairs as a text folder, one JSON pair per line, and
    return the pairs as read back."""
    write_lines(word_counts(lines, min_count), out_dir)
    return lines.sparkSession.read.schema("word string, count bigint").json(out_dir)


def word_count_min3(spark: SparkSession, base: str) -> DataFrame:
    return count_and_save(read_table(spark, base, "text_lines", ["value"]), run_dir(spark, "word_count_min3"))


def keywords(lines: DataFrame, n: int = KEYWORDS) -> DataFrame:
    """The ``n`` most distinctive words of each file of ``lines`` (file_name, value): file_name, position, word, count, score.

    Words are compared in lower case and without the punctuation around them. A word scores its
    count in the file times the logarithm of how rare it is among files; what every file holds
    says nothing about one of them and is left out. Equal scores go by word.
    """
    token = F.explode(F.split("value", " ", -1)).alias("token")
    counts = lines.select("file_name", token).select("file_name", F.lower(F.regexp_extract("token", CORE, 0)).alias("word")) \
        .where("word <> ''").groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))
    files = lines.agg(F.count_distinct("file_name").alias("files"))
    # Words of every file go before the join, so the most frequent ones are never matched.
    telling = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holders")).join(F.broadcast(files)).where("holders < files") \
        .select("word", F.log(F.col("files") / F.col("holders")).alias("rarity"))
    scored = counts.join(telling, "word").withColumn("score", F.round(F.col("count") * F.col("rarity"), 6))
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    return scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n) \
        .select("file_name", "position", "word", "count", "score")


def text_file_keywords(spark: SparkSession, base: str) -> DataFrame:
    return keywords(read_table(spark, base, "text_lines", ["file_name", "value"]))


WORD_COUNT_MIN3_SQL = ("SELECT word, CAST(count(*) AS BIGINT) AS count FROM "
                       "(SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) "
                       "GROUP BY word HAVING count(*) >= 3")
FILE_KEYWORDS_SQL = (
    "WITH words AS (SELECT file_name, lower(regexp_extract(token, '(?s)[\\p{L}\\p{N}](?:.*[\\p{L}\\p{N}])?')) AS word FROM "
    "(SELECT file_name, unnest(string_split(value, ' ')) AS token FROM text_lines)), "
    "counts AS (SELECT file_name, word, count(*) AS count FROM words WHERE word <> '' GROUP BY file_name, word), "
    "scored AS (SELECT *, round(count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)), 6) AS score "
    "FROM counts), "
    "ranked AS (SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS position, word, count, score "
    "FROM scored WHERE score > 0) SELECT * FROM ranked WHERE position <= 10")
