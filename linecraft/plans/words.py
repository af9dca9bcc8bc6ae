"""Word-count jobs over text lines.

Tokens are split at single spaces exactly as a line-at-a-time mapper that
calls ``line.split(" ")`` would: trailing spaces vanish, empty tokens before
and between spaces are counted, an empty line counts one empty token.

Plan shape: Parquet scan of ``line`` only -> Generate (posexplode) ->
partial HashAggregate -> Exchange hashpartitioning(word) -> final
HashAggregate. Frequent words are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators.aggregates import word_count
from linecraft.operators.records import tokenize
from linecraft.plans.sql_fragments import CLEAN, TOKENS
from linecraft.session import scratch_path
from linecraft.sinks.text import read_lines, split_last_tab, write_key_value_text
from linecraft.sources.tables import text_lines
from linecraft.sources.text import scan_text_lines


def text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, pos, word)``: every token of every text line, in line order."""
    return tokenize(text_lines(spark, tables_dir), keep=("line_id",))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)``: occurrences of each token over all text lines."""
    return word_count(text_lines(spark, tables_dir, columns=("line",)))


def word_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_path, word, n)``: token occurrences counted separately per file."""
    lines = text_lines(spark, tables_dir, columns=("file_path", "line"))
    return word_count(lines, by=("file_path",))


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read 'word TAB n' output back as ``(word, n)``, splitting at the last TAB."""
    word, n = split_last_tab("line")
    return read_lines(spark, path).select(word.alias("word"), n.cast("bigint").alias("n"))


def count_words_in_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    recursive: bool = True,
    single_file: bool = False,
) -> DataFrame:
    """The word-count job: read every file of ``input_dir``, write sorted counts.

    Writes one 'word TAB n' line per distinct token, in ascending byte order
    of the word across part files (a range-partitioned sort, so no single
    task sorts all words). An existing ``output_dir`` fails the job before
    anything is written. Returns the written output read back.
    """
    lines = scan_text_lines(spark, input_dir, recursive=recursive).select("line")
    counts = word_count(lines)
    write_key_value_text(
        counts, "word", "n", output_dir, mode="errorifexists",
        sort_by=[F.col("word").asc()], single_file=single_file,
    )
    return read_word_counts(spark, output_dir)


def word_counts_text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line)``: word counts written as 'word TAB n' text, then read back.

    The output goes to a new folder under the session's checkpoint folder.
    Words holding tabs or no-break spaces are written unchanged.
    """
    path = scratch_path(spark, "word-counts")
    write_key_value_text(word_counts(spark, tables_dir), "word", "n", path)
    return read_lines(spark, path)

# Reference SQL (DuckDB, over the tables registered as views) stating what the
# jobs above return; the tests compare each job with it.
TEXT_TOKENS_SQL = f"""
SELECT line_id, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT line_id, {TOKENS} AS t FROM (SELECT line_id, {CLEAN} AS c FROM text_lines))
"""

WORD_COUNTS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest({TOKENS}) AS word FROM (SELECT {CLEAN} AS c FROM text_lines))
GROUP BY word
"""

WORD_COUNTS_PER_FILE_SQL = f"""
SELECT file_path, word, CAST(count(*) AS BIGINT) AS n
FROM (
    SELECT file_path, unnest({TOKENS}) AS word
    FROM (SELECT file_path, {CLEAN} AS c FROM text_lines)
)
GROUP BY file_path, word
"""

WORD_COUNT_TEXT_LINES_SQL = f"""
SELECT word || chr(9) || CAST(n AS VARCHAR) AS line FROM ({WORD_COUNTS_SQL})
"""
