"""Readers for the line tables: one row per physical line of an input file.

``order_lines``   line_id, file_path, line, arrived_at -- order files
``product_lines`` line_id, file_path, line             -- product catalog files
``text_lines``    line_id, file_path, line             -- free text for word counts

``line_id`` is unique and gives file order within one ``file_path``. Readers
select only the columns a job needs, so the Parquet scan reads no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
PRODUCT_LINES = "product_lines"
TEXT_LINES = "text_lines"

# Column types of the line tables. Reading with a given schema skips schema
# inference (a footer read on the driver for every query).
LINE_COLUMN_TYPES = {
    "line_id": "bigint",
    "file_path": "string",
    "line": "string",
    "arrived_at": "timestamp",
}
LINE_TABLES = (ORDER_LINES, PRODUCT_LINES, TEXT_LINES)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: tuple[str, ...] | list[str] = ()
) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, keeping only ``columns`` if given.

    Columns of the line tables are read with their known types, so no schema
    is inferred; other tables are read with an inferred schema.
    """
    path = table_path(tables_dir, name)
    if name in LINE_TABLES and columns and all(c in LINE_COLUMN_TYPES for c in columns):
        ddl = ", ".join(f"{c} {LINE_COLUMN_TYPES[c]}" for c in columns)
        return spark.read.schema(ddl).parquet(path)
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def order_lines(
    spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ("line_id", "line")
) -> DataFrame:
    return read_table(spark, tables_dir, ORDER_LINES, columns)


def product_lines(
    spark: SparkSession,
    tables_dir: str,
    columns: tuple[str, ...] = ("line_id", "file_path", "line"),
) -> DataFrame:
    return read_table(spark, tables_dir, PRODUCT_LINES, columns)


def text_lines(
    spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ("line_id", "line")
) -> DataFrame:
    return read_table(spark, tables_dir, TEXT_LINES, columns)
