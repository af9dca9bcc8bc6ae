"""Row-level operators on line DataFrames: fields, keys, sides, tokens, cut-offs.

All of them are narrow (no shuffle) except :func:`take_until_blank` and
:func:`cut_off_lines`, which join every line with a per-file table of
cut-off positions (one row per file, so the join is usually broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.functions.lines import (
    base_name,
    field,
    field_count,
    is_blank,
    split_fields,
    split_tokens,
    starts_with_char,
    strip_cr,
)

ORDERS_FILE_NAME = "orders.txt"


def evaluate_once(df: DataFrame, keep: tuple[str, ...] | list[str], **columns: Column) -> DataFrame:
    """Select ``keep`` plus derived ``columns``, each evaluated once per row.

    The optimizer inlines a projected expression into every later filter
    that uses it, so a field array tested by two filters and then projected
    would be split three times per line. Producing the derived columns with a
    one-row ``inline`` of a struct keeps them a single evaluation: filters
    on them stay above the generator, while filters on ``keep`` columns
    still reach the scan.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def extract_field(
    df: DataFrame,
    index: int,
    line: str = "line",
    sep: str = ",",
    out: str = "field",
    strict: bool = False,
    id_col: str = "line_id",
) -> DataFrame:
    """Add ``out``: zero-based field ``index`` of ``line``, NULL when missing.

    With ``strict=True`` any line without that field raises ``ValueError``
    naming a few offending lines (this runs one job, before returning).
    """
    result = df.withColumn(out, field(split_fields(strip_cr(line), sep), index))
    if strict:
        require_present(result, out, id_col if id_col in df.columns else line, line)
    return result


def require_present(df: DataFrame, column: str, ident: str, line: str, sample: int = 5) -> None:
    """Raise ``ValueError`` if ``column`` is NULL on any row, naming ``sample`` rows."""
    bad = df.where(F.col(column).isNull()).select(ident, line).limit(sample).collect()
    if bad:
        shown = ", ".join(repr(tuple(r)) for r in bad)
        raise ValueError(f"lines without the required field {column!r}: {shown}")


def key_by_source(
    df: DataFrame,
    file_col: str = "file_path",
    line: str = "line",
    orders_file: str = ORDERS_FILE_NAME,
    order_index: int = 2,
    product_index: int = 0,
    out: str = "key",
) -> DataFrame:
    """Key each line by the field its file calls for.

    Lines of a file whose base name is exactly ``orders_file`` are keyed by
    field ``order_index``; lines of every other file by ``product_index``.
    The key is NULL when the line has no such field.
    """
    fields = split_fields(strip_cr(line))
    is_order_file = base_name(F.col(file_col)) == F.lit(orders_file)
    return df.withColumn(
        out,
        F.when(is_order_file, field(fields, order_index)).otherwise(field(fields, product_index)),
    )


def classify_by_prefix(
    df: DataFrame, line: str = "line", prefix: str = "p", out: str = "is_product"
) -> DataFrame:
    """Add ``out``: true exactly when ``line`` starts with ``prefix`` (case-sensitive)."""
    return df.withColumn(out, starts_with_char(line, prefix))


def side_mismatch(
    df: DataFrame,
    file_col: str = "file_path",
    line: str = "line",
    orders_file: str = ORDERS_FILE_NAME,
    prefix: str = "p",
) -> DataFrame:
    """Lines whose side by file name disagrees with their side by prefix.

    By file, a line is an ``order`` when its file's base name is exactly
    ``orders_file``, else a ``product``. By prefix, a line is a ``product``
    when it starts with ``prefix``, else an ``order``. Adds ``file_side`` and
    ``prefix_side`` and keeps only the disagreeing lines.
    """
    file_side = F.when(base_name(F.col(file_col)) == F.lit(orders_file), "order").otherwise(
        "product"
    )
    prefix_side = F.when(starts_with_char(line, prefix), "product").otherwise("order")
    return (
        df.withColumn("file_side", file_side)
        .withColumn("prefix_side", prefix_side)
        .where(F.col("file_side") != F.col("prefix_side"))
    )


def first_blank_per_group(
    df: DataFrame, group: str = "file_path", order: str = "line_id", line: str = "line"
) -> DataFrame:
    """``(group, cut)``: the ``order`` value of each group's first blank line.

    Groups without a blank line have no row. The result has one row per file,
    and the partial aggregation runs before the shuffle.
    """
    return df.where(is_blank(line)).groupBy(group).agg(F.min(order).alias("cut"))


def _with_cut(df: DataFrame, cuts: DataFrame, group: str) -> DataFrame:
    return df.join(cuts.withColumnRenamed("cut", "_cut"), on=group, how="left")


def take_until_blank(
    df: DataFrame,
    group: str = "file_path",
    order: str = "line_id",
    line: str = "line",
    cuts: DataFrame | None = None,
) -> DataFrame:
    """Keep each group's rows that come before its first blank line.

    A group without a blank line is kept whole. ``cuts`` may pass a
    precomputed (and possibly broadcast) :func:`first_blank_per_group`.
    """
    cuts = cuts if cuts is not None else first_blank_per_group(df, group, order, line)
    kept = _with_cut(df, cuts, group).where(
        F.col("_cut").isNull() | (F.col(order) < F.col("_cut"))
    )
    return kept.drop("_cut")


def cut_off_lines(
    df: DataFrame,
    group: str = "file_path",
    order: str = "line_id",
    line: str = "line",
    cuts: DataFrame | None = None,
) -> DataFrame:
    """The rows after each group's first blank line (the complement of
    :func:`take_until_blank`, without the blank line itself)."""
    cuts = cuts if cuts is not None else first_blank_per_group(df, group, order, line)
    after = df.join(cuts.withColumnRenamed("cut", "_cut"), on=group, how="inner").where(
        F.col(order) > F.col("_cut")
    )
    return after.drop("_cut")


def tokenize(
    df: DataFrame, line: str = "line", keep: tuple[str, ...] | list[str] = ("line_id",)
) -> DataFrame:
    """One row per space-separated token: ``keep`` columns, ``pos`` and ``word``.

    One trailing CR is removed first. See :func:`split_tokens` for the rules.
    """
    return df.select(
        *keep, F.posexplode(split_tokens(strip_cr(line))).alias("pos", "word")
    )


def union_sources(
    sources: dict[str, DataFrame], columns: tuple[str, ...] = ("line_id", "line"), tag: str = "source"
) -> DataFrame:
    """Bag union of several line DataFrames, each row tagged with its source name."""
    frames = [
        df.select(F.lit(name).alias(tag), *columns) for name, df in sources.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def key_field(
    df: DataFrame,
    index: int,
    line: str = "line",
    sep: str = ",",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``keep``, ``pid`` (field ``index``, NULL when the line is too short)
    and ``line`` (one trailing CR removed) for every line, in one pass."""
    clean = strip_cr(line)
    return df.select(*keep, field(split_fields(clean, sep), index).alias("pid"), clean.alias("line"))


def keyed_lines(
    df: DataFrame,
    index: int,
    min_fields: int,
    line: str = "line",
    sep: str = ",",
    keep: tuple[str, ...] = (),
    value_index: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split a line DataFrame into (keyed, short).

    ``keyed`` holds lines with at least ``min_fields`` fields as ``keep``,
    ``pid`` (field ``index``), ``line`` (one trailing CR removed) and, with
    ``value_index``, ``value`` (that field). ``short`` holds the other lines
    with ``keep`` and ``line``.
    """
    clean = strip_cr(line)
    base = evaluate_once(df, keep, line=clean, _fields=split_fields(clean, sep))
    # A NULL line has no fields and counts as short.
    long_enough = F.coalesce(field_count("_fields") >= min_fields, F.lit(False))
    cols = [*keep, field("_fields", index).alias("pid"), "line"]
    if value_index is not None:
        cols.append(field("_fields", value_index).alias("value"))
    keyed = base.where(long_enough).select(*cols)
    short = base.where(~long_enough).select(*keep, "line")
    return keyed, short
