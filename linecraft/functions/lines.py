"""Column expressions for raw text lines.

Every expression here is a built-in Spark expression, so it runs inside
whole-stage code generation; none of them calls back into Python.

Field and token rules follow the classic line-oriented MapReduce conventions:

* A line reader treats LF, CRLF and CR as line endings, so a line stored with
  a trailing carriage return is read without it (:func:`strip_cr`).
* Fields are split at every separator; quotes mean nothing; trailing empty
  fields vanish, and a line made only of separators has no fields at all,
  while an empty line has the single empty field 0 (:func:`split_fields`).
* Tokens are split at every single space; trailing spaces are dropped first,
  an empty line gives one empty token and a non-empty all-space line gives
  none (:func:`split_tokens`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters with a meaning in Java regular expressions.
_REGEX_META = ".$|()[]{}^?*+\\"


def _regex_literal(text: str) -> str:
    """Quote ``text`` so that a Java regular expression matches it literally.

    A single ordinary character, or a backslash-escaped metacharacter, keeps
    Java's fast path for splitting on one character.
    """
    if not text:
        raise ValueError("separator must not be empty")
    if len(text) == 1:
        return "\\" + text if text in _REGEX_META else text
    if "\\E" in text:
        return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
    return "\\Q" + text + "\\E"


def strip_cr(line: ColumnLike) -> Column:
    """Remove one trailing carriage return (U+000D), keeping everything else."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(line: ColumnLike, sep: str = ",") -> Column:
    """Split ``line`` at every ``sep`` into ``array<string>``.

    Trailing empty fields are dropped; a non-empty line made only of
    separators gives an empty array; an empty line gives ``[""]``.
    """
    c = _col(line)
    trimmed = F.rtrim(c, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(
        c, "(?:" + _regex_literal(sep) + ")+\\z", ""
    )
    return F.when(
        (c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, _regex_literal(sep), -1))


def field(fields: ColumnLike, index: int) -> Column:
    """Zero-based field ``index`` of a field array, or NULL when it is missing."""
    return F.get(_col(fields), index)


def field_count(fields: ColumnLike) -> Column:
    """Number of fields in a field array."""
    return F.size(_col(fields))


def split_tokens(line: ColumnLike) -> Column:
    """Split ``line`` into its space-separated tokens as ``array<string>``.

    Only U+0020 separates; tabs, no-break spaces and other characters stay
    inside tokens. Empty tokens before and between spaces are kept.
    """
    c = _col(line)
    trimmed = F.rtrim(c, F.lit(" "))
    return F.when(
        (c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, " ", -1))


def is_blank(line: ColumnLike) -> Column:
    """True when ``line`` is empty or only white space.

    White space is Java's ``Character.isWhitespace``: space, tab, CR, LF, form
    feed, the other ASCII separators and Unicode space separators, but not the
    no-break spaces U+00A0, U+2007 and U+202F.
    """
    return _col(line).rlike("\\A\\p{javaWhitespace}*\\z")


def is_plain_integer(text: ColumnLike) -> Column:
    """True when ``text`` is an optional '-' followed by ASCII digits only."""
    return _col(text).rlike("\\A-?[0-9]+\\z")


def base_name(path: ColumnLike) -> Column:
    """The part of a '/'-separated path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def starts_with_char(line: ColumnLike, prefix: str) -> Column:
    """True when ``line`` starts with ``prefix`` (case-sensitive); false for NULL."""
    return F.coalesce(_col(line).startswith(prefix), F.lit(False))


def tab_terminated(values: ColumnLike) -> Column:
    """Join an ``array<string>`` so that every element is followed by one TAB.

    An empty array gives the empty string.
    """
    arr = _col(values)
    return F.when(F.size(arr) == 0, F.lit("")).otherwise(
        F.concat(F.array_join(arr, "\t"), F.lit("\t"))
    )


def decode_file_uri(uri: ColumnLike) -> Column:
    """Decode a percent-encoded file URI as Spark reports it in ``_metadata``.

    Spark escapes characters such as space as ``%20`` but leaves ``+`` alone,
    so a literal ``+`` is protected before decoding.
    """
    return F.url_decode(F.replace(_col(uri), F.lit("+"), F.lit("%2B")))
