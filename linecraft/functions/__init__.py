"""Column helpers shared by all operators."""

from linecraft.functions.lines import (
    base_name,
    decode_file_uri,
    field,
    field_count,
    is_blank,
    is_plain_integer,
    split_fields,
    split_tokens,
    starts_with_char,
    strip_cr,
    tab_terminated,
)

__all__ = [
    "base_name",
    "decode_file_uri",
    "field",
    "field_count",
    "is_blank",
    "is_plain_integer",
    "split_fields",
    "split_tokens",
    "starts_with_char",
    "strip_cr",
    "tab_terminated",
]
