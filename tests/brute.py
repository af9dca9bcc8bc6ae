"""Plain-Python statements of the line rules, used as brute-force references."""

from __future__ import annotations

import unicodedata

# Java's Character.isWhitespace, as a set of code points below U+3001.
_JAVA_WHITESPACE = {
    cp
    for cp in range(0x3001)
    if (
        unicodedata.category(chr(cp)) in ("Zs", "Zl", "Zp")
        and cp not in (0x00A0, 0x2007, 0x202F)
    )
    or cp in (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F)
}


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def java_split(text: str, sep: str) -> list[str]:
    """``String.split`` with a literal separator: trailing empty strings go;
    no separator at all gives the text itself."""
    if sep not in text:
        return [text]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def fields(line: str) -> list[str]:
    return java_split(strip_cr(line), ",")


def tokens(line: str) -> list[str]:
    return java_split(strip_cr(line), " ")


def is_blank(line: str) -> bool:
    return all(ord(ch) in _JAVA_WHITESPACE for ch in line)
