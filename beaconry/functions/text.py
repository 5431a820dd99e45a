"""Strict parsing of text. Anything malformed gives null instead of failing the job."""

from __future__ import annotations

from collections.abc import Iterable

HEX_ADDRESS = "[0-9A-Fa-f]{1,6}"
SMALL_NUMBER = "[0-9]{1,4}"
DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
SIGNED_DECIMAL = f"-?{DECIMAL}"


def quote(text: str) -> str:
    """A string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(column: str, values: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(map(quote, values))})"


def _anchor_pattern(pattern: str) -> str:
    # Unlike "$", "\z" does not overlook a trailing line break.
    return quote(rf"\A(?:{pattern})\z")


def matches(column: str, pattern: str) -> str:
    """Whether the whole text matches a regular expression."""
    return f"rlike({column}, {_anchor_pattern(pattern)})"


def extract_group(column: str, pattern: str, group: int = 1) -> str:
    """A group of a pattern that must match the whole text; empty if it does not."""
    return f"regexp_extract({column}, {_anchor_pattern(pattern)}, {group})"


def found(column: str, pattern: str, group: int = 1) -> str:
    """A group of the leftmost match of a pattern; null if there is none."""
    return f"nullif(regexp_extract({column}, {quote(pattern)}, {group}), '')"


def cast_if_matches(column: str, pattern: str, data_type: str) -> str:
    """The text as a typed value, provided it has exactly the given form."""
    return f"try_cast({extract_group(column, pattern, 0)} AS {data_type})"


def parse_timestamp(column: str, pattern: str, layout: str) -> str:
    """A timestamp from text of the given form that carries its own UTC offset."""
    return f"try_to_timestamp(IF({matches(column, pattern)}, {column}, NULL), {quote(layout)})"


def address_from_hex(column: str) -> str:
    """The 24-bit address that one to six hex digits stand for."""
    return f"IF({matches(column, HEX_ADDRESS)}, bigint(conv({column}, 16, 10)), NULL)"


def hex_address(column: str) -> str:
    """A 24-bit address in upper-case hex, padded to six digits."""
    return f"lpad(hex({column}), greatest(6, length(hex({column}))), '0')"


def first_non_empty(*columns: str) -> str:
    """The first text that is neither null nor empty, else the empty text."""
    candidates = ", ".join(f"nullif({column}, '')" for column in columns)
    return f"coalesce({candidates}, '')"
