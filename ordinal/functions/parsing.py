"""Expressions for parsing numbers in text files. Only spaces and tabs are whitespace, and digits must be ASCII."""

from __future__ import annotations

from ordinal.functions.numbers import WIDE_INTEGER_TYPE, all_finite

# With this digit limit, the sum of ten trillion integers still fits in decimal(38,0).
MAX_DIGITS = 25


def trim_whitespace(line: str) -> str:
    return rf"btrim({line}, ' \t')"


def is_blank(line: str) -> str:
    return f"({trim_whitespace(line)} = '')"


def parse_integer(line: str) -> str:
    """Parse a line as an optionally signed integer. Malformed lines become null."""
    pattern = rf"r'\A[+-]?[0-9]{{1,{MAX_DIGITS}}}\z'"
    return f"if({trim_whitespace(line)} RLIKE {pattern}, CAST({trim_whitespace(line)} AS {WIDE_INTEGER_TYPE}), NULL)"


def parse_row(line: str) -> str:
    """Parse a line as an array of finite numbers, such as `+3`, `.5` or `1E-3`. Malformed lines become null."""
    # With the allowed characters, the cast accepts only decimal notation: no NaN, hexadecimal or type suffixes.
    parsed = rf"try_cast(split({trim_whitespace(line)}, r'[ \t]+') AS array<double>)"
    validated = f"get(filter(array({parsed}), numbers -> {all_finite('numbers')}), 0)"
    return rf"if({line} RLIKE r'[^0-9eE.+\- \t]', NULL, {validated})"
