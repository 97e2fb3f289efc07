"""Column expressions shared by the operators and jobs."""

from linework.functions.text import (
    DELIMITER_PATTERN,
    TOKEN_PATTERN,
    base_name,
    first_field,
    line_text,
    nth_tab_field,
    tab_field_count_at_least,
    token_array,
    utf8_length,
)
from linework.functions.numbers import (
    ascii_digits,
    is_strict_int,
    strict_int,
    to_ascii_digits,
)

__all__ = [
    "DELIMITER_PATTERN",
    "TOKEN_PATTERN",
    "ascii_digits",
    "base_name",
    "first_field",
    "is_strict_int",
    "line_text",
    "nth_tab_field",
    "strict_int",
    "tab_field_count_at_least",
    "to_ascii_digits",
    "token_array",
    "utf8_length",
]
