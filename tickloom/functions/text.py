"""Tokenization, word matching and number parsing for string columns."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal like ``-1.5`` as a double; return null for anything else, including exponents or padding."""
    return F.when(is_full_match(text, r"-?\d+(\.\d+)?"), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint; return null for other text or on 64-bit overflow."""
    return F.when(is_full_match(text, r"-?\d+"), text.try_cast("bigint"))


def _extract_lowercase_tokens(text: Column, char_class: str) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(f"[{char_class}]+"), 0), F.lower
    )


def ascii_words(text: Column) -> Column:
    """Extract lowercased tokens of ASCII letters, keeping duplicates."""
    return _extract_lowercase_tokens(text, "A-Za-z")


def search_words(text: Column) -> Column:
    """Extract distinct lowercased tokens of Unicode letters and decimal digits."""
    return F.array_distinct(_extract_lowercase_tokens(text, r"\p{L}\p{Nd}"))


def count_ascii_words(text: Column, words: Iterable[str]) -> Column:
    """Count the ``ascii_words(text)`` tokens that appear in ``words``, in one regex scan without tokenizing."""
    alternation = "|".join(
        sorted(word for word in words if re.fullmatch("[a-z]+", word))
    )
    if not alternation:
        return F.when(text.isNotNull(), 0)
    return F.regexp_count(text, F.lit(f"(?i)(?<![a-z])(?:{alternation})(?![a-z])"))


def contains_all(words: Column, required_words: Column) -> Column:
    """Return whether ``required_words`` is a non-empty subset of ``words``."""
    return (F.size(required_words) > 0) & F.forall(
        required_words, lambda word: F.array_contains(words, word)
    )
