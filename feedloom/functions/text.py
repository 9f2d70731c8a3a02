"""String helpers that operate on exact characters, without locale rules or Unicode normalisation."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters matched by \s in a Java regex. This excludes the non-breaking space.
WHITE_SPACE = " \t\n\x0b\f\r"

_WORD_CORE_PATTERN = r"(?s)[\p{L}\p{M}\p{N}](?:.*[\p{L}\p{M}\p{N}])?"


def trim_white_space(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check for empty or whitespace-only text. Blank strings sort before `!`, so most values skip the trim."""
    return (text < "!") & (trim_white_space(text) == "")


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def upper_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def tokenize(text: Column) -> Column:
    """Split on each whitespace character. Consecutive, leading or trailing whitespace produces empty tokens."""
    return F.split(text, r"\s", -1)


def fold_word(word: Column) -> Column:
    """Strip characters other than letters, marks and numbers from both ends, then lowercase by Unicode rules."""
    return F.lower(F.regexp_extract(word, _WORD_CORE_PATTERN, 0))
