"""Parse delimited lines into fields, using either a plain split or CSV quoting rules."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.text import empty_to_null

QUOTE = '"'


def field_count(line: Column, delimiter: str = ",") -> Column:
    """Count the fields in a line without splitting it. The delimiter must be a single ASCII character."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(delimiter))) + 1


def split_plain(line: Column) -> Column:
    """Split on every comma, treating quotes as literal characters and keeping trailing empty fields."""
    return F.split(line, ",", -1)


def get_plain_field(line: Column, index: int) -> Column:
    """Return the field at a zero-based index. The field must exist in the line."""
    return F.substring_index(F.substring_index(line, ",", index + 1), ",", -1)


def split_csv(line: Column, escape: str = QUOTE) -> Column:
    """Split on commas outside quoted fields. Fully quoted fields are unquoted, and `escape` escapes a quote.

    Most lines contain no quotes and use the plain split. For the rest, a regex puts each field on its own line.
    The regex never backtracks, so fields can be of any length.
    """
    if len(escape) != 1:
        raise ValueError(f"the escape must be one character, not {escape!r}")
    escape_pattern = rf"\x{{{ord(escape):x}}}"
    escape_sequence = '""' if escape == QUOTE else f'{escape_pattern}"?'
    field_pattern = (
        rf',(?:"((?:[^"{escape_pattern}]++|{escape_sequence})*+)"(?=,|\z)|([^,]*+))'
    )
    newline_delimited = F.substr(
        F.regexp_replace(F.concat(F.lit(","), line), field_pattern, "\n$1$2"), F.lit(2)
    )
    unescaped = F.replace(newline_delimited, F.lit(escape + QUOTE), F.lit(QUOTE))
    return F.when(line.contains(QUOTE), F.split(unescaped, "\n", -1)).otherwise(
        split_plain(line)
    )


def get_field_values(fields: Column, indices: Iterable[Column | int]) -> list[Column]:
    """Return the fields at the given zero-based indices, with null for missing or empty fields."""
    return [empty_to_null(F.get(fields, index)) for index in indices]


def split_chat(line: Column) -> Column:
    """Split a chat line on `~`, ignoring trailing delimiters."""
    return F.split(
        F.when(
            line.endswith("~"), F.regexp_replace(line, r"(?<!~)~++\z", "")
        ).otherwise(line),
        "~",
        -1,
    )
