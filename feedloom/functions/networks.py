"""Cleaning functions for network names and URLs, available from the DataFrame API and SQL."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Characters that each cleaning function removes from a name.
DIGITS_AND_SPECIALS = r"[0-9\-?,/_()\[\]]"
NOT_ALPHANUMERIC = r"[^a-zA-Z0-9]"

NO_PROTOCOL = "noprotocol"


def clean_name(name: Column | str) -> Column:
    """Delete digits and special characters, then tidy the spaces: `Orla - 4K (rural)` gives `Orla K rural`."""
    return F.trim(
        F.regexp_replace(F.regexp_replace(name, DIGITS_AND_SPECIALS, ""), r"\s+", " ")
    )


def alnum_name(name: Column | str) -> Column:
    """Replace every character that is not an ASCII letter or digit with a space."""
    return F.regexp_replace(name, NOT_ALPHANUMERIC, " ")


def url_protocol(url: Column) -> Column:
    """Return the `http` or `https` scheme (case-sensitive) of a URL without whitespace, otherwise `NO_PROTOCOL`."""
    return (
        F.when(url.rlike(r"\s"), NO_PROTOCOL)
        .when(url.startswith("https://"), "https")
        .when(url.startswith("http://"), "http")
        .otherwise(NO_PROTOCOL)
    )


_SQL_BODIES = {
    "clean_name": rf"trim(regexp_replace(regexp_replace(text, r'{DIGITS_AND_SPECIALS}', ''), r'\s+', ' '))",
    "alnum_name": rf"regexp_replace(text, r'{NOT_ALPHANUMERIC}', ' ')",
    "url_protocol": rf"""
        CASE WHEN text RLIKE r'\s' THEN '{NO_PROTOCOL}'
             WHEN startswith(text, 'https://') THEN 'https'
             WHEN startswith(text, 'http://') THEN 'http'
             ELSE '{NO_PROTOCOL}' END""",
}


def register_sql_functions(spark: SparkSession, **aliases: str) -> None:
    """Register the three functions in SQL under their own names and any `aliases`, e.g. `clean_name="scrub"`.

    They are SQL UDFs, which Spark inlines into the calling query, so no rows are sent to Python.
    """
    if unknown := aliases.keys() - _SQL_BODIES.keys():
        raise ValueError(f"no such function: {', '.join(sorted(unknown))}")
    bodies = _SQL_BODIES | {
        alias: _SQL_BODIES[function] for function, alias in aliases.items()
    }
    for name, body in bodies.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(text STRING) RETURNS STRING RETURN {body}"
        )
