"""String cleaning expressions. Only U+0020 counts as a space; tabs and non-breaking spaces are preserved."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substr, substring, translate, trim, when


def remove_characters(text: Column, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def scrub(text: Column) -> Column:
    """Remove all CR and LF characters, including embedded ones, then trim spaces."""
    return trim(remove_characters(text, "\r\n"))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so that non-ASCII letters cannot accidentally match a code."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def starts_with(text: Column, prefix: str) -> Column:
    """Check whether the text starts with ``prefix``, ignoring case."""
    return ascii_upper(substring(text, 1, len(prefix))) == prefix.upper()


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading occurrence of ``prefix``, ignoring case."""
    return when(
        starts_with(text, prefix), substr(text, lit(len(prefix) + 1))
    ).otherwise(text)


def has_outer_spaces(text: Column) -> Column:
    """Check whether the text has leading or trailing spaces."""
    return text != trim(text)
