"""Map source codes to labels. Matching ignores case and leading or trailing spaces."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, trim, try_element_at, when

from starsmelt.functions.constants import typed_literal
from starsmelt.functions.text import ascii_upper, scrub, starts_with

UNKNOWN = "n/a"


def _lookup_label(code: Column, labels: Mapping[str, str]) -> Column:
    lookup = typed_literal(
        {key.upper(): label for key, label in labels.items()}, "map<string, string>"
    )
    return try_element_at(lookup, ascii_upper(trim(code)))


def decode(code: Column, labels: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Return the label for a code, or ``default`` if the code is null or unmapped."""
    return coalesce(_lookup_label(code, labels), lit(default))


def decode_synonym(
    value: Column, synonyms: Mapping[str, Iterable[str]], default: str = UNKNOWN
) -> Column:
    """Return the label whose synonyms include the value, or ``default`` if there is none."""
    return decode(
        value,
        {synonym: label for label, group in synonyms.items() for synonym in group},
        default,
    )


def decode_prefix(
    value: Column, labels: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Return the label of the first prefix that matches the cleaned value, or ``default`` if none matches."""
    cleaned = scrub(value)
    matches = [
        when(starts_with(cleaned, prefix), label) for prefix, label in labels.items()
    ]
    return coalesce(*matches, lit(default))


def standardize(
    value: Column, aliases: Mapping[str, str], blank_label: str = UNKNOWN
) -> Column:
    """Map aliases to canonical names and blank or null values to ``blank_label``; trim all other values."""
    return coalesce(
        _lookup_label(value, {**aliases, "": blank_label}),
        trim(value),
        lit(blank_label),
    )


def coalesce_known(primary: Column, fallback: Column, unknown: str = UNKNOWN) -> Column:
    """Return ``primary`` unless it is null or ``unknown``; otherwise use ``fallback``, defaulting to ``unknown``."""
    return coalesce(when(primary != unknown, primary), fallback, lit(unknown))
