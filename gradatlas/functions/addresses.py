"""Normalise names and postal addresses for matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    lpad,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    trim,
    try_element_at,
)

from gradatlas.functions.text import empty_to_null

# Street suffixes and their standard postal abbreviations.
STREET_SUFFIX_ABBREVIATIONS = {
    "avenue": "ave",
    "boulevard": "blvd",
    "drive": "dr",
    "highway": "hwy",
    "lane": "ln",
    "parkway": "pkwy",
    "road": "rd",
    "street": "st",
}


def normalise_name(text: Column | str) -> Column:
    """Lowercase Unicode text and collapse punctuation to spaces; return null if no words remain."""
    return empty_to_null(trim(regexp_replace(lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")))


def normalise_street(text: Column | str) -> Column:
    """Apply ``normalise_name`` and abbreviate suffixes: ``1, Elm Road.`` becomes ``1 elm rd``."""
    suffix_map = map_from_arrays(
        lit(list(STREET_SUFFIX_ABBREVIATIONS)),
        lit(list(STREET_SUFFIX_ABBREVIATIONS.values())),
    )
    words = split(normalise_name(text), " ")
    abbreviated_words = transform(
        words, lambda word: coalesce(try_element_at(suffix_map, word), word)
    )
    return array_join(abbreviated_words, " ")


def normalise_zip(text: Column | str) -> Column:
    """Return the five-digit ZIP code, restoring leading zeros and dropping any ZIP+4 extension."""
    digits = regexp_extract(text, r"\A\s*([0-9]{1,5})(-?[0-9]{4})?\s*\z", 1)
    return lpad(empty_to_null(digits), 5, "0")


def name_address_key(
    name: Column | str, street: Column | str, postal_code: Column | str
) -> Column:
    """Build a match key from the normalised name, street and ZIP code, or null if any is missing."""
    separator = lit("/")
    return concat(
        normalise_name(name),
        separator,
        normalise_street(street),
        separator,
        normalise_zip(postal_code),
    )
