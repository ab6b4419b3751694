"""String helpers for matching names and quoting column names taken from file headers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    greatest,
    levenshtein,
    lit,
    nullif,
    regexp_replace,
    replace,
    shiftright,
    split,
    translate,
    trim,
    try_divide,
)


def named(column: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + column.replace("`", "``") + "`")


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def normalise_line_breaks(text: Column | str) -> Column:
    """Convert CRLF and CR line endings to LF."""
    line_feed = lit("\n")
    return replace(replace(text, lit("\r\n"), line_feed), lit("\r"), line_feed)


def fold(text: Column | str) -> Column:
    """Lowercase ASCII letters, collapse runs outside ``[a-z0-9]`` to a single space, and trim."""
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return trim(regexp_replace(lowercased, "[^a-z0-9]+", " "))


def edit_similarity(left: Column | str, right: Column | str) -> Column:
    """Return ``1 - Levenshtein distance / max length``, or null if both strings are empty."""
    max_length = greatest(F.length(left), F.length(right))
    return 1 - try_divide(levenshtein(left, right), max_length)


def words(text: Column | str) -> Column:
    """Split ``fold`` output into distinct words; return an empty array for empty or null input."""
    return array_remove(array_distinct(split(coalesce(text, lit("")), " ")), "")


def typo_variants(word: Column | str) -> Column:
    """Build prefix and suffix blocking keys. Words of any length one edit apart share a key.

    The middle character is skipped so that even an adjacent transposition affects only one half.
    Keys are generated for the word's length and for length + 1, to match words with one insertion.
    """
    blocking_keys = []
    for length in (F.length(word), F.length(word) + 1):
        prefix_length = shiftright(length, 1)
        blocking_keys.append(concat(F.left(word, prefix_length), lit("*")))
        blocking_keys.append(
            concat(lit("*"), F.right(word, length - prefix_length - 1))
        )
    return array_distinct(array(*blocking_keys))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays treated as sets, or null if both are empty."""
    intersection = array_intersect(left, right)
    union = array_union(left, right)
    return try_divide(array_size(intersection), array_size(union))
