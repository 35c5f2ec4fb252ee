"""Tokenisation and normalisation of Unicode text.

Word characters are letters, marks, decimal digits, connectors such as `_`, and the two join
controls (ZWJ and ZWNJ). A token is a maximal run of word characters, lowercased.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_NORMALISED_TOKENS = 5

# Digit and Cyrillic homoglyphs, mapped by position to the Latin letters they resemble.
_HOMOGLYPHS = "01345аеорсух"
_LATIN_LETTERS = "oieasaeopcyx"


def _extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(r"(?U)\w+"), 0)


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens, preserving order and duplicates."""
    return F.transform(_extract_words(text), lambda word: F.lower(word))


def normalise_text(text: Column | str) -> Column:
    """Normalise case and whitespace and strip punctuation.

    Text with fewer than `MIN_NORMALISED_TOKENS` tokens is not distinctive enough and returns null.
    """
    has_min_tokens = F.rlike(
        text, F.lit(rf"(?U)^(?:\W*+\w++){{{MIN_NORMALISED_TOKENS}}}")
    )
    return F.when(has_min_tokens, F.lower(F.array_join(_extract_words(text), " ")))


def is_single_word(text: Column | str) -> Column:
    """Check whether the text is non-empty and contains only word characters."""
    return F.rlike(text, F.lit(r"(?U)^\w++\z"))


def has_word_edges(text: Column | str) -> Column:
    """Check whether the text begins and ends with a word character."""
    return is_single_word(F.substring(text, 1, 1)) & is_single_word(
        F.substring(text, -1, 1)
    )


def count_word_characters(text: Column | str) -> Column:
    """Count the code points in the text that are word characters."""
    return F.length(F.regexp_replace(text, r"(?U)\W+", ""))


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units; a character above U+FFFF counts as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def normalise_word(word: Column | str) -> Column:
    """Lowercase a word, drop underscores, replace homoglyphs and collapse repeated characters."""
    latin = F.translate(F.lower(word), _HOMOGLYPHS + "_", _LATIN_LETTERS)
    letters = F.split(latin, "")
    previous = F.array_prepend(letters, "")
    return F.array_join(
        F.zip_with(letters, previous, lambda a, b: F.when(a != b, a)), ""
    )


def deletion_variants(word: Column | str) -> Column:
    """Return a word and all of its single-character deletions.

    Two words that are one edit apart always share a variant, so an equi-join finds them.
    """
    deletions = F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda pos: F.overlay(word, F.lit(""), pos, 1),
    )
    return F.array_union(F.array(word), deletions)
