"""Matching and masking of word-list entries in text.

An entry is a literal word or phrase. Matching is case-insensitive, character by character, and
requires a word boundary at both ends. Masking applies entries sequentially, each to the result of
the previous one, so their order matters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatwarden.functions.text import count_word_characters, utf16_length


def _entry_pattern(entry: Column | str) -> Column:
    escaped = F.regexp_replace(entry, r"\p{Punct}", r"\\$0")
    return F.concat(F.lit(r"(?iU)\b"), escaped, F.lit(r"\b"))


def matches(text: Column | str, entry: Column | str) -> Column:
    """Check whether an entry matches the text when applied in isolation."""
    return F.rlike(text, _entry_pattern(entry))


def count_matches(text: Column | str, entry: Column | str) -> Column:
    """Count an entry's matches in the text when applied in isolation."""
    return F.regexp_count(text, _entry_pattern(entry))


def mask_entry(text: Column | str, entry: Column | str) -> Column:
    """Replace each match of an entry with one asterisk per UTF-16 code unit."""
    return F.regexp_replace(
        text, _entry_pattern(entry), F.repeat(F.lit("*"), utf16_length(entry))
    )


def mask_entries(text: Column | str, entries: Column | str) -> Column:
    """Mask the text with each of the entries, in array order."""
    return F.aggregate(entries, text, mask_entry)


def trace_masking(text: Column, entries: Column | str) -> Column:
    """Trace the steps of `mask_entries`, returning one `(entry, gaps)` struct per entry.

    `gaps` holds the UTF-16 lengths of the segments before, between and after the entry's matches,
    so its size is the match count plus one.
    """

    def apply_entry(acc: Column, entry: Column) -> Column:
        gaps = F.transform(F.split(acc["text"], _entry_pattern(entry)), utf16_length)
        step = F.struct(entry.alias("entry"), gaps.alias("gaps"))
        return F.struct(
            mask_entry(acc["text"], entry).alias("text"),
            F.concat(acc["steps"], F.array(step)).alias("steps"),
        )

    empty_steps = F.array().cast("array<struct<entry:string,gaps:array<int>>>")
    initial = F.struct(text.alias("text"), empty_steps.alias("steps"))
    return F.aggregate(entries, initial, apply_entry, lambda acc: acc["steps"])


def count_unmasked_characters(
    text: Column | str, masked: Column | str, entries: Column | str
) -> Column:
    """Count word characters left in `masked` that an entry applied alone would mask in `text`."""

    def split_code_units(value: Column | str) -> Column:
        # Pad each character above U+FFFF to align it with the two asterisks that mask it.
        return F.split(F.regexp_replace(value, r"[\x{10000}-\x{10FFFF}]", "$0 "), "")

    def merge_mask(acc: Column, entry: Column) -> Column:
        mask = split_code_units(mask_entry(text, entry))
        return F.zip_with(
            acc, mask, lambda old, new: F.when(new == "*", new).otherwise(old)
        )

    fully_masked = F.array_join(
        F.aggregate(entries, split_code_units(masked), merge_mask), ""
    )
    return count_word_characters(masked) - count_word_characters(fully_masked)


def normalise_for_search(text: Column | str) -> Column:
    """Case-fold the text, prepend a space and surround each run of symbols with spaces.

    Characters that match each other always fold to the same string. Folding also merges some that
    do not, such as `ß` and `SS`, but a false positive only costs an extra match attempt.
    """
    padded = F.regexp_replace(text, r"(?U)[^ \w]+", " $0 ")
    lowercased = F.lower(F.replace(padded, F.lit("İ"), F.lit("i")))
    # Concatenating between `lower` and `upper` also stops Catalyst from reducing them to `upper`.
    return F.upper(F.concat_ws(" ", F.lit(""), lowercased))


def search_terms(normalised_text: Column | str) -> Column:
    """Split normalised text into words and symbol runs, always including the empty term."""
    return F.split(normalised_text, " ")


def anchor_term(entry: Column | str) -> Column:
    """Return a search term the original text must contain for an entry to match during masking.

    A match begins and ends at word boundaries, so masking never splits a word or a symbol run, and
    any new terms it creates contain asterisks. All other terms of the entry must appear in the
    original text; the longest is chosen because it is likely to be the most selective.
    """
    terms = F.filter(
        search_terms(normalise_for_search(entry)), lambda term: ~term.contains("*")
    )
    by_length = F.transform(
        terms, lambda term: F.struct(F.length(term), term.alias("term"))
    )
    return F.array_max(by_length)["term"]


def required_substring(entry: Column | str) -> Column:
    """Return the substring the normalised original text must contain for an entry to match.

    This is the whole normalised entry, or an empty string if the entry contains an asterisk,
    because earlier masking could then create the match.
    """
    return F.when(F.contains(entry, F.lit("*")), "").otherwise(
        F.trim(normalise_for_search(entry))
    )
