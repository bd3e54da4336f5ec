"""Column functions for text cleaning, tokenization and text statistics."""

from __future__ import annotations

from functools import reduce
from operator import or_
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    trim,
    when,
)

from threadlens.functions.arrays import let

# Body of a regex character class matching Unicode whitespace. Java's \s covers ASCII only.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Placeholders that Reddit substitutes for deleted or removed text.
DELETION_MARKERS = ("[deleted]", "[removed]")

# Words that Treebank tokenization splits after their third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

# Java matches explicitly listed characters against a bitmap. Excluding the most common ones this way, before
# any Unicode property lookup, halves the cost of cleaning.
_NOT_LOWERCASE_OR_SPACE = f"[^{ascii_lowercase} ]"
_LINK_PATTERN = f"http[^{WHITE_SPACE}]+"
_SYMBOL_OR_DIGIT = (
    rf"[{_NOT_LOWERCASE_OR_SPACE}&&[^\p{{L}}\p{{Nl}}\p{{No}}_{WHITE_SPACE}]]"
)
_OTHER_SPACE = f"[{_NOT_LOWERCASE_OR_SPACE}&&[{WHITE_SPACE}]]"
_CONTRACTION_PREFIX = f"(?<![^ ])(?=(?:{'|'.join(CONTRACTIONS)})(?![^ ]))..."


def remove_links(text: Column) -> Column:
    """Remove URLs, matched as 'http' and the following characters up to the next whitespace."""
    return regexp_replace(text, _LINK_PATTERN, "")


def normalize_whitespace(text: Column) -> Column:
    """Replace each whitespace character with an ASCII space."""
    return regexp_replace(text, _OTHER_SPACE, " ")


def clean_text(text: Column) -> Column:
    """Lowercase the text, remove links, punctuation and digits, and collapse whitespace. Null becomes ''.

    Punctuation is removed rather than replaced with spaces, so "Don't STOP: 24/7!" becomes "dont stop".
    """
    without_links = remove_links(lower(coalesce(text, lit(""))))
    without_symbols = regexp_replace(without_links, _SYMBOL_OR_DIGIT, "")
    return trim(regexp_replace(normalize_whitespace(without_symbols), "  +", " "))


def combine_text(clean_title: Column, clean_body: Column) -> Column:
    """Join the title and body with a space. The result is not trimmed, so even a blank post has text to score."""
    return concat(clean_title, lit(" "), clean_body)


def split_words(text: Column) -> Column:
    """Split the text on ASCII spaces and drop empty tokens."""
    return array_remove(split(text, " "), "")


def tokenize(clean: Column) -> Column:
    """Tokenize cleaned text, splitting contractions such as 'gonna' into two tokens."""

    def split_contractions(text: Column) -> Column:
        # Six substring checks are much cheaper than the regex, and few texts contain one of these words.
        has_match = reduce(or_, (text.contains(word) for word in CONTRACTIONS))
        return when(
            has_match, regexp_replace(text, _CONTRACTION_PREFIX, "$0 ")
        ).otherwise(text)

    return split_words(let(clean, split_contractions))


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words. Return 0 for null."""
    return size(split_words(normalize_whitespace(coalesce(text, lit("")))))


def sentence_count(text: Column) -> Column:
    """Count the segments delimited by '.', '!', '?' or a newline that contain at least one letter."""
    return regexp_count(text, lit(r"\p{L}[^.!?\n]*"))


def syllable_count(text: Column) -> Column:
    """Estimate the number of English syllables by counting vowel groups."""
    return regexp_count(text, lit("[aeiouyAEIOUY]+"))


def is_deletion_mark(text: Column) -> Column:
    """Return whether the text exactly matches a deletion marker. Never null."""
    return coalesce(text.isin(*DELETION_MARKERS), lit(False))


def strip_markdown(text: Column) -> Column:
    """Replace Markdown links with their labels, and remove blockquote markers and HTML entities."""
    labels_only = regexp_replace(text, r"\[([^\[\]]*)\]\([^()]*\)", "$1")
    unquoted = regexp_replace(labels_only, r"(?<![^\n])(?:(?:>|&gt;) *+)++", "")
    return regexp_replace(unquoted, "&#?[A-Za-z0-9]+;", "")


def ascii_safe(text: Column) -> Column:
    """Replace each non-ASCII code point with '?'."""
    return regexp_replace(text, r"[^\x00-\x7F]", "?")


def printable_title(title: Column) -> Column:
    """Return an ASCII-only title for terminal output, or 'Untitled' if the title is null."""
    return coalesce(ascii_safe(title), lit("Untitled"))


def category_slug(category: Column) -> Column:
    """A category's name in paths: 'Arts & Fine Crafts' gives 'arts_fine_crafts'."""
    return regexp_replace(replace(lower(category), lit(" & "), lit("_")), " ", "_")
