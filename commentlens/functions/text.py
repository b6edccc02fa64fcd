"""Column expressions for tokenisation, domain extraction and text normalisation.

Java's ``\\s`` and ``\\b`` differ from Unicode-aware tools on no-break spaces, combining marks and digits such as
``²``, so both are defined explicitly here.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    when,
)

from commentlens.functions import repeats
from commentlens.sources.workspace import distribute_library

SPACE_CHARS = r"\t-\r\x1c-\x20\x85\p{Z}"
SPACE = f"[{SPACE_CHARS}]"
NON_SPACE = f"[^{SPACE_CHARS}]"

# The last character already matches as a letter. Including one above U+FFFF makes Java lookbehinds use code points.
WORD_CHAR = "[\\p{L}\\p{N}_\U00010400]"
BOUNDARY = f"(?:(?<={WORD_CHAR})(?!{WORD_CHAR})|(?<!{WORD_CHAR})(?={WORD_CHAR}))"

# Patterns for URLs, email addresses and domains in lowercase text. Domain labels are matched one
# character at a time, because a repeated group of labels overflows Java's stack on long input.
URL = rf"(?:https?://|www\.){NON_SPACE}+"
_EMAIL_LOCAL_PART = rf"{BOUNDARY}[a-z0-9._%+-]+"
_DOMAIN_LABELS = rf"{BOUNDARY}[a-z0-9-](?:(?!\.\.)[a-z0-9.-])*"
EMAIL = rf"{_EMAIL_LOCAL_PART}@[a-z0-9.-]+\.[a-z]{{2,}}{BOUNDARY}"
DOMAIN = rf"{_DOMAIN_LABELS}\.[a-z]{{2,}}{BOUNDARY}"

# A match that fails at the start of a run such as a-a-a also fails at every later word in it. The second
# group consumes the whole run to avoid rescanning it.
_EMAIL_OR_RUN = f"({EMAIL})|({_EMAIL_LOCAL_PART})"
_DOMAIN_OR_RUN = f"({DOMAIN})|({_DOMAIN_LABELS})"
_DOMAIN_HINT = r"\.[a-z]{2}"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def lowercase(text: Column | str) -> Column:
    """Lowercase the text, treating null as an empty string."""
    return lower(null_to_empty(text))


def trim_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, treating null as an empty string."""
    return regexp_extract(null_to_empty(text), f"(?s){NON_SPACE}(?:.*{NON_SPACE})?", 0)


def has_content(text: Column | str) -> Column:
    """Return true unless the text is null, empty or whitespace-only."""
    return rlike(null_to_empty(text), lit(NON_SPACE))


def split_words(text: Column | str) -> Column:
    """Split the text on Unicode whitespace. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(f"{NON_SPACE}+"), 0)


def word_count(text: Column | str) -> Column:
    return size(split_words(text))


def has_more_words_than(text: Column | str, count: int) -> Column:
    """Evaluate ``word_count(text) > count`` without splitting the text."""
    pattern = rf"\A{SPACE}*+(?:{NON_SPACE}++{SPACE}++){{{count}}}+{NON_SPACE}"
    return rlike(null_to_empty(text), lit(pattern))


def letter_words(text: Column | str) -> Column:
    """Tokenise the lowercased text into maximal runs of Unicode letters, including accented ones."""
    return regexp_extract_all(lowercase(text), lit(r"\p{L}+"), 0)


def may_contain_domain(text: Column | str) -> Column:
    """Cheaply check whether lowercase text may contain a domain or email address, with no false negatives."""
    return rlike(text, lit(_DOMAIN_HINT))


def extract_domains(text: Column | str) -> Column:
    """Extract distinct domains from lowercase text in first-seen order. Email hosts and file names also match."""
    domains = array_distinct(
        array_remove(regexp_extract_all(text, lit(_DOMAIN_OR_RUN), 1), "")
    )
    return coalesce(when(may_contain_domain(text), domains), array())


def strip_urls(text: Column | str) -> Column:
    return regexp_replace(text, URL, "")


def strip_emails(text: Column | str) -> Column:
    return regexp_replace(text, _EMAIL_OR_RUN, "$2")


def strip_domains(text: Column | str) -> Column:
    return regexp_replace(text, _DOMAIN_OR_RUN, "$2")


def strip_punctuation(text: Column | str) -> Column:
    """Keep only ASCII letters, digits and whitespace, so ``well-known`` becomes one word."""
    return regexp_replace(text, f"[^a-zA-Z0-9{SPACE_CHARS}]+", "")


def strip_numbers(text: Column | str) -> Column:
    """Remove digit-only words from ASCII text. Words such as ``mp3`` are preserved."""
    return regexp_replace(text, r"\d(?<!\w\d)\d*+(?!\w)", "")


def to_ascii(text: str) -> str:
    """Apply NFKD normalisation and drop non-ASCII characters: accents, emoji and other scripts."""
    return (
        text
        if text.isascii()
        else unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode()
    )


def fold_ascii(text: Column | str) -> Column:
    """Fold a column to ASCII like ``to_ascii``. Uses an Arrow UDF because Spark has no Unicode normalisation."""
    return _apply_arrow_udf(
        lambda texts: _decompose_and_filter(texts, kept=r"\x00-\x7f"), text
    )


def collapse_repeats(text: Column | str) -> Column:
    """Collapse consecutively repeated words or phrases of any length to a single occurrence."""
    return _apply_arrow_udf(_collapse_repeats_arrow, text)


def normalize_ascii_words(text: Column | str) -> Column:
    """Return the words left after ``fold_ascii``, ``strip_punctuation``, ``strip_numbers`` and ``collapse_repeats``.

    All four steps run in a single Arrow UDF. Only texts that may contain a repeat are processed row by row.
    """

    def normalize_batch(texts: pa.Array) -> pa.Array:
        cleaned = pc.replace_substring_regex(
            _decompose_and_filter(texts, kept=r"a-zA-Z0-9\t-\r\x1c-\x20"),
            r"\b[0-9]+\b",
            "",
        )
        candidate_mask = _may_repeat_words(cleaned)
        return pc.replace_with_mask(
            cleaned,
            candidate_mask,
            _collapse_repeats_arrow(cleaned.filter(candidate_mask)),
        )

    return split_words(_apply_arrow_udf(normalize_batch, text))


def _decompose_and_filter(texts: pa.Array, kept: str) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_normalize(texts, "NFKD"), f"[^{kept}]+", ""
    )


def _collapse_repeats_arrow(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(repeats.collapse, texts.to_numpy(zero_copy_only=False)),
        texts.type,
        size=len(texts),
    )


def _may_repeat_words(texts: pa.Array) -> pa.Array:
    """Flag texts with a consecutively repeated word or a duplicate bigram. Expects only words and whitespace."""
    words = pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts, r"[\x1c-\x1f]", " ")
    )
    row_ids = words.value_parent_indices().to_numpy()
    word_ids = words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    is_same_row = row_ids[1:] == row_ids[:-1]
    row_ids = row_ids[1:][is_same_row]
    left_ids = word_ids[:-1][is_same_row]
    right_ids = word_ids[1:][is_same_row]
    bigram_ids = (
        pa.array(left_ids * len(word_ids) + right_ids)
        .dictionary_encode()
        .indices.to_numpy()
    )
    keys = np.sort(row_ids * len(word_ids) + bigram_ids)
    mask = np.zeros(len(texts), bool)
    mask[row_ids[left_ids == right_ids]] = mask[
        keys[1:][keys[1:] == keys[:-1]] // len(word_ids)
    ] = True
    return pa.array(mask)


def _apply_arrow_udf(
    transform_fn: Callable[[pa.Array], pa.Array], text: Column | str
) -> Column:
    def rewrite_texts(texts: pa.Array) -> pa.Array:
        return transform_fn(texts)

    distribute_library(SparkSession.active())
    return arrow_udf(rewrite_texts, "string")(null_to_empty(text))
