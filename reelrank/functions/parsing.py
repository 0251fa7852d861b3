"""Parsing of the text fields exported by the catalog, lists and feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing decimal point followed only by zeros, as in "6045.0".
TRAILING_ZEROS = r"\.0+$"


def whole_number(text: Column | str) -> Column:
    """Text read as a whole number: trimmed, a trailing ".0..." dropped.

    "6045.0" and "6045" give 6045, "120.0" gives 120; any other text
    ("", "N/A", "nan", "7.5") gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.trim(text), TRAILING_ZEROS, "").try_cast("bigint")


def number(text: Column | str) -> Column:
    """Text trimmed and read as a double ("7.0" is 7, " 8" is 8), else null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.trim(text).try_cast("double")


def split_tags(genre: Column | str) -> Column:
    """Genre text to tags: every blank removed, then split at commas.

    "Slice of Life, Drama" gives ["SliceofLife", "Drama"]; a null genre
    gives [""], one empty tag that acts as a "no genre" feature.
    """
    genre = F.col(genre) if isinstance(genre, str) else genre
    return F.split(F.regexp_replace(F.coalesce(genre, F.lit("")), " ", ""), ",")


def contains_any(text: Column | str, terms: list[str]) -> Column:
    """True when ``text`` holds one of ``terms`` as a case-sensitive substring.

    Null text gives false, so rows without the field are kept by a filter
    on the negation.
    """
    text = F.col(text) if isinstance(text, str) else text
    hit = F.lit(False)
    for term in terms:
        hit = hit | text.contains(term)
    return F.coalesce(hit, F.lit(False))


def epoch_seconds(text: Column | str) -> Column:
    """Epoch-seconds text as a timestamp (UTC instant), null if unreadable."""
    return F.timestamp_seconds(number(text))
