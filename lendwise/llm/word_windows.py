"""Words of texts, and places in them, as Spark columns."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything but ASCII letters and digits and non-ASCII characters parts words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only. Plain ASCII texts, most of them, take the quick built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words_of(text: Column) -> Column:
    """The words of a text in order, in lower case; an empty array for a null text."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def count_words(text: str) -> int:
    """How many words ``words_of`` finds in a text."""
    return sum(word != "" for word in re.split(_BETWEEN_WORDS, text.translate(_TO_LOWER)))


def each_place(words: Column, *offsets: int) -> Column:
    """Generate ``(place, at)`` per word: its place from 0, and the words at the offsets from it as ``at.w<offset>``.

    Words past the end are null. A text without words gives one row of nulls.
    """
    shifted = [F.slice(words, i + 1, F.greatest(F.size(words) - i, F.lit(0))).alias(f"w{i}") for i in offsets]
    return F.posexplode_outer(F.arrays_zip(*shifted)).alias("place", "at")
