"""Text measures written as Spark expressions.  A NULL text counts as an empty one.

A word is a longest run of characters other than the ASCII blanks (space, tab,
line feed, vertical tab, form feed, carriage return); a character is a code point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def words(text: Column) -> Column:
    """The words of a text, in order."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def word_characters(words: Column) -> Column:
    """Characters inside the given words."""
    return F.length(F.array_join(words, "")).cast("long")


def count_characters(text: Column, pattern: str) -> Column:
    """Characters that match a regular expression's character class, such as ``[0-9]``."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))).cast("long")


def count_character(text: Column, character: str) -> Column:
    """Occurrences of one character."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))).cast("long")


def worded_lines(text: Column) -> Column:
    """The lines of a text that hold at least one word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
