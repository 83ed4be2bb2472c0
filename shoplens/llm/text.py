"""Words, as every text operator here splits them: runs of anything but ASCII white space."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space and the control characters from tab to carriage return.
WHITE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null, empty and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP, -1))


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def crc_remainder(key: Column, modulus: int) -> Column:
    """crc32 of the key written as text, modulo ``modulus``: a stable split of rows into folds."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % modulus


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it was."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
