"""Words as runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def quoted(name: str) -> Column:
    """The column of this very name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def first_words(text: Column, size: Column, words: Column) -> Column:
    """``text``, which has ``size`` words, up to the end of its word number ``words``; all of it if it has no more."""
    trimmed = F.ltrim(text, F.lit(SPACE))
    rest = F.element_at(F.split(trimmed, SPACE_RUN, (words + 1).cast("int")), -1)
    kept = F.substring(trimmed, F.lit(1), F.char_length(trimmed) - F.char_length(rest))
    return F.when(words >= size, text).otherwise(F.rtrim(kept, F.lit(SPACE)))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null, empty and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, SPACE_RUN))).cast("long")
