"""Words of a text as column expressions; a word is a run of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squeezed(text: Column) -> Column:
    """The text's words with one space between them; plain replacements are far cheaper than splitting by a pattern."""
    for blank in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.btrim(F.regexp_replace(text, " {2,}", " "), F.lit(" "))


def squeezed_count(words: Column) -> Column:
    """Number of words in a text that ``squeezed`` made."""
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "))) + 1).cast("bigint")


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return squeezed_count(squeezed(F.coalesce(text, F.lit(""))))
