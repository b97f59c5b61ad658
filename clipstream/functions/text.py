"""Text normalisation and title word splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A keyword candidate: a run of at least two Unicode letters, digits or
# underscores.  Apostrophes, '#', '+', combining marks, emoji and punctuation
# all end a run.  The same pattern works in Java and RE2 regular expressions.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def clean_title(col: Column | str) -> Column:
    """Lowercase (locale-independent Unicode mapping), then strip spaces.

    Only U+0020 is stripped; tabs and newlines stay, as Spark's ``trim`` does.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.lower(c))


def clean_channel(col: Column | str) -> Column:
    """Strip spaces, keeping case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def title_words(col: Column | str) -> Column:
    """All words of a title, in order, repeats kept, as ``array<string>``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(WORD_PATTERN), F.lit(0))
