"""What separates and surrounds words in quotes, and how line breaks are written in files of lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine punctuation characters deleted from words: " , ; . ? ! ( ) :
PUNCTUATION = "\",;.?!():"

# Whitespace for splitting: every Unicode White_Space character plus the separators U+001C-U+001F.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


# How characters that would end a line are written in files with one record per line.
LINE_BREAKS = {"\\": "\\s", "\n": "\\n", "\r": "\\r"}


def on_one_line(c: Column) -> Column:
    """Text without line breaks: a backslash and a letter stand for each, and for a backslash."""
    for plain, written in LINE_BREAKS.items():
        c = F.replace(c, F.lit(plain), F.lit(written))
    return c


def with_line_breaks(c: Column) -> Column:
    """The text that ``on_one_line`` was given."""
    for plain, written in reversed(LINE_BREAKS.items()):
        c = F.replace(c, F.lit(written), F.lit(plain))
    return c
