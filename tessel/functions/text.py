"""Text tests and trimming that match how the shop's loaders read numbers.

The loaders strip values the way Python's ``str.strip()`` does, accept whole
numbers with an optional sign, and decimals with an optional fraction and
exponent.  These helpers express the same rules as Spark regular expressions,
so the checks run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() treats as white space.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Patterns end in \\z, not $: Java's $ also matches before a final newline.

# A whole number: optional sign, then ASCII digits.
WHOLE_PATTERN = "^[+-]?[0-9]+\\z"

# A decimal: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
DECIMAL_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, as ``str.strip()`` does."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def is_whole_text(col: Column | str) -> Column:
    """True when the stripped text is a whole number; null stays null."""
    return strip_ws(col).rlike(WHOLE_PATTERN)


def is_decimal_text(col: Column | str) -> Column:
    """True when the stripped text is a decimal number; null stays null."""
    return strip_ws(col).rlike(DECIMAL_PATTERN)


# Every character a letter, at least one lower-case letter and no upper- or
# title-case letter: Python's ``s.isalpha() and s.islower()``.
_LOWER_WORD = "^(?=.*\\p{Ll})[\\p{L}&&[^\\p{Lu}\\p{Lt}]]+\\z"


def is_lower_word(col: Column | str) -> Column:
    """True for an all-letter, lower-case word; false for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(_LOWER_WORD), F.lit(False))
