"""Review text cleaning as native Spark expressions (no Python UDF).

Both cleaners share four steps, in order: lower-case; delete each ``http``
together with the non-whitespace characters after it; delete each shortest
``<...>`` span that has no line feed; delete ASCII punctuation except comma,
double quote, backslash and tilde. Deleting never inserts a space.

Java regular expressions differ from Python's in what counts as whitespace, so
the patterns spell the set out: Unicode white space plus the four ASCII
separator controls U+001C to U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation removed from review text (comma, double quote, backslash and tilde stay).
REMOVED_PUNCTUATION = "@#!?+&*[]-%.:/();$=><|{}^'`_"

# Whitespace as Python's str.isspace sees it: Unicode White_Space plus U+001C..U+001F.
_SPACE_CLASS = r"\s\x{1C}-\x{1F}"
_LINK = r"(?U)http[^" + _SPACE_CLASS + "]+"
_TAG = r"<[^>\n]*>"
_NON_ASCII = r"[^\x{00}-\x{7F}]"
_ASCII_EDGE_SPACE = r"^[\t\n\x{0B}\f\r\x{1C}-\x{1F} ]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} ]+$"
# Emoji, dingbats, enclosed characters, CJK, Hangul and other symbols removed when scoring.
_SYMBOL_RANGES = r"[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]"
_SPACE_RUN = r"(?U)[" + _SPACE_CLASS + "]+"


def _shared_steps(col: Column) -> Column:
    text = F.lower(F.coalesce(col, F.lit("")))
    text = F.regexp_replace(text, _LINK, "")
    text = F.regexp_replace(text, _TAG, "")
    return F.translate(text, REMOVED_PUNCTUATION, "")


def clean_text_ascii(col: str | Column) -> Column:
    """Training cleaner: shared steps, drop non-ASCII characters, strip the ends.

    ``'<b>Não</b> gostei, 10/10! http://a.b'`` becomes ``'no gostei, 1010'``.
    Inner whitespace, tabs and line breaks stay.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(_shared_steps(c), _NON_ASCII, "")
    return F.regexp_replace(text, _ASCII_EDGE_SPACE, "")


def clean_text_unicode(col: str | Column) -> Column:
    """Scoring cleaner: shared steps, drop emoji/symbol/CJK ranges, collapse whitespace.

    Accented Latin letters stay: ``'<b>Não</b> gostei, 10/10! http://a.b'``
    becomes ``'não gostei, 1010'``.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(_shared_steps(c), _SYMBOL_RANGES, "")
    text = F.regexp_replace(text, _SPACE_RUN, " ")
    return F.regexp_replace(text, r"^ | $", "")
