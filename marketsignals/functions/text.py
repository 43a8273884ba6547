"""Text column expressions: white-space trimming, symbol codes, names, trend labels.

Spark's ``trim`` removes only ASCII spaces; exchange text also carries tabs and
the ideographic space U+3000, so trimming here strips the full set of Unicode
white-space characters with ``btrim`` (a character-set trim, no regex).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import DOWN, LEGACY_TREND_LABELS, SIDEWAYS, UP

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000 to U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and the ideographic space U+3000.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs and U+3000 included)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    t = strip_space(c)
    return F.when(t != "", t)


def clean_symbol(c) -> Column:
    """Stock symbol from a raw code: trimmed, every upper-case ``.TW`` removed.

    Leading zeros and inner characters are kept; ``.tw`` is not a suffix. A code of
    digits and letters only stays as it is, without a search for white space.
    """
    code = _col(c)
    return F.when(code.rlike(r"^[0-9A-Za-z]*\z"), code).otherwise(F.replace(strip_space(code), F.lit(".TW"), F.lit("")))


def normalize_trend(c) -> Column:
    """Canonical trend label (UP, DOWN, SIDEWAYS) or NULL.

    Compares the trimmed label case-insensitively and maps the legacy
    labels; empty or unknown text becomes NULL.
    """
    t = F.upper(strip_space(c))
    expr = F.when(t.isin(UP, DOWN, SIDEWAYS), t)
    for legacy, canonical in LEGACY_TREND_LABELS.items():
        expr = expr.when(t == legacy, F.lit(canonical))
    return expr
