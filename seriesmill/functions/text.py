"""Column expressions for text cleaning, all evaluated inside the JVM.

Spark's ``trim`` removes only the ASCII space, while the data carries tabs,
no-break and em spaces.  ``utrim`` removes every Unicode white-space character
(plus the four ASCII separators 0x1C-0x1F that Python's ``str.strip`` also
removes) from both ends with one anchored regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character class of white space: Unicode White_Space (via the (?U) flag) plus
# the ASCII information separators 0x1C-0x1F.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_RUNS_PATTERN = rf"(?U){WS_CLASS}+"
_BLANK_PATTERN = rf"(?U)^{WS_CLASS}*$"

# Tokens that mean "no value" in the value column of raw data files.
MISSING_TOKENS = ("", "na", "n/a", "-", "nan", "null")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same white space as explicit characters, for the (much cheaper) character-set trim.
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000")


def utrim(c) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL.

    Most cells carry no padding, so the trim only runs when the first or the last
    character is white space (two set lookups instead of a scan of the string).
    """
    s = _col(c)
    ws = list(WS_CHARS)
    padded = F.substring(s, 1, 1).isin(*ws) | F.substring(s, -1, 1).isin(*ws)
    return F.when(padded, F.btrim(s, F.lit(WS_CHARS))).otherwise(s)


def collapse_ws(c) -> Column:
    """Trim and replace inner runs of white space by one space."""
    return F.regexp_replace(utrim(c), _RUNS_PATTERN, " ")


def is_blank(c) -> Column:
    """True for an empty or all-white-space string, NULL for NULL."""
    return _col(c).rlike(_BLANK_PATTERN)


def split_codes(c) -> Column:
    """Comma-separated codes as an array: items trimmed, empty items dropped.

    NULL text gives an empty array, so rows without codes simply carry none.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), ",")
    return F.filter(F.transform(parts, utrim), lambda x: x != "")


def blank_collapse(c) -> Column:
    """Trim ASCII blanks and collapse inner runs of blanks (listing metadata)."""
    return F.regexp_replace(F.trim(_col(c)), " +", " ")
