"""Parsing raw form text into numbers and times.

Forms arrive as text.  Each rule is a regular expression guard followed by
a ``try_`` conversion, so a bad value becomes null instead of failing the
job under ANSI mode.  Patterns end with ``\\z`` because ``$`` would also
match before a final newline.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional ASCII blanks, an optional sign, ASCII digits, optional blanks.
INTEGER_TEXT = r"^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*\z"
# ASCII digits only, with a value of at least one.
POSITIVE_DIGITS = r"^0*[1-9][0-9]*\z"
# yyyy-MM-dd, then T or a space, then HH:mm with optional :ss.
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2}))?\z"
# Java and Python white space besides ASCII: what str.strip() removes.
UNICODE_WHITE = r"[\s\p{Z}\x1C-\x1F\x85]"
UNICODE_BLANK = rf"^{UNICODE_WHITE}*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(text) -> Column:
    """True when the text spells an integer (blanks and a sign allowed)."""
    return F.coalesce(_col(text).rlike(INTEGER_TEXT), F.lit(False))


def integer_value(text, type_name: str = "int") -> Column:
    """The integer an integer text spells, or null if it is not one or overflows."""
    t = _col(text)
    digits = F.regexp_extract(t, r"([+-]?[0-9]+)", 1)
    return F.when(is_integer_text(t), digits.try_cast(type_name))


def is_positive_digits(text) -> Column:
    """True when the text is ASCII digits only with a value of at least one."""
    return F.coalesce(_col(text).rlike(POSITIVE_DIGITS), F.lit(False))


def is_blank(text) -> Column:
    """True for null, empty or white-space-only text (any Unicode white space)."""
    t = _col(text)
    return t.isNull() | t.rlike(UNICODE_BLANK)


def stripped(text) -> Column:
    """The text without any Unicode white space at either end."""
    return F.regexp_replace(_col(text), rf"\A{UNICODE_WHITE}+|{UNICODE_WHITE}+\z", "")


def timestamp_value(text) -> Column:
    """The wall-clock time a ``yyyy-MM-dd[T ]HH:mm[:ss]`` text names, else null.

    Impossible dates and times (month 13, February 30, hour 24, second 60)
    give null.
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, TIMESTAMP_TEXT, i).try_cast("int")

    sec = F.when(F.regexp_extract(t, TIMESTAMP_TEXT, 7) == "", F.lit(0)).otherwise(part(7))
    valid = F.coalesce(t.rlike(TIMESTAMP_TEXT), F.lit(False)) & (sec <= 59)
    return F.when(valid, F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5),
                                                  sec.cast("decimal(16,6)")))


_PAGE = re.compile(r"[ \t\n\x0b\x0c\r]*([+-]?[0-9]+)[ \t\n\x0b\x0c\r]*")


def parse_page(text: str | None) -> int:
    """Page number from a web address parameter: 1 unless it spells an integer >= 1."""
    if text is None:
        return 1
    m = _PAGE.fullmatch(text)
    if not m:
        return 1
    if m.group(1).startswith("-"):
        return 1
    digits = m.group(1).lstrip("+0")
    # No table has 10^18 pages, so longer numbers need not be read digit by digit.
    return int(digits or "1") if len(digits) <= 18 else 10**18
