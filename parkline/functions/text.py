"""Column expressions for the text index: word splitting, token normalization
and document ids.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.

Tokenization rules, fixed to the C locale:

* text is split on runs of ASCII white space (space, tab, newline, vertical
  tab, form feed, carriage return);
* every ASCII punctuation character is deleted from a word (not split on), so
  ``High-speed`` gives ``highspeed`` and ``--`` gives the empty token, which is
  kept and indexed like any other term;
* the capitals A-Z become lower case; every other character, non-ASCII letters
  included, is left as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white space characters that separate words.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
# The 32 ASCII punctuation characters deleted from words.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# The capitals that become lower case, and their lower-case forms.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# A word is a maximal run of characters that are not ASCII white space.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"
# Java's \p{Punct} is exactly the ASCII punctuation set above.
PUNCTUATION_PATTERN = r"\p{Punct}"

# Paths of the review corpus are stored below this folder; document ids are
# derived from the path relative to it.
CORPUS_ROOT = "/corpus/reviews/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text) -> Column:
    """Array of the white-space separated words of ``text`` (null stays null)."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def normalize_word(word) -> Column:
    """Delete ASCII punctuation, then lower-case ASCII capitals."""
    stripped = F.regexp_replace(_col(word), PUNCTUATION_PATTERN, "")
    return F.translate(stripped, ASCII_UPPER, ASCII_LOWER)


def tokens(text) -> Column:
    """Array of the normalized tokens of a ``text`` that has at least one word, by a few passes over the whole text."""
    spaced = F.btrim(F.regexp_replace(_col(text), f"[{ASCII_WHITESPACE}]+", " "))
    return F.split(F.translate(spaced, ASCII_UPPER + ASCII_PUNCTUATION, ASCII_LOWER), " ", -1)


def distinct_tokens(text) -> Column:
    """Distinct normalized tokens of a short text such as a search query."""
    return F.array_distinct(F.transform(words(text), normalize_word))


def query_form(text) -> Column:
    """Normal form of a query: its distinct tokens in binary order, space-joined.

    Null when the query has no tokens.  A query made only of punctuation has
    the empty token, whose form is the empty string.
    """
    toks = F.array_sort(distinct_tokens(text))
    return F.when(F.size(toks) > 0, F.array_join(toks, " "))


def relative_path(path, root: str = CORPUS_ROOT) -> Column:
    """``path`` with a leading ``root`` removed; other paths are kept whole."""
    p = _col(path)
    return F.when(p.startswith(root), F.substring(p, len(root) + 1, 1 << 30)).otherwise(p)


def document_id(path, root: str = CORPUS_ROOT) -> Column:
    """Stable negative 64-bit id of a file, from its path only.

    ``h`` is the number written by the first 15 hexadecimal digits of the MD5
    digest of the relative path (so ``0 <= h < 2**60``) and the id is
    ``-1 - h``; ids never meet the positive ids of catalogue tables.
    """
    digest = F.md5(F.encode(relative_path(path, root), "UTF-8"))
    h = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return F.lit(-1).cast("bigint") - h


def has_non_ascii(text) -> Column:
    """True when ``text`` holds any character above U+007F."""
    return _col(text).rlike(r"[^\x00-\x7F]")
