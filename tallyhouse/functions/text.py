"""Text expressions for stored and displayed text.

Spark's ``trim`` removes only spaces, ``initcap`` breaks words only at
spaces and ``ilike`` folds every Unicode letter; the helpers below give the
behaviour of Python's ``str.strip``, ``str.title`` and ``str.capitalize`` and
of SQLite's ASCII-only ``LIKE``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (Java's White_Space class).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Zero-width split points where a letter follows a non-letter: word starts for str.title().
_WORD_START = r"(?<=\P{L})(?=\p{L})"
_UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def nonblank(c) -> Column:
    """The stripped text, or NULL when nothing is left."""
    return F.nullif(strip_unicode(c), F.lit(""))


def title_words(c) -> Column:
    """Every word upper-cased at its first letter and lower-cased after it."""
    pieces = F.split(F.lower(_col(c)), _WORD_START)
    return F.array_join(
        F.transform(pieces, lambda w: F.concat(F.upper(F.substr(w, F.lit(1), F.lit(1))), F.substr(w, F.lit(2)))),
        "",
    )


def capitalize_first(c) -> Column:
    """First character upper-case, the rest lower-case."""
    col = _col(c)
    return F.concat(F.upper(F.substr(col, F.lit(1), F.lit(1))), F.lower(F.substr(col, F.lit(2))))


def fold_ascii(c) -> Column:
    """Lower-case ASCII letters only, as SQLite's case-insensitive LIKE does."""
    return F.translate(_col(c), _UPPER_ASCII, _LOWER_ASCII)


def like_pattern_for_term(term: str) -> str:
    """A LIKE pattern matching text that contains ``term``.

    ``%`` and ``_`` inside the term stay wildcards; a backslash is an
    ordinary character, so it is doubled for Spark's escape character.
    """
    folded = term.translate(str.maketrans(_UPPER_ASCII, _LOWER_ASCII))
    return "%" + folded.replace("\\", "\\\\") + "%"


def ascii_contains(c, term: str) -> Column:
    """True where the text contains the term, ignoring ASCII case only."""
    return fold_ascii(c).like(like_pattern_for_term(term))
