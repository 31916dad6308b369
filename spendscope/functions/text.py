"""Tokenisers that turn lines of text into words.

Three rules are offered:

* ``words``: split at maximal runs of characters other than ASCII letters,
  digits and ``_`` (Java's default ``\\W``), drop empty pieces, lower-case.
  Non-ASCII letters are separators, so ``café`` gives ``caf``.
* ``words_keep_empty``: the same pieces, plus the empty word that Java's
  ``String.split`` leaves for an empty line or a leading separator.
* ``unicode_words``: letters of any script, combining marks, decimal digits
  and ``_`` form words, so accented words stay whole.

Each returns an ``array<string>`` column; ``F.explode`` turns it into rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator runs: anything but ASCII letters, digits and underscore.
ASCII_SEPARATOR = r"[^A-Za-z0-9_]+"
# Separator runs: anything but Unicode letters, combining marks, decimal digits and underscore.
UNICODE_SEPARATOR = r"[^\p{L}\p{M}\p{Nd}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_pieces(line: Column | str, separator: str = ASCII_SEPARATOR) -> Column:
    """All pieces between separator runs, empty pieces included."""
    return F.split(_col(line), separator)


def words(line: Column | str, separator: str = ASCII_SEPARATOR) -> Column:
    """Lower-cased non-empty pieces of a line."""
    return F.transform(
        F.filter(split_pieces(line, separator), lambda w: w != ""), lambda w: F.lower(w)
    )


def words_keep_empty(line: Column | str, separator: str = ASCII_SEPARATOR) -> Column:
    """Pieces as Java's ``String.split`` keeps them, lower-cased.

    Non-empty pieces are kept.  An exactly empty line yields one empty word;
    a line that starts with a separator and holds a word character yields one
    leading empty word.  Trailing separators and separator-only lines yield
    nothing.
    """
    line = _col(line)
    word_char = separator.replace("[^", "[", 1).rstrip("+")
    leading_empty = (line == "") | (
        line.rlike("^" + separator) & line.rlike(word_char)
    )
    kept = words(line, separator)
    return F.when(leading_empty, F.concat(F.array(F.lit("")), kept)).otherwise(kept)


def unicode_words(line: Column | str) -> Column:
    """Lower-cased words made of letters of any script, marks, digits and '_'."""
    return words(line, UNICODE_SEPARATOR)
