"""Column expressions that turn a raw text line into tokens, keys and numbers.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no row ever visits a Python worker.

Line rules shared by every load:

* trim characters up to U+0020 from both ends of the line (tabs and control
  characters included, which plain ``trim`` would leave behind);
* split on runs of ASCII whitespace (space, tab, CR, LF, VT, FF); other
  characters such as the no-break space stay inside a token;
* a line is rejected for the first reason that applies: ``blank_line``
  (NULL or empty once trimmed), ``short_line`` (fewer tokens than the
  layout's width), ``missing_key`` (year, month or day is ``NaN``) or
  ``bad_key`` (a key that is not 1 to 4 ASCII digits); every other line is kept.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020, stripped from both ends of a line.
EDGE_CHARS = "".join(chr(c) for c in range(0x21))
# The ASCII whitespace characters other than space: tab, LF, VT, FF, CR.
OTHER_WHITESPACE = "\t\n\x0b\x0c\r"
# A year, month or day token: one to four ASCII digits.
# ``\z`` is the very end; ``$`` would also match before a last line terminator.
KEY_TOKEN = r"^[0-9]{1,4}\z"
# A finite decimal number: optional sign, digits with an optional fraction.
FINITE_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The token that marks a missing value in the archive.
MISSING = "NaN"

# Reject reasons, in the order they are tested.
BLANK_LINE = "blank_line"
SHORT_LINE = "short_line"
MISSING_KEY = "missing_key"
BAD_KEY = "bad_key"
KEPT = "kept"
UNKNOWN_LAYOUT = "unknown_layout"
LINE_REASONS = (BLANK_LINE, SHORT_LINE, MISSING_KEY, BAD_KEY)

# Token positions of the date keys.
YEAR, MONTH, DAY = 0, 1, 2
FIRST_MEASURE = 3


def trim_line(value: Column) -> Column:
    """Strip characters up to U+0020 from both ends of a line."""
    return F.trim(value, F.lit(EDGE_CHARS))


def split_tokens(trimmed: Column) -> Column:
    """Split a trimmed line on runs of ASCII whitespace.

    Other whitespace characters become spaces, the line is split on single
    spaces and the empty strings that runs leave behind are removed -- the
    same tokens as a split on the regular expression ``[ \\t\\n\\v\\f\\r]+``,
    without a regular expression per line.
    """
    # translating is slow, and hardly any line needs it
    other = reduce(or_, [F.contains(trimmed, F.lit(c)) for c in OTHER_WHITESPACE])
    spaced = F.when(other, F.translate(trimmed, OTHER_WHITESPACE, " " * len(OTHER_WHITESPACE))).otherwise(trimmed)
    return F.array_remove(F.split(spaced, " "), "")


def is_blank(value: Column, trimmed: Column) -> Column:
    return value.isNull() | (trimmed == F.lit(""))


def token_count(value: Column, trimmed: Column, tokens: Column) -> Column:
    """Number of tokens, 0 for NULL and blank lines."""
    return F.when(is_blank(value, trimmed), F.lit(0)).otherwise(F.size(tokens))


def token_at(tokens: Column, index) -> Column:
    """Token at a 0-based index, NULL when out of range (never throws)."""
    return F.get(tokens, index)


def is_missing_token(token: Column) -> Column:
    return token == F.lit(MISSING)


def is_key_token(token: Column) -> Column:
    return F.coalesce(token.rlike(KEY_TOKEN), F.lit(False))


def reject_reason(value: Column, trimmed: Column, tokens: Column, width: Column) -> Column:
    """First reject reason of a line, or ``kept``."""
    keys = [token_at(tokens, i) for i in (YEAR, MONTH, DAY)]
    missing = F.array_contains(F.slice(tokens, YEAR + 1, 3), F.lit(MISSING))
    valid = is_key_token(keys[0]) & is_key_token(keys[1]) & is_key_token(keys[2])
    return (
        F.when(is_blank(value, trimmed), F.lit(BLANK_LINE))
        .when(F.size(tokens) < width, F.lit(SHORT_LINE))
        .when(missing, F.lit(MISSING_KEY))
        .when(~valid, F.lit(BAD_KEY))
        .otherwise(F.lit(KEPT))
    )


def key_int(token: Column) -> Column:
    """Integer value of a key token ('03' is 3); NULL unless 1 to 4 digits."""
    return F.when(token.rlike(KEY_TOKEN), token.try_cast("int"))


def finite_number(token: Column) -> Column:
    """The token's number if it is a finite decimal, else NULL.

    ``NaN``, ``x``, ``--``, ``9.9.9`` and the like become NULL, so no
    floating-point NaN ever reaches an aggregate.
    """
    return F.when(token.rlike(FINITE_DECIMAL), token.try_cast("double"))


# Line numbers that one word covers, a bit for each.
WORD = 64


def line_word(line_no: Column) -> Column:
    """Number of the word that holds the bit of a line number."""
    return F.floor(line_no / WORD).cast("int")


def line_bits(line_no: Column) -> Column:
    """Aggregate: a word with the bits of all its line numbers.

    Copies of a line set the same bit, so ``bit_count`` of the word counts distinct lines.
    """
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(line_no, F.lit(WORD)).cast("int")))
