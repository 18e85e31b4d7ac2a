"""Text cleaning expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the JVM.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space (U+2000-U+200A), line separator, paragraph separator,
# narrow no-break space, medium mathematical space and ideographic space.
# Spark's own trim only removes the ASCII space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c) -> Column:
    """Remove surrounding Unicode whitespace; NULL stays NULL, blank becomes ''.

    A character-set trim, not a regular expression, so it stays cheap on
    every row.
    """
    return F.btrim(col_of(c), F.lit(UNICODE_WHITESPACE))


def normal_form(c) -> Column:
    """Trimmed and lower-cased text, for grouping spellings of one value."""
    return F.lower(trim_text(c))


def is_blank(c) -> Column:
    """True for non-NULL text that is empty once trimmed."""
    c = col_of(c)
    return c.isNotNull() & (trim_text(c) == F.lit(""))


def digits_only(c) -> Column:
    """Keep only the ASCII digits of a text, e.g. a phone number."""
    return F.regexp_replace(col_of(c), r"[^0-9]", "")


def name_tokens(c) -> Column:
    """Split a full name at every single space, keeping empty tokens."""
    return F.split(col_of(c), " ", -1)


def first_name_of(c) -> Column:
    """Token 1 of the full name; NULL for a NULL name."""
    return F.get(name_tokens(c), 0)


def last_name_of(c) -> Column:
    """Token 2 of the full name, NULL when the name has one token."""
    return F.get(name_tokens(c), 1)


def keyed_digest(c, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text as lowercase hex: a pseudonym nobody can compute or trace back without the secret."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.encode(col_of(c), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
