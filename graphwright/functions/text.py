"""Tokenising raw lines with Spark's regular expressions.

Two whitespace sets matter:

* Edge and link lines split on runs of ASCII whitespace: space, tab, LF,
  VT, FF and CR. Java's ``\\s`` is exactly that set; U+00A0 is not in it.
* The distinct-token count splits on space, tab, LF, CR and FF only, the
  delimiters of a classic string tokenizer, so VT stays inside a token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters of the distinct-token count: space, tab, LF, CR, FF (no VT).
NODE_DELIMITERS = " \\t\\n\\r\\f"

# Java's \s is exactly the ASCII whitespace of edge and link lines
TOKEN_PATTERN = r"\S+"
NODE_TOKEN_PATTERN = "[^" + NODE_DELIMITERS + "]+"
FIRST_TWO_PATTERN = r"^\s*(\S+)\s+(\S+)"


def tokens(col: Column | str) -> Column:
    """All runs of non-whitespace characters of ``col``, in order."""
    return F.regexp_extract_all(F.col(col) if isinstance(col, str) else col, F.lit(TOKEN_PATTERN), 0)


def node_tokens(col: Column | str) -> Column:
    """Tokens as the distinct-node count sees them (VT is not a delimiter)."""
    return F.regexp_extract_all(
        F.col(col) if isinstance(col, str) else col, F.lit(NODE_TOKEN_PATTERN), 0
    )


def first_token(col: Column | str) -> Column:
    """First token of a line holding at least two tokens, else ''."""
    return F.regexp_extract(col, FIRST_TWO_PATTERN, 1)


def second_token(col: Column | str) -> Column:
    """Second token of a line holding at least two tokens, else ''."""
    return F.regexp_extract(col, FIRST_TWO_PATTERN, 2)


def token_count(col: Column | str) -> Column:
    return F.size(tokens(col))


def trim_whitespace(col: Column | str) -> Column:
    """Strip ASCII whitespace (including VT) from both ends."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")
