"""Hashtag tokenizers.

Two tokenizers are kept on purpose, because reports built on each are
compared with one another:

* ``folded``: split on runs of whitespace, keep tokens that start with ``#``
  and upper-case them.  Punctuation stays attached (``#Vota26M,``) and glued
  tags stay one token (``#A#B``).
* ``delimited``: put a space before every ``#``, blank ``@``, ``,`` and ``:``,
  split on the plain space only, keep tokens that contain ``#`` and keep case.

Both return an array column, filtered before any explode so that only
hashtag tokens become rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that separates tokens: U+0009..U+000D, U+001C..U+001F, U+0085 and
# every Unicode space, line or paragraph separator (category Z).
WHITESPACE_RUN = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+"


def folded_hashtags(text: Column) -> Column:
    """Array of upper-cased ``#``-prefixed whitespace tokens; null text gives an empty array."""
    tokens = F.split(F.coalesce(text, F.lit("")), WHITESPACE_RUN)
    tags = F.filter(tokens, lambda t: t.startswith("#"))
    return F.transform(tags, lambda t: F.upper(t))


def delimited_hashtags(text: Column) -> Column:
    """Array of case-kept tokens containing ``#`` after splitting glued tags apart."""
    spaced = F.translate(F.replace(F.coalesce(text, F.lit("")), F.lit("#"), F.lit(" #")), "@,:", "   ")
    tokens = F.split(spaced, " ")
    return F.filter(tokens, lambda t: t.contains("#"))


def hashtag_tokens(text: Column, mode: str) -> Column:
    if mode == "folded":
        return folded_hashtags(text)
    if mode == "delimited":
        return delimited_hashtags(text)
    raise ValueError(f"unknown tokenizer mode {mode!r}")
