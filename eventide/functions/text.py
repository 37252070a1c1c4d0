"""String and JSON expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.time import col_of


def space_tokens(line: Column | str, keep_empty: bool = False) -> Column:
    """Tokens between single U+0020 spaces; tabs stay inside tokens.

    Empty tokens (from repeated, leading or trailing spaces) are dropped unless
    ``keep_empty``.
    """
    tokens = F.split(col_of(line), " ", -1)
    if keep_empty:
        return tokens
    return F.filter(tokens, lambda t: t != F.lit(""))


def compact_json(*fields: Column) -> Column:
    """A compact JSON object with keys in the given order; NULL fields are left out."""
    return F.to_json(F.struct(*fields))


def decimal_or_empty(c: Column | str) -> Column:
    """Decimal text of a number, or the empty string when it is NULL."""
    return F.coalesce(col_of(c).cast("string"), F.lit(""))
