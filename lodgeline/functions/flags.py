"""Text flags to booleans, and sentinel values to NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_boolean(c: Column | str, true_token: str = "t", false_token: str = "f",
               case_sensitive: bool = False) -> Column:
    """Map two tokens to true and false; anything else, padding included, is NULL.

    By default the match ignores case (``T`` is true); with
    ``case_sensitive=True`` only the exact tokens match.
    """
    c = F.col(c) if isinstance(c, str) else c
    if case_sensitive:
        value, t, f = c, F.lit(true_token), F.lit(false_token)
    else:
        value, t, f = F.lower(c), F.lit(true_token.lower()), F.lit(false_token.lower())
    return F.when(value == t, F.lit(True)).when(value == f, F.lit(False)).otherwise(
        F.lit(None).cast("boolean")
    )


def sentinel_to_null(c: Column | str, sentinel: str = "none") -> Column:
    """NULL where the value is exactly ``sentinel`` (case and padding count)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(sentinel))


def presence_flag(c: Column | str) -> Column:
    """True when the value is not NULL (an empty string counts as present)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull()
