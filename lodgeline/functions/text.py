"""Free text made single-line and tidy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEWLINE_MARK = "[NewLine]"
TAB_MARK = "[Tab]"


def normalize_text(c: Column | str) -> Column:
    """Mark line breaks and tabs, trim the ends and collapse space runs.

    Each CR becomes ``[NewLine]``; then spaces at both ends are removed; then
    each LF becomes ``[NewLine]``, each tab ``[Tab]`` and each run of spaces a
    single space.  Other characters are kept and NULL stays NULL.  Literal
    replacements are used where possible; only the space collapse is a regex.
    Applying it twice changes nothing more.
    """
    c = F.col(c) if isinstance(c, str) else c
    out = F.trim(F.replace(c, F.lit("\r"), F.lit(NEWLINE_MARK)))
    out = F.replace(out, F.lit("\n"), F.lit(NEWLINE_MARK))
    out = F.replace(out, F.lit("\t"), F.lit(TAB_MARK))
    return F.regexp_replace(out, " {2,}", " ")


def trim_blank(c: Column | str) -> Column:
    """Remove space, tab, CR and LF at both ends; an empty result is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.btrim(c, F.lit(" \t\r\n")), F.lit(""))
