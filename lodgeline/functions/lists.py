"""List-shaped text such as ``['email', 'phone']`` or ``{TV,"Hot water"}``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


# Marks item boundaries while splitting; a character list text never holds.
_BOUNDARY = "\u0000"


def split_outside_quotes(c: Column, quote: str, delimiter: str = ",") -> Column:
    """Split on ``delimiter`` where it is not inside ``quote`` marks; quotes are dropped.

    Splitting the text on the quote character leaves the quoted parts at odd
    positions; delimiters are marked as boundaries only in the even parts,
    then the parts are joined again and split on the boundaries.  Linear in
    the text length, and an unbalanced quote quotes the rest of the text.
    """
    parts = F.split(c, re.escape(quote))
    marked = F.transform(parts, lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(delimiter),
                                                                             F.lit(_BOUNDARY)))
                         .otherwise(part))
    return F.split(F.array_join(marked, ""), _BOUNDARY)


def text_list_to_array(c: Column | str, opening: str, closing: str, quote: str) -> Column:
    """Parse list text into an array of items.

    The bracket characters are removed, the rest is split on commas outside
    quotes, quote marks are removed, items are trimmed of spaces and empty
    items dropped; order and repeats are kept.  An empty list gives ``[]``,
    NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    body = F.translate(c, opening + closing, "")
    items = F.transform(split_outside_quotes(body, quote), lambda x: F.trim(x))
    return F.filter(items, lambda x: x != F.lit(""))


def bracket_list_to_array(c: Column | str) -> Column:
    """``['email', 'phone']`` -> ``[email, phone]`` (single quotes group items)."""
    return text_list_to_array(c, "[", "]", "'")


def brace_list_to_array(c: Column | str) -> Column:
    """``{TV,"Bed, extra"}`` -> ``[TV, Bed, extra]`` (double quotes group items)."""
    return text_list_to_array(c, "{", "}", '"')


def legacy_list_to_array(c: Column | str, strip_chars: str) -> Column:
    """Pre-migration list parsing: drop ``strip_chars`` anywhere, split on every comma.

    Items keep their spaces, quoted commas split, and an empty list gives one
    empty item.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.split(F.translate(c, strip_chars, ""), ",")


def array_to_text(c: Column | str, separator: str = ",") -> Column:
    """Join items with ``separator``; NULL items are skipped and a NULL array is ''."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat_ws(separator, c)
